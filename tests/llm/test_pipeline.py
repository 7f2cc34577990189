"""The corpus pipeline over a small folder: every stage's decision takes effect."""

from __future__ import annotations

import random

import corpus_pipeline

INSULT = "blockhead"  # invented for the test


def test_stages_filter_and_pack(spark, tmp_path):
    pick = random.Random(1)
    prose = lambda n: " ".join(pick.choice("abcdefghij") + str(pick.randrange(400)) for _ in range(n))
    clean = {i: prose(80) for i in range(60)}
    toxic = {i: f"{prose(40)} {INSULT} {prose(20)}" for i in range(100, 160)}
    item = prose(14)
    rows = [*clean.items(), *toxic.items(), (200, clean[3] + " \n"), (201, clean[3] + " "), (202, f"{prose(50)} {item.upper()} end"), (203, None)]
    rows += [(202, rows[-2][1]), (204, clean[5]), (None, clean[6])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in clean] * 3 + [(i, 1, 1) for i in toxic] * 3 + [(999, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        left = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
        if k < 4:
            assert left.columns == docs.columns
    assert kept[0] == {i for i, _ in rows} - set(toxic)
    assert kept[1] == set(clean) - {3} | {200, 202, 203}
    assert kept[3] == set(clean) - {3} | {200, 203} == kept[4]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept[4]
