"""SimHash fingerprints and components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from ledgerkite.llm.components import connected_components
from ledgerkite.llm.simhash import ball_keys, near_fingerprints, simhash, simhash_components


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    for text in (None, "", " \n", "One", "a B", "É É É x y z", "to be or not to be " * 40, "w\x1cx y z"):
        assert simhash(text) % 2**64 == slow_simhash(text)


def test_pairs_match_brute_force(spark):
    pick = random.Random(5)
    centre = [pick.getrandbits(64) for _ in range(12)]
    bits = {c ^ sum(1 << b for b in pick.sample(range(64), k)) for c in centre for k in (0, 1, 2, 3, 3, 4, 5)} | {0, 1, 7, 15}
    signed = [b - 2**64 if b >> 63 else b for b in bits]
    fingerprints = spark.createDataFrame([(b,) for b in signed], "bits long")
    for most in (1, 2, 3):
        got = {tuple(r) for r in near_fingerprints(fingerprints, most).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}


def test_only_blocks_after_the_one_left_out_vary():
    keys = ball_keys(2, 4)
    assert len(keys) == 4 + 48 + 32 + 16
    assert all(flip % 2**64 >> 16 * (block + 1) << 16 * (block + 1) == flip % 2**64 for block, _, flip in keys)


def test_variants_are_never_sent_whole_to_every_worker(spark):
    fingerprints = spark.range(1000).selectExpr("xxhash64(id) as bits")
    plan = near_fingerprints(fingerprints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_reach_through_links(documents_of):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base), (9, base + " end"), (2, None), (8, ""), (7, "something else here"), (7, "something else here")]
    got = simhash_components(documents_of(rows)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert prints == {i: slow_simhash(t) for i, t in rows}
    group = {i: {i} for i, _ in rows}
    for _ in rows:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] |= group[b]
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted((i, min(group[i])) for i, _ in rows)


def test_empty_table(documents_of):
    assert simhash_components(documents_of([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {(i, 10) for i in range(11, 41)} | {(i, 100) for i in range(101, 130)}
