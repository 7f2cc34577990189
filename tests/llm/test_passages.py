"""Repeated passages: planted ones are found where they are, clean documents stay alone."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerkite.llm import passages
from ledgerkite.llm.passages import Settings, compact_windows, longest_part, repeated_passages, window_places, word_hashes


def test_windows_cover_every_passage_once():
    pick = np.random.default_rng(1)
    for hashes in (pick.permutation(60), pick.integers(0, 4, 60), np.zeros(60, int)):
        windows = compact_windows(hashes.astype(np.uint64), 7)
        for i in range(60):
            for j in range(i + 7, 61):
                own = [(s, c, e) for s, c, e in windows if s <= i <= c < j <= e]
                assert len(own) == 1 and hashes[own[0][1]] == hashes[i:j].min()


def test_places_are_those_of_the_windows():
    pick = np.random.default_rng(2)
    for n in (5, 7, 60, 300):
        hashes = pick.permutation(n).astype(np.uint64)
        assert window_places(hashes, 7).tolist() == sorted(at for _, at, _ in compact_windows(hashes, 7))


def test_planted_passages(documents_of):
    pick = random.Random(3)
    prose = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    shared, edited, short = prose(55), prose(120), prose(45)
    close = [*edited]
    close[60] = "changed"
    rows = {i: prose(150) for i in range(10)}
    for i in (20, 21, 22):
        rows[i] = prose(40 + i) + shared + prose(30)
    rows |= {30: prose(70) + edited, 31: close + prose(80), 40: prose(60) + short + prose(60), 41: short + prose(90)}
    table = [(i, " ".join(w)) for i, w in rows.items()] + [(50, None), (51, ""), (52, "word " * 5000), (20, " ".join(rows[20]))]
    got = {r.doc_id: r for r in repeated_passages(documents_of(table)).collect()}
    assert len(got) == len({i for i, _ in table})
    assert {i: r.class_id for i, r in got.items() if r.n_passages} == {20: 20, 21: 20, 22: 20, 30: 30, 31: 30}
    assert all(r.class_id == i for i, r in got.items() if not r.n_passages)
    for i in (20, 21, 22):
        assert [tuple(p) for p in got[i].passages] == [(40 + i, 95 + i)]


def test_passage_among_excerpts_of_it(documents_of):
    pick = random.Random(5)
    prose = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    shared = [prose(60) for _ in range(6)]
    rows = {}
    for k, passage in enumerate(shared):
        for i in (0, 50):
            rows[100 * k + i] = prose(80) + passage + prose(40)
        for i in range(1, 40):  # too short to count, but with the same smallest hashes
            start = pick.randrange(30)
            rows[100 * k + i] = prose(50) + passage[start : start + 30] + prose(50)
    got = repeated_passages(documents_of([(i, " ".join(w)) for i, w in rows.items()])).collect()
    assert {r.doc_id: r.class_id for r in got if r.n_passages} == {100 * k + i: 100 * k for k in range(6) for i in (0, 50)}


def test_one_changed_word_at_every_place():
    pick = np.random.default_rng(7)
    words = lambda n: pick.integers(0, 1 << 32, n, np.uint32)
    for n in range(50, 74):
        passage = words(n)
        for place in range(n):
            close = passage.copy()
            close[place] += 1
            own, other = np.concatenate([words(30), passage, words(20)]), np.concatenate([words(45), close, words(9)])
            part = longest_part(own, other, Settings())
            if n == 50 and place in (0, 49):  # leaves 49 words in common
                assert part is None
            else:
                assert part is not None and 30 <= part[0] and part[1] <= 30 + n and part[1] - part[0] >= 50, (n, place)


def test_passage_among_excerpts_that_almost_count(documents_of):
    pick = random.Random(13)
    prose = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    rows = {}
    for k in range(30):
        passage = prose(60)
        for i in range(40):
            n = 60 if i in (0, 39) else pick.randint(38, 49)
            start = pick.randrange(61 - n)
            rows[100 * k + i] = prose(50) + passage[start : start + n] + prose(50)
    got = repeated_passages(documents_of([(i, " ".join(w)) for i, w in rows.items()])).collect()
    expected = {100 * k + i: 100 * k for k in range(30) for i in (0, 39)}
    expected[723] = 700  # 49 words of the passage, one other word, and by chance the passage's next word
    assert {r.doc_id: r.class_id for r in got if r.n_passages} == expected


def test_near_copies_among_excerpts(documents_of):
    pick = random.Random(17)
    prose = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    rows, pairs = {}, 12
    for k in range(pairs):
        passage = prose((60, 120)[k % 2])
        close = [*passage]
        for place in (30,) if k % 2 == 0 else (38, 80):  # no 50 words in a row stay equal
            close[place] = "changed"
        for i in range(150):
            n = pick.randint(38, 49)
            start = pick.randrange(len(passage) - n + 1)
            part = {0: passage, 149: close}.get(i, passage[start : start + n])
            rows[1000 * k + i] = prose(40) + part + prose(40)
    got = repeated_passages(documents_of([(i, " ".join(w)) for i, w in rows.items()])).collect()
    found = {r.doc_id: r.class_id for r in got}
    assert all(found[1000 * k + 149] == found[1000 * k] for k in range(pairs))


def test_links_match_a_comparison_of_all_pairs(documents_of):
    pick = random.Random(19)
    prose = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    sources, rows = [prose(90) for _ in range(8)], []
    for _ in range(96):
        part = [*pick.choice(sources)]
        start, n = pick.randrange(40), pick.randint(40, 70)
        part = part[start : start + n]
        for _ in range(pick.randrange(3)):
            place = pick.randrange(len(part))
            part[place : place + pick.randrange(2)] = prose(pick.randrange(2))
        rows.append(prose(pick.randrange(30)) + part + prose(pick.randrange(30)))
    words = [word_hashes(" ".join(w)) for w in rows]
    smallest = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if smallest[i] != smallest[j] and (longest_part(words[i], words[j], Settings()) or longest_part(words[j], words[i], Settings())):
                low, high = sorted((smallest[i], smallest[j]))
                smallest = [low if c == high else c for c in smallest]
    got = {r.doc_id: r.class_id for r in repeated_passages(documents_of([(i, " ".join(w)) for i, w in enumerate(rows)])).collect()}
    assert got == dict(enumerate(smallest))
    assert 8 < len(set(smallest)) < 90


def test_copies_of_one_text(documents_of):
    long, short = " ".join(f"w{i}" for i in range(70)), " ".join(f"v{i}" for i in range(30))
    got = {r.doc_id: (r.class_id, [tuple(p) for p in r.passages]) for r in repeated_passages(documents_of([(3, long), (2, long), (5, short), (6, short), (7, None), (8, None)])).collect()}
    assert got == {2: (2, [(0, 70)]), 3: (2, [(0, 70)]), **{i: (i, []) for i in (5, 6, 7, 8)}}


def test_several_passages_in_one_pair(documents_of):
    pick = random.Random(11)
    prose = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    one, two = prose(60), prose(60)
    rows = [(1, prose(30) + one + prose(100) + two + prose(20)), (2, prose(10) + one + prose(100) + two + prose(50))]
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(documents_of([(i, " ".join(w)) for i, w in rows])).collect()}
    assert got == {1: [(30, 90), (190, 250)], 2: [(10, 70), (170, 230)]}


def test_empty_table(documents_of):
    assert repeated_passages(documents_of([])).count() == 0


def test_texts_that_share_nothing_are_not_shuffled(documents_of, monkeypatch):
    pick, joined = random.Random(8), []
    text = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    common = text(80)
    rows = [(i, text(100)) for i in range(400)] + [(i, f"{text(60)} {common} {text(60)}") for i in (400, 401)]
    join = passages.rows_with
    monkeypatch.setattr(passages, "rows_with", lambda documents, *more: joined.append(documents.count()) or join(documents, *more))
    assert {r.doc_id for r in repeated_passages(documents_of(rows)).where("n_passages > 0").collect()} == {400, 401}
    assert len(joined) == 1 and 2 <= joined[0] < 10


def surroundings(texts):
    """Words and shingles of windows, as many words as fit around one place."""
    words = np.zeros((len(texts), 200), np.uint16)
    for row, text in zip(words, texts, strict=True):
        row[: len(text)] = text
    shingles = np.zeros((len(texts), 196), np.uint32)
    for k in range(5):
        shingles = shingles * np.uint32(65599) + words[:, k : k + 196]
    shingles[words[:, 4:] == 0] = 0
    return words, shingles, np.zeros(len(texts), int), np.count_nonzero(words, axis=1)


def test_only_hopeless_pairs_are_passed_over():
    pick, s = random.Random(8), Settings()
    texts = []
    for apart in (8, 15, 25, 40, 60):  # the same text with a changed word every so often
        for size, kinds in ((200, 60000), (120, 60000), (200, 40), (90, 12)):
            text = [pick.randrange(1, kinds) for _ in range(size)]
            texts += [text, [pick.randrange(1, 60000) if i % apart == 7 else w for i, w in enumerate(text)], text[size // 3 :] + text[: size // 3]]
    words, shingles, begin, end = surroundings(texts)
    i, j = (a.ravel() for a in np.indices((len(texts), len(texts))))
    likely = passages.share_enough(shingles, begin, end, i, j, s)
    part = lambda x, y: longest_part(words[x, : end[x]], words[y, : end[y]], s, shingles[x, : end[x] - 4], shingles[y, : end[y] - 4])
    alike = np.array([part(x, y) is not None for x, y in zip(i, j, strict=True)])
    assert likely[alike].all() and alike.sum() > len(texts)
    assert not likely[(i == 0) & (j == 1)].any()  # a changed word in every eight leaves too little


def test_repeated_surroundings_are_compared_few_times(monkeypatch):
    pick, calls = random.Random(3), []
    core = [pick.randrange(1, 60000) for _ in range(30)]
    fill = lambda n: [pick.randrange(1, 60000) for _ in range(n)]
    after = fill(5)  # both go on alike after an edit, but not for long enough
    kinds = [fill(85) + core + fill(1) + after + fill(79) for _ in range(2)]
    words = np.array([kinds[k % 2] for k in range(60)], np.uint16)
    monkeypatch.setattr(passages, "share_enough", lambda shingles, begin, end, i, j, s: np.ones(len(i), bool))
    monkeypatch.setattr(passages, "longest_part", lambda *a: calls.append(a))
    one = np.ones(60, np.int64)
    links = passages.linked_windows(one, np.arange(60), [one, one], words, Settings())
    assert 1 <= len(calls) <= 2
    assert len(links) and (links[:, 0] % 2 == links[:, 1] % 2).all()


def test_values_with_many_windows_have_tasks_of_their_own(spark):
    rows = spark.createDataFrame([(7, 20), (17, 20), (27, 900), (37, 900)], "value long, crowd long")
    zero = F.lit(0)
    tasks = [r.task for r in rows.orderBy("value").select(passages.comparison_task(10, zero, zero).alias("task")).collect()]
    assert tasks[0] == tasks[1] and len(set(tasks)) == 3
