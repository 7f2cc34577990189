"""Passages that repeat across documents, found with compact windows.

A text is a sequence of five-word shingles. Passages that are similar enough have a run of shingles in
common, however their edits are placed; ``common_run`` gives its length. Under one hash function, the
Cartesian tree over the shingles' hashes splits all passages of at least that length into few groups
that share their smallest hash: a compact window is such a group. Two documents with a common run have
windows with the same smallest hash, and half of the run lies to one side of it. Windows that share
neither half with another text are dropped before any words are compared.

What is left is compared within each smallest hash, on the words around it. Windows with the same words,
as many as the shortest passage has, are chained one to the next, so a passage that thousands of
documents share costs thousands of comparisons, not millions. All other pairs that no chain connects
yet are compared by the interval they share: where both go on alike after an edit, the words decide.
Linked passages are then cut out and verified shingle by shingle. Equal texts count as one throughout.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerkite.llm.components import connected_components
from ledgerkite.llm.tables import LOWER, UPPER, marked_rows, materialize, read_text_table, row_key, rows_with

SHINGLE_WORDS = 5
_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OUTSIDE = 1 << 40  # larger than any hash of half a run
EDIT_WORDS = 15  # texts that share no run as long as a passage go on alike within so many words
CROWD = 4000  # windows with one smallest hash that are compared in one task
TOGETHER = 10_000  # windows of different values that share a task
ALONE = 500  # windows with one smallest hash that share a task with no others: work grows with their pairs


@dataclass(frozen=True)
class Settings:
    """Shortest passage in words, and least Jaccard similarity of the shingles."""

    words: int = 50
    similarity: float = 0.8


def common_run(s: Settings) -> int:
    """How many shingles in a row two similar passages share at least.

    A changed word costs up to five shingles on both sides. So ``k`` changes need a passage long enough
    to stay similar, and leave ``k + 1`` runs, of which the longest is shortest when all are equal.
    """
    shortest = s.words - SHINGLE_WORDS + 1
    if s.similarity >= 1:
        return shortest
    bearing = SHINGLE_WORDS * (1 + s.similarity) / (1 - s.similarity)
    return min(math.ceil((max(shortest, bearing * k) - SHINGLE_WORDS * k) / (k + 1)) for k in range(1, shortest))


def text_key() -> Column:
    """Identity of a text, whatever rows have it."""
    return F.xxhash64("text")


def word_hashes(text: str | None) -> np.ndarray:
    """32-bit hash of every word of the whole text, A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """64-bit hash of every run of five words."""
    one = words.astype(np.uint64) + np.uint64(1)
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ one[i : i + n]) * _ODD
    return mixed ^ (mixed >> np.uint64(32))


def compact_windows(hashes: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(start, place of the smallest hash, stop) of all compact windows of at least ``shortest``."""
    found, open_ = [], [(0, len(hashes))]
    while open_:
        start, stop = open_.pop()
        if stop - start < shortest:
            continue
        part = hashes[start:stop]
        at = int(part.argmin())
        if stop - start > 2 * shortest:  # among equal hashes the middle one keeps the tree shallow
            equal = np.flatnonzero(part == part[at])
            at = int(equal[len(equal) // 2])
        found.append((start, start + at, stop))
        open_ += [(start, start + at), (start + at + 1, stop)]
    return found


def window_places(hashes: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the smallest hash of all compact windows, in order; of equal hashes the first counts."""
    if len(hashes) < shortest:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, shortest).argmin(axis=1) + np.arange(len(hashes) - shortest + 1)
    return least[np.insert(np.diff(least) != 0, 0, True)]


def run_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """32-bit hash of every run of ``length`` shingles."""
    n = max(0, len(shingles) - length + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        mixed = mixed * _ODD + shingles[i : i + n]
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def document_windows(documents: DataFrame, s: Settings) -> DataFrame:
    """``(value, key, at, right, left)``: smallest hash and its place for every window of every text.

    ``right`` and ``left`` are hashes of half a common run that starts or ends at the place. Where a few
    words repeat over and over, only the first and the last window of the stretch are listed.
    """
    run = common_run(s)
    half = run // 2 + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, 5), np.int64)]
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                base = shingle_hashes(word_hashes(text.as_py()))
                own = (base ^ np.uint64(0xD6E8FEB86659FD93)) * _ODD
                own ^= own >> np.uint64(31)
                at = window_places(own, run)
                if len(at):
                    at = at[np.argsort(own[at], kind="stable")]
                    again = (own[at[1:]] == own[at[:-1]]) & (np.diff(at) <= run)
                    at = at[~(np.append(again, False) & np.insert(again, 0, False))]
                    halves = np.concatenate([run_hashes(base, half), np.zeros(half - 1, np.int32)]).astype(np.int64)
                    right = np.where(at + half <= len(base), halves[at], _OUTSIDE)
                    left = np.where(at >= half - 1, halves[at - half + 1], _OUTSIDE)
                    parts.append(np.column_stack([own[at].view(np.int64), np.full(len(at), key), at, right, left]))
            table = np.concatenate(parts)
            columns = [pa.array(table[:, 0]), pa.array(table[:, 1]), pa.array(table[:, 2].astype(np.int32))]
            columns += [pa.array(table[:, k].astype(np.int32), mask=table[:, k] == _OUTSIDE) for k in (3, 4)]
            yield pa.RecordBatch.from_arrays(columns, ["value", "key", "at", "right", "left"])

    return documents.select(text_key().alias("key"), "text").mapInArrow(windows, "value long, key long, at int, right int, left int")


def shared_windows(windows: DataFrame) -> DataFrame:
    """Windows that share half a run with another text, once per text, and the ``crowd`` around their hash."""
    windows = windows.repartition("value").dropDuplicates(["value", "key", "at"])
    for side in ("right", "left"):
        group = W.partitionBy("value", side)
        windows = windows.withColumn(f"{side}_met", F.col(side).isNotNull() & (F.min("key").over(group) < F.max("key").over(group)))
    met = windows.where("right_met or left_met").drop("right_met", "left_met")
    return met.withColumn("crowd", F.count("*").over(W.partitionBy("value")))


def surrounding_words(windows: DataFrame, texts: DataFrame, s: Settings) -> DataFrame:
    """``windows`` with 16-bit hashes of the ``words`` around each, two shortest passages to either side."""
    side = 2 * s.words
    names = ["value", "at", "right", "left", "crowd"]
    wanted = windows.groupBy("key").agg(F.collect_list(F.struct(*names)).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 200) for whole in batches for at in range(0, whole.num_rows, 200)):
            places = batch.column("places")
            keys, rows = np.repeat(batch.column("key").to_numpy(), places.value_lengths().to_numpy()), places.flatten()
            columns, words = dict(zip(names, rows.flatten(), strict=True)), []
            for text, own in zip(batch.column("text"), places, strict=True):
                hashes = word_hashes(text.as_py())
                padded = np.zeros(len(hashes) + 2 * side, np.uint16)  # zero: outside the text
                padded[side : side + len(hashes)] = hashes % np.uint32(65535) + np.uint32(1)
                words += [padded[at : at + 2 * side].tobytes() for at in (place["at"].as_py() for place in own.values)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *columns.values(), pa.array(words, pa.binary())], ["key", *names, "words"])

    schema = "key long, value long, at int, right int, left int, crowd long, words binary"
    return texts.join(wanted, "key").select("key", "text", "places").mapInArrow(cut, schema)


def go_on_alike(words: np.ndarray, shingles: np.ndarray, i: np.ndarray, j: np.ndarray, s: Settings) -> np.ndarray:
    """Which pairs of windows share a common run around their hash and go on alike beyond an edit at either end."""
    side = words.shape[1] // 2
    a, b = words[i], words[j]
    differ = (a != b) | (a == 0)
    differ[:, 0] = differ[:, -1] = True
    stop = side + differ[:, side:].argmax(axis=1)
    start = side - 1 - differ[:, side - 1 :: -1].argmax(axis=1)
    size = stop - start - 1
    result = np.zeros(len(i), bool)
    rest = np.flatnonzero(size >= common_run(s) + SHINGLE_WORDS - 1)
    # A run that lacks less than a shingle needs single words only.
    nearly = size[rest] >= s.words - SHINGLE_WORDS
    reach = np.arange(EDIT_WORDS)
    for table, picked, width in ((shingles, rest[~nearly], SHINGLE_WORDS), (words, rest[nearly], 1)):
        for first in (stop[picked, None] + reach, start[picked, None] - width + 1 - reach):
            first = np.clip(first, 0, table.shape[1] - 1)
            x, y = table[i[picked, None], first], table[j[picked, None], first]
            result[picked] |= ((x[:, :, None] == y[:, None, :]) & (x[:, :, None] != 0)).any(axis=(1, 2))
    return result


def share_enough(shingles: np.ndarray, begin: np.ndarray, end: np.ndarray, i: np.ndarray, j: np.ndarray, s: Settings) -> np.ndarray:
    """Which pairs of windows can have a similar passage at all; all others need no closer comparison.

    Of two similar passages, the shorter one has at least ``2 * similarity / (1 + similarity)`` of its shingles in
    common with the other. So one of the windows has a stretch of which the other has that share, in whatever order.
    Where shingles repeat in the first window they count more than once, and ``similarity`` of them is enough.
    """
    least, enough = int(s.similarity * (s.words - SHINGLE_WORDS + 1)), 2 * s.similarity / (1 + s.similarity)
    last, result = np.arange(shingles.shape[1]) + SHINGLE_WORDS, np.zeros(len(i), bool)
    for first in range(0, len(i), 256):
        one, two = i[first : first + 256], j[first : first + 256]
        row = np.arange(len(one), dtype=np.uint64)[:, None] << np.uint64(32)  # keeps the shingles of each pair apart
        x, y = shingles[one] + row, shingles[two] + row
        ranked = np.sort(x, axis=1), np.sort(y, axis=1)
        repeats = ((ranked[0][:, 1:] == ranked[0][:, :-1]) & (ranked[0][:, 1:] != row)).any(axis=1)
        for own, other, window, share in ((x, ranked[1], one, np.where(repeats, s.similarity, enough)), (y, ranked[0], two, np.where(repeats, 2, enough))):
            known = other.ravel()
            shared = known[np.searchsorted(known, own).clip(max=known.size - 1)] == own
            shared &= (last > begin[window, None] + SHINGLE_WORDS - 1) & (last <= end[window, None])
            surplus = np.cumsum(np.pad(shared - share[:, None], ((0, 0), (1, 0))), axis=1)
            lowest = np.minimum.accumulate(surplus, axis=1)
            result[first : first + 256] |= (surplus[:, least:] - lowest[:, : surplus.shape[1] - least] >= -1e-6).any(axis=1)
    return result


def linked_windows(value: np.ndarray, key: np.ndarray, halves: list[np.ndarray], words: np.ndarray, s: Settings) -> np.ndarray:
    """Pairs of rows that connect all windows of one value whose surroundings have a similar passage.

    Rows are sorted by value and key.
    """
    side, n = words.shape[1] // 2, len(value)
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    # Equal runs as long as the shortest passage, around the smallest hash.
    first, count = side + SHINGLE_WORDS - s.words, s.words - SHINGLE_WORDS + 1
    runs = np.repeat(value.view(np.uint64)[:, None], count, axis=1)
    for k in range(s.words):
        runs = (runs ^ (runs >> np.uint64(31))) * _ODD + words[:, first + k : first + k + count]
    inside = (words[:, first : first + count] != 0) & (words[:, first + s.words - 1 : first + s.words - 1 + count] != 0)
    rows, runs = np.nonzero(inside)[0], runs[inside]
    order = np.argsort(runs, kind="stable")
    rows, same = rows[order], runs[order][1:] == runs[order][:-1]
    chained = np.column_stack(np.divmod(np.unique(rows[:-1][same] * n + rows[1:][same]), max(1, n)))
    for i, j in chained.tolist():
        parent[root(i)] = root(j)
    links = [chained[key[chained[:, 0]] != key[chained[:, 1]]]]

    shingles = np.zeros((n, words.shape[1] - SHINGLE_WORDS + 1), np.uint32)
    whole = np.ones(shingles.shape, bool)
    for k in range(SHINGLE_WORDS):
        part = words[:, k : k + shingles.shape[1]]
        shingles = (shingles ^ (shingles >> np.uint32(15))) * np.uint32(0x9E3779B1) + part
        whole &= part != 0
    shingles[~whole] = 0
    begin = (words != 0).argmax(axis=1)
    end = begin + np.count_nonzero(words, axis=1)
    # Surroundings with several copies meet each other over and over; pairs of them that were found to differ are marked.
    del inside, rows, runs, order, same
    _, kind, copies = np.unique(words, axis=0, return_inverse=True, return_counts=True)
    kind = np.where(copies > 3, np.cumsum(copies > 3), 0)[kind]  # zero: compared anew each time
    differ = np.zeros((kind.max(initial=0) + 1,) * 2, bool)
    met = np.full(n, _OUTSIDE)
    for half in halves:
        order = np.lexsort((half, value))
        new = (np.diff(value[order]) != 0) | (np.diff(half[order]) != 0)
        group = np.cumsum(np.insert(new, 0, False))
        left = np.flatnonzero(half[order] != _OUTSIDE)
        roots = np.array([root(i) for i in range(n)])
        for apart in range(1, n):
            left = left[left < n - apart]
            left = left[group[left] == group[left + apart]]
            if not len(left):
                break
            i, j = order[left], order[left + apart]
            open_ = (key[i] != key[j]) & (roots[i] != roots[j]) & ((met[i] != met[j]) | (met[i] == _OUTSIDE)) & ~differ[kind[i], kind[j]]
            i, j = i[open_], j[open_]
            alike = go_on_alike(words, shingles, i, j, s) if len(i) else np.zeros(0, bool)
            i, j = i[alike], j[alike]
            likely = share_enough(shingles, begin, end, i, j, s)
            found = []
            for x, y in zip(i[likely].tolist(), j[likely].tolist(), strict=True):
                if root(x) == root(y) or differ[kind[x], kind[y]]:
                    continue
                own, other = (slice(begin[k], end[k]) for k in (x, y))
                mine, theirs = (slice(begin[k], end[k] - SHINGLE_WORDS + 1) for k in (x, y))
                if longest_part(words[x, own], words[y, other], s, shingles[x, mine], shingles[y, theirs]):
                    parent[root(x)] = root(y)
                    found.append((x, y))
                elif kind[x] and kind[y]:
                    differ[kind[x], kind[y]] = True
            if found:
                links.append(np.array(found))
                roots = np.array([root(i) for i in range(n)])
        met = half  # pairs that share the first half are not compared again for the second
    return np.concatenate(links)


def comparison_task(groups: int, own: Column, other: Column) -> Column:
    """Which windows are compared at once: few of a value with other values, many by themselves, crowds by pairs of blocks."""
    return F.when(F.col("crowd") <= ALONE, F.pmod("value", F.lit(groups))).otherwise(F.xxhash64("value", F.least(own, other), F.greatest(own, other)))


def overlapping_windows(windows: DataFrame, groups: int, s: Settings) -> DataFrame:
    """Regions ``(a, a_start, a_stop, b, b_start, b_stop)`` of two texts around passages that are alike.

    Values are dealt to ``groups`` that are compared at once; one with many windows is compared by itself. A value with
    a crowd is dealt to blocks, and every pair of blocks is compared in a task of its own, so all pairs are met whatever
    the crowd's size.
    """
    blocks = F.ceil(F.col("crowd") / CROWD).cast("int")
    own, other = F.pmod(F.xxhash64("key", "at"), F.col("blocks")).cast("int"), F.col("other")
    dealt = windows.withColumn("blocks", blocks).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("value", "ascending"), ("key", "ascending"), ("at", "ascending")])
        value, key, at = (table.column(c).to_numpy() for c in ("value", "key", "at"))
        halves = [table.column(c).cast(pa.int64()).fill_null(_OUTSIDE).to_numpy() for c in ("right", "left")]
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint16).reshape(len(value), -1)
        links = linked_windows(value, key, halves, words, s)
        x, y = links[:, 0], links[:, 1]
        x, y = np.where(key[x] < key[y], x, y), np.where(key[x] < key[y], y, x)
        return pa.table({"a": key[x], "a_at": at[x], "b": key[y], "b_at": at[y]})

    met = dealt.withColumn("task", comparison_task(groups, own, other)).select("task", "value", "key", "at", "right", "left", "words").groupBy("task")
    met = met.applyInArrow(compare, "a long, a_at int, b long, b_at int").distinct()
    side = 2 * s.words
    aligned = met.select("a", "b", *[(F.col(f"{c}_at") + d * side).alias(f"{c}_{n}") for c in "ab" for n, d in (("start", -1), ("stop", 1))])
    pair = W.partitionBy("a", "b").orderBy("b_start", "b_stop", "a_start")
    reach = F.max("b_stop").over(pair.rowsBetween(W.unboundedPreceding, -1))
    runs = aligned.withColumn("new", F.coalesce(F.col("b_start") >= reach, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(pair.rowsBetween(W.unboundedPreceding, 0)))
    spans = [f(c).alias(c) for c, f in (("a_start", F.min), ("a_stop", F.max), ("b_start", F.min), ("b_stop", F.max))]
    return runs.groupBy("a", "b", "run").agg(*spans).drop("run")


def places_in(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Where ``other`` has each shingle of ``own``, or -1; of several places, that which suits the other shingles best."""
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    low, high = np.searchsorted(ranked, own), np.searchsorted(ranked, own, "right")
    at = np.where(high > low, order[np.minimum(low, len(order) - 1)], -1)
    if len(several := np.flatnonzero(high - low > 1)):
        sure = np.flatnonzero(high - low == 1)
        sure = sure if len(sure) else several
        shift = int(np.median(at[sure] - sure))
        # Places are in order within a shingle, so one search finds the two around the expected place.
        first, last, aim = low[several], high[several] - 1, several + shift
        step = len(own) + 2 * len(other) + 1
        k = np.searchsorted(np.searchsorted(ranked, ranked) * step + order, first * step + aim.clip(0, step - 1))
        before, after = order[np.clip(k - 1, first, last)], order[np.clip(k, first, last)]
        at[several] = np.where(np.abs(before - aim) <= np.abs(after - aim), before, after)
    return at


def alike_spans(at: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """``(start, stop, start there, stop there, shared)`` of the spans that could be alike, longest first.

    Spans begin and end with shared shingles, whose places in the other text are ``at``.
    """
    inside = at >= 0
    joined = inside[1:] & (at[1:] == at[:-1] + 1) & inside[:-1]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) + 1
    total = np.concatenate([[0], np.cumsum(ends - starts)])
    found = [np.zeros((0, 5), np.int64)]
    for first in range(0, len(starts), 64):
        begin, end = starts[first:], ends[first:]
        u = np.arange(min(64, len(begin)))[:, None]
        ahead = np.arange(len(begin)) >= u
        size, both = end - begin[u], total[first + 1 :] - total[first + u]
        there = np.maximum.accumulate(np.where(ahead, at[end - 1] + 1, 0), axis=1)
        low = np.minimum.accumulate(np.where(ahead, at[begin], 1 << 40), axis=1)
        there -= low
        shared = np.minimum(both, there)
        fit = ahead & (np.minimum(size, there) >= least) & (shared * (1 + similarity) >= similarity * (size + there) - 1e-9)
        i, j = np.nonzero(fit)
        if len(i):
            found.append(np.column_stack([begin[i], end[j], low[i, j], low[i, j] + there[i, j], shared[i, j]]))
    spans = np.concatenate(found)
    return spans[np.argsort(spans[:, 0] - spans[:, 1], kind="stable")]


def words_beyond(own: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """How far both texts go on after one changed, added or missing word, by words too few for a shingle."""
    best = (0, 0)
    for skip, skipped in ((1, 1), (1, 0), (0, 1)):
        x, y = own[skip : skip + SHINGLE_WORDS - 1], other[skipped : skipped + SHINGLE_WORDS - 1]
        n = min(len(x), len(y))
        same = int(np.append(x[:n] == y[:n], False).argmin())
        if same and same + skip > best[0]:
            best = (same + skip, same + skipped)
    return best


def longest_part(
    own: np.ndarray, other: np.ndarray, s: Settings, mine: np.ndarray | None = None, theirs: np.ndarray | None = None
) -> tuple[int, int] | None:
    """The longest passage of ``own``, in words, that is as similar as asked to a passage of ``other``.

    ``mine`` and ``theirs`` are the hashes of their shingles, if the caller has them already.
    """
    if mine is None or theirs is None:
        mine, theirs = shingle_hashes(own), shingle_hashes(other)
    more = SHINGLE_WORDS - 1
    least = int(s.similarity * (s.words - more))
    if min(len(mine), len(theirs)) < least:
        return None
    at = places_in(mine, theirs)
    if np.count_nonzero(at >= 0) * (1 + s.similarity) < 2 * s.similarity * least - 1e-6:
        return None  # too few common shingles for the shortest passage
    for i, j, k, m, both in alike_spans(at, least, s.similarity).tolist():
        before = after = (0, 0)
        if min(j - i, m - k) + more < s.words:
            before, after = words_beyond(own[:i][::-1], other[:k][::-1]), words_beyond(own[j + more :], other[m + more :])
        size, there = j - i + before[0] + after[0], m - k + before[1] + after[1]
        if min(size, there) + more >= s.words and both >= s.similarity * (size + there - both) - 1e-9:
            return i - before[0], j + more + after[0]
    return None


def alike_parts(own: np.ndarray, other: np.ndarray, s: Settings) -> list[tuple[int, int]]:
    """All passages of ``own`` that ``other`` has too: the longest, then those on either side of it."""
    found, open_ = [], [(0, len(own))]
    mine, theirs = shingle_hashes(own), shingle_hashes(other)
    while open_:
        start, stop = open_.pop()
        if stop - start >= s.words and (part := longest_part(own[start:stop], other, s, mine[start : stop - SHINGLE_WORDS + 1], theirs)):
            found.append((start + part[0], start + part[1]))
            open_ += [(start, start + part[0]), (start + part[1], stop)]
    return sorted(found)


def verify(regions: DataFrame, texts: DataFrame, s: Settings) -> DataFrame:
    """Cut regions to the passages that are truly alike: ``(key, start, stop)`` in words, and the ``other`` text."""
    regions = regions.withColumn("id", F.monotonically_increasing_id())
    regions = materialize(regions, "regions")
    ends = regions.select("id", F.lit(0).alias("side"), F.col("a").alias("key"), F.col("a_start").alias("start"), F.col("a_stop").alias("stop")).unionByName(
        regions.select("id", F.lit(1).alias("side"), F.col("b").alias("key"), F.col("b_start").alias("start"), F.col("b_stop").alias("stop"))
    )
    wanted = ends.groupBy("key").agg(F.collect_list(F.struct("id", "side", "start", "stop")).alias("cuts"))
    wanted = texts.join(wanted, "key")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", "side", "key", "start", "words"]
        for batch in batches:
            rows = []
            for key, text, cuts in zip(batch["key"], batch["text"], batch["cuts"], strict=True):
                words = word_hashes(text).view(np.int32)
                for c in cuts:
                    start = max(0, c["start"] - s.words // 4)  # added words may shift one text against the other
                    rows.append((c["id"], c["side"], key, start, words[start : c["stop"] + SHINGLE_WORDS - 1 + s.words // 4]))
                    if len(rows) == 1000:  # a document may take part in very many regions
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            yield pd.DataFrame(rows, columns=names)

    passages = wanted.select("key", "text", "cuts").mapInPandas(cut, "id long, side int, key long, start int, words array<int>").dropDuplicates(["id", "side"])
    sides = [passages.where(f"side = {k}").select("id", *[F.col(c).alias(f"{c}_{n}") for c in ("key", "start", "words")]) for k, n in ((0, "a"), (1, "b"))]

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                a, b = r.words_a.view(np.uint32), r.words_b.view(np.uint32)
                for key, start, own, there, other in ((r.key_a, r.start_a, a, r.key_b, b), (r.key_b, r.start_b, b, r.key_a, a)):
                    rows += [(key, start + i, start + j, there) for i, j in alike_parts(own, other, s)]
            yield pd.DataFrame(rows, columns=["key", "start", "stop", "other"])

    return sides[0].join(sides[1], "id").drop("id").mapInPandas(check, "key long, start int, stop int, other long")


def repeated_passages(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Passages of at least ``words`` words that another document has too, exactly or nearly.

    Returns one row per document row: ``doc_id``, ``class_id`` (smallest id among the documents
    that shared passages connect; its own id if there are none), ``n_passages`` and ``passages``
    (start and stop in words). Null, empty and shorter texts have no passages. Rows that repeat an
    id and its text exactly are one document. Other columns are ignored; an empty table gives an
    empty result.
    """
    count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    ids = materialize(documents.select("doc_id", row_key().alias("row"), text_key().alias("key"), count.alias("words")), "ids")
    copies = ids.groupBy("key").agg(F.min("row").alias("first"), (F.min("row") < F.max("row")).alias("copied"))
    shared = materialize(shared_windows(document_windows(documents, settings)), "shared-windows")
    # Of equal texts one row stands for all.
    kept = materialize(shared.select("key").distinct().join(copies, "key").select(F.col("first").alias("key")), "texts")
    likely = marked_rows(documents.select("doc_id", "text"), kept)
    texts = materialize(rows_with(likely, kept, "left_semi").select(text_key().alias("key"), "text"), "shared-texts")
    groups = shared.count() // TOGETHER + 1
    regions = overlapping_windows(surrounding_words(shared, texts, settings), groups, settings)
    found = materialize(verify(regions, texts, settings), "passages")
    reached = connected_components(found.select(F.col("key").alias("u"), F.col("other").alias("v")))
    found = found.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("parts"))
    named = ids.join(copies, "key").join(found, "key", "left").join(reached, F.col("key") == F.col("node"), "left")
    none = F.array().cast("array<struct<start:int,stop:int>>")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("words").cast("int").alias("stop")))
    whole = F.when(F.col("copied") & (F.col("words") >= settings.words), whole).otherwise(none)
    named = named.select("doc_id", F.coalesce("component", "key").alias("component"), F.array_sort(F.array_union(F.coalesce("parts", none), whole)).alias("passages"))
    names = named.where("size(passages) > 0").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    # A short text has no passages, so its copies stay alone.
    return named.join(names, "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.size("passages").alias("n_passages"), "passages"
    )


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of every document of the folder."""
    return repeated_passages(read_text_table(spark, folder, "documents"))
