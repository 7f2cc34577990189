"""Phrases whose words occur together far more often than apart.

Counting every phrase of a large corpus exactly would keep mostly phrases that occur once. The first
pass therefore spreads hashed phrases over partitions and keeps one Misra-Gries summary for each.
A summary with more counters than its partition's phrases divided by the threshold can't lose a
frequent phrase; it only keeps some rare ones too. The second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerkite.llm.tables import LOWER, UPPER, materialize, read_text_table

MIN_COUNT = 30
MAX_WORDS = 4
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
# A candidate inside a longer one goes if the longer one covers this percentage of it.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000

CHARACTERS_PER_PARTITION = 8_000_000
_CHUNK = 2_000_000
_HELD_HASHES = 2_000_000
# Largest survivor filter sent to the tasks; a fuller filter lets more rare phrases through.
FILTER_BITS = 1 << 29

_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
# Kind of every byte: 0 in a word, 1 between words, 2 between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _part_of(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Hash partition of each phrase, in the order of the hashes; their lower 32 bits are keys within it."""
    return ((hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


class Words:
    """The words of some texts in order: numbers into ``dictionary``, their piece, and their language."""

    def __init__(self, texts: list[str | None], languages: list[str | None]):
        raw = [(t or "").encode("utf-8") for t in texts]
        data = np.frombuffer(b"\n".join(raw).translate(_FOLD), np.uint8)
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = kind == 0
        change = np.diff(inside)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        separators = np.flatnonzero(kind == 2)
        self.piece = np.searchsorted(separators, start)
        ends = np.cumsum([len(r) + 1 for r in raw])
        named = pa.array([NO_LANGUAGE if x is None else x for x in languages], pa.string()).dictionary_encode()
        self.languages = named.dictionary.to_pylist()
        self.language = named.indices.to_numpy()[np.searchsorted(ends, start, side="right")]
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
        letters = data[kind == 0]
        spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = spelled.dictionary_encode()
        self.dictionary = coded.dictionary
        self.number = coded.indices.to_numpy().astype(np.int64)

    def hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, 64-bit hash of the phrase and its language) for phrases of 1, 2, ... words."""
        digest = xxhash.xxh64_intdigest
        of_word = np.fromiter((digest(w) for w in self.dictionary.to_pylist()), np.uint64, len(self.dictionary))[self.number]
        of_language = np.array([digest(x, 1) for x in self.languages], np.uint64)
        at = np.arange(len(self.number))
        held = _mix(of_word ^ of_language[self.language]) if len(at) else of_word
        yield at, held
        for n in range(2, max_words + 1):
            whole = at + n - 1 < len(self.number)
            at, held = at[whole], held[whole]
            together = self.piece[at] == self.piece[at + n - 1]
            at, held = at[together], held[together]
            held = _mix(held * np.uint64(3) + of_word[at + n - 1])
            yield at, held


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Whole texts, together about ``_CHUNK`` characters at a time."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for text, language in zip(batch.column("text"), batch.column("lang")):
            texts.append(text.as_py())
            languages.append(language.as_py())
            size += len(texts[-1] or "") + 1
            if size >= _CHUNK:
                yield Words(texts, languages)
                texts, languages, size = [], [], 0
    if texts:
        yield Words(texts, languages)


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``keys`` and the sums of their ``counts``."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


class Summary:
    """Misra-Gries counters: every key with more than ``mass / (capacity + 1)`` occurrences stays.

    ``taken`` is the most that any key's counter can lack.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts, self.taken = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) >= max(self.capacity, 1 << 20):
            self.settle()

    def settle(self) -> None:
        """Merge what was added; if there are too many keys, take the same from all of them."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting = []
        self.keys, self.counts = _sum_equal(keys, counts)
        excess = len(self.keys) - self.capacity
        if excess > 0:
            cut = int(np.partition(self.counts, excess - 1)[excess - 1])
            left = self.counts > cut
            self.keys, self.counts, self.taken = self.keys[left], self.counts[left] - cut, self.taken + cut

    def at_least(self, threshold: int) -> np.ndarray:
        """Every key that may have ``threshold`` occurrences."""
        self.settle()
        return self.keys[self.counts + self.taken >= threshold]


def surviving_hashes(documents: DataFrame, min_count: int, max_words: int, partitions: int) -> DataFrame:
    """``(part, keys)``: per hash partition, the packed 32-bit keys that may occur ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            hashes = np.concatenate(held)
            held.clear()
            hashes.sort()
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            counts = np.diff(first, append=len(hashes)).astype(np.uint32)
            hashes = hashes[first]
            present, at = np.unique(_part_of(hashes, partitions), return_index=True)
            keys, at = hashes.astype(np.uint32), np.append(at, len(hashes))
            rows = [(int(p), a, b) for p, a, b in zip(present, at, at[1:])]
            # The first of a part's two rows tells how many phrases there are, the other lists them.
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([p for p, _, _ in rows] * 2, pa.int32()),
                    "mass": pa.array([int(counts[a:b].sum()) for _, a, b in rows] + [None] * len(rows), pa.int64()),
                    "keys": pa.array([None] * len(rows) + [keys[a:b].tobytes() for _, a, b in rows], pa.binary()),
                    "counts": pa.array([None] * len(rows) + [counts[a:b].tobytes() for _, a, b in rows], pa.binary()),
                }
            )

        for words in _chunks(batches):
            for _, hashes in words.hashes(max_words):
                held.append(hashes)
            if sum(map(len, held)) >= _HELD_HASHES:
                yield flush()
        if sum(map(len, held)):
            yield flush()

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def result() -> pa.RecordBatch:
            keys = summary.at_least(min_count)
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "keys": pa.array([keys.tobytes()], pa.binary())})

        for batch in batches:
            for p, m, keys, counts in zip(*(batch.column(c) for c in ("part", "mass", "keys", "counts"))):
                if p.as_py() != part:
                    if summary is not None:
                        yield result()
                    part, mass, summary = p.as_py(), 0, None
                if m.is_valid:
                    mass += m.as_py()
                    continue
                summary = summary or Summary(mass // min_count + 1)
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if summary is not None:
            yield result()

    counted = documents.select("text", "lang").mapInArrow(count, "part int, mass long, keys binary, counts binary")
    dealt = counted.repartition(partitions, "part").sortWithinPartitions("part", F.col("mass").isNull())
    return dealt.mapInArrow(summarize, "part int, keys binary")


def survivor_filter(survivors: DataFrame, partitions: int, most_bits: int = FILTER_BITS) -> np.ndarray:
    """One row of bits per hash partition, set for every surviving key; of bounded size."""
    total = survivors.agg(F.coalesce(F.sum(F.octet_length("keys")), F.lit(0))).first()[0] // 4
    bits = 1 << 10
    while bits < 16 * total / partitions and bits * 2 * partitions <= most_bits:
        bits *= 2

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for keys in batch.column("keys"):
                marks = np.zeros(bits, bool)
                marks[np.frombuffer(keys.as_buffer(), np.uint32) & np.uint32(bits - 1)] = True
                rows.append(np.packbits(marks).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(rows, pa.binary())], ["part", "marks"])

    found = np.zeros((partitions, bits // 8), np.uint8)
    for row in survivors.mapInArrow(fold, "part int, marks binary").toLocalIterator():
        found[row.part] = np.frombuffer(row.marks, np.uint8)
    return found


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Exact counts: ``(lang, phrase, words, f)`` of all phrases with ``f >= min_count``, and ``(lang, n)`` of all words."""
    size = documents.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    partitions = size // CHARACTERS_PER_PARTITION + 1
    survivors = materialize(surviving_hashes(documents, min_count, max_words, partitions), "phrase-hashes")
    marks = documents.sparkSession.sparkContext.broadcast(survivor_filter(survivors, partitions))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = marks.value
        bits = np.uint64(filled.shape[1] * 8 - 1)
        for words in _chunks(batches):
            names = pa.array(words.languages, pa.string())
            per_language = np.bincount(words.language, minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [names, pa.nulls(len(names), pa.string()), pa.array(np.zeros(len(names), np.int32)), pa.array(per_language.astype(np.int64))],
                ["lang", "phrase", "words", "f"],
            )
            # Number of the distinct phrase that starts at each word, for the length before this one; -1 if it is rare.
            before = words.language.astype(np.int64)
            for n, (at, hashes) in enumerate(words.hashes(max_words), 1):
                slot = hashes & bits
                byte = filled[_part_of(hashes, len(filled)), (slot >> np.uint64(3)).astype(np.int64)]
                hit = ((byte >> (7 - (slot & np.uint64(7))).astype(np.uint8)) & 1).astype(bool) & (before[at] >= 0)
                at = at[hit]
                _, first, inverse, counts = np.unique(
                    before[at] * len(words.dictionary) + words.number[at + n - 1], return_index=True, return_inverse=True, return_counts=True
                )
                before = np.full(len(before), -1)
                before[at] = inverse
                if not len(first):
                    break
                spelled = [words.dictionary.take(pa.array(words.number[at[first] + i])) for i in range(n)]
                phrase = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary())) if n > 1 else spelled[0]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(words.language[at[first]])), phrase.cast(pa.large_string()).cast(pa.string()), pa.array(np.full(len(first), n, np.int32)), pa.array(counts)],
                    ["lang", "phrase", "words", "f"],
                )

    counted = documents.select("text", "lang").mapInArrow(count, "lang string, phrase string, words int, f long")
    totals = counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("phrase").isNull() | (F.col("f") >= min_count))
    totals = materialize(totals, "phrases")
    return totals.where("phrase is not null"), totals.where("phrase is null and f > 0").select("lang", F.col("f").alias("n"))


def _part(first: F.Column | int, length: F.Column | int) -> F.Column:
    """``length`` words of the phrase from word ``first`` (1 is the first one)."""
    return F.array_join(F.slice("split", first, length), " ")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The ``per_language`` most cohesive phrases of 2 to ``max_words`` words of every ``lang``.

    A-Z are lower-cased; phrases don't reach over punctuation or line breaks. ``a``, ``l`` and ``r`` count
    the phrase and the two parts of its weakest cut, whose ``score`` is ``a`` as a share of both, in
    whole millionths of twice that. Phrases mostly seen inside a longer one are left out. Ties rank
    by ``a``, then by the phrase's bytes. Null languages count as ``und``, null and empty texts have
    no words, repeated rows count again, other columns are ignored, and an empty table gives an
    empty result. A worker holds one text at a time, however long it is.
    """
    phrases, words = frequent_phrases(documents, min_count, max_words)
    candidates = phrases.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", "split", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    weighed = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    weighed = weighed.withColumn("both", wide("l") + wide("r")).withColumn("scaled", wide("a") * F.lit(SCORE_SCALE))
    weighed = weighed.withColumn("score", F.expr("scaled div both"))
    weakest = weighed.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    spans = [(first, length) for length in range(2, max_words) for first in range(1, max_words - length + 2)]
    inner = F.array(*[F.when(F.col("words") >= max(first + length - 1, length + 1), _part(F.lit(first), F.lit(length))) for first, length in spans] or [F.lit(None).cast("string")])
    covered = candidates.select("lang", F.explode(inner).alias("phrase"), "f").where("phrase is not null").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    open_ = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * COVERED_PERCENT)
    )
    ranked = open_.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    top = ranked.where(F.col("rank") <= per_language)
    return top.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most cohesive phrases of every language of the folder's documents."""
    return collocations(read_text_table(spark, folder, "documents"))
