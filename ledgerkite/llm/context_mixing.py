"""Language-model scores by online logistic context mixing.

Texts are predicted in their order, bit by bit. A word that the corpus knows is named in two steps.
First come the bits of its code, the upper part of its hash. Several predictors look up a hashed
context each (nothing, the last very common word, the word before, the two before) and answer with the log odds they
have counted; one more predicts what followed the same two words earlier in the text. Gated weights
add the answers up, and an adaptive map corrects what the sum gets wrong. Then the word's share of
all uses of its code says which word it is. New words are spelled, their bytes predicted in the same
way from the bytes before; known words give up a part of one use each to make room for them.

Counts cover all learning documents. The weights are learnt online from one fold of them, whose text is
predicted before it is counted. So the scores are log probabilities of whole texts in order.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.tables import LOWER, UPPER, in_fold, materialize, read_text_table

FOLDS = 10
END = b" "  # no word holds a space, so it can stand for the end of a text
MAX_TABLE_BITS = 22  # counters of running text grow with the corpus up to 2^22 pairs, 32 MB in a worker
_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
_CODE_BITS = 12
_MARKS = 16
_CONTEXTS = 4
_RUN = 1 << 13  # words predicted at a time
_ORDERS = (1, 2, 3, 4, 6)  # bytes of context within a spelled word
_GATES = 64  # place of the byte in the word, up to eight, and of the bit in the byte
_SLOT_BITS = 18
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_CHUNK = 4096
_STEPS = 24  # of the log odds, in the correction maps
_FINE = 40 * _STEPS  # of the log odds, in the probabilities


class _Numbers(dict):
    """A number for every word of a block: its CRC-32, or the next free one where two words meet."""

    def __init__(self) -> None:
        super().__init__()
        self.taken: set[int] = set()

    def __missing__(self, word: bytes) -> int:
        number = crc32(word)
        while number in self.taken:
            number = (number + 1) & 0xFFFFFFFF
        self.taken.add(number)
        self[word] = number
        return number


def encode_documents(documents: DataFrame) -> DataFrame:
    """Replace texts by the numbers of their words, in order, one block of documents at a time.

    One more row per block lists its ``words`` with their numbers and how often learning documents
    use them. That row has no documents' ``ids``. ``tuning`` marks the learning documents that the
    weights are learnt from.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            number, ids, ends = _Numbers(), array("I"), [0]
            for text in batch.column("text"):
                ids.extend(map(number.__getitem__, (text.as_py() or "").encode("utf-8", "replace").translate(_FOLD).split()))
                ids.append(number[END])
                ends.append(len(ids))
            n = batch.num_rows
            ids = np.array(ids, np.uint32)
            learning = np.repeat(~np.array(batch.column("held_out").to_pylist(), bool), np.diff(ends))
            seen, uses = np.unique(ids[learning], return_counts=True)
            own = np.fromiter(number.values(), np.uint32, len(number))
            learnt = np.zeros(len(own), np.int64)
            if len(seen):
                at = np.minimum(np.searchsorted(seen, own), len(seen) - 1)
                learnt = np.where(seen[at] == own, uses[at], 0)
            words = pa.array([*number], pa.binary()).cast(pa.string())
            lexicon = pa.StructArray.from_arrays([words, pa.array(own.view(np.int32)), pa.array(learnt)], ["word", "id", "uses"])
            none = lambda kind: pa.nulls(1, kind)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n + 1, block)),
                    pa.concat_arrays([batch.column("doc_id"), none(batch.column("doc_id").type)]),
                    pa.concat_arrays([batch.column("held_out"), none(pa.bool_())]),
                    pa.concat_arrays([batch.column("tuning"), none(pa.bool_())]),
                    pa.ListArray.from_arrays(pa.array([*ends, ends[-1]], pa.int32()), pa.array(ids.view(np.int32))),
                    pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(lexicon)], pa.int32()), lexicon),
                ],
                ["block", "doc_id", "held_out", "tuning", "ids", "words"],
            )
            block += 1

    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return documents.select(
        "doc_id", in_fold("doc_id", FOLDS).alias("held_out"), F.coalesce(fold == 1, F.lit(False)).alias("tuning"), "text"
    ).mapInArrow(
        encode,
        f"block long, doc_id {id_type}, held_out boolean, tuning boolean, ids array<int>, "
        "words array<struct<word:string,id:int,uses:long>>",
    )


class TextModel:
    """Predictors of the code bits of running text, with their mixing weights and correction map.

    Weights and map are held per bit and per gate: whether what followed earlier still fits.
    """

    def __init__(self, counts: np.ndarray | None, common: np.ndarray, learnt: np.ndarray | None = None, said: np.ndarray | None = None):
        k, gates = _CONTEXTS + 1, (_CODE_BITS, 2)
        self.counts = counts  # (bit, slot); a model that only predicts can do with the log odds
        self.common = common  # whether a code is among the commonest; such words tell languages and styles apart
        self.said = None if said is None else said.astype(np.float32)
        self.slots = len(said) if counts is None else counts.shape[1]
        self.curve = np.zeros((*gates, k, k))
        self.pull = np.zeros((*gates, k))
        self.outcomes = np.zeros((*gates, _STEPS, 2))
        if learnt is not None:
            ends = np.cumsum([self.curve.size, self.pull.size])
            for own, part in zip((self.curve, self.pull, self.outcomes), np.split(learnt, ends), strict=True):
                own += part.reshape(own.shape)
        self._settle()

    def _settle(self) -> None:
        """Weights from what the online steps have gathered, drawn a little towards equal trust."""
        start = np.append(np.full(_CONTEXTS, 0.3), 1.0)
        self.weights = np.linalg.solve(self.curve + np.eye(len(start)), (self.pull + start)[..., None])[..., 0]

    def learnt(self) -> np.ndarray:
        """All that weights and map rest on; the sum over several texts serves as ``learnt`` of a new model."""
        return np.concatenate([self.curve.ravel(), self.pull.ravel(), self.outcomes.ravel()])

    def _contexts(self, ids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each word's code and the hashes of its contexts; the last is that of the two words before."""
        word = ids.astype(np.uint64) + np.uint64(1)
        place = np.arange(len(ids))
        past = [np.where(place - start >= back, np.roll(word, back), np.uint64(0)) for back in (1, 2)]
        code = (ids >> np.uint32(32 - _CODE_BITS)).astype(np.int64)
        last = np.roll(np.maximum.accumulate(np.where(self.common[code], place, -1)), 1)
        mark = np.where((last >= start) & (place > start), code[last] + 1, 0).astype(np.uint64)
        return code, [np.zeros_like(word), mark * _MIX[2], past[0] * _MIX[0], (past[0] * _MIX[0] ^ past[1]) * _MIX[1]]

    def _slots(self, code: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
        """For each run of words and bit of their codes: the counters of all contexts and the bit itself."""
        region = self.slots // _CONTEXTS
        shift = np.uint64(64 - (region.bit_length() - 1 - 4))
        for at in range(0, len(code), _RUN):
            run = slice(at, at + _RUN)
            c = code[run]
            for bit in range(_CODE_BITS):
                if bit % 4 == 0:  # the counters of four bits lie together
                    node = ((c >> (_CODE_BITS - bit)) + (1 << bit)).astype(np.uint64) * _MIX[2]
                    hashed = [((x[run] ^ node) * _MIX[0] ^ node) * _MIX[1] >> shift for x in contexts]
                    base = np.stack([h.view(np.int64) * 16 + k * region for k, h in enumerate(hashed)])
                inner = (c >> (_CODE_BITS - bit) & ((1 << bit % 4) - 1)) + (1 << bit % 4)
                yield run, bit, base + inner, c >> (_CODE_BITS - 1 - bit) & 1

    def count(self, ids: np.ndarray, start: np.ndarray) -> None:
        flat = self.counts.reshape(-1)
        for _, _, slots, bit in self._slots(*self._contexts(ids, start)):
            np.add.at(flat, (slots + bit * self.slots).ravel(), np.int32(1))

    def log10(self, ids: np.ndarray, start: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log probability of each word's code after the words before it in its text.

        ``start`` is the place of the text's first word. With ``learn``, weights and map follow the outcomes.
        """
        if self.said is None:
            self.said = _log_odds(self.counts).astype(np.float32)
        code, contexts = self._contexts(ids, start)
        differs = code ^ _followed(code, contexts[-1] ^ start.astype(np.uint64) * _MIX[2])
        total = np.ones(len(ids))
        chances = None
        for run, i, slots, bit in self._slots(code, contexts):
            if chances is None or (learn and i == 0):
                chances, weights = self._chances(), self.weights.astype(np.float32)
            said = self.said.take(slots)
            gate = (differs[run] >> (_CODE_BITS - i) == 0).astype(np.int64)
            hint = gate * (1 - 2 * (bit ^ (differs[run] >> (_CODE_BITS - 1 - i) & 1) ^ 1))
            odds = weights[i, :, :-1] @ said
            odds = np.where(gate, odds[1] + weights[i, 1, -1] * hint, odds[0])
            step = (odds * np.float32(_FINE / 16) + np.float32(_FINE / 2)).clip(0, _FINE - 1).astype(np.int64)
            total[run] *= chances[i].take(step + _FINE * (2 * gate + bit))
            if learn:
                p = _squash(odds.astype(float))
                said = np.concatenate([said, hint[None]])
                for side in (0, 1):
                    x, q, b = said[:, gate == side], p[gate == side], bit[gate == side]
                    curve = (x * (q * (1 - q))) @ x.T
                    self.curve[i, side] += curve
                    self.pull[i, side] += curve @ self.weights[i, side] + x @ (b - q)
                coarse = (gate * _STEPS + step * _STEPS // _FINE) * 2 + bit
                self.outcomes[i] += np.bincount(coarse, minlength=4 * _STEPS).reshape(2, _STEPS, 2)
                if i == _CODE_BITS - 1:
                    self._settle()
        return np.log10(total)

    def _chances(self) -> np.ndarray:
        """Probability of each code bit, by gate, value of the bit and step of the mixed log odds."""
        p = _squash((np.arange(_FINE) + 0.5) * (16 / _FINE) - 8)
        coarse = p.reshape(_STEPS, -1).mean(axis=1)
        refined = (self.outcomes[..., 1] + 20 * coarse) / (self.outcomes.sum(axis=-1) + 20)
        final = (p + np.repeat(refined, _FINE // _STEPS, axis=-1)) / 2
        return np.stack([1 - final, final], axis=2).reshape(_CODE_BITS, -1)


def _followed(code: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The code of the word that came last time after the same context; -1 where there was none."""
    order = np.argsort(context, kind="stable")
    again = context[order[1:]] == context[order[:-1]]
    followed = np.full(len(code), -1)
    followed[order[1:][again]] = code[order[:-1][again]]
    return followed


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """What counters answer, in a quarter of their size for sending to workers."""
    return (np.log(counts[1] + np.float32(0.2)) - np.log(counts[0] + np.float32(0.2))).astype(np.float16)


def _squash(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds.clip(-30, 30)))


def _runs(lists: pa.ListArray, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of whole texts, about ``most`` at a time, with the place of each text's first word."""
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    ids, at, done = lists.flatten().to_numpy().view(np.uint32), 0, 0
    while done < len(ends):
        upto = max(done + 1, int(np.searchsorted(ends, at + most, "right")))
        sizes = np.diff(ends[done:upto], prepend=at)
        yield ids[at : ends[upto - 1]], np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, done = int(ends[upto - 1]), upto


def _read_texts(texts: DataFrame, slots: int, common: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Counters of running text over all ``texts``, and what is learnt for the weights.

    Weights are learnt only where ``known`` counters are given to predict from. Every task sends its
    counters in pieces, which are added in two levels; bytes of equal weight lie together, as most are zero.
    """
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(_log_odds(known))
    piece = min(slots, 1 << 18)

    def pack(table: np.ndarray) -> bytes:
        return table.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()

    def unpack(table: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(table, np.uint8).reshape(4, -1).T).view(np.int32).ravel()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TextModel(np.zeros((2, slots), np.int32), common)
        model = None if shared is None else TextModel(None, common, said=shared.value)
        some = False
        for batch in batches:
            for ids, start in _runs(batch.column("ids")):
                some = True
                if model:
                    model.log10(ids, start, learn=True)
                own.count(ids, start)
        if some:
            tables = [pack(t) for t in own.counts.reshape(-1, piece)] + ([model.learnt().tobytes()] if model else [])
            places = [*range(2 * slots // piece)] + ([-1] if model else [])
            task = [TaskContext.get().partitionId() % 64] * len(places)
            for row in zip(places, task, tables, strict=True):
                yield pa.RecordBatch.from_pylist([dict(zip(("place", "task", "counters"), row, strict=True))], schema)

    def add(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in groups:
            for place, task, table in zip(*(batch.column(c).to_pylist() for c in ("place", "task", "counters")), strict=True):
                values = np.frombuffer(table) if place < 0 else unpack(table)
                total = values.copy() if total is None else total + values
        yield pa.RecordBatch.from_pylist([{"place": place, "task": task, "counters": total.tobytes() if place < 0 else pack(total)}], schema)

    schema = pa.schema([("place", pa.int32()), ("task", pa.int32()), ("counters", pa.binary())])
    kept = "place int, task int, counters binary"
    parts = texts.select("ids").mapInArrow(read, kept)
    for keys in (["place", "task"], ["place"]):
        parts = parts.groupBy(*keys).applyInArrow(add, kept)
    counts, learnt = np.zeros((2 * slots // piece, piece), np.int32), None
    for row in materialize(parts, "text-counters").toLocalIterator():
        if row.place < 0:
            learnt = np.frombuffer(row.counters)
        else:
            counts[row.place] = unpack(row.counters)
    return counts.reshape(2, slots), learnt


class Speller:
    """Bit predictors of the bytes of new words, with their mixing weights and correction map."""

    def __init__(self, counts: np.ndarray | None = None, weights: np.ndarray | None = None, refined: np.ndarray | None = None):
        n = len(_ORDERS)
        odds = np.linspace(-8, 8, _STEPS)
        start = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=1) * 20
        # counts: (predictor, slot and bit); weights: (gate, predictor); refined: (gate and step of log odds, bit)
        self.counts = np.zeros((n, 2 << _SLOT_BITS), np.float32) if counts is None else counts
        self.weights = np.full((_GATES, n), 0.3) if weights is None else weights
        self.refined = np.tile(start, (_GATES, 1)) if refined is None else refined
        self.said: np.ndarray | None = None
        self.less: np.ndarray | None = None

    def _bits(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]]:
        """For each of the eight bits of every byte: word index, gate, slots and the bit itself."""
        raw = [b"" if w == " " else w.encode("utf-8", "replace") for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        flat = np.frombuffer(b" ".join(raw) + b" ", np.uint8).astype(np.uint64)
        owner = np.repeat(np.arange(len(raw)), size)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
        past, history = np.zeros(len(flat), np.uint64), []
        for back in range(1, max(_ORDERS) + 1):
            seen = np.zeros(len(flat), np.uint64)
            seen[back:] = flat[:-back]
            past = past | np.where(place >= back, seen, 0) << np.uint64(8 * (back - 1))
            history.append(past)
        contexts = [history[o - 1] * np.uint64(0x9E3779B97F4A7C15) for o in _ORDERS]
        gates = np.minimum(place, _GATES // 8 - 1) * 8
        for bit in range(8):
            node = ((flat | np.uint64(256)) >> np.uint64(8 - bit)) * np.uint64(0xC2B2AE3D27D4EB4F)
            slots = [((c ^ node) * np.uint64(0x165667B19E3779F9) >> np.uint64(64 - _SLOT_BITS)).view(np.int64) for c in contexts]
            yield owner, gates + bit, slots, (flat >> np.uint64(7 - bit) & np.uint64(1)).view(np.int64)

    def count(self, words: list[str]) -> None:
        for _, _, slots, bit in self._bits(words):
            for table, slot in zip(self.counts, slots, strict=True):
                np.add.at(table, 2 * slot + bit, np.float32(1))

    def log10(self, words: list[str], learn: float = 0.0) -> np.ndarray:
        """Log probability of spelling each word; with ``learn`` the words are predicted as if the
        counters had not seen them, and the weights and the map follow each outcome."""
        if self.said is None:
            self.said = np.log(self.counts[:, 1::2] + np.float32(0.2)) - np.log(self.counts[:, ::2] + np.float32(0.2))
        total = np.zeros(len(words))
        for owner, gate, slots, bit in self._bits(words):
            if learn:
                if self.less is None:
                    self.less = np.log((np.maximum(self.counts, 1) - np.float32(0.8)) / (self.counts + np.float32(0.2)))
                    self.less[:, ::2] *= -1
                said = [t[s] + d[2 * s + bit] for t, s, d in zip(self.said, slots, self.less, strict=True)]
            else:
                said = [t[s] for t, s in zip(self.said, slots, strict=True)]
            odds = sum(self.weights[:, k][gate] * x for k, x in enumerate(said)).clip(-7.9, 7.9)
            p = 1 / (1 + np.exp(-odds))
            step = gate * _STEPS + np.rint((odds + 8) * ((_STEPS - 1) / 16)).astype(np.int64)
            final = (p + (self.refined[:, 1] / self.refined.sum(axis=1))[step]) / 2
            total += np.bincount(owner, np.log10(np.where(bit == 1, final, 1 - final)), len(words))
            if learn:
                uses = np.maximum(1, np.bincount(gate, minlength=_GATES))
                for k, x in enumerate(said):
                    self.weights[:, k] += learn * np.bincount(gate, (bit - p) * x, _GATES) / uses
                self.refined[:, 1] += np.bincount(step, bit, len(self.refined))
                self.refined[:, 0] += np.bincount(step, 1 - bit, len(self.refined))
        return total


def _sum_tables(lexicon: DataFrame) -> np.ndarray:
    """Counters over all distinct words learnt once; partial tables are added in two levels."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller = Speller()
        for batch in batches:
            speller.count(list(batch["word"]))
        chunks = speller.counts.reshape(-1, _CHUNK)
        yield pd.DataFrame({"chunk": np.arange(len(chunks)), "task": TaskContext.get().partitionId() % 64, "table": list(chunks)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return group.iloc[:1].assign(table=[np.sum(np.stack(group["table"]), axis=0)])

    schema = "chunk long, task long, table array<float>"
    parts = lexicon.where("uses = 1").select("word").mapInPandas(count, schema)
    parts = parts.groupBy("chunk", "task").applyInPandas(add, schema).groupBy("chunk").applyInPandas(add, schema)
    table = materialize(parts, "spelling-counters").toPandas().sort_values("chunk")
    empty = Speller().counts
    return np.concatenate(list(table["table"])).astype(np.float32).reshape(empty.shape) if len(table) else empty


def score_words(lexicon: DataFrame, code_uses: np.ndarray, discount: float, new: float) -> DataFrame:
    """What each ``word`` of the lexicon adds to the log10 probability of its code, as ``named``.

    ``lexicon`` has one row per word with its ``uses`` in learning. A known word is named by its share of
    ``code_uses``, each word's uses less ``discount``; any other is spelled, with probability ``new``. The
    spelling is learnt from words used once, which are most like new ones.
    """
    counts = lexicon.sparkSession.sparkContext.broadcast(_sum_tables(lexicon))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller, some = Speller(counts.value), False
        for batch in batches:
            for at in range(0, len(batch), 2000):
                speller.log10(list(batch["word"].iloc[at : at + 2000]), 0.02)
                some = True
        if some:
            yield pd.DataFrame({"weights": [speller.weights.ravel()], "refined": [speller.refined.ravel()]})

    means = (
        lexicon.where("uses = 1")
        .mapInPandas(learn, "weights array<double>, refined array<double>")
        .select(F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.col(k).alias("v")) for k in ("weights", "refined")])).alias("x"))
        .select("x.part", F.posexplode("x.v").alias("at", "v"))
        .groupBy("part", "at")
        .agg(F.avg("v").alias("v"))
    )
    means = materialize(means, "spelling-weights").toPandas().sort_values("at")
    fresh = Speller()
    mean = lambda part, other: means["v"][means["part"] == part].to_numpy().reshape(other.shape) if len(means) else other
    weights, refined = mean("weights", fresh.weights), mean("refined", fresh.refined)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller = Speller(counts.value, weights, refined)
        for batch in batches:
            uses, words = batch["uses"].to_numpy(), batch["word"]
            spelled = uses == 0
            named = np.zeros(len(batch))
            if spelled.any():
                named[spelled] = speller.log10(list(words[spelled])) + np.log10(new)
            codes = np.fromiter((crc32(w.encode()) for w in words[~spelled]), np.int64) >> (32 - _CODE_BITS)
            named[~spelled] = np.log10((uses[~spelled] - discount) / code_uses[codes]) + np.log10(1 - new)
            yield batch.assign(named=named.astype(np.float32))

    return lexicon.mapInPandas(score, "word string, uses long, named float")


def language_model_scores(documents: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the corpus's own model, with a word-count baseline.

    Learns from rows whose id is outside the held-out fold. Returns per row ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (of them seen in learning),
    ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``. Null and empty texts are one end token.
    Repeated rows are scored and learnt as often as they occur; rows with a null id are scored but
    not learnt from. Other columns are ignored, and an empty table gives an empty result.
    """
    encoded = materialize(encode_documents(documents), "encoded")
    words = encoded.where("size(words) > 0").select("block", F.inline("words"))
    lexicon = materialize(words.groupBy("word").agg(F.sum("uses").alias("uses")), "lexicon")
    code = F.shiftright(F.crc32(F.col("word").cast("binary")), 32 - _CODE_BITS)
    codes = (
        lexicon.where("uses > 0")
        .groupBy(code.alias("code"))
        .agg(
            F.sum("uses").alias("uses"),
            F.count("*").alias("n"),
            F.count_if(F.col("uses") == 1).alias("once"),
            F.count_if(F.col("uses") == 2).alias("twice"),
        )
    )
    codes = materialize(codes, "codes").toPandas()
    train_tokens, distinct, once, twice = (int(codes[c].sum()) for c in ("uses", "n", "once", "twice"))
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    code_uses = np.zeros(1 << _CODE_BITS)
    code_uses[codes["code"].astype(int)] = codes["uses"] - discount * codes["n"]
    common = np.isin(np.arange(len(code_uses)), codes.nlargest(_MARKS, ["uses", "code"])["code"])
    scored = score_words(lexicon, code_uses, discount, (discount * distinct + 1) / (train_tokens + 2))
    known = words.select("block", "word", "id").join(scored, "word").select(
        F.col("block").alias("of"), "id", "uses", "named", F.octet_length("word").alias("bytes")
    )

    texts = encoded.where("size(ids) > 0").select("block", "doc_id", "held_out", "tuning", "ids")
    slots = 1 << min(MAX_TABLE_BITS, max(16, train_tokens.bit_length() + 4))
    most, _ = _read_texts(texts.where("not held_out and not tuning"), slots, common)
    rest, learnt = _read_texts(texts.where("not held_out and tuning"), slots, common, most)
    said = documents.sparkSession.sparkContext.broadcast(_log_odds(most + rest))

    def total(docs: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        number, uses, named, size = (table.column(c).to_numpy() for c in ("id", "uses", "named", "bytes"))
        base = np.log10((uses + 0.1) / (train_tokens + 0.1 * (distinct + 1)))
        model, sums = TextModel(None, common, learnt, said.value), []
        lists = docs.column("ids").combine_chunks()
        for ids, start in _runs(lists):
            at = np.searchsorted(number, ids.view(np.int32))
            first = np.flatnonzero(np.arange(len(ids)) == start)
            score = np.where(uses[at] > 0, model.log10(ids, start), 0) + named[at]
            per_word = np.stack([(uses > 0)[at], base[at], score, size[at]])
            sums.append(np.add.reduceat(per_word, first, axis=1))
        known, base, score, size = np.concatenate(sums, axis=1)
        tokens = lists.value_lengths().to_numpy()
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "held_out": docs.column("held_out"),
                "n_tokens": tokens.astype(np.int64),
                "n_known": np.rint(known).astype(np.int64),
                "train_tokens": np.full(len(tokens), train_tokens),
                "base_score": base,
                "score": score,
                "bits_per_byte": -score / np.log10(2) / (size + tokens - 1),
            }
        )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts.drop("tuning").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        total,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double",
    )


def document_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document of the folder."""
    return language_model_scores(read_text_table(spark, folder, "documents"))
