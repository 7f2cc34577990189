"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed longest first; each goes to the open sequence that fits it under every
capacity and leaves the smallest weighted residual, or has the largest weighted dot product of
residual and piece.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.tables import materialize, read_text_table

END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# ASCII marks that end a word and always form one part of their own; an apostrophe may not.
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")

# Byte-level vocabularies write bytes without a printable Latin-1 character as characters from 256 on.
_BYTE_CHARACTERS = {b: chr(256 + n) for n, b in enumerate([*range(33), *range(127, 161), 173])}


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence, the weight of each, and how a sequence is chosen.

    By default only tokens bind: a full sequence may hold as many documents as tokens, and one
    document may attend to all of it.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"
    pieces_per_task: int = 20_000


class WordTokenizer:
    """Token ids of texts for a vocabulary that drops white space.

    No token spans white space, so each run between spaces is encoded once and remembered. The
    memory is bounded and starts afresh when full.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.remembered = remembered

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(part)])
        return ids

    def _word(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        # A letter whose lower case ends in a combining mark may join the marks after it.
        if core and core[-1].isalnum() and core[-1].lower()[-1].isalnum():
            return self._core(core) + (self._part(word[len(core) :]) if len(core) < len(word) else b"")
        return self._core(word)

    def _core(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(word.lower())
        if word.isalpha() and max(word) < "\u0130":
            return self._part(word.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS))
        return b"".join([self._part(p) for p, _ in self.split(self.normalize(word))])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.replace("\n", " ").split(" ")
        known = self.words
        if len(known) > self.remembered:
            known.clear()
        if len(self.parts) > self.remembered:
            self.parts.clear()
        for w in set(words).difference(known):
            known[w] = self._word(w)
        return b"".join(map(known.__getitem__, words))


def cut_into_pieces(documents: DataFrame, tokenizer_path: str, max_tokens: int) -> DataFrame:
    """Tokenise whole texts, end each with the end-of-document id, and cut only longer ones."""

    id_field = documents.schema["doc_id"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        # Ids take more room than text, so few documents at a time keep a worker small.
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            rows, texts = [], []
            for row, text in enumerate(batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + end
                texts.append(ids)
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            ends = np.cumsum(np.append(0, rest[1])).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {id_field.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    )


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, placed longest first."""
    capacity = np.array([limits.tokens, limits.documents, limits.attention], float)
    weights = np.array(limits.weights) / capacity**2
    left = np.zeros((3, len(lengths)))
    name = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=limits.tokens)
    opened = made = 0
    for step, i in enumerate(order):
        size = np.array([lengths[i], 1, lengths[i] ** 2], float)
        room = left[:, :opened]
        fits = (room >= size[:, None]).all(axis=0)
        if fits.any():
            if limits.rule == "norm":
                cost = weights @ (room - size[:, None]) ** 2
            else:
                cost = -(weights * size) @ room
            at = int(np.argmin(np.where(fits, cost, np.inf)))
        else:
            at, opened = opened, opened + 1
            left[:, at], name[at], made = capacity, made, made + 1
        sequence[i], offset[i] = name[at], limits.tokens - left[0, at]
        left[:, at] -= size
        if left[0, at] < smallest or step % 1024 == 1023:
            keep = np.flatnonzero((left[0, :opened] >= smallest) & (left[1, :opened] >= 1))
            left[:, : len(keep)], name[: len(keep)], opened = left[:, keep], name[keep], len(keep)
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` are the piece's tokens; those of a sequence's pieces, by ``offset``, are what a model trains on.
    Pieces are dealt evenly to tasks of about ``pieces_per_task``, each of which fills its own
    sequences, so a task leaves at most a few of its thousands of sequences partly empty at any
    size of the table. Null and empty texts are one piece that holds only the end-of-document id.
    Every row is packed, repeated ones too; other columns are ignored and an empty table gives an
    empty result. ``attention`` must allow a full piece (``tokens`` squared).
    """
    if limits.attention < limits.tokens**2 or limits.documents < 1:
        raise ValueError("a sequence must have room for one full piece")
    pieces = materialize(
        cut_into_pieces(documents, tokenizer_path, limits.tokens).withColumn("row", F.monotonically_increasing_id()), "pieces"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sequence, offset = best_fit(table.column("length").to_numpy(), limits)
        first = TaskContext.get().partitionId() << 32
        placed = table.select(["row"]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset.astype(np.int64)))
        yield from placed.to_batches()

    # Only lengths are needed to find the places; tokens are read again for the result, if it is asked for them.
    tasks = -(-max(1, pieces.count()) // limits.pieces_per_task)
    places = pieces.select("row", "length").repartition(tasks).mapInArrow(pack, "row long, sequence_id long, offset long")
    return pieces.join(materialize(places, "places"), "row").drop("row")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document of the folder lies in sequences of 4096 tokens, with a checksum of its tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_text_table(spark, folder, "documents"), path).drop("ids")
