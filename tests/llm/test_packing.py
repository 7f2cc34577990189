"""Packing: every token once, every capacity kept, close to the least number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerkite.llm.packing import TOKENIZER_FILE, Limits, WordTokenizer, best_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TEXTS = [
    None, "", " ", "Hello, World! it's 'llama's", "é É ß ǅ İ Σίσυφος́ ́x", "a b c\x1cd\x85e\tf\x0bg", "<|endoftext|> x<|endoftext|>y",
    "日本語 テキスト 123 4a5", "word " * 9000, "x" * 3000, "\x00 ﻿‍🙂🙂", "re'lly we'd've 'S 'T",
    "end... (x) don't! ...' it's, é! ß?! e\u0301!! a'! 12! x_! !!! ½! ²? Ⅷ. ª, ٣!",
]


def test_word_memory_changes_no_id():
    whole = Tokenizer.from_file(PATH)
    words = WordTokenizer(PATH, remembered=3)
    for text in TEXTS * 2:
        assert words.encode(text or "") == np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_random_words_have_the_tokenizers_ids():
    """Made-up strings that mix letters whose case changes their length, combining marks, digits and punctuation."""
    whole, words = Tokenizer.from_file(PATH), WordTokenizer(PATH)
    pick = random.Random(8)
    characters = "aBzÄßİıŉǰΐﬁΣσςЖя中ª²Ⅷ٣0'\u2019\u0301\u0307,.!?-_ ()\"\t\u00a0\u200d🙂"
    texts = ["ALİ, VELİ.", *("".join(pick.choices(characters, k=pick.randint(1, 9))) for _ in range(20_000))]
    for text, expected in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert words.encode(text) == np.array(expected.ids, "<u4").tobytes(), ascii(text)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_capacities_hold(rule):
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    limits = Limits(tokens=100, documents=4, attention=10_000, rule=rule)
    sequence, offset = best_fit(lengths, limits)
    held = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths, strict=True):
        held[s].append((o, n))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert len(pieces) <= 4 and sum(n for _, n in pieces) <= 100
    assert rule == "dot" or len(held) <= 1.02 * lengths.sum() / 100 + 1


def test_attention_capacity_must_allow_a_full_piece(documents_of):
    with pytest.raises(ValueError):
        pack_documents(documents_of([]), PATH, Limits(tokens=10, attention=50))


def test_pieces_restore_the_documents(documents_of):
    whole = Tokenizer.from_file(PATH)
    rows = [*enumerate(TEXTS), (0, "again"), (1, "")]
    got = pack_documents(documents_of(rows), PATH, Limits(pieces_per_task=5)).collect()
    want = []
    for i, t in rows:
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096


def test_sequences_hold_the_tokens_of_the_documents(documents_of):
    whole = Tokenizer.from_file(PATH)
    rows = [*enumerate(TEXTS)]
    got = pack_documents(documents_of(rows), PATH, Limits(pieces_per_task=5)).collect()
    for i, text in rows:
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in pieces for t in r.ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)


def test_empty_table(documents_of):
    assert pack_documents(documents_of([]), PATH).count() == 0
