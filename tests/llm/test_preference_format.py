"""Preference formatting on small conversations invented for the test."""

from __future__ import annotations

from tokenizers import Tokenizer

from ledgerkite.llm.preference_format import default_tokenizer, format_preferences

TURNS = [
    # pair 1: one shared question, two answers, and a repeated row
    (1, "chosen", 0, "user", "Why?"), (1, "chosen", 1, "assistant", "Because."), (1, "chosen", 1, "assistant", "Because."),
    (1, "rejected", 0, "user", "Why?"), (1, "rejected", 1, "assistant", "No idea."), (1, "rejected", 2, "user", "Oh"),
    # pair 2: nothing in common; pair 3: one side only; pair 4: no difference
    (2, "chosen", 0, "user", "a"), (2, "rejected", 0, "system", "a"), (3, "chosen", 5, None, None),
    (4, "chosen", 0, "user", "é<|endoftext|>"), (4, "rejected", 0, "user", "é<|endoftext|>"),
    (None, "chosen", 0, "user", "lost"), (5, "other", 0, "user", "lost"),
]


def test_pairs(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "pair_id long, side string, turn int, role string, text string, prompt string")
    got = {r.pair_id: r for r in format_preferences(table, default_tokenizer()).collect()}
    assert set(got) == {1, 2, 3, 4}
    decode = Tokenizer.from_file(default_tokenizer()).decode
    first = got[1]
    assert (first.shared_turns, first.prompt) == (1, "<|user|>\nWhy?<|end|>\n")
    assert first.chosen == "<|assistant|>\nBecause.<|end|>\n"
    assert first.rejected == "<|assistant|>\nNo idea.<|end|>\n<|user|>\nOh<|end|>\n"
    said = lambda r, side: decode([i for i, m in zip(r[f"{side}_ids"], r[f"{side}_mask"], strict=True) if m], skip_special_tokens=False)
    assert said(first, "chosen") == "Because.<|end|>\n" and said(first, "rejected") == "No idea.<|end|>\n"
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("", "<|user|>\na<|end|>\n", "<|system|>\na<|end|>\n")
    assert (got[3].chosen, got[3].rejected, got[3].rejected_ids) == ("<|unknown|>\n<|end|>\n", "", [])
    assert (got[4].shared_turns, got[4].chosen, got[4].rejected) == (1, "", "")
    for r in got.values():
        assert all(decode(r[f"{p}_ids"], skip_special_tokens=False) == r[p] for p in ("prompt", "chosen", "rejected"))


def test_empty_table(spark):
    none = spark.createDataFrame([], "pair_id long, side string, turn int, role string, text string")
    assert format_preferences(none, default_tokenizer()).count() == 0
