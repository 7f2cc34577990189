"""Preference formatting: one shared prompt and two masked completions per pair of conversations.

The chosen and the rejected conversation of a pair agree up to some turn. That longest common
prefix is rendered once as the prompt; what follows on each side becomes a completion whose mask
keeps the loss to what the assistant says.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
SIDES = ("chosen", "rejected")


def turn_parts(role: str | None, text: str | None) -> tuple[str, str]:
    """Header and body of one rendered turn; the body ends with the mark that closes the turn."""
    return f"<|{role or 'unknown'}|>\n", f"{text or ''}<|end|>\n"


def shared_turns(chosen: list, rejected: list) -> int:
    """Number of leading turns with equal role and text."""
    n = 0
    for a, b in zip(chosen, rejected, strict=False):
        if (a["role"], a["text"]) != (b["role"], b["text"]):
            break
        n += 1
    return n


def format_preferences(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per ``pair_id`` of ``turns(pair_id, side, turn, role, text)``.

    ``side`` is ``chosen`` or ``rejected``. Returns ``prompt`` and ``prompt_ids``, and for each side
    its completion as text, token ids and a 0/1 mask over the ids: 1 on an assistant's words and the
    mark that ends them. A side without turns of its own has an empty completion, sides that differ
    from the start an empty prompt. Rows that repeat exactly count once; different rows of one turn
    follow each other by role and text. Rows without a pair, with another side, or in an empty table
    give nothing; null roles read ``unknown``, null texts are empty, other columns are ignored.

    A pair's turns come together in one task because they become one row.
    """
    rows = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)).select("pair_id", "side", "turn", "role", "text")
    sides = [F.sort_array(F.collect_set(F.when(F.col("side") == s, F.struct("turn", "role", "text")))).alias(s) for s in SIDES]
    pairs = rows.groupBy("pair_id").agg(*sides)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = True

        def encode(turns: list) -> tuple[str, list[int], list[int]]:
            parts = [p for t in turns for p in turn_parts(t["role"], t["text"])]
            spoken = [x for t in turns for x in (0, int(t["role"] == "assistant"))]
            ids = [e.ids for e in tokenizer.encode_batch(parts, add_special_tokens=False)]
            return "".join(parts), [i for part in ids for i in part], [m for m, part in zip(spoken, ids, strict=True) for _ in part]

        for batch in batches:
            out = []
            for pair in batch.to_dict("records"):
                n = shared_turns(pair["chosen"], pair["rejected"])
                row = [pair["pair_id"], n, *encode(pair["chosen"][:n])[:2]]
                for side in SIDES:
                    row += encode(pair[side][n:])
                out.append(row)
            yield pd.DataFrame(out, columns=names)

    names = ["pair_id", "shared_turns", "prompt", "prompt_ids"]
    schema = f"pair_id {turns.schema['pair_id'].dataType.simpleString()}, shared_turns int, prompt string, prompt_ids array<int>"
    for side in SIDES:
        names += [side, f"{side}_ids", f"{side}_mask"]
        schema += f", {side} string, {side}_ids array<int>, {side}_mask array<int>"
    return pairs.mapInPandas(render, schema)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
