"""Text and flag column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace (tabs, line breaks, no-break spaces). Spark's ``trim``
# only removes spaces, which would leave a trailing tab on an id.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; nulls stay null."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def is_untrimmed(c: Column | str) -> Column:
    """True when a non-null value differs from its stripped form (null for null).

    That is the case exactly when it starts or ends with whitespace, which a regex search finds
    without building the stripped copy.
    """
    return _col(c).rlike(r"(?U)^\s|\s$")


def parse_flag(c: Column | str, true_tokens: Iterable[str]) -> Column:
    """Two-valued flag: listed tokens are true, every other value (null included) is false."""
    return F.coalesce(_col(c).isin(list(true_tokens)), F.lit(False))


def parse_nullable_flag(c: Column | str, true_tokens: Iterable[str], false_tokens: Iterable[str]) -> Column:
    """Three-valued flag: true tokens, false tokens, anything else null."""
    col = _col(c)
    return F.when(col.isin(list(true_tokens)), F.lit(True)).when(col.isin(list(false_tokens)), F.lit(False))


def any_present(c: Column | str) -> Column:
    """Aggregate: whether the group holds at least one non-null value."""
    return F.coalesce(F.bool_or(_col(c).isNotNull()), F.lit(False))


def recode(c: Column | str, mapping: dict[str, str], null_as: str | None = None) -> Column:
    """Replace listed values (exact text) and optionally nulls; other values pass through."""
    col = _col(c)
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    if null_as is not None:
        out = F.when(col.isNull(), F.lit(null_as)).otherwise(out)
    return out
