"""Date and time column expressions.

Strict parsers rely on ANSI mode (Spark's default): a non-null text that does not match the
format fails the job instead of silently becoming null. ``try_`` parsers return null instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# English weekday names with their ISO numbers, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ansi_enabled() -> bool:
    session = SparkSession.getActiveSession()
    return session is None or str(session.conf.get("spark.sql.ansi.enabled", "true")).lower() == "true"


def _strict(parsed: Column, raw: Column, fmt: str) -> Column:
    """Fail on unparseable non-null text.

    Under ANSI mode (Spark's default) the parser itself raises, so the expression is used as is.
    A session with ANSI mode off gets an explicit check instead, which costs a second evaluation.
    """
    if _ansi_enabled():
        return parsed
    return F.when(raw.isNull(), F.lit(None)).when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {fmt} value: "), raw))).otherwise(parsed)


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; unparseable non-null text fails the job."""
    raw = _col(c)
    return _strict(F.to_date(raw, DATE_FORMAT), raw, DATE_FORMAT)


def parse_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zoneless timestamp; bad non-null text fails the job."""
    raw = _col(c)
    return _strict(F.to_timestamp_ntz(raw, F.lit(DATETIME_FORMAT)), raw, DATETIME_FORMAT)


def parse_datetime_to_date(c: Column | str) -> Column:
    """Date part of ``yyyy-MM-dd HH:mm:ss`` text; bad non-null text fails the job."""
    return parse_datetime(c).cast("date")


def parse_date_or_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd`` as midnight, else ``yyyy-MM-dd HH:mm:ss``; bad text fails the job."""
    raw = _col(c)
    as_date = F.to_timestamp_ntz(raw, F.lit(DATE_FORMAT))
    as_time = F.to_timestamp_ntz(raw, F.lit(DATETIME_FORMAT))
    parsed = F.when(F.length(raw) == 10, as_date).otherwise(as_time)
    return _strict(parsed, raw, "date or datetime")


def try_parse_date(c: Column | str) -> Column:
    """Year-month-day text with one- or two-digit month and day to a date; anything else null."""
    raw = _col(c)
    return F.when(raw.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(raw, "yyyy-M-d"))


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(_col(c), "EEEE")


def weekday_number(c: Column | str) -> Column:
    """ISO weekday number, 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(_col(c)) + 1).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def bin_values(c: Column | str, bins: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the first closed interval ``[lo, hi]`` holding the value; null outside every bin."""
    col = _col(c)
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(bins)):
        out = F.when((col >= F.lit(lo)) & (col <= F.lit(hi)), F.lit(label)).otherwise(out)
    return out
