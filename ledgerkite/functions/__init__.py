"""Column expressions used across the library."""

from ledgerkite.functions.dates import (
    bin_values,
    days_between,
    parse_date,
    parse_date_or_datetime,
    parse_datetime,
    parse_datetime_to_date,
    try_parse_date,
    weekday_name,
    weekday_number,
)
from ledgerkite.functions.stats import chi2_upper_tail, erfc, normal_cdf, round_to, safe_ratio
from ledgerkite.functions.text import any_present, is_untrimmed, parse_flag, parse_nullable_flag, recode, strip_text

__all__ = [
    "any_present",
    "bin_values",
    "chi2_upper_tail",
    "days_between",
    "erfc",
    "is_untrimmed",
    "normal_cdf",
    "parse_date",
    "parse_date_or_datetime",
    "parse_datetime",
    "parse_datetime_to_date",
    "parse_flag",
    "parse_nullable_flag",
    "recode",
    "round_to",
    "safe_ratio",
    "strip_text",
    "try_parse_date",
    "weekday_name",
    "weekday_number",
]
