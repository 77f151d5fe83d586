"""Column expressions for numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, rint, unix_seconds

# Scores that are equal to this many decimal places are treated as ties, so that rankings do not
# depend on floating-point summation order.
SCORE_DECIMALS = 12
COSINE_DECIMALS = 9
STATISTIC_DECIMALS = 6

_SECONDS_PER_DAY = 86_400


def rounded_sort_key(score_col: str, decimals: int) -> Column:
    """Return a sort key for ``score_col`` rounded to ``decimals``, avoiding decimal arithmetic."""
    return rint(col(score_col) * 10.0**decimals)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(instant) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
