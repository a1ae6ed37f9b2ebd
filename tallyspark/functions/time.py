"""Calendar helpers: posting months and elapsed whole periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"

SECONDS_PER_DAY = 86_400
# A year of 365.25 days, in seconds; ages are elapsed days divided by 365.25.
SECONDS_PER_AVERAGE_YEAR = 31_557_600


def as_of_literal(as_of: str | dt.datetime | None = None) -> Column:
    """A timestamp-without-time-zone literal for the reporting instant.

    ``None`` means the current UTC time, so results read the clock only when asked.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(as_of)))


def month_text(col: Column | str) -> Column:
    """Calendar month of a date or timestamp as 'YYYY-MM'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def _elapsed_seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return _truncated_quotient(_elapsed_seconds(start, end), SECONDS_PER_DAY)


def whole_years_between(start: Column, end: Column) -> Column:
    """Elapsed days divided by 365.25, truncated toward zero, as an int."""
    return _truncated_quotient(_elapsed_seconds(start, end), SECONDS_PER_AVERAGE_YEAR).cast("int")


def _truncated_quotient(numerator: Column, divisor: int) -> Column:
    # Casting a quotient to long truncates toward zero. Elapsed seconds stay far
    # below 2**53, so the double quotient never crosses an integer by rounding.
    return (numerator / F.lit(divisor)).cast("long")
