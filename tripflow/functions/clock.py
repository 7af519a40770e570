"""Wall-clock expressions over ``timestamp_ntz`` columns.

These are independent of the session time zone. ``date_format``, ``date_trunc`` and
``timestampdiff`` convert through it and would shift timestamps in a daylight-saving gap.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, get, lit, minute, second

from tripflow.functions.literals import array_literal

# Inclusive hour range of each daypart.
DAYPARTS = {
    "midnight": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def hour_of_day(ts: Column | str) -> Column:
    """Extract the hour of the day (0-23)."""
    return F.hour(ts)


def format_hour(ts: Column | str) -> Column:
    """Format the hour as a zero-padded, two-digit string."""
    return _format_two_digits(F.hour(ts))


def format_time(ts: Column | str) -> Column:
    """Format the time of day as ``HH:mm:ss``, truncating fractional seconds."""
    colon = lit(":")
    return concat(
        format_hour(ts),
        colon,
        _format_two_digits(minute(ts)),
        colon,
        _format_two_digits(second(ts)),
    )


def _format_two_digits(number: Column) -> Column:
    return get(array_literal([f"{n:02}" for n in range(60)], "array<string>"), number)


def daypart(
    hour: Column, hour_ranges: Mapping[str, tuple[int, int]] = DAYPARTS
) -> Column:
    """Return the daypart name for ``hour``, or null if it is null or outside all ranges."""
    names = {
        h: name
        for name, (first, last) in hour_ranges.items()
        for h in range(first, last + 1)
    }
    return get(array_literal([names.get(h) for h in range(24)], "array<string>"), hour)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, truncated to an integer."""
    return (col(end_col) - col(start_col)).cast("bigint")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the minutes from ``start_col`` to ``end_col``, including the fractional part."""
    return (col(end_col) - col(start_col)).cast("decimal(18, 6)").cast("double") / 60


def epoch_seconds(ts: str) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, for fixed-width time bucketing."""
    return (col(ts) - expr(_EPOCH)).cast("bigint")


def epoch_micros(ts: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for exact time ranges."""
    return ((col(ts) - expr(_EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast("bigint")
