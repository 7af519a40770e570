"""Numeric expressions for currency amounts, output precision and volume tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, rint, try_sum, when

# Lower bounds on monthly trips per route for tier 1 (exclusive) and tier 2 (inclusive).
HIGH_VOLUME = 40_000
LOW_VOLUME = 20_000


def volume_tier(
    count: Column, high: Column | float = HIGH_VOLUME, low: Column | float = LOW_VOLUME
) -> Column:
    """Return tier 1 above ``high``, 2 in ``[low, high]`` and 3 below ``low``, preserving nulls."""
    return when(count > high, 1).when(count >= low, 2).when(count < low, 3)


def round_to_significant_digits(value: Column | str, digits: int = 10) -> Column:
    """Round ``value`` to ``digits`` significant digits, regardless of magnitude."""
    return format_string(f"%.{digits - 1}e", value).try_cast("double")


def cents(amount_col: str) -> Column:
    """Convert ``amount_col`` to integer cents, rounding its decimal value half away from zero.

    Floating-point arithmetic handles nearly every row. Only amounts close to a half cent, such as
    1.005, use the much slower decimal rounding. Returns null if the result overflows 64 bits.
    """
    scaled = col(amount_col) * 100
    rounded = rint(scaled)
    decimal_rounded = rint(F.round(amount_col, 2) * 100)
    return (
        when(F.abs(scaled - rounded) < 0.49, rounded)
        .otherwise(decimal_rounded)
        .try_cast("bigint")
    )


def deterministic_sum(value: Column) -> Column:
    """Sum non-negative doubles so that the result is independent of row order.

    Integer and fractional parts are summed separately as integers. Falls back to a floating-point
    sum if any value is 1e25 or greater.
    """
    fraction, scale = value % 1, 2.0**52
    integer_sum = try_sum((value - fraction).try_cast("decimal(38, 0)")).cast("double")
    fraction_sum = F.sum((fraction * scale).cast("bigint").cast("decimal(20, 0)")).cast(
        "double"
    )
    return when(F.max(value) < 1e25, integer_sum + fraction_sum / scale).otherwise(
        F.sum(value)
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with zero, preserving its data type."""
    return coalesce(value, lit(0))
