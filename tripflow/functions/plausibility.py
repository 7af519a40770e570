"""Plausibility checks for paid taxi trips. Each predicate is null if a required input is null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_dt_interval

MAX_MILES = 100
MAX_FARE = 1_000
MAX_MINUTES = 180


def has_plausible_distance() -> Column:
    """Check that the trip distance is positive and at most ``MAX_MILES``."""
    return (col("distance") > 0) & (col("distance") <= MAX_MILES)


def has_plausible_fare() -> Column:
    """Check that the total fare is positive (not zero or a refund) and at most ``MAX_FARE``."""
    return (col("total_fare") > 0) & (col("total_fare") <= MAX_FARE)


def has_positive_duration() -> Column:
    """Check that the drop-off time is after the pickup time."""
    return col("dropoff_ts") > col("pickup_ts")


def has_plausible_duration() -> Column:
    """Check that the trip duration is positive and at most ``MAX_MINUTES``.

    A longer duration indicates that the meter was left running.
    """
    max_duration = make_dt_interval(mins=lit(MAX_MINUTES))
    return has_positive_duration() & (
        col("dropoff_ts") - col("pickup_ts") <= max_duration
    )
