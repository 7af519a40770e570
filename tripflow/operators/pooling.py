"""Ride pooling analysis: find rides that could have shared a cab."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    struct,
    when,
)

from tripflow.functions import clock
from tripflow.functions.plausibility import has_positive_duration
from tripflow.operators.crowding import is_in_skewed_minute
from tripflow.operators.enrich import with_daypart
from tripflow.operators.routes import known_routes, with_route_names

# Length of a route's time slices, as a multiple of the maximum wait.
_WAIT_WINDOWS_PER_SLICE = 48


def shareable_rides(
    trips: DataFrame, zones: DataFrame, wait_seconds: int = 300, seats: int = 4
) -> DataFrame:
    """Count ``rides``, ``shareable`` rides and ``partners`` per location id pair and daypart.

    Two rides on the same known route are partners if they start at most ``wait_seconds`` apart
    and their combined passenger count fits in ``seats``. Rides are deduplicated on both
    timestamps, both locations and passenger count.

    Partner counts are differences of running counts, which avoids a self-join. The counts run
    over overlapping time slices, so a hot route is split across tasks with exact results. Rides
    are shuffled once, by slice, and deduplication reuses the window's sort. Only rows in skewed
    minutes, found by an initial scan, are deduplicated before that shuffle.
    """
    route_keys = ["src_id", "dst_id"]
    passengers = col("passenger_count")
    valid_trips = known_routes(
        with_route_names(
            trips.filter(has_positive_duration() & (passengers >= 1)), zones
        )
    )
    duration = (col("dropoff_ts") - col("pickup_ts")).alias("duration")
    rides = valid_trips.select(*route_keys, passengers, "pickup_ts", duration)
    is_skewed = is_in_skewed_minute(trips, "pickup_ts")
    partially_deduped = (
        rides.filter(is_skewed).distinct().union(rides.filter(~is_skewed))
    )

    wait_micros = wait_seconds * 1_000_000
    instant = col("instant")
    slice_micros = max(wait_micros, 1) * _WAIT_WINDOWS_PER_SLICE
    timestamps = (instant - wait_micros, instant, instant + wait_micros)
    first_slice, own_slice, last_slice = (
        ts - pmod(ts, slice_micros) for ts in timestamps
    )
    slice_window = Window.partitionBy(*route_keys, "slice").orderBy(instant)

    def count_partners(free_seats: int) -> Column:
        """Count the other rides within the wait window that fit in ``free_seats``."""
        count_to_end, count_before_start = (
            count_if(passengers <= free_seats).over(
                slice_window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (wait_micros, -wait_micros - 1)
        )
        return (
            count_to_end - count_before_start - (passengers <= free_seats).cast("int")
        )

    # Recompute the instant column after the shuffle to reduce shuffle size.
    pickup_micros = clock.epoch_micros("pickup_ts")
    sliced = (
        partially_deduped.withColumn("instant", pickup_micros)
        .withColumn("slice", explode(array_distinct(array(first_slice, last_slice))))
        .drop("instant")
        .repartition(*route_keys, "slice")
        .withColumn("instant", pickup_micros)
    )
    partners_by_size = (
        when(passengers == size, count_partners(seats - size))
        for size in range(1, seats)
    )
    with_partners = (
        _deduplicate_within_groups(
            sliced, slice_window, ["instant", "duration", "passenger_count"]
        )
        .withColumn("partners", coalesce(*partners_by_size, lit(0)))
        .filter(col("slice") == own_slice)
    )
    return (
        with_daypart(with_partners)
        .groupBy(*route_keys, "daypart")
        .agg(
            count("*").alias("rides"),
            count_if(col("partners") > 0).alias("shareable"),
            F.sum("partners").alias("partners"),
        )
    )


def _deduplicate_within_groups(
    df: DataFrame, window: WindowSpec, columns: list[str]
) -> DataFrame:
    """Sort and deduplicate rows by ``columns`` within each partition of ``window``."""
    ordered_window = window.orderBy(*columns)
    previous = struct(*(lag(name).over(ordered_window).alias(name) for name in columns))
    flagged = df.withColumn("is_new", struct(*columns) != previous)
    return flagged.filter("is_new").drop("is_new")
