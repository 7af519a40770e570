"""Trip duration, cab wait time and trip concurrency metrics."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    hour,
    minute,
    to_date,
    try_divide,
    when,
)

from tripflow.functions import clock
from tripflow.functions.plausibility import has_positive_duration
from tripflow.operators.crowding import is_in_skewed_minute
from tripflow.operators.enrich import canonicalise_zone_ids, with_daypart
from tripflow.operators.prepare import (
    count_pickups_and_dropoffs,
    explode_trip_endpoints,
)
from tripflow.operators.quantiles import histogram_quantiles
from tripflow.operators.routes import with_route_names

# Length of a location's time slices, as a multiple of the wait limit.
_LIMITS_PER_SLICE = 8


def route_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median and 90th-percentile duration in seconds per route and daypart.

    Trips shorter than one second are treated as clock errors and excluded.
    """
    keys = ["src_id", "dst_id", "daypart"]
    seconds = clock.seconds_between("pickup_ts", "dropoff_ts").alias("seconds")
    canonicalised = canonicalise_zone_ids(
        with_daypart(trips), zones, "src_id", "dst_id"
    )
    histogram = (
        canonicalised.groupBy(*keys, seconds).count().filter(col("seconds") >= 1)
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    durations = histogram_quantiles(histogram, keys, "seconds", **quantiles)
    return with_route_names(durations, zones).select(
        "src", "dst", "daypart", "trips", *quantiles
    )


def next_pickup_wait(trips: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Compute the mean wait from a drop-off to the next pickup, per location and daypart.

    A drop-off is ``served`` if the wait is at most ``limit_seconds``. Events are partitioned into
    time slices that are searched independently, so a hot location is spread across tasks. Pickups
    within the limit of a slice's start are replicated to the previous slice to keep results exact.
    In skewed minutes, found by an initial scan, simultaneous events are pre-aggregated so that
    duplicates cannot overload a slice. All other events are shuffled only once.
    """
    endpoints = (
        explode_trip_endpoints(trips).dropna(subset=["location_id", "ts"]).drop("month")
    )
    is_skewed = is_in_skewed_minute(endpoints, "ts")
    events = count_pickups_and_dropoffs(
        endpoints.filter(is_skewed), "location_id", "ts"
    ).unionByName(endpoints.filter(~is_skewed))

    overlap = limit_seconds + 1
    ts_seconds = clock.epoch_seconds("ts")
    is_pickup = col("pickups") > 0
    wait = col("wait")
    own_slice, overlap_slice = (
        floor(s / (overlap * _LIMITS_PER_SLICE))
        for s in (ts_seconds, ts_seconds - overlap)
    )
    slices = when(
        is_pickup & (overlap_slice < own_slice), array(own_slice, overlap_slice)
    ).otherwise(array(own_slice))
    # Drop-offs sort before pickups with the same timestamp, so only strictly later pickups match.
    lookahead_window = (
        Window.partitionBy("location_id", "slice")
        .orderBy(desc("ts"), "pickups")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    served = when(wait <= limit_seconds, col("dropoffs")).otherwise(0)
    return (
        events.withColumn("slice", explode(slices))
        # The window's implicit shuffle would also carry its input expression, a second timestamp.
        .repartition("location_id", "slice")
        .withColumn(
            "next_pickup", F.min(when(is_pickup, col("ts"))).over(lookahead_window)
        )
        .filter((col("slice") == own_slice) & (col("dropoffs") > 0))
        .withColumn("wait", clock.seconds_between("ts", "next_pickup"))
        .groupBy("location_id", clock.daypart(clock.hour_of_day("ts")).alias("daypart"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(served).alias("served"),
            try_divide(F.sum(served * wait), F.sum(served)).alias("avg_wait_seconds"),
        )
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute the daily ``peak`` of concurrent trips at pickup times, and when it first occurs.

    The running count is a hierarchical prefix sum: over timestamps within a minute, minutes within
    a day, and finally days. Only the last level is sequential, and it processes one row per date.
    """
    net_change = col("pickups") - col("dropoffs")
    by_timestamp = count_pickups_and_dropoffs(
        explode_trip_endpoints(trips.filter(has_positive_duration())), "ts"
    ).select(
        to_date("ts").alias("pu_date"),
        (hour("ts") * 60 + minute("ts")).alias("minute"),
        col("ts").alias("peak_ts"),
        "pickups",
        net_change.alias("change"),
        when(col("pickups") > 0, net_change).alias("peak"),
    )
    by_minute = _merge_spans(by_timestamp, ["minute", "pu_date"], "peak_ts")
    by_day = _merge_spans(by_minute, ["pu_date"], "minute")
    return (
        _add_running_offset(by_day, [], "pu_date")
        .filter(col("pickups") > 0)
        .select("pu_date", "pickups", "peak", "peak_ts")
    )


def _add_running_offset(
    spans: DataFrame, group_cols: list[str], order: str
) -> DataFrame:
    """Offset each span's ``peak`` by the cumulative ``change`` of the preceding spans."""
    running_total = F.sum("change").over(Window.partitionBy(*group_cols).orderBy(order))
    return spans.withColumn("peak", col("peak") + running_total - col("change"))


def _merge_spans(spans: DataFrame, group_cols: list[str], order: str) -> DataFrame:
    """Merge consecutive time spans into one per group, with ``peak`` relative to its start."""
    max_peak = F.max("peak").over(Window.partitionBy(*group_cols))
    return (
        _add_running_offset(spans, group_cols, order)
        .withColumn("peak_ts", when(col("peak") == max_peak, col("peak_ts")))
        .groupBy(*group_cols)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min("peak_ts").alias("peak_ts"),
        )
    )
