"""Reports on routes, the directed pairs of pickup zone (``src``) and drop-off zone (``dst``).

Trips are first aggregated map-side by integer id, which reduces skew from hot routes and leaves
few rows for the zone name lookup. Ids that share a name are then merged, so means are carried as
partial sums and counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tripflow.functions.numbers import (
    HIGH_VOLUME,
    LOW_VOLUME,
    volume_tier,
    zero_if_null,
)
from tripflow.operators.enrich import with_zone_names, with_zones
from tripflow.operators.ranking import (
    build_descending_order,
    top_k,
    with_previous_month,
)
from tripflow.schema import UNKNOWN_ZONES

ROUTE = ("month", "src", "dst")
ID_ROUTE = ("month", "src_id", "dst_id")

# Monthly trip count for which the fixed tier thresholds were calibrated.
TIER_MONTH_TRIPS = 10_000_000


def with_route_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the zone names ``src`` and ``dst`` for ``src_id`` and ``dst_id``."""
    return with_zone_names(df, zones, src="src_id", dst="dst_id")


def partial_fare_aggregates(
    prefix: str = "", condition: Column | None = None
) -> list[Column]:
    """Build partial aggregates of trips matching ``condition`` for :func:`count_and_mean_fare`."""
    is_included = lit(True) if condition is None else condition
    fare = when(is_included, col("total_fare"))
    return [
        count_if(is_included).alias(f"{prefix}count"),
        F.sum(fare).alias(f"{prefix}fare_sum"),
        F.count(fare).alias(f"{prefix}fare_count"),
    ]


def count_and_mean_fare(prefix: str = "") -> list[Column]:
    """Merge the output of :func:`partial_fare_aggregates` into ``count`` and ``avg_fare``."""
    mean = try_divide(F.sum(f"{prefix}fare_sum"), F.sum(f"{prefix}fare_count"))
    return [
        F.sum(f"{prefix}count").alias(f"{prefix}count"),
        mean.alias(f"{prefix}avg_fare"),
    ]


def route_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and mean total fare per month and route. Only the mean skips null fares."""
    by_id = trips.groupBy(*ID_ROUTE).agg(*partial_fare_aggregates())
    by_name = with_route_names(by_id, zones).groupBy(*ROUTE).agg(*count_and_mean_fare())
    return by_name.select("src", "dst", "count", "month", "avg_fare")


def route_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per month and route without reading fares."""
    return route_stats(trips, zones).select(*ROUTE, "count")


def route_avg_fare(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean total fare per month and route."""
    return route_stats(trips, zones).select(*ROUTE, "avg_fare")


def route_max_distance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the maximum trip distance per month and route."""
    return route_counts_and_distances(trips, zones).drop("count")


def route_counts_and_distances(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and maximum distance per month and route in a single pass."""
    max_distance = F.max("distance").alias("distance")
    by_id = trips.groupBy(*ID_ROUTE).agg(F.count("*").alias("count"), max_distance)
    by_name = (
        with_route_names(by_id, zones)
        .groupBy(*ROUTE)
        .agg(F.sum("count").alias("count"), max_distance)
    )
    return by_name.withColumnRenamed("distance", "max_distance")


def join_route_metrics(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str] = ROUTE
) -> DataFrame:
    """Left join the metrics in ``right`` onto the routes in ``left``.

    A null zone name does not identify a route, so such rows are kept with null metrics.
    """
    return left.join(right, list(join_keys), "left")


def mask_unnamed_route_fares(routes: DataFrame) -> DataFrame:
    """Set ``avg_fare`` to null where a zone name is null, matching :func:`join_route_metrics`."""
    has_zone_names = col("src").isNotNull() & col("dst").isNotNull()
    return routes.withColumn("avg_fare", when(has_zone_names, col("avg_fare")))


def is_known_route(unknown_zones: Sequence[str] = UNKNOWN_ZONES) -> Column:
    """Check that ``src`` and ``dst`` are both non-null and not in ``unknown_zones``."""
    src, dst = col("src"), col("dst")
    return (
        src.isNotNull()
        & dst.isNotNull()
        & ~src.isin(*unknown_zones)
        & ~dst.isin(*unknown_zones)
    )


def known_routes(
    routes: DataFrame, unknown_zones: Sequence[str] = UNKNOWN_ZONES
) -> DataFrame:
    """Filter out routes whose ``src`` or ``dst`` is null or in ``unknown_zones``."""
    return routes.filter(is_known_route(unknown_zones))


def top_routes(routes: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` busiest known routes per month, with their ``rank``."""
    return top_k(known_routes(routes), k, build_descending_order("count", "src", "dst"))


def top_destinations(routes: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` busiest known routes per month and origin zone.

    ``share`` is relative to that month's trips on all known routes from the origin.
    """
    origin_keys = ("month", "src")
    share = col("count") / F.sum("count").over(Window.partitionBy(*origin_keys))
    with_share = known_routes(routes).select(
        *ROUTE, "count", share.alias("share"), "avg_fare"
    )
    return top_k(with_share, k, build_descending_order("count", "dst"), origin_keys)


def route_tier_summary(routes: DataFrame) -> DataFrame:
    """Count known routes and trips per volume tier, scaling the thresholds to monthly volume."""
    total = col("month_trips")
    high, low = (
        total / (TIER_MONTH_TRIPS / threshold)
        for threshold in (HIGH_VOLUME, LOW_VOLUME)
    )
    with_totals = routes.withColumn(
        "month_trips", F.sum("count").over(Window.partitionBy("month"))
    )
    return (
        known_routes(with_totals)
        .groupBy("month", volume_tier(col("count"), high, low).alias("cat"))
        .agg(
            F.count("*").alias("routes"),
            F.sum("count").alias("trips"),
            (F.sum("count") / F.max(total)).alias("share"),
        )
    )


def route_month_over_month(routes: DataFrame) -> DataFrame:
    """Compare trip count and mean fare month over month, for routes present in either month."""
    count = zero_if_null("count")
    prev_count = zero_if_null("prev_count")
    return with_previous_month(routes, ["src", "dst"], ["count", "avg_fare"]).select(
        *ROUTE,
        count.alias("count"),
        prev_count.alias("prev_count"),
        try_divide(count - prev_count, prev_count).alias("growth"),
        "avg_fare",
        "prev_avg_fare",
    )


def borough_flow_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip count and mean fare by month and borough pair. ``level`` labels subtotals."""
    keys = ("month", "pu_borough", "do_borough")
    level = get(lit(["pair", "origin", "month", "all"]), bit_count(grouping_id()))
    by_id = trips.groupBy(*ID_ROUTE).agg(*partial_fare_aggregates())
    return (
        with_zones(by_id, zones)
        .rollup(*keys)
        .agg(level.alias("level"), *count_and_mean_fare())
        .select("level", *keys, "count", "avg_fare")
    )
