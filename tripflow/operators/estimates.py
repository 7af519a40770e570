"""Single-pass approximate aggregations for exploring data when exact reports are too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    trunc,
    xxhash64,
)

from tripflow.operators.enrich import canonicalise_zone_ids, with_zone_names

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_fare_quantiles(
    trips: DataFrame, zones: DataFrame, accuracy: int = 4_000
) -> DataFrame:
    """Estimate total fare quantiles per month and pickup zone using mergeable sketches.

    Each estimate is an observed fare with a rank error of at most ``trips / accuracy``.
    """
    fares = canonicalise_zone_ids(
        trips.filter(col("total_fare").isNotNull()), zones, "src_id"
    )
    sketch = percentile_approx("total_fare", list(FARE_QUANTILES.values()), accuracy)
    quantile_exprs = [
        get(sketch, index).alias(name) for index, name in enumerate(FARE_QUANTILES)
    ]
    quantiles = fares.groupBy("src_id", "month").agg(
        count("*").alias("trips"), *quantile_exprs
    )
    enriched = with_zone_names(quantiles, zones, pu_zone="src_id")
    return enriched.select("month", "pu_zone", "trips", *FARE_QUANTILES)


def approx_distinct_routes(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct location id pairs per 'day', per calendar 'month' and over 'all' pickups.

    Daily HyperLogLog sketches with 2^``precision`` registers are merged into the longer periods,
    so the trips are scanned once. The default precision has a standard error of 0.8%.
    """
    day = col("day")
    periods = create_map(
        lit("day"), day, lit("month"), trunc(day, "month"), lit("all"), lit(None)
    )
    sketch = hll_sketch_agg(xxhash64("src_id", "dst_id"), precision)
    return (
        trips.dropna(subset=["pickup_ts", "src_id", "dst_id"])
        .groupBy(to_date("pickup_ts").alias("day"))
        .agg(count("*").alias("trips"), sketch.alias("sketch"))
        .select(explode(periods).alias("level", "period"), "trips", "sketch")
        .groupBy("level", "period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )


def heavy_hitter_routes(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the location id pairs that account for at least ``min_share`` of their month's trips.

    ``est_count`` is exact, since one counter per pair takes no more space than a useful frequency
    sketch would.
    """
    valid_trips = trips.dropna(subset=["src_id", "dst_id"])
    counts = valid_trips.groupBy("month", "src_id", "dst_id").agg(
        count("*").alias("est_count")
    )
    totals = counts.groupBy("month").agg(F.sum("est_count").alias("month_trips"))
    share = col("est_count") / col("month_trips")
    return counts.join(totals, "month").filter(share >= min_share)
