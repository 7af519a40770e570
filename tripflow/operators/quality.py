"""Data quality checks that measure the reliability of reports built on uncleaned trips."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    struct,
    to_date,
    trunc,
    when,
)

from tripflow.functions import plausibility
from tripflow.functions.digests import DIGEST_COLUMNS, with_digest
from tripflow.functions.numbers import zero_if_null
from tripflow.operators.routes import (
    ID_ROUTE,
    ROUTE,
    count_and_mean_fare,
    partial_fare_aggregates,
    with_route_names,
)
from tripflow.schema import RAW_COLUMNS, RIDE
from tripflow.shipping import ship_library
from tripflow.storage import broadcast_if_small, materialize

# The charges that make up total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# Tolerance of half a cent, plus an epsilon for floating-point error in the sum.
_MISMATCH = 0.005 + 1e-9

# Target number of digests that each task counts in memory.
_DIGESTS_PER_TASK = 500_000


def implausibility_reason() -> Column:
    """Return a trip's first failed plausibility check, or null if all pass. Null values fail."""
    checks = {
        "bad_distance": plausibility.has_plausible_distance(),
        "bad_total": plausibility.has_plausible_fare(),
        "bad_duration": plausibility.has_positive_duration(),
    }
    return coalesce(
        *(when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that :func:`clean_route_stats` excludes, each with its ``reason``."""
    return trips.withColumn("reason", implausibility_reason()).filter(
        col("reason").isNotNull()
    )


def clean_route_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and mean fare per month and route, for all and for plausible trips."""
    flagged = trips.withColumn("plausible", implausibility_reason().isNull())
    by_id = flagged.groupBy(*ID_ROUTE).agg(
        *partial_fare_aggregates(), *partial_fare_aggregates("clean_", col("plausible"))
    )
    by_name = with_route_names(by_id, zones).groupBy(*ROUTE)
    return by_name.agg(*count_and_mean_fare(), *count_and_mean_fare("clean_"))


def trip_quality_report(raw: DataFrame) -> DataFrame:
    """Count failing trips per month and rule. Nulls fail only the 'missing' rules."""
    pickup = col("tpep_pickup_datetime")
    dropoff = col("tpep_dropoff_datetime")
    total = col("total_amount")
    rules = {
        "missing_time": pickup.isNull() | dropoff.isNull(),
        "missing_location": col("pulocationid").isNull() | col("dolocationid").isNull(),
        "missing_total": total.isNull(),
        "bad_duration": dropoff <= pickup,
        "bad_distance": col("trip_distance") <= 0,
        "no_passengers": col("passenger_count") <= 0,
        "negative_total": total < 0,
        "total_mismatch": F.abs(total - sum(map(col, CHARGES))) > _MISMATCH,
    }
    failure_counts = [
        count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
    ]
    return (
        raw.groupBy(col("file_month").alias("month"))
        .agg(count("*").alias("trips"), *failure_counts)
        .unpivot(["month", "trips"], list(rules), "rule", "failed")
        .select("month", "rule", "failed", "trips")
        .withColumn("share", col("failed") / col("trips"))
    )


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Find duplicate records, with their number of ``copies`` and first and last file month.

    Only rows with a duplicate digest are aggregated. They are grouped on all raw columns, so
    hash collisions do not merge distinct records.
    """
    digest_col = DIGEST_COLUMNS[0]
    hashed = with_digest(raw, RAW_COLUMNS)
    duplicate_digests = materialize(_find_duplicate_digests(hashed, digest_col))
    return (
        hashed.join(broadcast_if_small(duplicate_digests), digest_col, "left_semi")
        .groupBy(*RAW_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("file_month").alias("first_month"),
            F.max("file_month").alias("last_month"),
        )
        .filter(col("copies") > 1)
    )


def _find_duplicate_digests(rows: DataFrame, digest_col: str) -> DataFrame:
    """Return the values of ``digest_col`` that occur more than once.

    A plain aggregation would hold every digest a task reads in memory. Pre-aggregating per batch
    bounds memory and still keeps a record with millions of duplicates from overloading one task.
    """
    spark = rows.sparkSession
    ship_library(spark)
    num_partitions = max(
        math.ceil(rows.count() / _DIGESTS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return (
        rows.select(digest_col)
        .mapInArrow(_count_digests_per_batch, "digest bigint, copies bigint")
        .repartition(num_partitions, "digest")
        .groupBy("digest")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 1)
        .select(col("digest").alias(digest_col))
    )


def _count_digests_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch[0].value_counts().flatten(), names=["digest", "copies"]
        )


def refund_reconciliation(raw: DataFrame) -> DataFrame:
    """Count ``refunds`` and matching ``charges`` per refunded ride and ``amount``.

    Rides are matched null-safely on both timestamps and both locations. ``status`` is 'matched',
    'refunded_too_often', 'no_charge' if no charge is found in any month, or 'unidentified' if all
    four key columns are null, since an equal amount alone does not establish a match.
    """
    total = col("total_amount")
    # Wrap the join key in a struct to make the join null-safe.
    keyed = raw.select(struct(*RIDE, F.abs(total).alias("amount")).alias("ride"), total)
    refunds = materialize(
        keyed.filter(total < 0).groupBy("ride").agg(count("*").alias("refunds"))
    )
    charges = (
        keyed.filter(total > 0)
        .join(broadcast_if_small(refunds), "ride", "left_semi")
        .groupBy("ride")
        .agg(count("*").alias("charges"))
    )
    status = (
        when(expr(" AND ".join(f"{name} IS NULL" for name in RIDE)), "unidentified")
        .when(col("charges") == 0, "no_charge")
        .when(col("charges") < col("refunds"), "refunded_too_often")
        .otherwise("matched")
    )
    return (
        refunds.join(charges, "ride", "left")
        .select("ride.*", "refunds", zero_if_null("charges").alias("charges"))
        .withColumn("status", status)
    )


def stray_month_trips(raw: DataFrame) -> DataFrame:
    """Count all trips and store-and-forward trips (``held``) per file month and pickup month.

    A file month's dominant pickup month is the one with the most trips, or the earliest on a tie.
    Other pickup months are flagged as ``stray``.
    """
    pickup_month = col("pickup_month")
    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(
        pickup_month.isNull(), desc("trips"), pickup_month
    )
    return (
        raw.groupBy(
            col("file_month").alias("month"),
            trunc(to_date("tpep_pickup_datetime"), "month").alias("pickup_month"),
        )
        .agg(
            count("*").alias("trips"),
            count_if(col("store_and_fwd_flag") == "Y").alias("held"),
        )
        .select(
            "month",
            "pickup_month",
            "trips",
            (col("trips") / F.sum("trips").over(month_window)).alias("share"),
            "held",
            (pickup_month != first(pickup_month).over(rank_window)).alias("stray"),
        )
    )
