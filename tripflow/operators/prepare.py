"""Convert raw trip records to the schemas that the operators expect."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct

# Raw columns that no report reads.
UNUSED_COLUMNS = ("vendorid", "store_and_fwd_flag", "improvement_surcharge")

# Mapping from raw column names to the names used in the analysis.
ANALYSIS_NAMES = {
    "file_month": "month",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "trip_distance": "distance",
    "ratecodeid": "rate_code_id",
    "pulocationid": "src_id",
    "dolocationid": "dst_id",
    "fare_amount": "fare",
    "tip_amount": "tip",
    "tolls_amount": "toll",
    "total_amount": "total_fare",
}


def prune_columns(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop ``columns``, by default the raw ones that no report reads."""
    return df.drop(*columns)


def canonical_trips(raw: DataFrame) -> DataFrame:
    """Drop unused raw columns and apply the analysis names. No rows are cleaned or dropped."""
    return prune_columns(raw).withColumnsRenamed(ANALYSIS_NAMES)


def tag_month(df: DataFrame, month: int, column: str = "month") -> DataFrame:
    """Label all rows with their batch month. Use values above 12 to span multiple years."""
    return df.withColumn(column, lit(month))


def union_months(*dfs: DataFrame) -> DataFrame:
    """Union monthly DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup row and a drop-off row, with ``location_id`` and ``ts``."""
    endpoints = array(
        struct(col("src_id").alias("location_id"), col("pickup_ts").alias("ts")),
        struct(col("dst_id").alias("location_id"), col("dropoff_ts").alias("ts")),
    )
    exploded = trips.select("month", posexplode(endpoints).alias("dropoffs", "end"))
    return exploded.select(
        "month", "end.*", (1 - col("dropoffs")).alias("pickups"), "dropoffs"
    )


def count_pickups_and_dropoffs(endpoints: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``pickups`` and ``dropoffs`` by ``keys``.

    Accepts the output of :func:`explode_trip_endpoints` or pre-aggregated counts.
    """
    return endpoints.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("pickups", "dropoffs"))
    )
