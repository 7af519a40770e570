"""Zone lookup maintenance: coverage checks and upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    nullifzero,
    posexplode,
    struct,
    when,
)

from tripflow.functions.numbers import zero_if_null
from tripflow.schema import ZONE_TEXTS


def location_usage(trips: DataFrame) -> DataFrame:
    """Count ``pickups``, ``dropoffs`` and ``trips`` per ``locationid``, including null.

    ``trips`` counts trips that start or end at the location. A self-loop counts once.
    """
    is_pickup = col("side") == 0
    is_self_loop = col("src_id").eqNullSafe(col("dst_id"))
    endpoints = trips.select(
        is_self_loop.alias("self_loop"),
        posexplode(array("src_id", "dst_id")).alias("side", "locationid"),
    )
    return endpoints.groupBy("locationid").agg(
        count_if(is_pickup).alias("pickups"),
        count_if(~is_pickup).alias("dropoffs"),
        count_if(is_pickup | ~col("self_loop")).alias("trips"),
    )


def zone_lookup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Classify each location id as 'used', 'unused' or 'unlisted' and count ids with its name."""
    ids_per_name = count("zone_name").over(Window.partitionBy("zone_name"))
    lookup = zones.select("locationid", "zone_name", ids_per_name.alias("namesakes"))
    usage = location_usage(trips).filter(col("locationid").isNotNull())
    status = (
        when(col("namesakes").isNull(), "unlisted")
        .when(col("trips").isNull(), "unused")
        .otherwise("used")
    )
    return lookup.join(usage, "locationid", "full").select(
        col("locationid").alias("location_id"),
        "zone_name",
        status.alias("status"),
        zero_if_null("pickups").alias("pickups"),
        zero_if_null("dropoffs").alias("dropoffs"),
        nullifzero("namesakes").alias("ids_with_name"),
    )


def upsert_zones(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``zones`` by ``locationid``. No rows are deleted.

    ``change`` is 'inserted', 'updated', 'unchanged', or 'kept' for ids absent from ``updates``.
    """
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    attributes = struct(*ZONE_TEXTS)
    return (
        zones.select("locationid", attributes.alias("old"))
        .join(
            updates.select("locationid", attributes.alias("new")), "locationid", "full"
        )
        .select(
            "locationid", coalesce(new, old).alias("texts"), change_type.alias("change")
        )
        .select("locationid", "texts.*", "change")
    )


def with_trip_counts(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of ``trips`` that start or end at each location in the lookup."""
    usage = location_usage(trips).select("locationid", "trips")
    return zones.join(usage, "locationid", "left").withColumn(
        "trips", zero_if_null("trips")
    )
