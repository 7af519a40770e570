"""Enrich trips with zone and time attributes.

The zone lookup has one row per location and all joins are left joins, so enrichment preserves the
row count. Reports that only need zone names aggregate by location id first and join the names to
the much smaller result, an optimisation that Spark does not apply automatically.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tripflow.functions import clock
from tripflow.storage import broadcast_if_small


def with_pickup_zone(df: DataFrame, zones: DataFrame, on: str = "src_id") -> DataFrame:
    """Add ``pu_location_id``, ``pu_borough`` and ``pu_zone``, all null for an unmatched id."""
    return _join_zone_lookup(df, zones, on, "pu")


def with_dropoff_zone(df: DataFrame, zones: DataFrame, on: str = "dst_id") -> DataFrame:
    """Add ``do_location_id``, ``do_borough`` and ``do_zone``, all null for an unmatched id."""
    return _join_zone_lookup(df, zones, on, "do")


def _join_zone_lookup(
    df: DataFrame, zones: DataFrame, on: str, prefix: str
) -> DataFrame:
    join_key = f"{prefix}_location_id"
    lookup = zones.select("locationid", "borough", "zone_name")
    lookup = lookup.toDF(join_key, f"{prefix}_borough", f"{prefix}_zone")
    return df.join(broadcast_if_small(lookup), col(on) == col(join_key), "left")


def with_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the lookup's location id, borough and zone for both pickup and dropoff."""
    return with_dropoff_zone(with_pickup_zone(df, zones), zones)


def with_zone_names(df: DataFrame, zones: DataFrame, **id_columns: str) -> DataFrame:
    """Add zone names for location ids: ``src="src_id"`` adds ``src``, null for an unmatched id."""
    zone_names = broadcast_if_small(zones.select("locationid", "zone_name"))
    for name_column, id_column in id_columns.items():
        df = df.join(zone_names.toDF(id_column, name_column), id_column, "left")
    return df


def canonicalise_zone_ids(
    df: DataFrame, zones: DataFrame, *id_columns: str
) -> DataFrame:
    """Replace each location id with the lowest id sharing its zone name, or null if it has none.

    Grouping by these ids is equivalent to grouping by name, but uses a cheaper integer key.
    """
    canonical_id = F.min("locationid").over(Window.partitionBy("zone_name"))
    id_mapping = broadcast_if_small(
        zones.dropna(subset="zone_name").select("locationid", canonical_id)
    )
    for id_column in id_columns:
        joined = df.join(id_mapping.toDF(id_column, "zone_id"), id_column, "left")
        df = joined.drop(id_column).withColumnRenamed("zone_id", id_column)
    return df


def split_timestamps(trips: DataFrame) -> DataFrame:
    """Add date and time-of-day columns for both pickup and dropoff."""
    return trips.withColumns(
        {
            "pu_date": to_date("pickup_ts"),
            "pu_time": clock.format_time("pickup_ts"),
            "do_date": to_date("dropoff_ts"),
            "do_time": clock.format_time("dropoff_ts"),
        }
    )


def with_daypart(trips: DataFrame) -> DataFrame:
    """Add the ``daypart`` of each trip's pickup time."""
    return trips.withColumn("daypart", clock.daypart(clock.hour_of_day("pickup_ts")))


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zones, dates and times, plus the pickup hour and daypart."""
    hour_columns = {
        "pu_hour": clock.hour_of_day("pickup_ts"),
        "pu_hour_text": clock.format_hour("pickup_ts"),
    }
    return with_daypart(
        split_timestamps(with_zones(trips, zones)).withColumns(hour_columns)
    )
