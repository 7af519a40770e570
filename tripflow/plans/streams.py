"""Streaming queries that process all available input files and return the saved result.

Rerunning a query with the same ``output`` processes only files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.sources.tables import TripData
from tripflow.storage import new_folder_path
from tripflow.streaming import clusters, records, reports


def _prepare_stream(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[TripData, str]:
    return TripData(spark, data_dir), output or new_folder_path(spark, "stream")


def stream_enrich_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich incoming trips with zones and daypart, appending each exactly once."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return records.build_trip_enrichment_job(
        data.arriving_trips, data.zones, output_dir
    ).catch_up()


def stream_distinct_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming trips so that each record is stored once."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return records.build_trip_deduplication_job(
        data.arriving_trips, output_dir
    ).catch_up()


def stream_route_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly route report as trips arrive."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return reports.route_stats(data.arriving_trips, data.zones, output_dir).catch_up()


def stream_daypart_leaders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the ten busiest pickup zones per month and daypart."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return reports.build_daypart_top_zones_job(
        data.arriving_trips, data.zones, output_dir
    ).catch_up()


def stream_extreme_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each month's ten longest and ten most expensive trips."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return reports.build_top_trips_job(
        data.arriving_trips, data.zones, output_dir
    ).catch_up()


def stream_pickup_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count pickups per location in 1-hour windows with a 30-minute slide, including late data."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return reports.build_pickup_windows_job(data.arriving_trips, output_dir).catch_up()


def stream_month_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the pickup report from partial and out-of-order monthly deliveries."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return reports.build_latest_delivery_pickups_job(
        data.arriving_deliveries, data.zones, output_dir
    ).catch_up()


def stream_cluster_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None, month: int = 1
) -> DataFrame:
    """Score delivered trips with a model fitted on an earlier ``month`` and track cluster sizes."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    training_trips = data.trips.filter(col("month") == month)
    return clusters.build_cluster_scoring_job(
        data.arriving_deliveries, training_trips, output_dir
    ).catch_up()


def stream_cluster_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update three trip cluster centroids, decaying the weight of older months."""
    data, output_dir = _prepare_stream(spark, data_dir, output)
    return clusters.build_cluster_update_job(data.arriving_trips, output_dir).catch_up()
