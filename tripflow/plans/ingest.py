"""Queries that ingest trip files and the zone lookup, and build the analysis table."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs import ingest
from tripflow.operators import enrich, lookup
from tripflow.sources import trip_files, zone_files
from tripflow.sources.tables import TripData
from tripflow.storage import new_folder_path

_ANALYSIS_TABLE = """
    month src_id dst_id pu_location_id pu_borough pu_zone do_location_id do_borough do_zone
    passenger_count distance rate_code_id payment_type fare extra mta_tax tip toll total_fare
    pu_date pu_time do_date do_time pu_hour pu_hour_text daypart
""".split()


def ingest_trip_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load trip files with differing headers into one typed table, partitioned by month."""
    lines = TripData(spark, data_dir).trip_lines
    ingested_trips = ingest.ingest_trips(
        lines, output or new_folder_path(spark, "ingest")
    )
    return ingested_trips.withColumnRenamed("file_month", "month")


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quoted zone lookup CSV into a typed table with one row per location."""
    return zone_files.parse_zone_lines(TripData(spark, data_dir).zone_lines)


def trip_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip file's schema from all its lines to detect schema drift before loading."""
    return trip_files.infer_file_schemas(TripData(spark, data_dir).trip_lines)


def trip_line_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with a failure reason so nulls from parsing can be traced."""
    lines = TripData(spark, data_dir).trip_lines
    return ingest.quarantine_malformed_lines(
        lines, output or new_folder_path(spark, "faults")
    )


def zone_lookup_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a new version of the zone lookup and count the trips affected by each change."""
    data = TripData(spark, data_dir)
    zone_updates = zone_files.parse_zone_lines(data.zone_lines)
    merged_zones = ingest.merge_zone_lookup(
        data.zones, zone_updates, output or new_folder_path(spark, "lookup")
    )
    return lookup.with_trip_counts(merged_zones, data.trips)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: trips with pickup and dropoff zones, dates, times and daypart."""
    data = TripData(spark, data_dir)
    return enrich.enrich_trips(data.trips, data.zones).select(*_ANALYSIS_TABLE)
