"""Data quality queries for trips, the zone lookup and new deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.ingest import clean_route_report
from tripflow.operators import deliveries, fares, lookup, quality
from tripflow.sources.tables import TripData
from tripflow.storage import new_folder_path


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the trips that fail each of eight data quality rules."""
    return quality.trip_quality_report(TripData(spark, data_dir).raw_trips)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records within and across months."""
    return quality.duplicate_trips(TripData(spark, data_dir).raw_trips)


def stray_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file months with pickup months to detect late-arriving rows and bad timestamps."""
    return quality.stray_month_trips(TripData(spark, data_dir).raw_trips)


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the zone lookup against the trips for missing IDs, unused zones and duplicate names."""
    data = TripData(spark, data_dir)
    return lookup.zone_lookup_coverage(data.trips, data.zones)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff delivered months against existing trips per pickup location, before merging."""
    data = TripData(spark, data_dir)
    return deliveries.delivery_diff(data.raw_trips, data.deliveries)


def delivery_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the updates that a corrected month makes to existing trips."""
    data = TripData(spark, data_dir)
    return deliveries.delivery_edits(data.raw_trips, data.deliveries)


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds with their original charges to find unmatched refunds."""
    return quality.refund_reconciliation(TripData(spark, data_dir).raw_trips)


def clean_route_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report cleaned and raw route statistics side by side, and quarantine invalid trips."""
    data = TripData(spark, data_dir)
    return clean_route_report(
        data.trips, data.zones, output or new_folder_path(spark, "cleaning")
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their route."""
    return fares.route_fare_outliers(TripData(spark, data_dir).trips)
