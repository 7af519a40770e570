"""Queries that run an end-to-end job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs import curate, monthly_reports, publish
from tripflow.jobs.route_history import RouteHistory
from tripflow.operators import routes
from tripflow.operators.prepare import canonical_trips
from tripflow.sources.reports import ReportFolder, export_report
from tripflow.sources.tables import TripData
from tripflow.sources.trip_files import parse_trip_lines
from tripflow.sources.zone_files import parse_zone_lines
from tripflow.storage import new_folder_path


def monthly_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all seven reports from the trip and zone lookup files; return their totals."""
    data = TripData(spark, data_dir)
    raw_trips = parse_trip_lines(data.trip_lines)
    zones = parse_zone_lines(data.zone_lines)
    return monthly_reports.write_all_reports(
        raw_trips, zones, output or new_folder_path(spark, "reports")
    )


def publish_site_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly reports and build chart datasets from them; return the published totals."""
    data = TripData(spark, data_dir)
    output = output or new_folder_path(spark, "site")
    reports = ReportFolder(spark, f"{output}/reports")
    monthly_reports.write_monthly_reports(data.trips, data.zones, reports)
    return publish.publish_site_data(spark, reports.path, f"{output}/site")


def route_report_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the route report from raw CSV files, masking fares where either zone name is null."""
    data = TripData(spark, data_dir)
    trips = canonical_trips(parse_trip_lines(data.trip_lines))
    report = routes.route_stats(trips, parse_zone_lines(data.zone_lines))
    return export_report(routes.mask_unnamed_route_fares(report), output, "routes")


def report_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the route report as one CSV dataset per month and read it back losslessly."""
    data = TripData(spark, data_dir)
    return export_report(
        routes.route_stats(data.trips, data.zones), output, "routes", layout="by_month"
    )


def merge_month_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the route report, then upsert new and corrected months."""
    data = TripData(spark, data_dir)
    history = RouteHistory(spark, output or new_folder_path(spark, "history"))
    history.load_trips(data.trips, data.zones)
    history.merge(data.deliveries, data.zones)
    return history.read()


def curate_trips_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a curated table from raw trips and deliveries, with an audit of all rejected rows."""
    data = TripData(spark, data_dir)
    output = output or new_folder_path(spark, "curated")
    return curate.curate_trips(data.raw_trips, data.deliveries, output)
