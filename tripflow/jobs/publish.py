"""Publish the saved monthly reports as small CSV datasets for charts and tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.concurrency import run_concurrently
from tripflow.jobs.monthly_reports import MONTHLY_SCHEMAS, compute_control_totals
from tripflow.operators.leaderboards import top_pickup_zones, top_zones_by_daypart
from tripflow.operators.presentation import published_routes, apply_report_headers
from tripflow.sources.reports import ReportFolder

# These datasets are displayed one month at a time, so each month is written separately.
_MONTHLY_DATASETS = ("routes", "zones")

# The published column summed for each dataset's control total.
_CONTROL_TOTAL_COLUMNS = {
    "routes": "count",
    "zones": "count",
    "dayparts": "count",
    "longest": "Distance",
    "priciest": "Total Fare",
}


def publish_site_data(spark: SparkSession, reports_path: str, output: str) -> DataFrame:
    """Publish the reports in ``reports_path`` as five datasets in ``output``, in rank order.

    Does not read trip data or overwrite existing datasets, so publish each version to a new folder.
    Returns the control totals of the published files.
    """
    source = ReportFolder(spark, reports_path)
    site = ReportFolder(spark, output)
    reports = {
        name: source.load(name, schema) for name, schema in MONTHLY_SCHEMAS.items()
    }
    datasets = {
        "routes": published_routes(reports["routes"]),
        "zones": top_pickup_zones(reports["pickups_by_zone"]),
        "dayparts": top_zones_by_daypart(reports["pickups_by_daypart"]),
        "longest": reports["longest_trips"],
        "priciest": reports["priciest_trips"],
    }

    def publish(name: str) -> DataFrame:
        sort_columns = [
            column
            for column in ("daypart", "month", "rank")
            if column in datasets[name].columns
        ]
        layout = "by_month" if name in _MONTHLY_DATASETS else "one_file"
        return site.save(
            name, apply_report_headers(datasets[name], name), sort_columns, layout
        )

    published = run_concurrently(spark, (partial(publish, name) for name in datasets))
    totals = compute_control_totals(
        dict(zip(datasets, published)), _CONTROL_TOTAL_COLUMNS
    )
    return totals.withColumnRenamed("report", "dataset")
