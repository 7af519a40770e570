"""Build and export the seven reports from monthly trip files and the zone lookup."""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripflow.concurrency import run_concurrently
from tripflow.graph.trip_graph import get_endpoint_zones
from tripflow.operators.demand import pickups_by_daypart
from tripflow.operators.extremes import top_trips_by_measure, select_measure_report
from tripflow.operators.prepare import canonical_trips, tag_month
from tripflow.operators.ranking import sort_by_volume
from tripflow.operators.routes import route_stats
from tripflow.sources.lines import Paths
from tripflow.sources.reports import ReportFolder
from tripflow.sources.trip_files import read_trips
from tripflow.sources.zone_files import read_zones
from tripflow.storage import materialize, release

_TRIP_ENDPOINTS_SCHEMA = "pu_zone string, do_zone string"

# Output schemas of the reports that cover all months.
MONTHLY_SCHEMAS = {
    "routes": "src string, dst string, count bigint, month int, avg_fare double",
    "pickups_by_zone": "pu_zone string, month int, count bigint, position int",
    "pickups_by_daypart": "daypart string, pu_zone string, month int, count bigint, position int",
    "longest_trips": f"{_TRIP_ENDPOINTS_SCHEMA}, max_distance double, month int, rank int",
    "priciest_trips": f"{_TRIP_ENDPOINTS_SCHEMA}, max_fare double, month int, rank int",
}

# The column summed for each report's control total.
_CONTROL_TOTAL_COLUMNS = {
    "routes": "count",
    "pickups_by_zone": "count",
    "pickups_by_daypart": "count",
    "longest_trips": "max_distance",
    "priciest_trips": "max_fare",
    "edges": "weight",
}


def run_monthly_reports(
    spark: SparkSession,
    trip_files: Mapping[int, Paths],
    zone_file: str,
    output: str,
    graph_month: int = 1,
) -> DataFrame:
    """Read the monthly trip CSVs and the zone lookup CSV, then run :func:`write_all_reports`."""
    raw = read_trips(spark, trip_files)
    zones = read_zones(spark, zone_file)
    return write_all_reports(raw, zones, output, graph_month)


def write_all_reports(
    raw: DataFrame, zones: DataFrame, output: str, graph_month: int = 1
) -> DataFrame:
    """Save the five monthly reports and one month's zone graph, overwriting any previous output.

    Returns :func:`compute_control_totals` for the saved reports. The required columns of ``raw``
    are materialized once, because parsing text costs more than all the reports combined.
    """
    folder = ReportFolder(raw.sparkSession, output, replace=True)
    required_columns = [
        "month",
        "src_id",
        "dst_id",
        "pickup_ts",
        "distance",
        "total_fare",
    ]
    trips = materialize(canonical_trips(raw).select(*required_columns))
    saved = write_monthly_reports(trips, zones, folder)
    release(trips)

    routes = saved["routes"].filter(col("month") == graph_month)
    edges = folder.save(
        "edges", routes.select("src", "dst", col("count").alias("weight"))
    )
    vertices = folder.save("zones", get_endpoint_zones(edges))
    saved |= {
        "edges": tag_month(edges, graph_month),
        "zones": tag_month(vertices, graph_month),
    }
    return compute_control_totals(saved, _CONTROL_TOTAL_COLUMNS).drop("header")


def write_monthly_reports(
    trips: DataFrame, zones: DataFrame, folder: ReportFolder
) -> dict[str, DataFrame]:
    """Write the reports in :data:`MONTHLY_SCHEMAS` and return the saved DataFrames by name."""

    def write_pickup_reports() -> dict[str, DataFrame]:
        by_daypart = sort_by_volume(pickups_by_daypart(trips, zones))
        by_daypart = folder.save("pickups_by_daypart", by_daypart)
        counts = by_daypart.groupBy("pu_zone", "month").agg(
            F.sum("count").alias("count")
        )
        by_zone = folder.save("pickups_by_zone", sort_by_volume(counts))
        return {"pickups_by_daypart": by_daypart, "pickups_by_zone": by_zone}

    def write_top_trip_reports() -> dict[str, DataFrame]:
        top_trips = materialize(top_trips_by_measure(trips, zones))
        measures = {"longest_trips": "distance", "priciest_trips": "fare"}
        save = partial(folder.save, order=["month", "rank"], layout="one_file")
        save_tasks = (
            partial(save, name, select_measure_report(top_trips, measure))
            for name, measure in measures.items()
        )
        saved = dict(zip(measures, run_concurrently(folder.spark, save_tasks)))
        release(top_trips)
        return saved

    tasks = [
        write_top_trip_reports,
        write_pickup_reports,
        lambda: {"routes": folder.save("routes", route_stats(trips, zones))},
    ]
    return dict(ChainMap(*run_concurrently(folder.spark, tasks)))


def compute_control_totals(
    reports: Mapping[str, DataFrame], total_columns: Mapping[str, str]
) -> DataFrame:
    """Return the ``header``, ``row_count`` and control ``total`` per ``report`` and month."""
    projections = [
        report.select(
            lit(name).alias("report"),
            "month",
            lit(",".join(report.columns)).alias("header"),
            (col(total_columns[name]) if name in total_columns else lit(None))
            .cast("double")
            .alias("value"),
        )
        for name, report in reports.items()
    ]
    return (
        reduce(DataFrame.union, projections)
        .groupBy("report", "month", "header")
        .agg(count("*").alias("row_count"), F.sum("value").alias("total"))
    )
