"""Queries for route metrics and each month's longest and most expensive trips."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import extremes, presentation, routes, timing
from tripflow.sources.reports import export_report
from tripflow.sources.tables import TripData
from tripflow.storage import materialize

_BY_RANK = ("month", "rank")


def _load_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripData(spark, data_dir)
    return routes.route_stats(data.trips, data.zones)


def route_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the trip count and mean fare per month and zone pair."""
    return export_report(_load_route_stats(spark, data_dir), output, "routes")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and zone pair."""
    data = TripData(spark, data_dir)
    return routes.route_counts(data.trips, data.zones)


def route_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean total fare per month and zone pair."""
    data = TripData(spark, data_dir)
    return routes.route_avg_fare(data.trips, data.zones)


def route_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum trip distance per month and zone pair."""
    data = TripData(spark, data_dir)
    return routes.route_max_distance(data.trips, data.zones)


def join_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join route counts to maximum distances; routes with a null zone name don't match."""
    data = TripData(spark, data_dir)
    metrics = materialize(routes.route_counts_and_distances(data.trips, data.zones))
    return routes.join_route_metrics(
        metrics.drop("max_distance"), metrics.drop("count")
    )


def top_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each month's 50 busiest routes between known zones, with fare and volume tier."""
    report = presentation.published_routes(_load_route_stats(spark, data_dir))
    return export_report(report, output, "top_routes", _BY_RANK, "by_month")


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destinations per month and pickup zone, with share and mean fare."""
    return routes.top_destinations(_load_route_stats(spark, data_dir))


def route_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes and trips in each of the three volume tiers to show traffic concentration."""
    return routes.route_tier_summary(_load_route_stats(spark, data_dir))


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's trip count and mean fare with the previous month."""
    return routes.route_month_over_month(_load_route_stats(spark, data_dir))


def borough_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up route stats by borough pair, with origin and month subtotals and a grand total."""
    data = TripData(spark, data_dir)
    return routes.borough_flow_rollup(data.trips, data.zones)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel time per zone pair and daypart."""
    data = TripData(spark, data_dir)
    return timing.route_travel_times(data.trips, data.zones)


def longest_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each month's ten longest trips with their zones."""
    data = TripData(spark, data_dir)
    report = extremes.longest_trips(data.trips, data.zones)
    return export_report(report, output, "longest_trips", _BY_RANK, "one_file")


def priciest_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each month's ten most expensive trips with their zones."""
    data = TripData(spark, data_dir)
    report = extremes.priciest_trips(data.trips, data.zones)
    return export_report(report, output, "priciest_trips", _BY_RANK, "one_file")
