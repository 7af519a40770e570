"""Queries that prepare route data for flow diagrams."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import flows, leaderboards, routes
from tripflow.sources.tables import TripData


def _load_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripData(spark, data_dir)
    return routes.route_counts(data.trips, data.zones)


def _load_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes(_load_route_counts(spark, data_dir))


def flow_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a vertex index and volume tier to the zones in each month's 50 busiest routes."""
    return flows.flow_vertices(_load_top_routes(spark, data_dir))


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a square, zero-filled matrix of each month's top 50 routes, destinations as rows."""
    return flows.flow_matrix(_load_top_routes(spark, data_dir))


def full_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each month's full origin-destination matrix in wide format, origins as rows."""
    return flows.wide_flow_matrix(_load_route_counts(spark, data_dir))


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each zone's inflow and outflow over the 50 busiest routes and flag zones to label."""
    totals = flows.flow_totals(_load_top_routes(spark, data_dir))
    return leaderboards.flag_major_zones(totals, "inflow", leaderboards.MAJOR_INFLOW)


def major_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones whose monthly inflow over all known routes exceeds the labeling threshold."""
    totals = flows.flow_totals(routes.known_routes(_load_route_counts(spark, data_dir)))
    return leaderboards.filter_major_zones(totals, "inflow", leaderboards.MAJOR_INFLOW)


def reciprocal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of the 50 busiest routes with its reverse and identify the busier direction."""
    return flows.reciprocal_flows(_load_top_routes(spark, data_dir))
