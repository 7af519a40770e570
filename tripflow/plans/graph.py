"""Queries on the trip graph for a single ``month`` or, by default, all months combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.graph import communities, components, pagerank, paths, trip_graph
from tripflow.jobs.month_graph import export_month_graph
from tripflow.operators.fares import typical_fares
from tripflow.sources.reports import export_report
from tripflow.sources.tables import TripData
from tripflow.storage import materialize, new_folder_path

Month = int | None


def _load_trips(spark: SparkSession, data_dir: str, month: Month) -> DataFrame:
    trips = TripData(spark, data_dir).trips
    return trips if month is None else trips.filter(col("month") == month)


def _load_trips_and_zones(
    spark: SparkSession, data_dir: str, month: Month
) -> tuple[DataFrame, DataFrame]:
    return _load_trips(spark, data_dir, month), TripData(spark, data_dir).zones


def _load_known_edges(spark: SparkSession, data_dir: str, month: Month) -> DataFrame:
    return trip_graph.known_zone_edges(*_load_trips_and_zones(spark, data_dir, month))


def month_graph_job(
    spark: SparkSession, data_dir: str, output: str | None = None, month: int = 1
) -> DataFrame:
    """Export one month's graph by zone name and by ID; return vertex degrees and trip counts."""
    data = TripData(spark, data_dir)
    return export_month_graph(
        data.trips, data.zones, output or new_folder_path(spark, "graph"), month
    )


def zone_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None, month: Month = None
) -> DataFrame:
    """Export the distinct zone names across pickups and dropoffs."""
    # Materialize instead of reading back: a single-column CSV can't distinguish "" from null.
    vertices = materialize(
        trip_graph.zone_vertices(*_load_trips_and_zones(spark, data_dir, month))
    )
    export_report(vertices, output, "zones")
    return vertices


def zone_edges(
    spark: SparkSession, data_dir: str, output: str | None = None, month: Month = None
) -> DataFrame:
    """Export trip counts per directed pair of zone names."""
    return export_report(
        trip_graph.weighted_edges(*_load_trips_and_zones(spark, data_dir, month)),
        output,
        "edges",
    )


def location_vertices(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Return the distinct trip location IDs, each flagged as an origin, a destination or both."""
    return trip_graph.location_vertices(_load_trips(spark, data_dir, month))


def trip_edges(spark: SparkSession, data_dir: str, month: Month = None) -> DataFrame:
    """Return one directed edge between location IDs per trip."""
    return trip_graph.trip_edges(_load_trips(spark, data_dir, month))


def location_graph_job(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Build and validate the location ID graph, count parallel edges and label their endpoints."""
    trips, zones = _load_trips_and_zones(spark, data_dir, month)
    edge_counts = trip_graph.validated_edge_multiplicity(
        trip_graph.build_trip_graph(trips), trips
    )
    return trip_graph.label_edges(edge_counts, zones)


def distinct_endpoints(
    spark: SparkSession, data_dir: str, role: str = "origin", month: Month = None
) -> DataFrame:
    """Return the distinct pickup zones, or dropoff zones if ``role`` is 'destination'."""
    trips, zones = _load_trips_and_zones(spark, data_dir, month)
    return trip_graph.distinct_endpoints(trips, role, zones)


def endpoint_counts(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Count distinct origins, distinct destinations and their unions, by ID and by zone name."""
    return trip_graph.endpoint_counts(*_load_trips_and_zones(spark, data_dir, month))


def graph_size(spark: SparkSession, data_dir: str, month: Month = None) -> DataFrame:
    """Return monthly vertex, edge and trip counts to reconcile the graph with its source."""
    return trip_graph.graph_size(_load_trips(spark, data_dir, month))


def zone_pagerank(spark: SparkSession, data_dir: str, month: Month = None) -> DataFrame:
    """Rank zones by PageRank, with edges weighted by trip count."""
    return pagerank.pagerank(_load_known_edges(spark, data_dir, month))


def dominant_flow_regions(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Link each zone to its top destination and return the connected components as regions."""
    return components.dominant_flow_regions(_load_known_edges(spark, data_dir, month))


def zone_strong_components(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Find the strongly connected components of the zone graph, using only major routes."""
    return components.circulation_groups(_load_known_edges(spark, data_dir, month))


def zone_communities(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Detect communities of zones with more trips between them than their volumes predict."""
    return communities.zone_communities(_load_known_edges(spark, data_dir, month))


def cheapest_connections(
    spark: SparkSession, data_dir: str, month: Month = None
) -> DataFrame:
    """Find shortest paths weighted by typical fare, including zone pairs with no direct trip."""
    return paths.cheapest_connections(
        typical_fares(*_load_trips_and_zones(spark, data_dir, month))
    )
