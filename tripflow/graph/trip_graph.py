"""Trips as a directed graph, keyed by location id or zone name. Null counts as one vertex."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
    when,
)

from tripflow.functions.numbers import zero_if_null
from tripflow.operators.enrich import (
    with_dropoff_zone,
    with_pickup_zone,
    with_zone_names,
)
from tripflow.operators.lookup import location_usage
from tripflow.operators.routes import known_routes, with_route_names
from tripflow.storage import materialize_with_metrics


@dataclass(frozen=True)
class TripGraph:
    """A multigraph: ``vertices`` (``id``) and ``edges`` (``src``, ``dst``), one edge per trip."""

    vertices: DataFrame
    edges: DataFrame

    def unpersist(self) -> None:
        """Unpersist a graph that was built with ``cache=True``."""
        self.vertices.unpersist()
        self.edges.unpersist()


def build_trip_graph(trips: DataFrame, cache: bool = False) -> TripGraph:
    """Build the trip graph keyed by location id. Set ``cache`` to persist it for reuse."""
    tables = location_vertices(trips).select("id"), trip_edges(trips)
    return TripGraph(*(table.persist() if cache else table for table in tables))


def trip_edges(trips: DataFrame, *attributes: str) -> DataFrame:
    """Return one edge per trip, from pickup id to drop-off id, with the ``attributes`` columns."""
    return trips.select(
        col("src_id").alias("src"), col("dst_id").alias("dst"), *attributes
    )


def location_vertices(trips: DataFrame) -> DataFrame:
    """Return each location ``id`` in ``trips`` with ``is_origin`` and ``is_destination`` flags."""
    return location_usage(trips).select(
        col("locationid").alias("id"),
        (col("pickups") > 0).alias("is_origin"),
        (col("dropoffs") > 0).alias("is_destination"),
    )


def zone_vertices(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the distinct ``zone`` names across pickups and drop-offs."""
    return _lookup_zone_names(location_vertices(trips), zones)


def distinct_endpoints(
    trips: DataFrame,
    role: Literal["origin", "destination"],
    zones: DataFrame | None = None,
) -> DataFrame:
    """Return distinct origins or destinations as ``id``, or as ``zone`` if a lookup is given."""
    ids = location_vertices(trips).filter(col(f"is_{role}")).select("id")
    return ids if zones is None else _lookup_zone_names(ids, zones)


def _lookup_zone_names(ids: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zone_names(ids, zones, zone="id").select("zone").distinct()


def get_endpoint_zones(edges: DataFrame) -> DataFrame:
    """Return each distinct ``zone`` that is the source or destination of a zone-keyed edge."""
    return edges.select(explode(array("src", "dst")).alias("zone")).distinct()


def endpoint_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count distinct origins and destinations and their bag and set unions, by 'id' and 'zone'."""
    keys = create_map(lit("id"), col("id").cast("string"), lit("zone"), col("zone"))
    roles = (
        with_zone_names(location_vertices(trips), zones, zone="id")
        .select(explode(keys).alias("keyed_by", "key"), "is_origin", "is_destination")
        .groupBy("keyed_by", "key")
        .agg(
            F.max("is_origin").alias("is_origin"),
            F.max("is_destination").alias("is_destination"),
        )
    )
    # Placeholder rows have null roles and aren't counted, but keep both groups for empty input.
    placeholders = trips.sparkSession.sql("VALUES ('id'), ('zone') AS kinds(keyed_by)")
    origins = count_if("is_origin")
    destinations = count_if("is_destination")
    return (
        roles.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("keyed_by")
        .agg(
            origins.alias("origins"),
            destinations.alias("destinations"),
            (origins + destinations).alias("bag_union"),
            count("is_origin").alias("set_union"),
        )
    )


def weighted_edges(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Count trips as ``weight`` per pair of ids, or per pair of zone names if a lookup is given."""
    id_edges = trip_edges(trips).groupBy("src", "dst").agg(count("*").alias("weight"))
    return id_edges if zones is None else to_zone_edges(id_edges, zones)


def to_zone_edges(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Re-key edges from location id to zone name, summing weights for ids that share a name."""
    id_edges = edges.withColumnsRenamed({"src": "src_id", "dst": "dst_id"})
    return (
        with_route_names(id_edges, zones)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def vertex_degrees(edges: DataFrame, vertex_column: str) -> DataFrame:
    """Return unweighted and weighted in- and out-degrees, with each vertex in ``vertex_column``.

    A self-loop counts in both directions.
    """
    is_outgoing = col("side") == 0
    weight = col("weight")
    endpoints = edges.select(
        weight, posexplode(array("src", "dst")).alias("side", vertex_column)
    )
    return endpoints.groupBy(vertex_column).agg(
        count_if(is_outgoing).alias("out_degree"),
        count_if(~is_outgoing).alias("in_degree"),
        F.sum(when(is_outgoing, weight).otherwise(0)).alias("out_trips"),
        F.sum(when(~is_outgoing, weight).otherwise(0)).alias("in_trips"),
    )


def known_zone_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the weighted edges between known zones, used as input to the graph algorithms."""
    return known_routes(weighted_edges(trips, zones))


def edge_multiplicity(graph: TripGraph) -> DataFrame:
    """Collapse parallel edges into one row with their ``count``."""
    return graph.edges.groupBy("src", "dst").count()


def validated_edge_multiplicity(graph: TripGraph, trips: DataFrame) -> DataFrame:
    """Return :func:`edge_multiplicity` after validating that the edge and trip counts match."""
    counts, metrics = materialize_with_metrics(
        edge_multiplicity(graph), edges=zero_if_null(F.sum("count"))
    )
    trip_count = trips.count()
    if metrics["edges"] != trip_count:
        raise ValueError(
            f"The graph has {metrics['edges']} edges for {trip_count} trips."
        )
    return counts


def label_edges(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the lookup's id, borough and zone to both endpoints. Ids sharing a name aren't merged."""
    return with_dropoff_zone(with_pickup_zone(edges, zones, on="src"), zones, on="dst")


def graph_size(trips: DataFrame) -> DataFrame:
    """Count ``vertices``, ``edges``, distinct ``routes`` and ``trips`` per month."""
    is_source = col("side") == 0
    sizes = (
        trip_edges(trips, "month")
        .groupBy("month", "src", "dst")
        .count()
        .select("month", "count", posexplode(array("src", "dst")).alias("side", "id"))
        .groupBy("month", "id")
        .agg(
            F.sum(when(is_source, col("count"))).alias("edges"),
            count_if(is_source).alias("routes"),
        )
        .groupBy("month")
        .agg(
            count("*").alias("vertices"),
            F.sum("edges").alias("edges"),
            F.sum("routes").alias("routes"),
        )
    )
    return sizes.join(trips.groupBy("month").agg(count("*").alias("trips")), "month")
