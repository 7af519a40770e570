"""Connected components of the zone graph, computed by minimum-label propagation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    md5,
    substring,
    when,
)

from tripflow.graph.trip_graph import get_endpoint_zones
from tripflow.operators.ranking import build_descending_order, top_k
from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

_STEPS_PER_CHECK = 4


def dominant_flow_regions(edges: DataFrame) -> DataFrame:
    """Group zones into regions by linking each zone to its top destination, ``main_dst``."""
    edges = materialize(edges)
    outgoing = edges.filter(col("src") != col("dst"))
    top_edges = top_k(
        outgoing, 1, build_descending_order("weight", "dst"), ["src"]
    ).select("src", "dst")
    regions = connected_components(get_endpoint_zones(edges), top_edges).toDF(
        "zone", "region", "region_size"
    )
    return regions.join(top_edges.toDF("zone", "main_dst"), "zone", "left").select(
        "zone", "main_dst", "region", "region_size"
    )


def circulation_groups(edges: DataFrame, outflow_divisor: int = 20) -> DataFrame:
    """Run :func:`strongly_connected_components` on the major edges.

    An edge is major if it carries at least 1/``outflow_divisor`` of its source zone's outflow.
    """
    edges = materialize(edges)
    outflow = F.sum("weight").over(Window.partitionBy("src"))
    major_edges = edges.withColumn(
        "major", col("weight") * outflow_divisor >= outflow
    ).filter("major")
    return strongly_connected_components(get_endpoint_zones(edges), major_edges)


def connected_components(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each zone's weakly connected ``component`` and the component's size.

    A component is identified by its minimum zone name.
    """
    keyed_edges = _links(edges)
    undirected = keyed_edges.union(keyed_edges.select("dst", "src")).withColumn(
        "forward", lit(True)
    )
    return _name_components(zones, [_propagate_min_labels(undirected)])


def strongly_connected_components(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each zone's strongly connected ``component`` and the component's size.

    A component is identified by its minimum zone name.

    Each zone gets a forward label (the minimum it can reach) and a backward label (the minimum that
    can reach it). If they match, the zone belongs to that label's component. An edge cannot be on a
    cycle if its endpoints have different label pairs, or if it has no predecessor or no successor.
    Such edges are pruned before the next iteration.
    """
    forward = col("forward")
    label = col("label")
    label_pair = col("marks")
    forward_label = F.max(when(forward, label))
    backward_label = F.max(when(~forward, label))
    active_edges = materialized = materialize(_links(edges))
    assignments = []
    while True:
        has_incoming = active_edges.select("dst").distinct()
        has_outgoing = active_edges.select("src").distinct()
        trimmed = active_edges.join(has_incoming.toDF("src"), "src").join(
            has_outgoing.toDF("dst"), "dst"
        )
        active_edges, metrics = materialize_with_metrics(
            trimmed.select("src", "dst"), links=count("*")
        )
        release(materialized)
        materialized = active_edges
        if not metrics["links"]:
            release(materialized)
            return _name_components(zones, assignments)
        reversed_edges = active_edges.select("dst", "src", lit(False))
        labels = _propagate_min_labels(
            active_edges.withColumn("forward", lit(True)).union(reversed_edges)
        )
        labelled = labels.groupBy("key").agg(
            array(forward_label, backward_label).alias("marks")
        )
        assignments.append(
            labelled.filter(label_pair[0] == label_pair[1]).withColumn(
                "label", label_pair[0]
            )
        )
        unassigned = labelled.filter(label_pair[0] != label_pair[1])
        active_edges = (
            active_edges.join(unassigned.toDF("src", "marks"), "src")
            .join(unassigned.toDF("dst", "marks"), ["dst", "marks"])
            .select("src", "dst")
        )


def _hash_prefixed_key(zone_column: str) -> Column:
    """Prefix a zone name with its hash. Name-ordered labels converge slowly on a sorted chain."""
    return concat(substring(md5(zone_column), 1, 8), col(zone_column))


def _links(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.select(
        _hash_prefixed_key("src").alias("src"), _hash_prefixed_key("dst").alias("dst")
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return the minimum reachable key as ``label``, per ``key`` and ``forward`` value.

    A zone can reach everything its label can reach, so labels are added as shortcut edges. A long
    path therefore converges in far fewer iterations than it has edges.
    """
    self_label = when(col("src") == col("key"), col("label"))
    new_label = F.min("label").alias("label")
    previous_label = F.min(self_label).alias("before")
    # Add self-loops so that each zone's current label remains a candidate.
    vertices = edges.select(
        "forward", explode(array("src", "dst")).alias("src")
    ).distinct()
    self_loops = vertices.withColumn("key", col("src"))
    edges = materialize(self_loops.union(edges.select("forward", "src", "dst")))
    labels = (
        edges.groupBy("forward", "src")
        .agg(F.min("key"))
        .toDF("forward", "key", "label")
    )
    adjacency = edges
    while True:
        adjacency = broadcast_if_small(adjacency)
        stale_labels = labels
        for _ in range(_STEPS_PER_CHECK):
            candidates = labels.join(adjacency, ["forward", "key"]).groupBy(
                "forward", "src"
            )
            labels = candidates.agg(new_label, previous_label).withColumnRenamed(
                "src", "key"
            )
        labels, metrics = materialize_with_metrics(
            labels, changed=count_if(col("label") != col("before"))
        )
        release(stale_labels)
        if not metrics["changed"]:
            release(edges)
            return labels
        adjacency = edges.union(labels.select("forward", "key", "label"))


def _name_components(zones: DataFrame, assignments: Sequence[DataFrame]) -> DataFrame:
    """Derive component names and sizes from ``label``. Unlabelled zones become singletons."""
    members = zones.select(
        "zone",
        _hash_prefixed_key("zone").alias("key"),
        _hash_prefixed_key("zone").alias("label"),
    )
    if assignments:
        labels = reduce(
            DataFrame.union, (df.select("key", "label") for df in assignments)
        )
        labelled = members.drop("label").join(labels, "key", "left")
        members = labelled.withColumn("label", coalesce("label", "key"))
    components = members.groupBy("label").agg(
        F.min("zone").alias("component"), count("*").alias("component_size")
    )
    return members.join(components, "label").select(
        "zone", "component", "component_size"
    )
