"""Weighted PageRank by power iteration."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

log = logging.getLogger(__name__)

_STEPS_PER_CHECK = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``zone`` from weighted ``edges``.

    With probability ``damping`` the random walk follows an edge in proportion to its weight;
    otherwise, and always from a dangling vertex, it teleports to a random zone. Iteration stops
    when the L1 change in scores is below ``tolerance``.

    Dangling vertices link to a virtual hub (the null zone), which links uniformly to all zones and
    is dropped from the result. This gives the same scores without a global sum per iteration, so
    several iterations fit into one Spark query.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1.")
    edges = materialize(edges)
    zones, zone_metrics = materialize_with_metrics(
        edges.select(posexplode(array("src", "dst")).alias("side", "zone"))
        .groupBy("zone")
        .agg((F.min("side") == 1).alias("dead_end")),
        zones=count("*"),
    )
    uniform_prob = 1 / max(zone_metrics["zones"], 1)
    materialized_transitions = materialize(
        _build_transitions(edges, zones, uniform_prob)
    )
    transitions = broadcast_if_small(materialized_transitions)

    zone = col("zone")
    score = col("score")
    dst = col("dst")
    teleport_prob = when(dst.isNotNull(), (1 - damping) * uniform_prob).otherwise(0.0)
    new_score = (F.sum(score * col("chance")) * damping + teleport_prob).alias("score")
    previous_score = F.max(when(zone.eqNullSafe(dst), score)).alias("before")
    join_condition = zone.eqNullSafe(col("src"))

    scores = zones.select(zone, lit(uniform_prob).alias("score"))
    while True:
        stale_scores = scores
        for _ in range(_STEPS_PER_CHECK):
            updated = (
                scores.join(transitions, join_condition)
                .groupBy(dst)
                .agg(new_score, previous_score)
            )
            scores = updated.withColumnRenamed("dst", "zone")
        scores, metrics = materialize_with_metrics(
            scores,
            change=F.sum(F.abs(score - col("before"))),
            on_zones=F.sum(when(zone.isNotNull(), score)),
        )
        release(stale_scores)
        log.info("PageRank scores last changed by %s", metrics["change"])
        if (metrics["change"] or 0) < tolerance:
            release(edges, zones, materialized_transitions)
            normalized_score = score / (metrics["on_zones"] or 1)
            return scores.filter(zone.isNotNull()).select(
                zone, normalized_score.alias("score")
            )


def _build_transitions(
    edges: DataFrame, zones: DataFrame, uniform_prob: float
) -> DataFrame:
    """Build the transition probability table (``src``, ``dst``, ``chance``).

    Zero-probability self-loops give each iteration access to a zone's previous score.
    """
    hub = lit(None).cast("string")
    zero_prob = lit(0.0)
    edge_prob = col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    return (
        edges.select("src", "dst", edge_prob.alias("chance"))
        .union(zones.filter("dead_end").select("zone", hub, lit(1.0)))
        .union(zones.select(hub, "zone", lit(uniform_prob)))
        .union(zones.select("zone", "zone", zero_prob))
        .union(zones.sparkSession.range(1, numPartitions=1).select(hub, hub, zero_prob))
    )
