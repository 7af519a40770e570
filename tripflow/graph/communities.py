"""Zone community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

In each sweep, every node finds the neighbouring community with the highest modularity gain. It
always moves if that community is larger than its own, and otherwise moves with a fixed probability
to prevent neighbours from oscillating. When modularity stops improving, the communities become the
nodes of the next level. Multiple trials run in the same Spark jobs, keyed by a ``trial`` column,
and the trial with the highest modularity is returned.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripflow.functions.numbers import zero_if_null
from tripflow.graph.trip_graph import get_endpoint_zones
from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

_MOVES_TO_SMALLER_PERCENT = 30
# Simultaneous moves can undo each other, so one sweep without a gain doesn't end a level.
_MAX_SWEEPS_WITHOUT_GAIN = 6


def zone_communities(
    edges: DataFrame, num_trials: int = 6, tolerance: float = 0.003, seed: int = 1
) -> DataFrame:
    """Return the ``community`` of each ``zone`` and the overall ``modularity``.

    Each community is labelled with its minimum ``zone`` value. Edge direction and self-loops are
    ignored. The search stops when the total estimated modularity gain is within ``tolerance``.
    """
    edges, metrics = materialize_with_metrics(
        edges.filter(col("src") != col("dst")), weight=F.sum("weight")
    )
    total_degree = 2.0 * (metrics["weight"] or 1)
    trial_col = explode(lit(list(range(num_trials)))).alias("trial")
    hashed_edges = edges.select(
        xxhash64("src").alias("a"), xxhash64("dst").alias("b"), "weight"
    )
    level_edges = _merge_edges(
        hashed_edges.union(hashed_edges.select("b", "a", "weight")).select(
            trial_col, "*"
        )
    )
    membership = get_endpoint_zones(edges).select(
        trial_col, "zone", xxhash64("zone").alias("node")
    )

    while (
        assignments := _move_nodes(
            level_edges, total_degree, tolerance * num_trials, seed
        )
    ) is not None:
        level_edges, previous_edges = (
            _merge_edges(
                _relabel(_relabel(level_edges, assignments, "a"), assignments, "b")
            ),
            level_edges,
        )
        release(previous_edges)
        membership = _relabel(membership, assignments, "node")
        seed += 1

    modularity_term = col("weight") / total_degree - (col("degree") / total_degree) ** 2
    scores = (
        level_edges.filter(col("a") == col("b"))
        .groupBy("trial")
        .agg(F.sum(modularity_term).alias("q"))
    )
    best_trial, modularity = scores.orderBy(desc("q"), "trial").first() or (0, 0.0)
    release(level_edges)
    best_membership = membership.filter(col("trial") == best_trial)
    labels = best_membership.groupBy("node").agg(F.min("zone").alias("community"))
    labelled_zones = best_membership.join(labels, "node")
    return labelled_zones.select(
        "zone", "community", lit(modularity).alias("modularity")
    )


def _merge_edges(edges: DataFrame) -> DataFrame:
    """Sum weights per trial and node pair, adding self-loops and the ``degree`` of node ``a``."""
    edges = edges.select("trial", "a", "b", "weight")
    return materialize(
        edges.union(edges.select("trial", "a", "a", lit(0)))
        .groupBy("trial", "a", "b")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .withColumn("degree", F.sum("weight").over(Window.partitionBy("trial", "a")))
    )


def _relabel(df: DataFrame, assignments: DataFrame, node_col: str) -> DataFrame:
    """Replace each node ID in ``node_col`` with its assigned community."""
    mapping = assignments.select("trial", col("node").alias(node_col), "community")
    joined_df = df.join(broadcast_if_small(mapping), ["trial", node_col])
    return joined_df.drop(node_col).withColumnRenamed("community", node_col)


def _move_nodes(
    edges: DataFrame, total_degree: float, tolerance: float, seed: int
) -> DataFrame | None:
    """Return each ``node``'s ``community`` after one Louvain level, or None if nothing improves.

    Sweeps continue while the measured modularity increases. If it plateaus while moves still have
    an estimated gain, the nodes are oscillating, and the best assignment so far is used.
    """
    assignments = edges.filter(col("a") == col("b")).select("trial", "a", "b", "degree")
    assignments = assignments.toDF("trial", "node", "community", "volume")
    # Partition the edges by node once to avoid reshuffling them in every sweep.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    edges_by_node = edges.repartition(num_partitions, "trial", "a").persist()
    try:
        best_assignments, best_sweep, best_score = assignments, 0, float("-inf")
        for sweep in count():
            next_assignments, metrics = materialize_with_metrics(
                _run_sweep(
                    edges_by_node, assignments, total_degree, lit([seed, sweep])
                ),
                gain=zero_if_null(F.sum("gain")),
                standing=zero_if_null(F.sum("standing")),
            )
            if metrics["standing"] > best_score + 1e-12:
                release(best_assignments)
                best_assignments, best_sweep, best_score = (
                    assignments,
                    sweep,
                    metrics["standing"],
                )
            else:
                release(assignments)
            if (
                metrics["gain"] <= tolerance
                or sweep - best_sweep >= _MAX_SWEEPS_WITHOUT_GAIN
            ):
                release(next_assignments)
                return best_assignments if best_sweep else None
            assignments = next_assignments
    finally:
        edges_by_node.unpersist()


def _run_sweep(
    edges: DataFrame, assignments: DataFrame, total_degree: float, sweep_seed: Column
) -> DataFrame:
    """Reassign nodes and estimate the modularity ``gain`` of each node's best move.

    ``standing`` sums to the modularity of ``assignments``, up to a per-level constant. A community's
    ``volume`` is the sum of its nodes' degrees, and ``total_degree`` is the sum over all nodes.
    """
    is_self_loop = col("a") == col("b")
    degree = col("degree")
    volume_without_node = F.max("volume") - when(F.max(is_self_loop), degree).otherwise(
        0
    )
    score = (
        F.sum(when(is_self_loop, 0).otherwise(col("weight")))
        - degree * volume_without_node / total_degree
    )
    candidate = struct("volume", "community")
    neighbours = assignments.select(
        "trial", col("node").alias("b"), "community", "volume"
    )
    best_moves = (
        edges.join(broadcast_if_small(neighbours), ["trial", "b"])
        .groupBy("trial", col("a").alias("node"), "degree", "community")
        .agg(
            score.alias("fit"),
            F.max(is_self_loop).alias("home"),
            F.max("volume").alias("volume"),
        )
        .groupBy("trial", "node", "degree")
        .agg(
            max_by(candidate, struct("fit", "home", "community")).alias("best"),
            max_by(candidate, "home").alias("current"),
            ((F.max("fit") - max_by("fit", "home")) * 2 / total_degree).alias("gain"),
            (max_by("fit", "home") / total_degree).alias("standing"),
        )
    )
    can_move_to_smaller = (
        pmod(F.hash("trial", "node", sweep_seed), lit(100)) < _MOVES_TO_SMALLER_PERCENT
    )
    target = when(can_move_to_smaller, col("best")).otherwise(
        greatest("best", "current")
    )
    volume = F.sum(degree).over(Window.partitionBy("trial", "community"))
    next_assignments = best_moves.withColumn("community", target["community"])
    return next_assignments.select(
        "trial", "node", "community", volume.alias("volume"), "gain", "standing"
    )
