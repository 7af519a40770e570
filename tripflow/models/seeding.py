"""Initialise k-means centres from all points in a single scan.

Each task samples candidates from its points with k-means|| (Bahmani et al., 2012) and replaces the
points assigned to each candidate with their mean, weighted by their count. These summaries are
merged in the same way (Guha et al., 2003), and weighted k-means on the final summaries gives the
initial centres. Every point contributes, and a significant outlier gets its own candidate with
high probability.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripflow.models import lloyd
from tripflow.shipping import ship_library

_DRAWS = 4
_CANDIDATES_PER_CENTRE_AND_DRAW = 8
_MERGED_AT_ONCE = 64
_ATTEMPTS = 8


def starting_centres(
    points: DataFrame, dimensions: int, k_values: Sequence[int], seed: int
) -> dict[tuple[int, int], np.ndarray]:
    """Return up to k distinct initial centres for each non-empty model and k in ``k_values``."""
    ship_library(points.sparkSession)
    weighted = points.select(
        "model", lit(1.0).alias("weight"), *lloyd.get_coordinate_columns(dimensions)
    )
    summarise = partial(_summarise_partition, k=max(k_values), seed=seed)
    summaries = weighted.mapInArrow(summarise, weighted.schema)
    num_partitions = weighted.rdd.getNumPartitions()
    while num_partitions > _MERGED_AT_ONCE:
        num_partitions = -(-num_partitions // _MERGED_AT_ONCE)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            summarise, weighted.schema
        )
    summary_rows = np.reshape(sorted(summaries.collect()), (-1, 2 + dimensions))
    if not np.isfinite(summary_rows).all():
        raise ValueError(lloyd.NOT_FINITE)
    return {
        (int(model), k): _fit_best_centres(
            summary_rows[summary_rows[:, 0] == model, 1:], k, seed
        )
        for model in np.unique(summary_rows[:, 0])
        for k in k_values
    }


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], k: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one summary of weighted points per model."""
    rng, summaries = np.random.default_rng(seed), {}
    for batch in batches:
        models, *columns = (column.to_numpy() for column in batch.columns)
        rows = np.column_stack(columns)
        for model in np.unique(models).tolist():
            model_summaries = summaries.setdefault(model, [])
            model_summaries.append(_downsample_points(rows[models == model], k, rng))
            if len(model_summaries) == _MERGED_AT_ONCE:
                model_summaries[:] = [
                    _downsample_points(np.vstack(model_summaries), k, rng)
                ]
    for model, model_summaries in summaries.items():
        rows = _downsample_points(np.vstack(model_summaries), k, rng)
        yield pa.record_batch([[model] * len(rows), *rows.T], schema=batch.schema)


def _downsample_points(
    rows: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Downsample weighted points, preserving their total weight and weighted mean."""
    samples_per_draw = _CANDIDATES_PER_CENTRE_AND_DRAW * k
    if not np.isfinite(rows).all():
        return np.full_like(rows[:1], np.nan)
    if len(rows) <= _DRAWS * samples_per_draw:
        return rows
    weights, points = rows[:, 0], rows[:, 1:]
    # Shift the points, since distances computed from dot products lose precision far from zero.
    shifted = points - points[weights.argmax()]
    sq_norms = np.einsum("ij,ij->i", shifted, shifted)
    min_sq_dists, labels = sq_norms, np.zeros(len(rows), np.int64)
    for draw in range(_DRAWS):
        if not (costs := min_sq_dists * weights).any():
            break
        candidates = np.unique(
            rng.choice(len(rows), samples_per_draw, p=costs / costs.sum())
        )
        partial_sq_dists = shifted @ (-2 * shifted[candidates].T) + sq_norms[candidates]
        nearest = partial_sq_dists.argmin(axis=1)
        sq_dists = (partial_sq_dists[np.arange(len(rows)), nearest] + sq_norms).clip(0)
        labels = np.where(
            sq_dists < min_sq_dists, 1 + draw * samples_per_draw + nearest, labels
        )
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    totals = np.bincount(labels, weights)
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * x) for x in points.T]
    )
    return np.column_stack([totals, weighted_sums / np.maximum(totals, 1)[:, None]])[
        totals > 0
    ]


def _fit_best_centres(summary: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means runs seeded with k-means++."""
    weights = summary[:, 0]
    points = summary[:, 1:]
    rng = np.random.default_rng(seed)

    def assign_clusters(centres: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sq_dists = np.array(
            [np.square(points - centre).sum(axis=1) for centre in centres]
        )
        return sq_dists.argmin(axis=0), sq_dists.min(axis=0) * weights

    def run_kmeans() -> tuple[float, list[list[float]]]:
        centres = []
        costs = weights
        previous_cost = np.inf
        while len(centres) < k and costs.any():
            centres.append(rng.choice(points, p=costs / costs.sum()))
            labels, costs = assign_clusters(centres)
        while costs.sum() < previous_cost:
            members = (labels == np.unique(labels)[:, None]) * weights
            centres = members @ points / members.sum(axis=1)[:, None]
            previous_cost = costs.sum()
            labels, costs = assign_clusters(centres)
        return costs.sum(), centres.tolist()

    return np.array(min(run_kmeans() for _ in range(_ATTEMPTS))[1])
