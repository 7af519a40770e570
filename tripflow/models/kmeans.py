"""Euclidean k-means that needs only a few scans of the data.

MLlib's ``KMeans`` caches every trip as a vector, passes over them up to 25 times per model, and
can fail when it finds fewer than k distinct points. Here one scan gives good initial centres (see
:mod:`.seeding`). Lloyd iterations over all points then update them until convergence, usually in
two more scans, and models that are fitted together share every scan.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, lit

from tripflow.functions.literals import array_literal
from tripflow.models import lloyd
from tripflow.models.features import FEATURES
from tripflow.models.seeding import starting_centres

log = logging.getLogger(__name__)

# A model has converged when updating its centres would reduce the cost by at most this fraction.
TOLERANCE = 0.001


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """A k-means model over the columns ``features``, with one row of ``centres`` per cluster.

    A newly fitted model also holds the per-cluster statistics of its training points in ``tally``.
    """

    features: tuple[str, ...]
    centres: np.ndarray
    tally: lloyd.ClusterStats | None = None

    def centres_column(self) -> Column:
        """Return all centres as a literal array of arrays."""
        return array_literal(self.centres.tolist(), "array<array<double>>")

    def centre_column(self) -> Column:
        """Return the centre for each row's ``prediction``."""
        return get(self.centres_column(), "prediction").alias("centre")

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the model as a one-row Parquet table."""
        model_df = spark.range(1, numPartitions=1).select(
            lit(list(self.features)).alias("features"),
            self.centres_column().alias("centres"),
        )
        model_df.write.parquet(path, mode=mode)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by :meth:`save`."""
        reader = spark.read.schema(
            "features array<string>, centres array<array<double>>"
        )
        features, centres = reader.parquet(path).first()
        return cls(tuple(features), np.reshape(centres, (-1, len(features))))


def fit_clusters(
    df: DataFrame, features: Sequence[str] = FEATURES, k: int = 3, seed: int = 1
) -> ClusterModel:
    """Fit ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct points."""
    return fit_cluster_counts(df, features, [k], seed)[k]


def fit_cluster_counts(
    df: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int = 1
) -> dict[int, ClusterModel]:
    """Fit one model per ``k`` in ``k_values``, sharing scans. See :func:`fit_clusters`."""
    points = lloyd.with_coordinates(df, features)
    seed_centres = starting_centres(
        lloyd.replicate_per_model(points, [0]), len(features), k_values, seed
    )
    # Seeding shares one summary across all k. From here on, each k is a separate model with id k.
    initial_centres = {(k, k): centres for (_, k), centres in seed_centres.items()}
    models = _fit_until_converged(
        lloyd.replicate_per_model(points, k_values), features, initial_centres
    )
    return models or dict.fromkeys(k_values, ClusterModel(tuple(features), np.empty(0)))


def fit_clusters_by(
    df: DataFrame, by: str, features: Sequence[str], k: int = 3, seed: int = 1
) -> dict[int, ClusterModel]:
    """Fit one model per value of ``by``, a low-cardinality integer column such as the month."""
    points = lloyd.with_coordinates(df, features).withColumn("model", col(by))
    return _fit_until_converged(
        points, features, starting_centres(points, len(features), [k], seed)
    )


def assign_clusters(model: ClusterModel, df: DataFrame) -> DataFrame:
    """Add the nearest centre's index as ``prediction`` (lowest on ties) and its ``sq_distance``.

    This uses only column expressions, so it also works on streaming DataFrames.
    """
    points = lloyd.replicate_per_model(lloyd.with_coordinates(df, model.features), [0])
    assigned = lloyd.with_nearest_centre(points, {0: model.centres})
    return assigned.select(*df.columns, "prediction", "sq_distance")


def _fit_until_converged(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Mapping[tuple[int, int], np.ndarray],
) -> dict[int, ClusterModel]:
    """Run Lloyd iterations until every model converges, updating the centres at least once.

    ``initial_centres`` is keyed by model id and target number of clusters.
    """
    target_k = {model_id: k for model_id, k in initial_centres}
    pending_centres = {
        model_id: centres for (model_id, _), centres in initial_centres.items()
    }
    converged, has_updated = {}, False
    while pending_centres:
        stats_by_model = lloyd.tally(
            lloyd.with_nearest_centre(points, pending_centres), len(features)
        )
        current_centres = pending_centres
        pending_centres = {}
        for model_id, stats in stats_by_model.items():
            num_missing = target_k[model_id] - len(stats.numbers)
            if num_missing:
                candidates = _find_farthest_points(
                    points, model_id, stats.means, target_k[model_id] + 1
                )
                if len(candidates) <= target_k[model_id]:
                    pending_centres[model_id], target_k[model_id] = candidates, len(
                        candidates
                    )
                else:
                    pending_centres[model_id] = np.vstack(
                        [stats.means, candidates[:num_missing]]
                    )
            elif has_updated and _has_converged(current_centres[model_id], stats):
                converged[model_id] = ClusterModel(
                    tuple(features), current_centres[model_id], stats
                )
            else:
                pending_centres[model_id] = stats.means
        has_updated = True
        log.info(
            "k-means pass done: %d of %d models have settled",
            len(converged),
            len(target_k),
        )
    return converged


def _has_converged(centres: np.ndarray, stats: lloyd.ClusterStats) -> bool:
    within_rounding_error = np.allclose(centres, stats.means, rtol=1e-12, atol=0)
    return (
        within_rounding_error
        or stats.gains(centres).sum() <= TOLERANCE * stats.costs.sum()
    )


def _find_farthest_points(
    points: DataFrame, model_id: int, centres: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` distinct points farthest from ``centres``, to reseed empty clusters."""
    coord_cols = lloyd.get_coordinate_columns(centres.shape[1])
    distinct_points = (
        lloyd.with_nearest_centre(points, {model_id: centres})
        .select("sq_distance", *coord_cols)
        .distinct()
    )
    return np.array(
        distinct_points.orderBy(desc("sq_distance"), *coord_cols)
        .select(*coord_cols)
        .take(count)
    )
