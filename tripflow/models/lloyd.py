"""Lloyd's k-means iteration as a single aggregation, for any number of models in the same scan.

Points are rows with a ``model`` id and coordinates ``x0``, ``x1``, ... from
:func:`with_coordinates`. An iteration returns one row of sums per cluster and caches nothing, so
memory use is negligible and losing an executor only reruns that executor's tasks.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from tripflow.functions.literals import lookup

# Maps each model id to a matrix with one row per centre.
Centres = Mapping[int, np.ndarray]

NOT_FINITE = "Points with NaN or infinite coordinates can't be clustered."

PLAIN_SUM = "sum({x})"
# Whole hundredths sum exactly in any order, and values with two decimal places have no remainder.
ORDER_FREE_SUM = "sum(rint({x} * 100)) / 100 + sum({x} - rint({x} * 100) / 100)"


@dataclass(frozen=True)
class ClusterStats:
    """Statistics from one iteration for the non-empty clusters of a model."""

    numbers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    def gains(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's cost reduction from moving its centre to the cluster mean."""
        return self.sizes * np.square(self.means - centres[self.numbers]).sum(axis=1)


def get_coordinate_columns(dimensions: int) -> list[str]:
    """Return the names of the coordinate columns."""
    return [f"x{index}" for index in range(dimensions)]


def with_coordinates(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``features`` (columns or SQL expressions without nulls) as non-nullable coordinates."""
    feature_aliases = zip(features, get_coordinate_columns(len(features)))
    return df.selectExpr(
        "*",
        *(f"coalesce(double({feature}), 0D) AS {x}" for feature, x in feature_aliases),
    )


def replicate_per_model(df: DataFrame, model_ids: Iterable[int]) -> DataFrame:
    """Replicate each row once per id in ``model_ids``, adding the id as ``model``."""
    return df.withColumn("model", explode(lit(list(model_ids)).cast("array<int>")))


def lookup_by_model(
    values: Mapping[int, ArrayLike], kind: str = "array<double>"
) -> Column:
    """Look up each row's ``model`` in ``values``, returning a column of SQL type ``kind``."""
    table = {model_id: np.asarray(value).tolist() for model_id, value in values.items()}
    return lookup(table, "model", kind)


def with_distances(points: DataFrame, centres: Centres) -> DataFrame:
    """Add ``distances``: a point's squared distance to each centre of its model, then the minimum.

    A model with fewer centres than others is padded with centres at infinity. Centres are looked
    up as data rather than inlined in the expressions, so every iteration reuses the generated code.
    """
    max_k, dimensions = max(matrix.shape for matrix in centres.values())
    padding = np.full((max_k, dimensions), np.inf)
    structs = {
        model_id: _build_struct_sql(np.vstack([matrix, padding])[:max_k])
        for model_id, matrix in centres.items()
    }
    map_entries = ", ".join(
        f"{model_id}, {struct}" for model_id, struct in structs.items()
    )
    # Coalescing marks the result as non-nullable, so Spark omits null checks from the arithmetic.
    centres_sql = f"coalesce(try_element_at(map({map_entries}), model), {_build_struct_sql(np.zeros(padding.shape))})"
    distances = ", ".join(
        " + ".join(
            f"pow({x} - own_centres.col{field}, 2D)"
            for field, x in enumerate(
                get_coordinate_columns(dimensions), cluster_id * dimensions + 1
            )
        )
        for cluster_id in range(max_k)
    )
    # Spark compiles a repeated subexpression into a separate method. A single method with all the
    # distances would be too large for the JVM to JIT-compile, and run about 30 times slower.
    return (
        points.withColumn("own_centres", expr(centres_sql))
        .withColumn(
            "distances", expr(f"array({distances}, least({distances}, double('inf')))")
        )
        .drop("own_centres")
    )


def with_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's index as ``prediction`` (lowest on ties) and its ``sq_distance``.

    Points whose model has no centres are dropped.
    """
    centres = {model_id: matrix for model_id, matrix in centres.items() if len(matrix)}
    points = points.filter(col("model").isin(list(centres)))
    if not centres:
        return points.withColumns({"sq_distance": lit(0.0), "prediction": lit(0)})
    return with_distances(points, centres).selectExpr(
        "* EXCEPT (distances)",
        "element_at(distances, -1) AS sq_distance",
        "int(array_position(distances, element_at(distances, -1))) - 1 AS prediction",
    )


def tally(
    assigned: DataFrame, dimensions: int, summation: str = PLAIN_SUM
) -> dict[int, ClusterStats]:
    """Compute each model's cluster statistics from points with ``prediction`` and ``sq_distance``."""
    sums = ", ".join(summation.format(x=x) for x in get_coordinate_columns(dimensions))
    totals = expr(f"array(prediction, count(*), sum(sq_distance), {sums})").alias(
        "totals"
    )
    clusters = sorted(assigned.groupBy("model", "prediction").agg(totals).collect())
    stats_by_model = {}
    for model_id, rows in groupby(clusters, lambda row: row.model):
        table = np.array([row.totals for row in rows])
        if not np.isfinite(table).all():
            raise ValueError(NOT_FINITE)
        cluster_ids, sizes, costs = table[:, :3].T
        stats_by_model[model_id] = ClusterStats(
            cluster_ids.astype(int), sizes, costs, table[:, 3:] / sizes[:, None]
        )
    return stats_by_model


def _build_struct_sql(values: np.ndarray) -> str:
    literals = (
        f"{float(v)!r}D" if np.isfinite(v) else f"double('{v}')" for v in values.flat
    )
    return f"struct({', '.join(literals)})"
