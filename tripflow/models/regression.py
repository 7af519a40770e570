"""Linear regression of the total fare on trip distance and duration."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, sqrt, when

from tripflow.functions import clock
from tripflow.functions.plausibility import (
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)

_TERMS = ("1D", "distance", "minutes", "total_fare")


def fare_regression(trips: DataFrame) -> DataFrame:
    """Fit a least-squares model on plausible trips and evaluate it on every month.

    The latest month is held out as the test set. The first scan computes monthly Gram matrices,
    which give both the test month and the normal equations for the training months. A second scan
    computes the errors. With only one month there is no training data, so the coefficients and
    error metrics are null.
    """
    is_plausible = (
        has_plausible_fare() & has_plausible_distance() & has_plausible_duration()
    )
    minutes = clock.minutes_between("pickup_ts", "dropoff_ts")
    valid_trips = trips.filter(is_plausible).withColumn("minutes", minutes)
    gram_matrices = _compute_monthly_gram_matrices(valid_trips)
    test_month = max(gram_matrices, default=None)
    train_matrices = [
        matrix for month, matrix in gram_matrices.items() if month != test_month
    ]
    intercept, per_mile, per_minute = (
        lit(value).cast("double") for value in _solve_least_squares(train_matrices)
    )

    predicted = intercept + per_mile * col("distance") + per_minute * col("minutes")
    error = col("error")
    return (
        valid_trips.withColumn("error", col("total_fare") - predicted)
        .groupBy("month")
        .agg(
            when(col("month") == test_month, "test").otherwise("train").alias("role"),
            count("*").alias("trips"),
            intercept.alias("intercept"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
        )
    )


def _solve_least_squares(gram_matrices: list[np.ndarray]) -> list[float | None]:
    """Solve the normal equations for the coefficients, with the last term as the target."""
    if not gram_matrices:
        return [None] * (len(_TERMS) - 1)
    total = sum(gram_matrices)
    return np.linalg.lstsq(total[:-1, :-1], total[:-1, -1], rcond=None)[0].tolist()


def _compute_monthly_gram_matrices(valid_trips: DataFrame) -> dict[int, np.ndarray]:
    """Return each month's Gram matrix: the sums of the pairwise products of the terms."""
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(_TERMS, 2)
    )
    rows, columns = np.triu_indices(len(_TERMS))
    gram_matrices = {}
    for month, values in (
        valid_trips.groupBy("month").agg(expr(f"array({sums_sql})")).collect()
    ):
        matrix = gram_matrices[month] = np.empty((len(_TERMS), len(_TERMS)))
        matrix[rows, columns] = matrix[columns, rows] = values
    return gram_matrices
