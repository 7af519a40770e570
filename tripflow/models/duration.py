"""Predict trip duration from distance, pickup time, origin and destination.

Log pace is modelled as a sum of categorical effects: distance bucket, hour, weekday, origin and
destination. Ridge regression on these categories needs only their pairwise co-occurrence
statistics, which are aggregated in a single scan of the training trips.
"""

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expr, get, lit, log

from tripflow.functions import clock
from tripflow.functions.literals import array_literal
from tripflow.functions.plausibility import (
    has_plausible_distance,
    has_plausible_duration,
)
from tripflow.storage import materialize, release

# Location ids are bucketed modulo this value to bound the size of the model.
LOCATION_SLOTS = 512

# Added to each distance to model the fixed time overhead of even the shortest trip.
_DISTANCE_OFFSET_MILES = 0.25
# Ridge penalty, as a pseudo-count of average trips. Shrinks every effect towards zero to avoid
# overfitting rare locations.
_PRIOR_TRIPS = 3.0
# Maps each factor to its number of levels and the SQL expression for a trip's level.
_FACTORS = {
    "band": (19, f"floor(3 * ln(distance + {_DISTANCE_OFFSET_MILES}D)) + 5"),
    "hour": (48, "hour(pickup_ts) + if(weekday(date(pickup_ts)) > 4, 24, 0)"),
    "weekday": (7, "weekday(date(pickup_ts))"),
    "origin": (LOCATION_SLOTS + 1, f"coalesce(pmod(src_id, {LOCATION_SLOTS}) + 1, 0)"),
    "destination": (
        LOCATION_SLOTS + 1,
        f"coalesce(pmod(dst_id, {LOCATION_SLOTS}) + 1, 0)",
    ),
}
*_FIRST_EFFECTS, _EFFECTS = accumulate(
    (levels for levels, _ in _FACTORS.values()), initial=0
)


def predict_durations(trips: DataFrame) -> DataFrame:
    """Return the latest month's plausible trips with their actual ``minutes`` and two predictions.

    ``predicted`` comes from a model trained on all other months. ``baseline`` is the distance times
    the overall pace of those months. Both are null if there is no other month.
    """
    effect_indices = {
        name: expr(f"int({offset} + {level_sql})")
        for offset, (name, (_, level_sql)) in zip(_FIRST_EFFECTS, _FACTORS.items())
    }
    features_df = trips.filter(
        has_plausible_distance() & has_plausible_duration()
    ).withColumns(
        {"minutes": clock.minutes_between("pickup_ts", "dropoff_ts"), **effect_indices}
    )
    adjusted_miles = col("distance") + _DISTANCE_OFFSET_MILES
    pair_stats = materialize(
        _aggregate_effect_pairs(
            features_df.withColumn("log_pace", log(col("minutes") / adjusted_miles))
        )
    )
    holdout_month = pair_stats.agg(F.max("month")).first()[0]
    training = pair_stats.filter(col("month") != lit(holdout_month)).groupBy("pair")
    totals = (
        training.sum("trips", "log_pace", "minutes", "distance")
        .toArrow()
        .sort_by("pair")
    )
    release(pair_stats)

    baseline = predicted = lit(None).cast("double")
    if len(totals):
        pair_keys, counts, log_pace_sums, minutes, distance = (
            column.to_numpy() for column in totals.columns
        )
        intercept, coefficients = _solve_normal_equations(
            *np.divmod(pair_keys, _EFFECTS), counts, log_pace_sums
        )
        coefficients_col = array_literal(coefficients.tolist(), "array<double>")
        predicted = adjusted_miles * exp(
            sum((get(coefficients_col, name) for name in _FACTORS), lit(intercept))
        )
        baseline = col("distance") * float(minutes.sum() / distance.sum())
    return features_df.filter(col("month") == lit(holdout_month)).select(
        *("pickup_ts", "src_id", "dst_id", "distance", "minutes"),
        baseline.alias("baseline"),
        predicted.alias("predicted"),
    )


def _aggregate_effect_pairs(features_df: DataFrame) -> DataFrame:
    """Aggregate trip counts and sums by month and ``pair`` of co-occurring effects."""
    pair_keys_sql = ", ".join(
        f"{left} * {_EFFECTS} + {right}" for left, right in combinations(_FACTORS, 2)
    )
    sums = (F.sum(name).alias(name) for name in ("log_pace", "minutes", "distance"))
    exploded = features_df.withColumn("pair", explode(expr(f"array({pair_keys_sql})")))
    return exploded.groupBy("month", "pair").agg(count("*").alias("trips"), *sums)


def _solve_normal_equations(
    left: np.ndarray, right: np.ndarray, counts: np.ndarray, log_pace_sums: np.ndarray
) -> tuple[float, np.ndarray]:
    """Solve the ridge normal equations, returning the mean log pace and the effect coefficients."""
    mean = log_pace_sums.sum() / counts.sum()
    pairs_per_factor = len(_FACTORS) - 1
    gram_matrix, residual_sums = np.zeros((2, _EFFECTS, _EFFECTS))
    gram_matrix[left, right] = gram_matrix[right, left] = counts
    residual_sums[left, right] = residual_sums[right, left] = (
        log_pace_sums - mean * counts
    )
    gram_matrix += np.diag(gram_matrix.sum(axis=1) / pairs_per_factor + _PRIOR_TRIPS)
    return float(mean), np.linalg.solve(
        gram_matrix, residual_sums.sum(axis=1) / pairs_per_factor
    )
