"""Reports on trip clusters. ``features_df`` is the output of ``trip_features``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tripflow.functions import clock
from tripflow.functions.literals import lookup
from tripflow.functions.numbers import deterministic_sum, zero_if_null
from tripflow.functions.plausibility import has_plausible_distance, has_plausible_fare
from tripflow.models import lloyd
from tripflow.models.features import (
    FEATURES,
    FEATURES_WITHOUT_HOUR,
    standardise_columns,
    trip_features,
)
from tripflow.models.kmeans import (
    ClusterModel,
    assign_clusters,
    fit_cluster_counts,
    fit_clusters,
    fit_clusters_by,
)
from tripflow.operators.demand import pickup_profile
from tripflow.operators.fares import PROFILE_MEANS, PROFILE_MEASURES, trip_profile
from tripflow.storage import materialize, release

_MATRIX_TYPE = "array<array<double>>"


def cluster_profile(model: ClusterModel, features_df: DataFrame) -> DataFrame:
    """Return each cluster's ``centre``, ``trips`` count, and trip means and sample variances."""
    profile = trip_profile(assign_clusters(model, features_df), "prediction")
    return profile.select("prediction", model.centre_column(), *profile.columns[1:])


def cluster_mean(
    predictions: DataFrame,
    cluster: int = 1,
    value_col: str = "total_fare",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``mean`` of ``value_col`` within one cluster, optionally grouped on ``by``."""
    cluster_value = when(col("prediction") == cluster, col(value_col))
    return predictions.groupBy(*by).agg(avg(cluster_value).alias("mean"))


def monthly_cluster_fares(trips: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Fit one model per month, excluding the hour, and return each cluster's mean total fare."""
    features_df = trip_features(trips, FEATURES_WITHOUT_HOUR)
    models = fit_clusters_by(features_df, "month", FEATURES_WITHOUT_HOUR, k, seed)
    centres = {month: model.centres for month, model in models.items()}
    points = lloyd.with_coordinates(features_df, FEATURES_WITHOUT_HOUR)
    return (
        lloyd.with_nearest_centre(points.withColumn("model", col("month")), centres)
        .groupBy("model", "prediction")
        .agg(
            get(lloyd.lookup_by_model(centres, _MATRIX_TYPE), "prediction").alias(
                "centre"
            ),
            count("*").alias("trips"),
            avg("total_fare").alias("avg_fare"),
        )
        .withColumnRenamed("model", "month")
    )


def scaled_trip_clusters(trips: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Cluster plausible trips on standardised fare, distance, passengers and tip."""
    measures = list(PROFILE_MEASURES.values())
    plausible_trips = trips.filter(has_plausible_fare() & has_plausible_distance())
    scaled = standardise_columns(trip_features(plausible_trips, measures), measures)
    model = fit_clusters(scaled, [f"z_{name}" for name in measures], k, seed)
    return cluster_profile(model, scaled).select(
        "prediction", "centre", "trips", *PROFILE_MEANS
    )


def fit_deterministic_clusters(
    features_df: DataFrame, distance_splits: Sequence[float] = (2, 10), passes: int = 20
) -> DataFrame:
    """Fit clusters that are independent of any seed, partitioning or row order.

    Trips are first bucketed by ``distance_splits`` (in miles), then reassigned to the nearest mean
    for up to ``passes`` iterations, stopping early on convergence. Empty clusters are dropped.
    """
    dimensions = len(FEATURES)
    coord_cols = lloyd.get_coordinate_columns(len(FEATURES))
    bucket = sum(
        (col(coord_cols[FEATURES.index("distance")]) >= split).cast("int")
        for split in distance_splits
    )
    # Materialize the features once for all iterations. Parquet takes a fraction of the size of
    # cached doubles, and is read in bounded splits regardless of how ``features_df`` is partitioned.
    materialized_features = materialize(features_df.select(*FEATURES))
    try:
        points = lloyd.replicate_per_model(
            lloyd.with_coordinates(materialized_features, FEATURES).select(*coord_cols),
            [0],
        )
        assigned = points.withColumns({"prediction": bucket, "sq_distance": lit(0.0)})
        cluster_ids, centres = np.arange(len(distance_splits) + 1), None
        for passes_left in range(passes, -1, -1):
            stats = lloyd.tally(assigned, dimensions, lloyd.ORDER_FREE_SUM).get(0)
            if stats is None or not passes_left or np.array_equal(stats.means, centres):
                break
            cluster_ids, centres = cluster_ids[stats.numbers], stats.means
            assigned = lloyd.with_nearest_centre(points, {0: centres})

        means = dict(zip(stats.numbers.tolist(), stats.means.tolist())) if stats else {}
        centre = lookup(means, "prediction", "array<double>")
        sq_distance_sql = " + ".join(
            f"pow({x} - centre[{index}], 2D)" for index, x in enumerate(coord_cols)
        )
        return materialize(
            assigned.withColumn("centre", centre)
            .withColumn("misfit", expr(sq_distance_sql))
            .groupBy("prediction")
            .agg(
                count("*").alias("trips"),
                centre.alias("centre"),
                deterministic_sum(col("misfit")).alias("cost"),
            )
            .withColumn("prediction", get(lit(cluster_ids.tolist()), "prediction"))
        )
    finally:
        release(materialized_features)


def cluster_drift(model: ClusterModel, features_df: DataFrame) -> DataFrame:
    """Return trip count, share and mean squared distance per month and cluster, even if empty."""
    stats_struct = struct("trips", "mean_sq_distance")
    cluster_stats = try_element_at("clusters", "prediction")
    trip_count = zero_if_null(cluster_stats["trips"])
    return (
        assign_clusters(model, features_df)
        .groupBy("month", "prediction")
        .agg(count("*").alias("trips"), avg("sq_distance").alias("mean_sq_distance"))
        .groupBy("month")
        .agg(
            F.sum("trips").alias("month_trips"),
            map_from_entries(collect_list(struct("prediction", stats_struct))).alias(
                "clusters"
            ),
        )
        .select("*", posexplode(model.centres_column()).alias("prediction", "centre"))
        .select(
            "month",
            "prediction",
            "centre",
            trip_count.alias("trips"),
            (trip_count / col("month_trips")).alias("share"),
            cluster_stats["mean_sq_distance"].alias("mean_sq_distance"),
        )
    )


def cluster_outliers(
    features_df: DataFrame,
    top_n: int = 100,
    k: int = 3,
    seed: int = 1,
    min_share: float = 0.01,
) -> DataFrame:
    """Fit ``k`` clusters and return the ``top_n`` trips farthest from their nearest large cluster.

    Clusters with less than ``min_share`` of the trips are ignored, since extreme outliers would
    otherwise form their own cluster and go undetected.
    """
    model = fit_clusters(features_df, k=k, seed=seed)
    sizes = model.tally.sizes if model.tally else np.empty(0)
    pruned_model = ClusterModel(
        model.features, model.centres[sizes / sizes.sum() >= min_share]
    )
    sort_order = [desc("sq_distance"), asc("features")]
    rank = row_number().over(Window.orderBy(*sort_order))
    return (
        assign_clusters(pruned_model, features_df)
        .select("features", "sq_distance")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(rank.alias("rank"), "*", model.centres_column().alias("centres"))
    )


def compare_cluster_counts(
    features_df: DataFrame, k_values: Sequence[int], seed: int = 1
) -> DataFrame:
    """Compute cost and mean silhouette for each ``k`` in ``k_values`` with enough distinct trips.

    Under squared distance, a point's mean distance to a cluster's members is its distance to their
    mean plus their variance. This gives the exact silhouette without computing pairwise distances.
    """
    if min(k_values) < 2:
        raise ValueError("A silhouette needs at least two clusters.")
    models = fit_cluster_counts(features_df, FEATURES, k_values, seed)
    centres = {
        k: model.centres for k, model in models.items() if len(model.centres) == k
    }
    if not centres:
        schema = f"k int, centres {_MATRIX_TYPE}, cost double, silhouette double, best boolean"
        return features_df.sparkSession.createDataFrame([], schema)
    points = lloyd.replicate_per_model(
        lloyd.with_coordinates(features_df, FEATURES), centres
    )
    assigned = lloyd.with_nearest_centre(points, centres)
    stats_by_k = {k: models[k].tally for k in centres}
    sizes = lloyd.lookup_by_model({k: stats.sizes for k, stats in stats_by_k.items()})
    variances = lloyd.lookup_by_model(
        {
            k: (stats.costs - stats.gains(centres[k])).clip(0) / stats.sizes
            for k, stats in stats_by_k.items()
        }
    )

    distances_df = lloyd.with_distances(
        assigned, {k: stats.means for k, stats in stats_by_k.items()}
    )
    prediction = col("prediction")
    size = col("size")
    mean_distances = [
        get("distances", i) + get("variances", i) for i in range(max(centres))
    ]
    intra_distance = coalesce(
        *(when(prediction == i, distance) for i, distance in enumerate(mean_distances))
    )
    inter_distance = least(
        *(when(prediction != i, distance) for i, distance in enumerate(mean_distances))
    )
    silhouette = try_divide(col("other") - col("own"), greatest("own", "other"))
    return (
        distances_df.withColumns(
            {"variances": variances, "size": get(sizes, prediction)}
        )
        .withColumns(
            {
                "own": try_divide(intra_distance * size, size - 1),
                "other": inter_distance,
            }
        )
        .groupBy("model")
        .agg(
            lloyd.lookup_by_model(centres, _MATRIX_TYPE).alias("centres"),
            lloyd.lookup_by_model(
                {k: stats.costs.sum() for k, stats in stats_by_k.items()}, "double"
            ).alias("cost"),
            avg(zero_if_null(silhouette)).alias("silhouette"),
        )
        .withColumnRenamed("model", "k")
        .withColumn(
            "best", row_number().over(Window.orderBy(desc("silhouette"), "k")) == 1
        )
    )


def zone_demand_clusters(
    trips: DataFrame, zones: DataFrame, k: int = 3, seed: int = 1, min_pickups: int = 20
) -> DataFrame:
    """Cluster named zones by ``profile``, the share of their pickups in each hour of the day."""
    hours = 24
    shares = sort_array(collect_list(struct("slot", "share")))["share"]
    profiles = materialize(
        pickup_profile(trips, zones, clock.hour_of_day("pickup_ts"), hours)
        .groupBy("pu_zone")
        .agg(F.sum("pickups").alias("pickups"), shares.alias("profile"))
        .filter(col("pu_zone").isNotNull() & (col("pickups") >= min_pickups))
    )
    model = fit_clusters(
        profiles, [f"profile[{hour}]" for hour in range(hours)], k, seed
    )
    predictions = assign_clusters(model, profiles)
    return predictions.select(*profiles.columns, "prediction", model.centre_column())
