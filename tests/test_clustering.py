"""Test clustering against NumPy. Any local optimum is accepted; results must match its centres."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tests.clusters import (
    extract_centres,
    matrix,
    get_converged_labels,
    squared_distances,
)
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    collect_sorted_rows,
    run_sql,
    make_trip,
)
from tripflow.models import cluster_reports, kmeans, lloyd, seeding
from tripflow.models.features import FEATURES, standardise_columns, trip_features
from tripflow.plans import models as queries
from tripflow.plans.models_sql import TRIP_FEATURES
from tripflow.plans.shared_sql import ENRICHED_TRIPS
from tripflow.sources.tables import TripData

FARE, MILES, RIDERS, TIP, MONTH = map(
    FEATURES.index, ["total_fare", "distance", "passenger_count", "tip", "month"]
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cluster_stats_job(spark, data_dir, tmp_path):
    rows = sorted(queries.cluster_stats_job(spark, data_dir, str(tmp_path)).collect())
    points = matrix(f"{TRIP_FEATURES} AND file_month = 1", data_dir)
    labels = get_converged_labels(points, [row.centre for row in rows])
    assert len(rows) == 3
    for row in rows:
        members = points[labels == row.prediction][:, [FARE, MILES, RIDERS, TIP]]
        variances = members.var(axis=0, ddof=1) if len(members) > 1 else [None] * 4
        assert row[2:] == pytest.approx(
            (len(members), *members.mean(axis=0), *variances)
        )

    full = read_csv_lines(tmp_path / "cluster_stats")
    rounded = read_csv_lines(tmp_path / "clusters")
    assert full[0].startswith(
        "prediction,avg_fare,avg_distance,avg_passenger,avg_tip,var_fare,"
    )
    assert rounded[0].startswith(
        "cluster,Mean Fare,Mean Distance,Mean passenger count,"
    )
    assert float(full[1].split(",")[1]) == rows[0].avg_fare
    assert float(rounded[1].split(",")[1]) == float(f"{rows[0].avg_fare:.9e}")


def test_monthly_cluster_fares(spark, data_dir, tmp_path):
    rows = sorted(
        queries.monthly_cluster_fares(spark, data_dir, str(tmp_path)).collect()
    )
    zero_hour_sql = TRIP_FEATURES.replace("hour(tpep_pickup_datetime)", "0")
    points = matrix(zero_hour_sql, data_dir)[:, :-1]
    assert {row.month for row in rows} == set(points[:, MONTH])
    for month in set(points[:, MONTH]):
        month_points, clusters = points[points[:, MONTH] == month], [
            r for r in rows if r.month == month
        ]
        labels = get_converged_labels(month_points, [row.centre for row in clusters])
        for row in clusters:
            fares = month_points[labels == row.prediction, FARE]
            assert (row.trips, row.avg_fare) == pytest.approx(
                (len(fares), fares.mean())
            )
    _, *lines = read_csv_lines(tmp_path / "cluster_fare")
    saved = [tuple(map(float, line.split(","))) for line in lines]
    assert saved == [(row.month, row.avg_fare) for row in rows if row.prediction == 1]


def test_assign_trip_clusters(spark, data_dir):
    rows = queries.assign_trip_clusters(spark, data_dir).collect()
    points = np.array([row.features for row in rows])
    centres = extract_centres(rows)
    assert sorted(points.tolist()) == sorted(matrix(TRIP_FEATURES, data_dir).tolist())
    assert [row.prediction for row in rows] == list(
        get_converged_labels(points, centres)
    )


def test_clustered_trips_job(spark, data_dir, tmp_path):
    saved = queries.clustered_trips_job(spark, data_dir, str(tmp_path))
    rows = saved.collect()
    points = np.array([[row[name] for name in FEATURES] for row in rows], float)
    expected = matrix(f"{TRIP_FEATURES} AND file_month = 1", data_dir)
    assert sorted(points.tolist()) == sorted(expected.tolist())
    assert [row.prediction for row in rows] == list(
        get_converged_labels(points, extract_centres(rows))
    )
    enriched_columns = ["pu_borough", "pu_zone", "do_borough", "do_zone", "daypart"]
    columns = ", ".join(
        ["pulocationid", "dolocationid", "tpep_pickup_datetime", *enriched_columns]
    )
    actual = collect_sorted_rows(
        saved.select("src_id", "dst_id", "pickup_ts", *enriched_columns)
    )
    assert set(actual) <= set(
        collect_sorted_rows(
            run_sql(f"SELECT {columns} FROM {ENRICHED_TRIPS}", data_dir)
        )
    )


def test_scaled_trip_clusters(spark, data_dir):
    rows = sorted(queries.scaled_trip_clusters(spark, data_dir).collect())
    plausible_trips_sql = """
        SELECT [total_amount, trip_distance, passenger_count, tip_amount] AS point FROM trips
        WHERE total_amount > 0 AND total_amount <= 1000 AND trip_distance > 0
          AND trip_distance <= 100 AND list_count(point) = 4"""
    points = matrix(plausible_trips_sql, data_dir)
    scaled = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    labels = get_converged_labels(scaled, [row.centre for row in rows])
    for row in rows:
        members = points[labels == row.prediction]
        assert row[2:] == pytest.approx((len(members), *members.mean(axis=0)))


def test_zero_variance_feature_standardises_to_zero(spark):
    constant = spark.range(1_001, numPartitions=9).selectExpr("0.1D AS tip")
    assert standardise_columns(constant, ["tip"]).select(
        "z_tip"
    ).distinct().collect() == [(0.0,)]


def reference_kmeans(points):
    labels = np.digitize(points[:, MILES], [2, 10])
    for _ in range(20):
        cluster_ids = np.unique(labels)
        centres = [
            points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids
        ]
        labels = cluster_ids[squared_distances(points, centres).argmin(axis=1)]
    groups = {
        int(cluster_id): points[labels == cluster_id]
        for cluster_id in np.unique(labels)
    }
    return [
        (
            cluster_id,
            len(group),
            group.mean(axis=0).tolist(),
            group.var(axis=0).sum() * len(group),
        )
        for cluster_id, group in groups.items()
    ]


def test_repeatable_trip_clusters(spark, data_dir):
    expected = reference_kmeans(matrix(TRIP_FEATURES, data_dir))
    assert_same_rows(queries.repeatable_trip_clusters(spark, data_dir), expected)


def test_deterministic_clustering_drops_empty_clusters_and_preserves_ids(make_trips):
    trip_params = [(1.0, 1), (5.0, 1), (5.0, 200), (12.0, 200)]
    trips = make_trips(
        [make_trip(trip_distance=miles, src=src) for miles, src in trip_params]
    )
    actual = cluster_reports.fit_deterministic_clusters(trip_features(trips)).drop(
        "centre"
    )
    assert_same_rows(actual, [(0, 2, 8.0), (2, 2, 24.5)])


def test_deterministic_clustering_is_independent_of_row_order(make_trips):
    rng = np.random.default_rng(3)
    rows = [
        make_trip(
            trip_distance=int(miles) / 100, total_amount=int(miles * 3 + noise) / 100
        )
        for miles, noise in rng.integers(1, 1500, (200, 2))
    ]
    forward, backward = (
        cluster_reports.fit_deterministic_clusters(
            trip_features(make_trips(ordered_rows)), passes=2
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward) == collect_sorted_rows(backward)


def test_deterministic_clustering_reuses_and_cleans_up_compact_temp_table(
    make_trips, monkeypatch
):
    rows = [make_trip(trip_distance=i % 1500 / 100, src=i % 263) for i in range(5_000)]
    features_df = trip_features(make_trips(rows)).coalesce(1)
    original_tally, reads = lloyd.tally, []

    def spy_tally(assigned_df, *args):
        files = (Path(urlparse(uri).path) for uri in assigned_df.inputFiles())
        reads.append({file: file.stat().st_size for file in files})
        return original_tally(assigned_df, *args)

    monkeypatch.setattr(lloyd, "tally", spy_tally)
    actual = cluster_reports.fit_deterministic_clusters(features_df, passes=2)
    uncompressed_bytes = len(rows) * len(FEATURES) * 8
    assert reads == [reads[0]] * 3
    assert 0 < sum(reads[0].values()) < uncompressed_bytes / 4
    assert not any(file.exists() for file in reads[0])
    assert sum(row.trips for row in actual.collect()) == len(rows)


def brute_force_silhouette(points, labels):
    sizes = np.bincount(labels)
    distance_sums = squared_distances(points, points) @ np.eye(len(sizes))[labels]
    scores = []
    for label, row in zip(labels, distance_sums):
        intra = row[label] / max(sizes[label] - 1, 1)
        inter = np.delete(row / sizes, label).min()
        scores.append((inter - intra) / max(intra, inter) if sizes[label] > 1 else 0)
    return np.mean(scores)


def test_choose_cluster_count(spark, data_dir):
    rows = sorted(queries.choose_cluster_count(spark, data_dir).collect())
    points = matrix(TRIP_FEATURES, data_dir)
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(2, 7)]
    for row in rows:
        labels = get_converged_labels(points, row.centres)
        assert row.cost == pytest.approx(
            squared_distances(points, row.centres).min(axis=1).sum()
        )
        assert row.silhouette == pytest.approx(brute_force_silhouette(points, labels))
    assert [row for row in rows if row.best] == [
        max(rows, key=lambda row: row.silhouette)
    ]


def test_cluster_count_is_capped_at_distinct_point_count(make_trips):
    features_df = trip_features(
        make_trips([make_trip(src=1)] * 3 + [make_trip(src=2), make_trip(src=50)])
    )
    rows = sorted(
        cluster_reports.compare_cluster_counts(features_df, [2, 3, 4]).collect()
    )
    assert [row.k for row in rows] == [2, 3]
    assert (rows[1].cost, rows[1].silhouette) == pytest.approx((0, 3 / 5))


def test_cluster_drift_by_month(spark, data_dir, tmp_path):
    result = queries.cluster_drift_by_month(spark, data_dir, str(tmp_path))
    centres = kmeans.ClusterModel.load(spark, f"{tmp_path}/model").centres
    points = matrix(TRIP_FEATURES, data_dir)
    get_converged_labels(points[points[:, MONTH] == 1], centres)
    expected = []
    for month in set(points[:, MONTH].astype(int).tolist()):
        distances = squared_distances(points[points[:, MONTH] == month], centres)
        for cluster_id, centre in enumerate(centres.tolist()):
            sq_errors = distances[distances.argmin(axis=1) == cluster_id, cluster_id]
            mse = float(sq_errors.mean()) if len(sq_errors) else None
            expected.append(
                (
                    month,
                    cluster_id,
                    centre,
                    len(sq_errors),
                    len(sq_errors) / len(distances),
                    mse,
                )
            )
    assert_same_rows(result, expected)


def test_cluster_outlier_trips(spark, data_dir):
    rows = sorted(queries.cluster_outlier_trips(spark, data_dir).collect())
    points = matrix(TRIP_FEATURES, data_dir)
    centres = np.array(rows[0].centres)
    is_large = np.bincount(get_converged_labels(points, centres)) * 100 >= len(points)
    distances = squared_distances(points, centres[is_large]).min(axis=1)
    assert [row.rank for row in rows] == list(range(1, 101))
    assert [row.sq_distance for row in rows] == pytest.approx(
        sorted(distances, reverse=True)[:100]
    )
    outlier_distances = squared_distances(
        np.array([row.features for row in rows]), centres[is_large]
    ).min(axis=1)
    assert [row.sq_distance for row in rows] == pytest.approx(outlier_distances)
    assert rows == sorted(rows, key=lambda row: (-row.sq_distance, row.features))


def test_zone_demand_clusters(spark, data_dir):
    rows = queries.zone_demand_clusters(spark, data_dir).collect()
    hourly_shares = ", ".join(
        f"avg((hour(tpep_pickup_datetime) = {hour})::INT)" for hour in range(24)
    )
    profiles_sql = f"""
        SELECT pu_zone, count(*), [{hourly_shares}] FROM {ENRICHED_TRIPS}
        WHERE pu_zone IS NOT NULL AND daypart IS NOT NULL GROUP BY pu_zone HAVING count(*) >= 20"""
    assert_same_rows([row[:3] for row in rows], run_sql(profiles_sql, data_dir))
    centres = extract_centres(rows)
    labels = get_converged_labels(np.array([row.profile for row in rows]), centres)
    assert [row.prediction for row in rows] == list(labels)


def test_training_cost_is_at_most_one_percent_above_mllib(spark, sample_dir):
    features_df = trip_features(TripData(spark, sample_dir).trips)
    mllib = KMeans(k=3, seed=1).fit(
        features_df.select(array_to_vector("features").alias("features"))
    )
    assert (
        kmeans.fit_clusters(features_df).tally.costs.sum()
        <= 1.01 * mllib.summary.trainingCost
    )


def test_finds_blobs_and_single_outlier_when_input_far_exceeds_summary_size(spark):
    points = spark.range(300_000).selectExpr(
        "if(id = 77, 1e6, id % 2 * 100 + rand(1)) AS value"
    )
    model = kmeans.fit_clusters(points, ["value"])
    assert sorted(model.centres[:, 0]) == pytest.approx([0.5, 100.5, 1e6], abs=0.01)


def test_every_point_contributes_to_initial_centres(spark, monkeypatch):
    monkeypatch.setattr(seeding, "_MERGED_AT_ONCE", 2)
    values = spark.range(100_000, numPartitions=5).selectExpr("id * id AS value")
    points = lloyd.replicate_per_model(lloyd.with_coordinates(values, ["value"]), [0])
    [[centre]] = seeding.starting_centres(points, 1, [1], seed=1)[0, 1]
    assert centre == pytest.approx(np.square(np.arange(100_000)).mean(), rel=1e-12)


@pytest.mark.parametrize("values", [[0.1], [0.1, 0.7], [0.1, 0.7, 0.8]])
def test_up_to_k_distinct_points_become_centres(spark, values):
    points = spark.range(30_000).selectExpr(
        f"get(array{(*values, 0)}, int(id % {len(values)})) v"
    )
    assert sorted(kmeans.fit_clusters(points, ["v"]).centres[:, 0]) == pytest.approx(
        values
    )


def test_rejects_non_finite_points(spark):
    with pytest.raises(ValueError, match="NaN or infinite"):
        kmeans.fit_clusters(
            spark.range(9).selectExpr("sqrt(id - 1) AS value"), ["value"]
        )


def test_empty_clusters_are_reinitialised(spark, monkeypatch):
    distant_centres = {(0, 3): np.array([[0.0], [1e9], [2e9]])}
    monkeypatch.setattr(kmeans, "starting_centres", lambda *_: distant_centres)
    model = kmeans.fit_clusters(
        spark.range(90).selectExpr("id % 3 * 50 AS value"), ["value"]
    )
    assert sorted(model.centres[:, 0]) == [0, 50, 100]


def test_ties_go_to_lowest_cluster_id_and_cluster_mean_filters_by_cluster(make_trips):
    model = kmeans.ClusterModel(("total_fare",), np.array([[30.0], [10.0]]))
    trips = make_trips([make_trip(total_amount=fare) for fare in (20.0, 19.0, 11.0)])
    scored = kmeans.assign_clusters(model, trips)
    assert_same_rows(
        scored.select("total_fare", "prediction"), [(20.0, 0), (19.0, 1), (11.0, 1)]
    )
    assert cluster_reports.cluster_mean(scored).first().mean == 15.0
    assert cluster_reports.cluster_mean(scored, cluster=2).first().mean is None
