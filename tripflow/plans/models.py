"""Queries for trip and zone clustering, and for fare, duration and demand prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.jobs.cluster_stats import (
    run_cluster_stats,
    run_monthly_cluster_fares,
    save_clustered_trips,
)
from tripflow.models import (
    cluster_reports,
    duration,
    features,
    forecast,
    kmeans,
    regression,
)
from tripflow.operators.fares import PROFILE_STATISTICS, trip_profile
from tripflow.operators.presentation import round_to_published_precision
from tripflow.sources.tables import TripData
from tripflow.storage import new_folder_path


def _load_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trip_features(TripData(spark, data_dir).trips)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 clustering features per trip, excluding trips with missing features."""
    return _load_trip_features(spark, data_dir).select("features")


def cluster_stats_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = 1,
    k: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster one month's trips, and export each cluster's means and variances."""
    trips = TripData(spark, data_dir).trips
    return run_cluster_stats(
        trips, output or new_folder_path(spark, "clusters"), month, k, seed
    )


def clustered_trips_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = 1,
    k: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster one month's trips and save them with their zones for geographic analysis."""
    data = TripData(spark, data_dir)
    output = output or new_folder_path(spark, "clusters")
    return save_clustered_trips(data.trips, data.zones, output, month, k, seed)


def payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster profile statistics per payment type, at the published precision."""
    profile = trip_profile(TripData(spark, data_dir).trips, "payment_type")
    return round_to_published_precision(profile, *PROFILE_STATISTICS)


def monthly_cluster_fares(
    spark: SparkSession, data_dir: str, output: str | None = None, cluster: int = 1
) -> DataFrame:
    """Cluster each month separately, return all mean fares and export those of ``cluster``."""
    trips = TripData(spark, data_dir).trips
    return run_monthly_cluster_fares(
        trips, output or new_folder_path(spark, "clusters"), cluster
    )


def assign_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on all months and assign each trip to its nearest centroid."""
    features_df = _load_trip_features(spark, data_dir)
    model = kmeans.fit_clusters(features_df)
    predictions = kmeans.assign_clusters(model, features_df)
    return predictions.select("features", "prediction", model.centre_column())


def repeatable_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips, initialising from fixed distance bands for reproducibility across machines."""
    return cluster_reports.fit_deterministic_clusters(
        _load_trip_features(spark, data_dir)
    )


def scaled_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips on standardised features so that IDs and fare outliers don't dominate."""
    return cluster_reports.scaled_trip_clusters(TripData(spark, data_dir).trips)


def choose_cluster_count(
    spark: SparkSession, data_dir: str, most: int = 6
) -> DataFrame:
    """Compare clustering cost and silhouette score for k from 2 to ``most``."""
    return cluster_reports.compare_cluster_counts(
        _load_trip_features(spark, data_dir), range(2, most + 1)
    )


def cluster_drift_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None, month: int = 1
) -> DataFrame:
    """Save a model fitted on ``month`` and measure monthly drift in cluster size and fit."""
    features_df = _load_trip_features(spark, data_dir)
    model_path = f"{output or new_folder_path(spark, 'clusters')}/model"
    kmeans.fit_clusters(features_df.filter(col("month") == month)).save(
        spark, model_path
    )
    return cluster_reports.cluster_drift(
        kmeans.ClusterModel.load(spark, model_path), features_df
    )


def cluster_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 outlier trips, including outliers that form their own cluster."""
    return cluster_reports.cluster_outliers(_load_trip_features(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by daily demand profile, such as residential, office or nightlife."""
    data = TripData(spark, data_dir)
    return cluster_reports.zone_demand_clusters(data.trips, data.zones)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total fare on distance and duration, using the latest month as the test set."""
    return regression.fare_regression(TripData(spark, data_dir).trips)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip duration model on time, locations and distance, and score the latest month."""
    return duration.predict_durations(TripData(spark, data_dir).trips)


def pickup_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-04-01"
) -> DataFrame:
    """Forecast four weeks of pickups from ``cutoff`` and compare them with actuals."""
    trips = TripData(spark, data_dir).trips
    return forecast.pickup_demand_forecast(trips, date.fromisoformat(cutoff))
