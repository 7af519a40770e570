"""Cluster trips and export per-cluster statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.models.cluster_reports import (
    cluster_mean,
    cluster_profile,
    monthly_cluster_fares,
)
from tripflow.models.features import trip_features
from tripflow.models.kmeans import assign_clusters, fit_clusters
from tripflow.operators.enrich import with_daypart, with_zones
from tripflow.operators.fares import PROFILE_STATISTICS
from tripflow.operators.presentation import (
    round_to_published_precision,
    apply_report_headers,
)
from tripflow.sources.reports import ReportFolder
from tripflow.sources.tables import read_or_empty
from tripflow.storage import materialize

_CLUSTERED_TRIP_COLUMNS = """
    month pickup_ts dropoff_ts pu_hour daypart src_id pu_borough pu_zone dst_id do_borough do_zone
    passenger_count distance rate_code_id payment_type fare extra mta_tax tip toll total_fare
    prediction
""".split()


def run_cluster_stats(
    trips: DataFrame, output: str, month: int = 1, k: int = 3, seed: int = 1
) -> DataFrame:
    """Fit ``k`` clusters on ``month`` and return each cluster's centre, size, means and variances.

    The statistics are saved twice: at full precision as ``cluster_stats``, and rounded with report
    headers as ``clusters``.
    """
    features = trip_features(trips.filter(col("month") == month))
    profile = materialize(
        cluster_profile(fit_clusters(features, k=k, seed=seed), features)
    )
    statistics = profile.select("prediction", *PROFILE_STATISTICS)
    rounded = round_to_published_precision(statistics, *PROFILE_STATISTICS)

    folder = ReportFolder(trips.sparkSession, output)
    folder.save("cluster_stats", statistics, ["prediction"], "one_file")
    folder.save(
        "clusters", apply_report_headers(rounded, "clusters"), ["cluster"], "one_file"
    )
    return profile


def save_clustered_trips(
    trips: DataFrame,
    zones: DataFrame,
    output: str,
    month: int = 1,
    k: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Fit ``k`` clusters on ``month``, and save its usable trips with their zones and clusters.

    Returns the saved ``clustered_trips`` table.
    """
    features = trip_features(trips.filter(col("month") == month))
    model = fit_clusters(features, k=k, seed=seed)
    path = f"{output}/clustered_trips"
    clustered = with_daypart(with_zones(assign_clusters(model, features), zones))
    table = clustered.select(*_CLUSTERED_TRIP_COLUMNS, model.centre_column())
    table.write.parquet(path)
    return read_or_empty(trips.sparkSession, path, table.schema)


def run_monthly_cluster_fares(
    trips: DataFrame, output: str, cluster: int = 1
) -> DataFrame:
    """Return clusters fitted separately per month, and save the monthly mean fare of ``cluster``."""
    fares = materialize(monthly_cluster_fares(trips))
    mean_fares = cluster_mean(fares, cluster, "avg_fare", by=["month"]).toDF(
        "month", "avg_fare"
    )
    ReportFolder(trips.sparkSession, output).save(
        "cluster_fare", mean_fares, ["month"], "one_file"
    )
    return fares
