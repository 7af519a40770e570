"""Streaming jobs for k-means scoring and updates. ``trip_stream`` is a stream of raw trips."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripflow.models import lloyd
from tripflow.models.features import FEATURES, trip_features
from tripflow.models.kmeans import ClusterModel, assign_clusters, fit_clusters
from tripflow.operators.prepare import canonical_trips
from tripflow.sources.tables import read_or_empty
from tripflow.storage import exists
from tripflow.streaming.job import StreamJob, table_path
from tripflow.streaming.sinks import snapshot_sink

_CLUSTER_STATE_SCHEMA = (
    "prediction int, centre array<double>, weight double, trips bigint, month int"
)


def build_cluster_scoring_job(
    trip_stream: DataFrame,
    training_trips: DataFrame,
    folder: str,
    k: int = 3,
    seed: int = 1,
) -> StreamJob:
    """Build a job that assigns trips to clusters and counts them per delivery and cluster.

    The model is fitted on ``training_trips`` and saved when the folder is first used. A resumed job
    loads the saved model, so all counts are based on the same centres.
    """
    spark = trip_stream.sparkSession
    model_path = f"{folder}/model"
    if not exists(spark, f"{model_path}/_SUCCESS"):
        fit_clusters(trip_features(training_trips), k=k, seed=seed).save(
            spark, model_path, mode="overwrite"
        )
    model = ClusterModel.load(spark, model_path)
    cluster_sizes = (
        assign_clusters(model, trip_features(canonical_trips(trip_stream)))
        .groupBy("delivery_no", "prediction")
        .agg(count("*").alias("trips"))
        .select("delivery_no", "prediction", model.centre_column(), "trips")
    )
    sink = snapshot_sink(folder, lambda batch_df: batch_df)
    writer = cluster_sizes.writeStream.outputMode("complete").foreachBatch(sink)
    return StreamJob(spark, folder, writer, cluster_sizes.schema)


def build_cluster_update_job(
    trip_stream: DataFrame, folder: str, k: int = 3, seed: int = 1, fade: float = 0.5
) -> StreamJob:
    """Build a streaming k-means job that updates ``k`` centres with monthly decay factor ``fade``.

    The centres are initialized by a full fit on the first trips. Later batches take a single pass:
    each trip is assigned to the currently nearest centre, and each centre is the weighted mean of
    its trips. A trip's weight is multiplied by ``fade`` for each month its label lags the latest,
    regardless of arrival time. The output table holds each cluster's ``centre``, decayed
    ``weight``, cumulative ``trips`` and the latest ``month``; ``history`` has a snapshot per batch.
    """
    if not 0 < fade <= 1:
        raise ValueError("fade must be above 0 and at most 1.")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        clusters = _FadingClusters.load(spark, f"{folder}/history/batch={batch_id - 1}")
        clusters = clusters.with_seats(batch_df, k, seed)
        points = lloyd.replicate_per_model(
            lloyd.with_coordinates(batch_df, FEATURES), [0]
        )
        assignments = lloyd.with_nearest_centre(
            points, {0: clusters.centres}
        ).withColumn("model", col("month"))
        for month, stats in lloyd.tally(assignments, len(FEATURES)).items():
            clusters = clusters.with_month(month, stats, fade)
        for path in (f"{folder}/history/batch={batch_id}", table_path(folder)):
            clusters.as_table(spark).write.parquet(path, mode="overwrite")

    features = trip_features(canonical_trips(trip_stream)).select(*FEATURES)
    writer = features.writeStream.foreachBatch(write_batch)
    return StreamJob(trip_stream.sparkSession, folder, writer, _CLUSTER_STATE_SCHEMA)


@dataclass(frozen=True)
class _FadingClusters:
    centres: np.ndarray
    weights: np.ndarray
    trips: np.ndarray
    month: int | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "_FadingClusters":
        rows = sorted(read_or_empty(spark, path, _CLUSTER_STATE_SCHEMA).collect())
        return cls(
            np.reshape([row.centre for row in rows], (-1, len(FEATURES))),
            np.array([row.weight for row in rows]),
            np.array([row.trips for row in rows], dtype=np.int64),
            rows[0].month if rows else None,
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        num_clusters = len(self.centres)
        columns = {
            "prediction": pa.array(range(num_clusters), pa.int32()),
            "centre": pa.array(self.centres.tolist(), pa.list_(pa.float64())),
            "weight": self.weights,
            "trips": self.trips,
            "month": pa.array([self.month] * num_clusters, pa.int32()),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def with_seats(self, features: DataFrame, k: int, seed: int) -> "_FadingClusters":
        """Add zero-weight centres fitted on ``features``, up to a total of ``k`` clusters."""
        if len(self.centres) >= k:
            return self
        candidates = fit_clusters(features, k=k, seed=seed).centres
        new_centres = [
            centre
            for centre in candidates
            if not np.isclose(self.centres, centre).all(1).any()
        ]
        new_centres.sort(
            key=lambda centre: -np.square(self.centres - centre)
            .sum(1)
            .min(initial=np.inf)
        )
        centres = np.vstack([self.centres, *new_centres])[:k]
        pad_width = (0, len(centres) - len(self.centres))
        weights = np.pad(self.weights, pad_width)
        trip_counts = np.pad(self.trips, pad_width)
        return _FadingClusters(centres, weights, trip_counts, self.month)

    def with_month(
        self, month: int, stats: lloyd.ClusterStats, decay_factor: float
    ) -> "_FadingClusters":
        """Return the clusters updated with ``stats`` for a batch of trips from one ``month``."""
        previous_month = month if self.month is None else self.month
        latest_month = max(previous_month, month)
        centres = self.centres.copy()
        trip_counts = self.trips.copy()
        weights = self.weights * decay_factor ** (latest_month - previous_month)
        for cluster_id, size, mean in zip(stats.numbers, stats.sizes, stats.means):
            batch_weight = size * decay_factor ** (latest_month - month)
            trip_counts[cluster_id] += size
            weights[cluster_id] += batch_weight
            if batch_weight:
                centres[cluster_id] += (mean - centres[cluster_id]) * (
                    batch_weight / weights[cluster_id]
                )
        return _FadingClusters(centres, weights, trip_counts, latest_month)
