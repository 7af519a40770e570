"""Streaming results must match batch results across incremental input, restarts and crashes."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.clusters import (
    extract_centres,
    matrix,
    get_converged_labels,
    squared_distances,
)
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    make_trip,
)
from tripflow import schema
from tripflow.plans import streams, streams_sql
from tripflow.plans.catalog import discover_queries
from tripflow.plans.models_sql import TRIP_FEATURES
from tripflow.sources.tables import TripData, stream_files
from tripflow.streaming import records, reports, sinks

QUERIES_WITH_SQL = [
    name for name in discover_queries(streams) if hasattr(streams_sql, name.upper())
]
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class StreamingSourceFolder:
    """A streaming source folder that receives trips and deliveries one file at a time."""

    def __init__(self, folder):
        self.data = folder / "data"
        self.output = str(folder / "output")
        self.files = 0
        for table in ("trips", "trip_deliveries"):
            (self.data / f"{table}.parquet").mkdir(parents=True)
        pq.write_table(
            make_arrow_table(awkward.ZONES, schema.ZONES), self.data / "zones.parquet"
        )

    def deliver(self, **rows_by_table):
        self.files += 1
        for table, rows in rows_by_table.items():
            path = self.data / f"{table}.parquet" / f"{self.files}.parquet"
            pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), path)

    def deliver_third(self, chunk_index):
        """Write one third of the edge-case data, split in order so deliveries arrive newest first."""
        tables = awkward.tables()
        self.deliver(
            **{
                table: list(np.array_split(tables[table], 3)[chunk_index])
                for table in ("trips", "trip_deliveries")
            }
        )

    def catch_up(self, spark, name):
        return getattr(streams, name)(spark, str(self.data), self.output)

    def assert_caught_up(self, spark, name):
        reference_sql = getattr(streams_sql, name.upper())
        assert_matches_sql(self.catch_up(spark, name), reference_sql, self.data)

    def forget_last_commit(self):
        """Delete the last commit to simulate a crash between the sink write and the batch commit."""
        commits_dir = self.data.parent / "output" / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    return StreamingSourceFolder(tmp_path)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_stream_resumes_and_replays_batches_without_loss_or_duplicates(
    spark, inbox, name
):
    for chunk_index in range(3):
        inbox.deliver_third(chunk_index)
        inbox.assert_caught_up(spark, name)
        inbox.forget_last_commit()


@pytest.mark.parametrize("name", ["stream_route_stats", "stream_extreme_trips"])
def test_stream_recovers_from_crash_during_partition_overwrite(
    spark, inbox, monkeypatch, name
):
    inbox.deliver_third(0)
    inbox.catch_up(spark, name)
    inbox.deliver_third(1)
    replace_partitions = sinks.replace_partitions

    def fail_after_partial_write(df, path, partition):
        replace_partitions(df.limit(1), path, partition)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "replace_partitions", fail_after_partial_write)
        inbox.catch_up(spark, name)
    inbox.assert_caught_up(spark, name)


def test_batch_does_not_rewrite_unaffected_partitions(spark, inbox, tmp_path):
    inbox.deliver(trips=[make_trip(1), make_trip(2)])
    inbox.catch_up(spark, "stream_route_stats")
    january_files = sorted((tmp_path / "output" / "table" / "month=1").iterdir())
    for rows in ([make_trip(2, src=None)], []):
        inbox.deliver(trips=rows)
        inbox.assert_caught_up(spark, "stream_route_stats")
    assert (
        sorted((tmp_path / "output" / "table" / "month=1").iterdir()) == january_files
    )


def test_file_with_old_modification_time_is_not_skipped(spark, inbox):
    inbox.deliver(trips=[make_trip(1)])
    inbox.catch_up(spark, "stream_route_stats")
    inbox.deliver(trips=[make_trip(2)])
    os.utime(inbox.data / "trips.parquet" / "2.parquet", (0, 0))
    inbox.assert_caught_up(spark, "stream_route_stats")


@pytest.mark.parametrize("asked", [None, 3])
def test_state_partition_count_uses_config_instead_of_core_count(
    spark, inbox, set_conf, asked
):
    shuffle_partitions = spark.sparkContext.defaultParallelism + 1
    set_conf("spark.sql.shuffle.partitions", str(shuffle_partitions))
    inbox.deliver(trips=[make_trip()])
    data = TripData(spark, str(inbox.data))
    reports.route_stats(data.arriving_trips, data.zones, inbox.output).catch_up(asked)
    state_entries = os.listdir(f"{inbox.output}/progress/state/0")
    assert sum(name.isdigit() for name in state_entries) == (
        asked or shuffle_partitions
    )


def test_stream_without_input_files_returns_empty_result(spark, inbox):
    assert inbox.catch_up(spark, "stream_route_stats").collect() == []


def test_running_stream_processes_files_in_micro_batches(spark, inbox):
    for chunk_index in range(3):
        inbox.deliver_third(chunk_index)
    trip_stream = stream_files(
        spark, f"{inbox.data}/trips.parquet", schema.TRIPS, batch_bytes=1
    )
    job = records.build_trip_deduplication_job(trip_stream, inbox.output)
    query = job.start("0 seconds")
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams_sql.STREAM_DISTINCT_TRIPS, inbox.data)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def run_enrichment(spark, inbox, output_dir):
    data = TripData(spark, str(inbox.data))
    return records.build_trip_enrichment_job(
        data.arriving_trips, data.zones, output_dir
    )


def get_months_in_write_order(output_dir):
    """Return the partition month of each output file, ordered by modification time."""
    files = Path(output_dir).glob("table/month=*/*.parquet")
    files_by_mtime = sorted(files, key=lambda file: file.stat().st_mtime_ns)
    return [int(file.parent.name.removeprefix("month=")) for file in files_by_mtime]


def test_enrichment_writes_without_sorting_by_partition(spark, inbox, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", "1")
    inbox.deliver(trips=[make_trip(2), make_trip(1)] * 10)
    inbox.assert_caught_up(spark, "stream_enrich_trips")
    months = get_months_in_write_order(inbox.output)
    assert len(months) == 20 and months != sorted(months)
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_enrichment_keeps_max_file_writers_until_query_stops(
    spark, inbox, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxRecordsPerFile", "1")
    query = run_enrichment(spark, inbox, inbox.output).start("0 seconds")
    try:
        run_enrichment(spark, inbox, str(tmp_path / "other")).catch_up()
        pq.write_table(
            make_arrow_table([make_trip(2), make_trip(1)] * 10, schema.TRIPS),
            tmp_path / "whole",
        )
        (tmp_path / "whole").rename(inbox.data / "trips.parquet" / "1.parquet")
        # The first call may return based on a listing taken just before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    months = get_months_in_write_order(inbox.output)
    assert len(months) == 20 and months != sorted(months)
    deadline = time.monotonic() + 30
    while spark.conf.get(MAX_FILE_WRITERS_KEY, None) is not None:
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_enrichment_respects_session_max_file_writers(spark, inbox):
    inbox.deliver(trips=[make_trip(month) for month in (4, 3, 2, 1)] * 2)
    spark.conf.set(MAX_FILE_WRITERS_KEY, "2")
    try:
        inbox.assert_caught_up(spark, "stream_enrich_trips")
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "2"
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_KEY)


def test_cluster_scoring_reuses_model_across_restarts(spark, inbox):
    inbox.deliver_third(0)
    training_points = matrix(f"{TRIP_FEATURES} AND file_month = 1", inbox.data)
    for chunk_index in (1, 2):
        inbox.catch_up(spark, "stream_cluster_scoring")
        inbox.forget_last_commit()
        inbox.deliver_third(chunk_index)
    rows = inbox.catch_up(spark, "stream_cluster_scoring").collect()

    centres = extract_centres(rows)
    get_converged_labels(training_points, centres)
    delivery_sql = TRIP_FEATURES.replace(
        "FROM trips", ", delivery_no FROM trip_deliveries"
    )
    features, delivery_numbers = run_sql(delivery_sql, inbox.data).to_pydict().values()
    labels = squared_distances(np.array(features), centres).argmin(axis=1).tolist()
    pairs = list(zip(delivery_numbers, labels))
    assert_same_rows(
        rows, [(*pair, centres[pair[1]], pairs.count(pair)) for pair in set(pairs)]
    )


def test_cluster_updates_incorporate_new_months_and_decay_old_weights(spark, inbox):
    def process_batch(*month_fare_pairs):
        inbox.deliver(
            trips=[
                make_trip(month, total_amount=fare) for month, fare in month_fare_pairs
            ]
        )
        rows = inbox.catch_up(spark, "stream_cluster_updates").collect()
        inbox.forget_last_commit()
        return [(row.centre[11], row.weight, row.trips, row.month) for row in rows]

    assert process_batch((1, None)) == []
    initial_clusters = process_batch((1, 10.0), (1, 10.0), (1, 100.0))
    assert_same_rows(initial_clusters, [(10.0, 2.0, 2, 1), (100.0, 1.0, 1, 1)])
    after_new_cluster = process_batch((2, 16.0), (2, 900.0))
    assert_same_rows(
        after_new_cluster, [(13.0, 2.0, 3, 2), (100.0, 0.5, 1, 2), (900.0, 1.0, 1, 2)]
    )
    after_late_trip = process_batch((1, 120.0))
    assert_same_rows(
        after_late_trip, [(13.0, 2.0, 3, 2), (110.0, 1.0, 2, 2), (900.0, 1.0, 1, 2)]
    )


def test_cluster_updates_include_every_valid_trip(spark, sample_dir):
    rows = streams.stream_cluster_updates(spark, sample_dir).collect()
    points = matrix(TRIP_FEATURES, sample_dir)
    weights = 0.5 ** (points[:, 12].max() - points[:, 12])
    assert len(rows) == 3
    assert sum(row.trips for row in rows) == len(points)
    weighted_sum = sum(np.multiply(row.centre, row.weight) for row in rows)
    assert weighted_sum == pytest.approx(weights @ points)
