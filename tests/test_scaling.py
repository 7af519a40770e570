"""Executed-plan checks that verify queries scale to large tables."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import parse_timestamp, make_trip
from tripflow import storage
from tripflow.jobs.curate import curate_trips
from tripflow.jobs.ingest import ingest_trips
from tripflow.jobs.monthly_reports import write_monthly_reports
from tripflow.operators import crowding, curation, extremes, pooling, routes, timing
from tripflow.plans.catalog import QUERIES
from tripflow.sources.reports import ReportFolder
from tripflow.sources.tables import TripData


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def full_scan_details(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")


def get_trip_scan_columns(plan):
    """Return the set of columns read by each scan of the trips table."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*/trips\.parquet", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def make_hourly_trips(hours):
    starts = (
        parse_timestamp("2023-01-01 00:30") + timedelta(hours=hour)
        for hour in range(hours)
    )
    return [
        make_trip(start=start, end=start + timedelta(minutes=9)) for start in starts
    ]


def test_route_stats_prunes_columns_and_aggregates_before_joins(spark, sample_dir):
    data = TripData(spark, sample_dir)
    plan = get_executed_plan(routes.route_stats(data.trips, data.zones))
    assert get_trip_scan_columns(plan) == [
        {"pulocationid", "dolocationid", "total_amount", "file_month"}
    ]
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.rindex("HashAggregate") > plan.rindex("BroadcastHashJoin")


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_routes",
        "approx_heavy_routes",
        "borough_flow_rollup",
        "daily_pickup_trend",
        "endpoint_counts",
        "flow_matrix",
        "full_flow_matrix",
        "next_pickup_wait",
        "pickup_slice",
        "route_month_over_month",
        "route_tier_summary",
        "route_travel_times",
        "trip_quality_report",
        "weekly_demand_profile",
        "zone_net_flow",
        "zone_rank_movement",
    ],
)
def test_query_scans_trips_once_and_stays_distributed(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert len(get_trip_scan_columns(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize("copies", [0, 2_000])
def test_pickup_wait_shuffles_endpoints_once_and_collapses_duplicates(
    make_trips, monkeypatch, copies
):
    monkeypatch.setattr(crowding, "_ROWS_PER_MINUTE", 100)
    trips = make_trips(make_hourly_trips(1_000) + [make_trip()] * copies)
    assert 2_000 < count_shuffled_rows(timing.next_pickup_wait(trips)) < 3_000


@pytest.mark.parametrize("copies", [0, 2_000])
def test_pooling_shuffles_rides_once_and_collapses_duplicates(
    make_trips, zones, monkeypatch, copies
):
    monkeypatch.setattr(crowding, "_ROWS_PER_MINUTE", 100)
    result = pooling.shareable_rides(
        make_trips(make_hourly_trips(1_000) + [make_trip()] * copies), zones
    )
    assert 1_000 < count_shuffled_rows(result) < 1_500
    assert get_executed_plan(result).count("Sort [") == 1


def test_enrichment_does_not_shuffle(spark, sample_dir):
    assert "ShuffleQueryStage" not in get_executed_plan(
        QUERIES["enrich_trips"](spark, sample_dir)
    )


def test_longest_trips_applies_group_limit_before_shuffle(spark, sample_dir):
    data = TripData(spark, sample_dir)
    plan = get_executed_plan(extremes.longest_trips(data.trips, data.zones))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 10, Partial", plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trip_distance", plan)


def test_longest_trips_pushes_down_distance_filter_on_ingested_data(
    spark, sample_dir, tmp_path
):
    data = TripData(spark, sample_dir)
    ingest_trips(data.trip_lines, str(tmp_path))
    plan = get_executed_plan(
        extremes.longest_trips(TripData(spark, str(tmp_path)).trips, data.zones)
    )
    assert len(get_trip_scan_columns(plan)) == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trip_distance", plan)


def test_monthly_reports_share_scans(spark, sample_dir, tmp_path):
    data = TripData(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trips = data.trips.mapInArrow(count_rows, data.trips.schema)
    trip_count = data.trips.count()
    extremes.top_trips_by_measure(trips, data.zones).collect()
    assert rows_read.value == 2 * trip_count
    write_monthly_reports(trips, data.zones, ReportFolder(spark, str(tmp_path)))
    assert rows_read.value == (2 + 4) * trip_count


def test_curation_classifies_trips_once_for_both_output_tables(
    spark, sample_dir, tmp_path
):
    data = TripData(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw = data.raw_trips
    curate_trips(raw.mapInArrow(count_rows, raw.schema), data.deliveries, str(tmp_path))
    # One scan each for digests, candidate duplicates, kept rows, superseded rows and the final count.
    assert rows_read.value == 5 * raw.count()


@pytest.mark.parametrize("wanted", ["outcome = 'kept'", "outcome != 'kept'"])
def test_each_curated_table_scans_trips_once_with_month_pushdown(
    spark, sample_dir, wanted
):
    data = TripData(spark, sample_dir)
    plan = get_executed_plan(
        curation.with_outcomes(data.raw_trips, data.deliveries).filter(wanted)
    )
    assert len(get_trip_scan_columns(plan)) == 1
    assert re.search(r"/trips\.parquet.*PushedFilters: .*In\(file_month", plan)


@pytest.mark.parametrize(
    ("name", "left"), [("zone_pagerank", 1), ("cheapest_connections", 2)]
)
def test_iterative_queries_release_intermediate_tables(spark, sample_dir, name, left):
    folder = Path(storage.new_folder_path(spark, "work").removeprefix("file:")).parent
    existing_tables = set(folder.glob("work-*"))
    assert QUERIES[name](spark, sample_dir).count() > 0
    assert len(set(folder.glob("work-*")) - existing_tables) == left


def test_release_does_not_delete_source_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    storage.release(source_df)
    assert source_df.count() == 3


def test_only_small_tables_get_broadcast_hint(spark):
    small_df = spark.range(1_000)
    large_df = spark.range(100_000_000)
    assert storage.broadcast_if_small(large_df) is large_df
    assert (
        "broadcast"
        in storage.broadcast_if_small(small_df)._jdf.queryExecution().toString()
    )


def test_materialize_writes_to_shared_folder(spark):
    table = storage.materialize(spark.range(3))
    shared_folder = storage.get_shared_folder(spark).removeprefix("file:")
    assert table.inputFiles() and all(
        shared_folder in path for path in table.inputFiles()
    )


def test_local_session_without_checkpoint_dir_reuses_one_temp_folder():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        storage.get_shared_folder(session)
        == storage.get_shared_folder(session)
        == checkpoint_dirs[1]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
