"""Test job outputs, including idempotency on reruns and recovery from failures."""

import csv

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    read_csv_lines,
    frame,
    collect_sorted_rows,
    make_trip,
)
from tripflow import schema
from tripflow.cli import main
from tripflow.jobs import ingest, resumable_pickups
from tripflow.jobs.route_history import RouteHistory
from tripflow.operators.demand import pickups_by_zone
from tripflow.plans import demand, quality, routes, streams
from tripflow.sources.tables import TripData


@pytest.fixture
def files(tmp_path):
    """Write two monthly synthetic trip CSVs and a zone lookup, and return their CLI arguments."""
    header = (
        "tpep_pickup_datetime,PULocationID,DOLocationID,trip_distance,total_amount\n"
    )
    january_lines = (
        "2023-01-01 07:00:00,1,2,1.5,10\n" * 2 + "2023-01-01 19:00:00,2,9,30,99.5\n"
    )
    (tmp_path / "jan.csv").write_text(header + january_lines)
    (tmp_path / "feb.csv").write_text(header + "2023-02-01 01:00:00,2,1,4,20\n")
    (tmp_path / "zones.csv").write_text(
        "id,borough,zone,service\n1,N,Alpha,x\n2,S,Beta,x\n"
    )
    zone_args = ["--zones", f"{tmp_path}/zones.csv"]
    return [*zone_args, "--trips", f"1={tmp_path}/jan.csv", f"2={tmp_path}/feb.csv"]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_reports_and_site_data_from_csv_files(spark, files, tmp_path):
    reports_dir = tmp_path / "reports"
    site_dir = tmp_path / "site"
    main(["reports", "--output", str(reports_dir), *files])
    main(["publish", "--reports", str(reports_dir), "--output", str(site_dir)])

    assert sorted(read_csv_lines(reports_dir / "routes")[1:]) == [
        "Alpha,Beta,2,1,10.0",
        "Beta,,1,1,99.5",
        "Beta,Alpha,1,2,20.0",
    ]
    assert read_csv_lines(reports_dir / "pickups_by_zone")[1:] == [
        "Alpha,1,2,1",
        "Beta,1,1,2",
        "Beta,2,1,1",
    ]
    assert sorted(read_csv_lines(reports_dir / "zones")) == [
        '""',
        "Alpha",
        "Beta",
        "zone",
    ]
    assert sorted(read_csv_lines(reports_dir / "edges")) == [
        "Alpha,Beta,2",
        "Beta,,1",
        "src,dst,weight",
    ]
    assert read_csv_lines(site_dir / "routes" / "file_month=1") == [
        "src,dst,count,month,avg_fare,cat",
        "Alpha,Beta,2,1,10.0,3",
    ]
    assert read_csv_lines(site_dir / "zones" / "file_month=1")[1:] == [
        "Alpha,1,2",
        "Beta,1,1",
    ]
    assert read_csv_lines(site_dir / "dayparts") == [
        "PUHour,PUZone,month,count",
        "evening,Beta,1,1",
        "midnight,Beta,2,1",
        "morning,Alpha,1,2",
    ]
    assert read_csv_lines(site_dir / "longest") == [
        "Pick Up Zone,Drop Off Zone,Distance,month",
        "Beta,,30.0,1",
        "Alpha,Beta,1.5,1",
        "Alpha,Beta,1.5,1",
        "Beta,Alpha,4.0,2",
    ]

    (reports_dir / "notes.txt").write_text("not the job's")
    main(["reports", "--output", str(reports_dir), *files[:-1]])
    assert read_csv_lines(reports_dir / "pickups_by_zone")[1:] == [
        "Alpha,1,2,1",
        "Beta,1,1,2",
    ]
    assert (reports_dir / "notes.txt").exists()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["publish", "--reports", str(reports_dir), "--output", str(site_dir)])


def test_reingested_files_support_batch_and_streaming_queries(spark, files, tmp_path):
    data_dir = str(tmp_path / "data")
    main(["ingest", "--data", data_dir, *files])
    main(["ingest", "--data", data_dir, *files[:-1]])
    expected = [
        ("Alpha", "Beta", 2, 1, 10.0),
        ("Beta", None, 1, 1, 99.5),
        ("Beta", "Alpha", 1, 2, 20.0),
    ]
    for name in ("route_stats", "stream_route_stats"):
        main(["query", name, "--data", data_dir, "--parquet", f"{tmp_path}/{name}"])
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected)


def test_reingest_does_not_duplicate_streamed_rows_and_rejects_changed_month(
    spark, files, tmp_path
):
    data_dir = str(tmp_path / "data")
    stream_dir = str(tmp_path / "live")
    for input_args in (files[:-1], files):
        main(["ingest", "--data", data_dir, *input_args])
        streamed_df = streams.stream_route_stats(spark, data_dir, stream_dir)
        assert_same_rows(streamed_df, routes.route_stats(spark, data_dir))

    original_mtimes = get_file_mtimes(tmp_path / "data" / "trips.parquet")
    january_path = tmp_path / "jan.csv"
    january_path.write_text(january_path.read_text().replace("99.5", "9.5"))
    with pytest.raises(ValueError, match=r"Months \[1\] are already"):
        main(["ingest", "--data", data_dir, *files])
    for _ in range(2):
        main(
            [
                "deliver",
                "--data",
                data_dir,
                "--number",
                "7",
                "--trips",
                f"1={january_path}",
            ]
        )
    assert get_file_mtimes(tmp_path / "data" / "trips.parquet") == original_mtimes
    deliveries_df = TripData(spark, data_dir).deliveries.select(
        "delivery_no", "total_amount"
    )
    assert_same_rows(deliveries_df, [(7, 10.0), (7, 10.0), (7, 9.5)])


def test_zone_lookup_is_preserved_after_failed_write(
    spark, files, tmp_path, monkeypatch
):
    data = TripData(spark, str(tmp_path / "data"))
    write_parquet = DataFrameWriter.parquet
    main(["ingest", "--data", data.folder, *files])
    (tmp_path / "zones.csv").write_text("id,borough,zone,service\n3,W,Gamma,x\n")

    def fail_zone_lookup_write(writer, path, **options):
        if path.endswith("zones.parquet"):
            writer = (
                spark.range(1)
                .selectExpr("int(raise_error('made-up failure')) AS id")
                .write
            )
        write_parquet(writer, path, **options)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(DataFrameWriter, "parquet", fail_zone_lookup_write)
        main(["ingest", "--data", data.folder, *files])
    assert data.zones.count() == 3
    main(["ingest", "--data", data.folder, *files])
    saved_df = spark.read.parquet(f"{data.folder}/zones.parquet").select("zone_name")
    assert_same_rows(saved_df, [("Alpha",), ("Beta",), ("Gamma",)])


def test_check_command_quarantines_invalid_lines_and_reports_inferred_types(
    spark, tmp_path
):
    # The invalid value "n/a" is synthetic test data.
    (tmp_path / "jan.csv").write_text("PULocationID,extra\n1,0.5\nn/a,1\n")
    output_args = ["--output", str(tmp_path), "--parquet", f"{tmp_path}/schemas"]
    main(["check", "--trips", f"1={tmp_path}/jan.csv", *output_args])
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/lines").drop(
        "file_name"
    )
    assert_same_rows(quarantined_df, [(3, "n/a,1", "bad_value", "pulocationid")])
    types_df = spark.read.parquet(f"{tmp_path}/schemas").select(
        "column_name", "inferred_type"
    )
    assert_same_rows(types_df, [("pulocationid", "string"), ("extra", "double")])


def test_cli_passes_options_to_query(spark, sample_dir, tmp_path):
    options = [
        "--set",
        "month=2",
        "--set",
        "daypart=evening",
        "--parquet",
        f"{tmp_path}/slice",
    ]
    main(["query", "pickup_slice", "--data", sample_dir, *options])
    expected_df = demand.pickup_slice(spark, sample_dir, 2, "evening")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/slice"), expected_df)


def test_cli_lists_queries_and_rejects_invalid_arguments(spark, capsys):
    main(["list"])
    assert "route_stats" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["reports", "--trips", "january.csv", "--zones", "z", "--output", "o"])
    with pytest.raises(SystemExit, match="has no option output"):
        main(["query", "graph_size", "--data", "d", "--output", "o"])


@pytest.mark.parametrize(
    "query, dataset, order",
    [
        (demand.pickups_by_zone, "pickups_by_zone", ["month", "position"]),
        (demand.pickups_by_daypart, "pickups_by_daypart", ["month", "position"]),
        (
            demand.top_zones_by_daypart,
            "top_zones_by_daypart",
            ["daypart", "month", "rank"],
        ),
        (demand.top_pickup_zones, "top_pickup_zones/file_month=2", ["month", "rank"]),
        (routes.top_routes, "top_routes/file_month=2", ["month", "rank"]),
        (routes.longest_trips, "longest_trips", ["month", "rank"]),
    ],
)
def test_csv_exports_are_sorted(spark, sample_dir, tmp_path, query, dataset, order):
    query(spark, sample_dir, str(tmp_path))
    rows = csv.DictReader(read_csv_lines(tmp_path / dataset))
    sort_keys = [
        [int(row[key]) if row[key].isdigit() else row[key] for key in order]
        for row in rows
    ]
    assert len(sort_keys) > 10
    assert sort_keys == sorted(sort_keys)


def test_route_history_merges_only_newer_deliveries(spark, make_trips, zones, tmp_path):
    def make_delivery(delivery_no, *rows):
        return frame(
            spark,
            [row | {"delivery_no": delivery_no} for row in rows],
            schema.TRIP_DELIVERIES,
        )

    trips_df = make_trips([make_trip(1), make_trip(2), make_trip(2, src=4)])
    history = RouteHistory(spark, str(tmp_path))
    history.load_trips(trips_df, zones)
    january_mtimes = get_file_mtimes(tmp_path / "route_history" / "month=1")

    assert history.merge(
        make_delivery(5, make_trip(2, total_amount=30.0), make_trip(3)), zones
    ) == {2: 5, 3: 5}
    assert history.merge(make_delivery(5, make_trip(2, total_amount=1.0)), zones) == {}
    assert history.merge(
        make_delivery(4, make_trip(2, src=None), make_trip(6, src=None)), zones
    ) == {6: 4}
    assert get_file_mtimes(tmp_path / "route_history" / "month=1") == january_mtimes
    history.load_trips(trips_df, zones)
    assert_same_rows(
        history.read(),
        [
            ("Alpha", "Beta", 1, 1, 10.0, None),
            ("Alpha", "Beta", 1, 2, 30.0, 5),
            ("Alpha", "Beta", 1, 3, 10.0, 5),
            (None, "Beta", 1, 6, 10.0, 4),
        ],
    )


def test_pickup_report_resumes_after_partial_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data = TripData(spark, awkward_dir)
    report = resumable_pickups.ResumablePickups(spark, str(tmp_path))
    assert report.run(data.trips, data.zones, run=1, max_months=2) == [1, 2]
    first_run_mtimes = get_file_mtimes(tmp_path)
    replace_partitions = resumable_pickups.replace_partitions

    def fail_after_partial_write(df, path):
        replace_partitions(df.limit(1), path)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(resumable_pickups, "replace_partitions", fail_after_partial_write)
        report.run(data.trips, data.zones, run=2)
    assert {row.month for row in report.read().collect()} == {1, 2}

    assert report.run(data.trips, data.zones, run=3) == [4, 5, 7]
    final_mtimes = get_file_mtimes(tmp_path)
    assert all(
        final_mtimes[path] == first_run_mtimes[path]
        for path in first_run_mtimes
        if path.suffix == ".parquet"
    )
    assert_same_rows(report.finished(), [(1, 1), (2, 1), (4, 3), (5, 3), (7, 3)])
    saved_df = report.read().select("pu_zone", "month", "count")
    assert_same_rows(saved_df, pickups_by_zone(data.trips, data.zones))

    assert report.run(data.trips, data.zones, run=4) == []
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_merge_zone_lookup_is_idempotent(spark, zones, tmp_path):
    updates_df = frame(
        spark, [(1, "North", None, "Inner"), (99, "West", "New", None)], schema.ZONES
    )
    data = TripData(spark, str(tmp_path))
    ingest.merge_zone_lookup(zones, updates_df, data.folder)
    first_merge_rows = collect_sorted_rows(data.zones)
    second_merge_df = ingest.merge_zone_lookup(data.zones, updates_df, data.folder)
    assert collect_sorted_rows(data.zones) == first_merge_rows
    assert len(first_merge_rows) == zones.count() + 1
    assert {row.change for row in second_merge_df.collect()} == {"kept", "unchanged"}


def test_clean_and_quarantined_counts_sum_to_input_count(spark, awkward_dir, tmp_path):
    report_rows = quality.clean_route_stats(spark, awkward_dir, str(tmp_path)).collect()
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine/trips").collect()
    clean_count = sum(row.clean_count for row in report_rows)
    assert (
        clean_count + len(quarantined_rows)
        == TripData(spark, awkward_dir).trips.count()
    )
    assert {row.reason for row in quarantined_rows} == {
        "bad_distance",
        "bad_total",
        "bad_duration",
    }
