"""Test the cross-record audit queries against hand-computed results."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    frame,
    collect_sorted_rows,
    make_trip,
)
from tripflow import schema, storage
from tripflow.functions.digests import DIGEST_COLUMNS
from tripflow.jobs.curate import curate_trips
from tripflow.operators import curation, quality
from tripflow.operators.deliveries import delivery_edits
from tripflow.operators.quality import refund_reconciliation


def make_trips_df(spark, rows):
    return frame(spark, rows, schema.TRIPS)


def make_deliveries_df(spark, *deliveries):
    rows = [
        row | {"delivery_no": delivery_no}
        for delivery_no, trips in deliveries
        for row in trips
    ]
    return frame(spark, rows, schema.TRIP_DELIVERIES)


def count_rows_per_shuffle(df, capsys):
    """Execute ``df`` and return the row count of each shuffle stage."""
    df.collect()
    df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage .* rowCount=(.*?)\)", capsys.readouterr().out
    )
    return [float(count) for count in counts]


def find_duplicates(spark, rows):
    duplicates = quality.duplicate_trips(make_trips_df(spark, rows))
    return duplicates.select("pulocationid", "copies", "first_month", "last_month")


def test_only_duplicates_are_shuffled_as_full_rows(spark, capsys):
    duplicates = find_duplicates(
        spark, [*(make_trip(src=src) for src in range(500)), make_trip(3, src=7)]
    )
    assert count_rows_per_shuffle(duplicates, capsys) in ([1], [2])
    assert_same_rows(duplicates, [(7, 2, 1, 3)])


def test_digests_are_preaggregated_and_partition_count_scales_with_input(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(quality, "_DIGESTS_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    digests = spark.range(10 * num_partitions, numPartitions=1).selectExpr(
        "least(id, 4) AS id"
    )
    duplicates = quality._find_duplicate_digests(digests, "id")
    assert count_rows_per_shuffle(duplicates, capsys) == [5]
    assert duplicates.rdd.getNumPartitions() == num_partitions
    assert_same_rows(duplicates, [(4,)])


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_detection_uses_null_safe_value_equality(
    spark, set_conf, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(storage, "BROADCAST_LIMIT_BYTES", -1)
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        make_trip(1, extra=0.0),
        make_trip(2, extra=-0.0),
        *[make_trip(src=2, extra=float("nan"))] * 2,
    ]
    rows += [make_trip(month, src=None) for month in (4, 2, 3)]
    rows += [make_trip(src=3), make_trip(src=3, store_and_fwd_flag="n")]
    assert_same_rows(
        find_duplicates(spark, rows), [(1, 2, 1, 2), (2, 2, 1, 1), (None, 3, 2, 4)]
    )


def test_digest_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    colliding_digests = dict.fromkeys(DIGEST_COLUMNS, lit(0).cast("bigint"))
    monkeypatch.setattr(
        quality, "with_digest", lambda df, _: df.withColumns(colliding_digests)
    )
    assert_same_rows(
        find_duplicates(spark, [make_trip(), make_trip(src=2), make_trip(2)]),
        [(1, 2, 1, 2)],
    )


def test_delivery_edits_handles_duplicates_and_nulls_and_reports_ambiguous_edits(spark):
    old = [
        make_trip(),
        make_trip(),
        make_trip(src=None),
        *[make_trip(src=4)] * 3,
        make_trip(src=5),
        make_trip(src=5, extra=1.0),
    ]
    new = [
        make_trip(),
        make_trip(tip_amount=9.0),
        make_trip(src=None, tip_amount=None, payment_type=2),
    ]
    new += [
        *[make_trip(src=4, vendorid=2)] * 2,
        make_trip(src=5, extra=2.0),
        make_trip(src=6),
    ]
    assert_same_rows(
        delivery_edits(make_trips_df(spark, old), make_deliveries_df(spark, (1, new))),
        [
            (1, "tip_amount", 2),
            (1, "payment_type", 1),
            (1, "vendorid", 2),
            (1, None, 1),
        ],
    )


def test_refund_reconciliation_is_null_safe_and_flags_double_refunds(spark):
    def make_refunded_trip(num_refunds, **overrides):
        return [
            make_trip(**overrides),
            *[make_trip(month=2, total_amount=-10.0, **overrides)] * num_refunds,
        ]

    rows = [
        *make_refunded_trip(1, src=None),
        *make_refunded_trip(2, src=4),
        make_trip(src=5, total_amount=-10.0),
    ]
    rows += make_refunded_trip(1, src=None, dst=None, start=None, end=None)
    actual = refund_reconciliation(make_trips_df(spark, rows))
    assert_same_rows(
        actual.select("pulocationid", "refunds", "charges", "status"),
        [
            (None, 1, 1, "matched"),
            (4, 2, 1, "refunded_too_often"),
            (5, 1, 0, "no_charge"),
            (None, 1, 1, "unidentified"),
        ],
    )


def test_curation_accounts_for_every_row_and_rerun_adds_new_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(curation, "_COPIES_PER_BLOCK", 2)
    late_trip = make_trip(month=2, start="2022-12-31 23:00", end="2022-12-31 23:30")
    raw = make_trips_df(
        spark,
        [
            *[make_trip()] * 5,
            make_trip(src=None),
            make_trip(trip_distance=None),
            make_trip(2, src=9),
        ],
    )
    correction = [late_trip, make_trip(2), make_trip(2, src=None, total_amount=-10.0)]
    deliveries = make_deliveries_df(
        spark, (1, [make_trip(2, total_amount=-10.0)]), (2, correction)
    )
    summary = collect_sorted_rows(curate_trips(raw, deliveries, str(tmp_path)))
    january = date(2023, 1, 1)
    assert_same_rows(
        summary,
        [
            (1, january, "kept", 1, 10.0, 0.0),
            (1, january, "duplicate", 4, 40.0, 0.0),
            (1, january, "refunded", 1, 10.0, 0.0),
            (1, january, "implausible", 1, 10.0, 0.0),
            (2, january, "superseded", 2, 10.0, -10.0),
            (2, january, "duplicate", 1, 10.0, 0.0),
            (2, january, "implausible", 1, 0.0, -10.0),
            (2, parse_timestamp("2022-12-01").date(), "kept", 1, 10.0, 0.0),
        ],
    )
    assert_same_rows(curate_trips(raw, deliveries, str(tmp_path)), summary)
    versions = storage.list_versions(spark, str(tmp_path))
    assert len(versions) == 2
    for version in versions:
        curated = spark.read.parquet(f"{version}/trips").select(*raw.columns)
        assert_same_rows(curated, make_trips_df(spark, [make_trip(), late_trip]))
        assert spark.read.parquet(f"{version}/quarantine").count() == 10


@pytest.mark.parametrize("broadcast", [True, False])
def test_outcomes_for_null_duplicate_and_near_duplicate_rows(
    spark, set_conf, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(storage, "BROADCAST_LIMIT_BYTES", -1)
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    null_row = dict.fromkeys(make_trip())
    nan = float("nan")
    # Synthetic records as (delivery number, row, expected outcome).
    cases = [
        (None, make_trip(), "kept"),
        (None, make_trip(vendorid=2, extra=-0.0), "kept"),
        (None, make_trip(src=None), "refunded"),
        (None, make_trip(3, src=None), "duplicate"),
        (2, make_trip(2, src=None, total_amount=-10.0, tip_amount=-0.0), "implausible"),
        (None, make_trip(total_amount=nan), "implausible"),
        (None, make_trip(total_amount=nan), "duplicate"),
        (None, null_row, "implausible"),
        (None, null_row, "duplicate"),
        (None, make_trip(None, src=4), "kept"),
        (2, make_trip(None, src=5), "superseded"),
        (None, make_trip(2, src=6), "superseded"),
        (2, make_trip(2, src=6), "kept"),
        (1, make_trip(2, total_amount=-10.0), "superseded"),
        (1, make_trip(4, src=7), "kept"),
    ]
    raw = make_trips_df(
        spark, [row for delivery_no, row, _ in cases if delivery_no is None]
    )
    deliveries = make_deliveries_df(
        spark, *((delivery_no, [row]) for delivery_no, row, _ in cases if delivery_no)
    )
    actual = collect_sorted_rows(curation.with_outcomes(raw, deliveries))
    expected = [
        (*row.values(), delivery_no, outcome) for delivery_no, row, outcome in cases
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
