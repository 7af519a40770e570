"""Validate approximate aggregations and stratified sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from tests.support import collect_sorted_rows, run_sql
from tripflow import storage
from tripflow.operators.sampling import stratified_sample
from tripflow.plans import estimates as queries
from tripflow.plans.shared_sql import ENRICHED_TRIPS
from tripflow.schema import RAW_COLUMNS


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_fare_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT month, pu_zone, list_sort(list(total_amount)) FROM {ENRICHED_TRIPS}
        WHERE total_amount IS NOT NULL GROUP BY month, pu_zone"""
    fares_by_group = {
        (month, zone): fares
        for month, zone, fares in collect_sorted_rows(run_sql(exact_sql, data_dir))
    }
    for row in queries.approx_fare_quantiles(spark, data_dir).collect():
        fares = fares_by_group.pop((row.month, row.pu_zone))
        assert row.trips == len(fares)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, fare in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(bisect_left(fares, fare) + 1, bisect_right(fares, fare) + 1)
            assert (
                min(abs(rank - quantile * len(fares)) for rank in ranks)
                <= len(fares) / 1000 + 1
            )
    assert not fares_by_group


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_distinct_routes_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT level, period, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS level,
                     unnest([day, date_trunc('month', day)::DATE, NULL]) AS period
              FROM (SELECT *, tpep_pickup_datetime::DATE AS day FROM trips)
              WHERE day IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL)
        GROUP BY level, period"""
    expected = collect_sorted_rows(run_sql(exact_sql, data_dir))
    actual = collect_sorted_rows(queries.approx_distinct_routes(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, approx_count), (*_, exact_count) in zip(actual, expected):
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stratified_sample_draws_quota_from_each_stratum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = collect_sorted_rows(run_sql("SELECT * FROM trips", data_dir))
    sampled_rows = collect_sorted_rows(queries.stratified_trip_sample(spark, data_dir))

    def get_stratum(row):
        return row[len(RAW_COLUMNS)], row[RAW_COLUMNS.index("pulocationid")]

    stratum_sizes = Counter(map(get_stratum, trips))
    quotas = {key: math.ceil(size / 100) for key, size in stratum_sizes.items()}
    assert Counter(map(get_stratum, sampled_rows)) == quotas
    assert all(
        row[-1] == stratum_sizes[get_stratum(row)] / quotas[get_stratum(row)]
        for row in sampled_rows
    )
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(trips)


def test_stratified_sample_draws_duplicate_rows_proportionally(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS month", "if(id % 3 = 0, -1, id) AS value"
    )
    values = [row.value for row in stratified_sample(df, ["month"]).collect()]
    assert len(values) == 3000
    assert values.count(-1) == pytest.approx(1000, abs=100)
    assert sum(0 < value < 150_000 for value in values) == pytest.approx(1000, abs=100)


def test_stratified_sample_depends_on_seed_but_not_partitioning_or_margin(
    spark, monkeypatch
):
    df = spark.range(5_000).selectExpr(
        "nullif(id % 7, 0) AS month", "id % 900 AS value"
    )
    sampled_rows = collect_sorted_rows(stratified_sample(df, ["month"]))
    shuffled_df = df.repartition(5).sortWithinPartitions(rand(2))
    assert (
        collect_sorted_rows(stratified_sample(shuffled_df, ["month"], margin=0))
        == sampled_rows
    )
    assert collect_sorted_rows(stratified_sample(df, ["month"], seed=2)) != sampled_rows
    monkeypatch.setattr(storage, "BROADCAST_LIMIT_BYTES", -1)
    assert collect_sorted_rows(stratified_sample(df, ["month"])) == sampled_rows
