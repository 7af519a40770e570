"""Validate each named query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from tripflow import storage
from tripflow.plans.catalog import QUERIES, TOPICS, discover_queries

STATEMENTS = {
    name: statement
    for topic in TOPICS
    for name in discover_queries(topic)
    if (
        statement := getattr(import_module(f"{topic.__name__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Return futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(
                run_query, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(results, request, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(result, STATEMENTS[name], request.getfixturevalue(tables))


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_sql_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize(
    "name",
    ["enrich_trips", "ingest_trip_files", "longest_trips", "route_fare_outliers"],
)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, awkward_dir, set_conf, monkeypatch, name
):
    monkeypatch.setattr(storage, "BROADCAST_LIMIT_BYTES", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["enrich_trips", "trip_line_faults", "next_pickup_wait", "zone_revenue_ranking"],
)
def test_query_matches_sql_with_ansi_mode_disabled(spark, awkward_dir, set_conf, name):
    set_conf("spark.sql.ansi.enabled", "false")
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)
