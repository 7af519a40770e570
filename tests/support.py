"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tripflow import schema

TABLE_SCHEMAS = {
    "trips": schema.TRIPS,
    "trip_deliveries": schema.TRIP_DELIVERIES,
    "trip_lines": schema.TRIP_LINES,
    "zones": schema.ZONES,
    "zone_lines": schema.ZONE_LINES,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_timestamp(text):
    return None if text is None else datetime.fromisoformat(text)


def make_trip(
    month=1, src=1, dst=2, start="2023-01-02 08:00", end="2023-01-02 08:10", **overrides
):
    """Build a raw trip record with valid defaults for any fields that are not overridden."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": (
            start if isinstance(start, datetime) else parse_timestamp(start)
        ),
        "tpep_dropoff_datetime": (
            end if isinstance(end, datetime) else parse_timestamp(end)
        ),
        "passenger_count": 1,
        "trip_distance": 1.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": src,
        "dolocationid": dst,
        "payment_type": 1,
        "fare_amount": 8.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 1.2,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 10.0,
        "file_month": month,
    } | overrides


def make_arrow_table(rows, schema_ddl):
    """Build an Arrow table from dictionaries or tuples, using a simple DDL schema string."""
    fields = dict(column.split() for column in schema_ddl.split(","))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, schema_ddl):
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def write_tables(data_dir, **rows_by_table):
    """Write the given rows to Parquet tables in ``data_dir``; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema_ddl)
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = [
                str(file) for file in (path, *path.glob("*.parquet")) if file.is_file()
            ]
            if files:
                connection.read_parquet(files).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(row) for row in result), key=_sort_key)


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    approximate = [value for value in row if isinstance(value, float | list)]
    return exact, [value is None for value in row], approximate


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles to about nine significant digits."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted):
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=2e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(result, query, data_dir):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(query, data_dir)
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    normalised = [
        [(name, getattr(t, "value_type", t)) for name, t in fields]
        for fields in schemas
    ]
    assert normalised[0] == normalised[1], f"{normalised[0]} != {normalised[1]}"
    assert_same_rows(actual, expected)


def read_csv_lines(directory):
    """Return the lines of a CSV dataset's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*.csv"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]
