"""Helpers for building small corpora. All texts in these tests are synthetic."""

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def words(count, seed=0, vocab_size=5000):
    """Return ``count`` random words from a vocabulary that is the same for every seed."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=count)
    return [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=4 + n % 5))
        for n in word_ids
    ]


def prose(count, seed=0, vocab_size=5000):
    return " ".join(words(count, seed, vocab_size))


def table(spark, rows, schema_ddl=DOCS_SCHEMA):
    """Build a JVM-backed DataFrame from tuples, so scanning it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema_ddl
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df, query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path if path.is_file() else path / "*.parquet"
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
