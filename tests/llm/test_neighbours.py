"""Tests for the int8 nearest-neighbour block join against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import assert_matches_sql, table
from tests.support import assert_same_rows
from tripflow.llm import neighbours, queries, queries_sql
from tripflow.llm.tables import SCHEMAS

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]


def brute_force_neighbours(query_rows, rows, k):
    def is_valid(row):
        vector_id, vector = row
        is_finite = all(x is not None and math.isfinite(x) for x in vector or ())
        return vector_id is not None and is_finite and any(vector or ())

    for query_id, query in {
        (n, tuple(vector)) for n, vector in filter(is_valid, query_rows)
    }:
        candidates = [
            (n, v)
            for n, v in filter(is_valid, rows)
            if n != query_id and len(v) == len(query)
        ]
        scored = sorted((-math.sumprod(query, vector), n) for n, vector in candidates)
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )


def make_edge_case_rows():
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(300, 16)) * 10.0 ** rng.integers(-3, 3, (300, 1))
    # These vectors differ by far less than the int8 quantization step.
    clustered = rng.normal(size=16) * 100 + rng.normal(size=(150, 16)) * 1e-2
    vectors = np.vstack(
        [scattered, clustered, scattered[:40], np.full((1, 16), 3e37)]
    ).astype(np.float32)
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0] * 15 + [None],
        [math.nan] * 16,
        [math.inf] * 16,
    ]
    rows = list(
        enumerate(
            [*vectors.tolist(), *invalid_vectors, [1.0, 2.0], [2.0, 1.0], [5.0]], -20
        )
    )
    return [*rows, *[rows[320]] * 30, (None, rows[0][1]), (0, rows[1][1])]


@pytest.mark.parametrize(("k", "block_values"), [(20, 2000), (1, 2**20)])
def test_edge_case_rows_match_brute_force(spark, k, block_values):
    rows = make_edge_case_rows()
    query_rows = rows[::4] + rows[-45:]
    candidates = table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"score": lit(0), "dimensions": lit(0)}
    )
    result_df = neighbours.nearest_neighbours(
        table(spark, query_rows, EMBEDDINGS_SCHEMA), candidates, k, block_values
    )
    assert_same_rows(result_df, brute_force_neighbours(query_rows, rows, k))


def test_query_has_full_recall(spark, large_dir):
    result_df = queries.embedding_neighbours(spark, large_dir)
    assert_matches_sql(result_df, queries_sql.EMBEDDING_NEIGHBOURS, large_dir)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, empty_df).collect() == []
