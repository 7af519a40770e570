"""Nearest neighbours by inner product, as a block matrix join on vectors quantised to int8.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
a tile. A tile multiplies the int8 codes and bounds the quantisation error of every product. Only
pairs whose upper bound reaches a query's k-th best lower bound are rescored on the original
vectors, and a heap merges each query's per-tile top-k lists. The bounds always hold, so the search
is exact.
"""

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tripflow.llm import arrays
from tripflow.shipping import ship_library
from tripflow.storage import broadcast_if_small, materialize

BLOCK_VALUES = 1024**2

_PRODUCTS_PER_BATCH = 512 * 1024
_ROW_OVERHEAD = 8
_TILE_KEYS = ("dimensions", "query_block", "candidate_block")
_TOP_K_SCHEMA = (
    "query_id bigint, query_key bigint, vec_ids array<bigint>, scores array<double>"
)
_RESULT_FIELDS = {
    "query_id": pa.int64(),
    "rank": pa.int32(),
    "vec_id": pa.int64(),
    "score": pa.float64(),
}


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; extra columns are ignored. The score is the
    inner product in double precision, and ties go to the smaller id. A query is compared with all
    candidates of the same dimension, except those with its own id. If there are fewer than ``k``,
    all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite value. Duplicate candidates are ranked individually. Queries are
    deduplicated, and distinct queries with the same id are ranked separately. A block holds about
    ``block_values`` values.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    ship_library(queries.sparkSession)
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    required_blocks = ceil(F.sum(col("dimensions") + _ROW_OVERHEAD) / block_values)
    min_blocks = lit(queries.sparkSession.sparkContext.defaultParallelism)
    query_block_counts = queries.groupBy("dimensions").agg(
        required_blocks.alias("query_blocks")
    )
    candidate_block_counts = candidates.groupBy("dimensions").agg(
        greatest(required_blocks, min_blocks).alias("candidate_blocks")
    )
    grid = broadcast_if_small(
        materialize(query_block_counts.join(candidate_block_counts, "dimensions"))
    )

    tiled_queries = queries.join(grid, "dimensions").select(
        *queries.columns,
        xxhash64("embedding").alias("query_key"),
        pmod(xxhash64("vec_id", "embedding"), col("query_blocks")).alias("query_block"),
        _explode_range("candidate_blocks").alias("candidate_block"),
    )
    # Collapse duplicates into one row with a count to avoid skew: they all hash to the same block.
    distinct_candidates = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("copies")
    )
    tiled_candidates = distinct_candidates.join(grid, "dimensions").select(
        *distinct_candidates.columns,
        _explode_range("query_blocks").alias("query_block"),
        pmod(xxhash64("embedding", "vec_id"), col("candidate_blocks")).alias(
            _TILE_KEYS[2]
        ),
    )
    tiles = tiled_queries.groupBy(*_TILE_KEYS).cogroup(
        tiled_candidates.groupBy(*_TILE_KEYS)
    )
    tile_top_k = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _TOP_K_SCHEMA
    )
    query_cols = ("query_id", "query_key")
    return (
        tile_top_k.repartition(*query_cols)
        .sortWithinPartitions(*query_cols)
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id bigint, rank int, vec_id bigint, score double",
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = exists("embedding", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_non_zero).select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").alias("embedding"),
        size("embedding").alias("dimensions"),
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


class _QuantizedBlock:
    """Vectors quantised as ``scales`` times int8 ``codes``, with residual norms in ``errors``."""

    def __init__(self, rows: pa.Table):
        values = rows["embedding"].combine_chunks().flatten().cast(pa.float64())
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = values.to_numpy().reshape(len(rows), -1)
        max_abs = np.abs(self.vectors).max(axis=1)
        scaled = self.vectors / max_abs[:, None] * 127
        self.scales = max_abs / 127
        self.codes = np.rint(scaled).astype(np.int8)
        self.norms = np.linalg.norm(scaled, axis=1) * self.scales
        # The second term accounts for rounding error in the floating-point sums.
        self.errors = (
            np.linalg.norm(scaled - self.codes, axis=1) * self.scales
            + 1e-9 * self.norms
        )


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    """Return the tile's exact top ``k`` candidates for each query, by descending score."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_rows) and len(candidate_rows):
        queries = _QuantizedBlock(query_rows)
        candidates = _QuantizedBlock(candidate_rows)
        duplicate_counts = np.minimum(candidate_rows["copies"].to_numpy(), k)
        for query_idx, candidate_idx in _find_candidate_pairs(queries, candidates, k):
            scores = _inner_products(
                queries.vectors, query_idx, candidates.vectors, candidate_idx
            )
            order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
            order = np.repeat(order, duplicate_counts[candidate_idx[order]])
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < k
            ]
            results.append(
                (query_idx[top_k], candidates.ids[candidate_idx[top_k]], scores[top_k])
            )
    query_idx, ids, scores = map(np.concatenate, zip(*results))
    offsets = np.searchsorted(query_idx, np.arange(len(query_rows) + 1))
    list_cols = {
        "vec_ids": arrays.to_list_array(ids, offsets),
        "scores": arrays.to_list_array(scores, offsets),
    }
    return pa.table(
        {
            "query_id": query_rows["vec_id"],
            "query_key": query_rows["query_key"],
            **list_cols,
        }
    )


def _find_candidate_pairs(
    queries: _QuantizedBlock, candidates: _QuantizedBlock, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs that may be in a query's top ``k``, one query batch at a time."""
    # BLAS has no integer matrix multiplication, but floats represent these integer sums exactly.
    dtype = np.float32 if candidates.codes.shape[1] * 127**2 < 2**24 else np.float64
    codes = candidates.codes.T.astype(dtype)
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(candidates.ids))
    kth = min(k, len(candidates.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch = slice(start, start + batch_size)
        estimates = (queries.codes[batch].astype(dtype) @ codes) * candidates.scales
        estimates *= queries.scales[batch, None]
        error_bounds = queries.errors[batch, None] * (
            candidates.norms + candidates.errors
        )
        error_bounds += queries.norms[batch, None] * candidates.errors
        is_self_match = queries.ids[batch, None] == candidates.ids
        estimates[is_self_match] = -np.inf
        thresholds = np.partition(estimates - error_bounds, -kth, axis=1)[:, -kth, None]
        query_idx, candidate_idx = np.nonzero(
            ~(estimates + error_bounds < thresholds) & ~is_self_match
        )
        yield start + query_idx, candidate_idx


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so equal vectors tie exactly across tiles."""
    scores = np.empty(len(left_idx))
    batch_size = max(1, _PRODUCTS_PER_BATCH // left.shape[1])
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            left[left_idx[batch]] * right[right_idx[batch]], axis=1
        )[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Heap-merge each query's sorted top-k lists, a bounded number of lists at a time."""

    def iter_ranked_rows() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (query_id, _), query_rows in groupby(
            rows, itemgetter("query_id", "query_key")
        ):
            tile_results = (zip(row["scores"], row["vec_ids"]) for row in query_rows)
            top_k = []
            while chunk := list(islice(tile_results, 256)):
                top_k = list(
                    islice(heapq.merge(top_k, *chunk, key=lambda x: (-x[0], x[1])), k)
                )
            for rank, (score, vec_id) in enumerate(top_k, 1):
                yield dict(zip(_RESULT_FIELDS, (query_id, rank, vec_id, score)))

    results = iter_ranked_rows()
    while rows := list(islice(results, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_RESULT_FIELDS))
