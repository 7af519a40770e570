"""Helpers for passing Arrow data to Python tasks in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tripflow import storage
from tripflow.llm.arrays import run_start_mask, batch_slices
from tripflow.shipping import ship_library

_MAX_BATCH_BYTES = 2 * 1024**2
_SMALL_INPUT_BYTES = 32 * 1024**2
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_batched_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    max_batch_bytes: int = _MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` in batches to a column of strings, binaries, lists or structs of these.

    Only that column leaves the JVM. A value that exceeds the batch limit is still passed whole.
    """
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch_slice in batch_slices(_get_value_sizes(values), max_batch_bytes):
                yield func(values[batch_slice])

    # Mark the UDF nondeterministic so Spark doesn't copy it into a filter and evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return np.max([_get_value_sizes(field) for field in values.flatten()], axis=0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any with the same names."""
    temp_col = get_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name so Spark resolves it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores only if it is small, as it may be a single file."""
    if storage.estimate_size_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Yield tables of complete groups, with a slice per group, from a partition sorted by ``keys``.

    The keys must be non-null numbers. For many small groups this is far cheaper than one Python
    round trip per group.
    """
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        is_group_start = np.any(
            [run_start_mask(table[key].to_numpy()) for key in keys], axis=0
        )
        starts = np.flatnonzero(is_group_start).tolist()
        if starts[-1]:
            yield table[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
        pending = table[starts[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, [slice(0, len(table))]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
