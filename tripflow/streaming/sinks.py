"""Idempotent ``foreachBatch`` sinks for plain Parquet tables.

On restart, Spark replays the last uncommitted batch, so each sink produces the same table even if
a batch has already been applied, partially or in full, any number of times.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tripflow.sources.tables import read_or_empty, replace_partitions
from tripflow.storage import exists
from tripflow.streaming.job import table_path

Sink = Callable[[DataFrame, int], None]
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def snapshot_sink(folder: str, transform: Callable[[DataFrame], DataFrame]) -> Sink:
    """Return a complete-mode sink that overwrites the table with ``transform(batch_df)``."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        transform(batch_df).write.parquet(table_path(folder), mode="overwrite")

    return write_batch


def append_sink(folder: str) -> Sink:
    """Return a sink that appends each batch to the table as a separate partition."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(
            f"{table_path(folder)}/batch={batch_id}", mode="overwrite"
        )

    return write_batch


def merge_sink(folder: str, partition_column: str, merge: Merge) -> Sink:
    """Return a sink that overwrites the affected partitions with ``merge(existing, updates)``.

    The merged rows are fully staged before the table is modified. A replayed batch reuses the
    staged rows, so ``merge`` is applied exactly once even if the job stopped while overwriting
    partitions. The first batch has nothing to merge with and is written directly.
    """
    target_path = table_path(folder)
    staging_path = f"{folder}/staging"

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            replace_partitions(updates, target_path, partition_column)
            return
        spark = updates.sparkSession
        schema = updates.schema
        # Write even on replay, because a batch's state is only committed when it is computed.
        updates.write.parquet(f"{folder}/changes", mode="overwrite")
        staged_batch_path = f"{staging_path}/batch={batch_id}"
        if not (
            exists(spark, staged_batch_path)
            and exists(spark, f"{staging_path}/_SUCCESS")
        ):
            updates = read_or_empty(spark, f"{folder}/changes", schema)
            affected_partitions = updates.agg(collect_set(partition_column)).first()[0]
            existing = read_or_empty(spark, target_path, schema).filter(
                col(partition_column).isin(affected_partitions)
            )
            merged = merge(existing, updates).withColumn("batch", lit(batch_id))
            writer = merged.write.option("partitionOverwriteMode", "static")
            writer.parquet(staging_path, mode="overwrite", partitionBy="batch")
        replace_partitions(
            read_or_empty(spark, staged_batch_path, schema),
            target_path,
            partition_column,
        )

    return write_batch


def upsert_sink(folder: str, partition_column: str, keys: Sequence[str]) -> Sink:
    """Return a sink that upserts rows by ``keys``, using null-safe equality."""

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = reduce(
            and_, (existing[key].eqNullSafe(updates[key]) for key in keys)
        )
        return existing.join(updates, join_condition, "left_anti").unionByName(updates)

    return merge_sink(folder, partition_column, upsert)
