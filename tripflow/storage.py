"""Helpers for intermediate tables on shared cluster storage and size-based broadcast hints."""

import re
import tempfile
import uuid
from contextlib import closing
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

# Measured in compressed Parquet bytes, so the limit leaves headroom for the larger in-memory size.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

_EDITION = re.compile(r"edition-\d{6}")

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tripflow/{app_id}/{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, on any file system Spark supports."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder or a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a dataset with a ``_SUCCESS`` commit marker."""
    return is_file(spark, path) or exists(spark, f"{path}/_SUCCESS")


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the version paths in ``folder``, oldest first, including incomplete versions."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return [f"{folder}/{name}" for name in sorted(filter(_EDITION.fullmatch, names))]


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version's path in ``folder``, so earlier versions need not be deleted."""
    versions = (int(path.rpartition("-")[2]) for path in list_versions(spark, folder))
    return f"{folder}/edition-{max(versions, default=0) + 1:06}"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_temp_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared folder and return its path. It is deleted on application exit."""
    folder = new_folder_path(spark, "file")
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    fs.deleteOnExit(hadoop_path.getParent())
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, and the table survives executor loss. It also has accurate size
    statistics, which Spark can only estimate for an aggregate or a join. The files are deleted by
    :func:`release` or on application exit.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "work")
    df.write.parquet(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. They must no longer be in use.

    Other DataFrames are ignored, so an iterative algorithm can safely pass its initial input too.
    """
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = _get_filesystem_and_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate ``metrics`` observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size is within :data:`BROADCAST_LIMIT_BYTES`.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    The size comes from the files backing ``df``, so :func:`materialize` a derived table first.
    """
    return broadcast(df) if estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which for a scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
