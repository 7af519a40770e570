"""Read and write CSV reports, preserving data types and string values on a round trip."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripflow.storage import new_folder_path

log = logging.getLogger(__name__)

Order = Sequence[Column | str]

# Output layout: any number of part files, partitioned by month, or one file (small reports only).
Layout = Literal["parts", "by_month", "one_file"]

# Spark omits partition columns from the data files, so partition by a copy of the month column.
_MONTH_PARTITION_COLUMN = "file_month"

# A Unicode noncharacter, used as the reader's nullValue so quoted empty strings stay non-null.
_NULL_SENTINEL = chr(0xFFFF)


def write_report(
    report: DataFrame,
    path: str,
    order: Order = (),
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write ``report`` as CSV with a header, sorted by ``order`` across part files in name order.

    ``single_file`` sends all rows through one task, so use it only for reports of bounded size.
    """
    if single_file:
        report = report.repartition(1)
    if order:
        report = (
            report.sortWithinPartitions(*order)
            if single_file
            else report.orderBy(*order)
        )
    _csv_writer(report).csv(path, mode=mode)


def write_by_month(
    report: DataFrame,
    path: str,
    order: Order = (),
    mode: str = "errorifexists",
    keep_other_months: bool = False,
) -> None:
    """Write an aggregated ``report`` as monthly CSV partitions, each sorted by ``order``.

    ``keep_other_months`` enables dynamic partition overwrite, preserving months not in ``report``.
    """
    partitioned_df = report.withColumn(
        _MONTH_PARTITION_COLUMN, col("month")
    ).repartition(_MONTH_PARTITION_COLUMN)
    (
        _csv_writer(
            partitioned_df.sortWithinPartitions(_MONTH_PARTITION_COLUMN, *order)
        )
        .option("partitionOverwriteMode", "dynamic" if keep_other_months else "static")
        .partitionBy(_MONTH_PARTITION_COLUMN)
        .csv(path, mode=mode)
    )


def _csv_writer(report: DataFrame) -> DataFrameWriter:
    # A null in a single-column report would be a blank line, which CSV readers and writers skip.
    null_value = '""' if len(report.columns) == 1 else ""
    return report.write.options(
        header=True,
        escape='"',
        nullValue=null_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an unpartitioned or month-partitioned report using ``schema``.

    Reading fails if a file's header or values don't match ``schema``.
    In a single-column report, empty strings and nulls are indistinguishable and both load as null.
    """
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(read_schema).options(
        header=True,
        escape='"',
        multiLine=True,
        nullValue="" if len(read_schema) == 1 else _NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path).select(*read_schema.names)


@dataclass(frozen=True)
class ReportFolder:
    """A directory of named CSV reports.

    With ``replace``, saving a report overwrites the dataset of that name. Nothing else in the
    directory is modified.
    """

    spark: SparkSession
    path: str
    replace: bool = False

    def save(
        self, name: str, report: DataFrame, order: Order = (), layout: Layout = "parts"
    ) -> DataFrame:
        """Save ``report`` and read it back, so that downstream actions don't recompute it."""
        path = f"{self.path}/{name}"
        mode = "overwrite" if self.replace else "errorifexists"
        if layout == "by_month":
            write_by_month(report, path, order, mode)
        else:
            write_report(report, path, order, layout == "one_file", mode)
        log.info("Saved %s", path)
        return self.load(name, report.schema)

    def load(self, name: str, schema: StructType | str) -> DataFrame:
        """Load the saved report ``name`` using ``schema``."""
        return read_report(self.spark, f"{self.path}/{name}", schema)


def export_report(
    report: DataFrame,
    output: str | None,
    name: str,
    order: Order = (),
    layout: Layout = "parts",
) -> DataFrame:
    """Save a report under ``output`` (default: a new shared directory) and read it back."""
    spark = report.sparkSession
    folder = ReportFolder(spark, output or new_folder_path(spark, name))
    return folder.save(name, report, order, layout)
