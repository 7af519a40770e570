"""Read text files into DataFrames with one row per line, as input for the CSV parsers."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripflow.operators.prepare import union_months, tag_month
from tripflow.storage import broadcast_if_small, materialize

Paths = str | Sequence[str]

_MAX_CONCURRENT_READS = 16


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``paths`` into ``file_name``, ``line_no`` (1-based) and ``line_text`` columns.

    Line numbering materializes a copy of the text. :func:`scan_monthly_lines` avoids that cost.
    """
    return _add_line_numbers(_scan_text_files(spark, paths, numbered=True))


def read_monthly_lines(
    spark: SparkSession, paths_by_month: Mapping[int, Paths]
) -> DataFrame:
    """Read monthly files, directories or globs like :func:`read_lines`, adding ``file_month``."""
    return _add_line_numbers(
        _scan_months(spark, paths_by_month, numbered=True), "file_month"
    )


def scan_monthly_lines(
    spark: SparkSession, paths_by_month: Mapping[int, Paths]
) -> DataFrame:
    """Return ``file_name``, ``line_text`` and ``file_month`` without materializing the scan."""
    return _scan_months(spark, paths_by_month, numbered=False)


def read_first_lines(scan: DataFrame) -> dict[str, str]:
    """Map each ``file_name`` in a :func:`scan_monthly_lines` result to the file's first line.

    A Spark scan can't stop early in each file, so a bounded thread pool opens the files directly.
    """
    spark = scan.sparkSession
    hadoop = spark._jvm.org.apache.hadoop
    uri_cls = spark._jvm.java.net.URI
    path_cls = hadoop.fs.Path
    text_cls = hadoop.io.Text
    reader_cls = hadoop.util.LineReader
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(file_uri: str) -> tuple[str, str]:
        path = path_cls(path_cls(uri_cls(file_uri)).toString())
        line = text_cls()
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        with closing(
            reader_cls(codec.createInputStream(stream) if codec else stream)
        ) as reader:
            reader.readLine(line)
        return path.toUri().toString(), line.toString().removeprefix(
            "\N{BYTE ORDER MARK}"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return dict(pool.map(read_first_line, scan.inputFiles()))


def _scan_months(
    spark: SparkSession, paths_by_month: Mapping[int, Paths], numbered: bool
) -> DataFrame:
    if not paths_by_month:
        raise ValueError("Give the files of at least one month.")
    scans = {
        month: _scan_text_files(spark, paths, numbered)
        for month, paths in paths_by_month.items()
    }
    return union_months(
        *(tag_month(scan, month, "file_month") for month, scan in scans.items())
    )


def _scan_text_files(spark: SparkSession, paths: Paths, numbered: bool) -> DataFrame:
    columns = ["_metadata.file_path AS file_name", "value AS line_text"]
    if numbered:
        columns += [
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row_id",
        ]
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).selectExpr(
        *columns
    )


def _add_line_numbers(scan: DataFrame, *label_cols: str) -> DataFrame:
    """Number each file's lines without shuffling them, regardless of file size.

    Row IDs are consecutive within a block, so a per-block offset converts them to line numbers.
    The scan is materialized first because a rescan might split the files into different blocks.
    """
    lines_df = materialize(scan)
    file_keys = ["file_name", *label_cols]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*file_keys).orderBy("block")
    )
    block_offsets = (
        lines_df.groupBy(*file_keys, "block")
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(*file_keys, "block", (cumulative_lines - col("last_id")).alias("shift"))
    )
    return lines_df.join(
        broadcast_if_small(materialize(block_offsets)), [*file_keys, "block"]
    ).select(
        "file_name",
        (col("row_id") + col("shift")).alias("line_no"),
        "line_text",
        *label_cols
    )
