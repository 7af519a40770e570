"""Read trip CSV files whose headers differ in case, whitespace, column order and column set.

Spark's CSV reader applies an explicit schema by position, so it would silently mislabel columns in
such files. This module resolves columns by name from each file's header, which is its first line.
Fields are split on commas and trimmed, and blank lines and repeated headers are skipped. When
``quoted`` is set, enclosing double quotes are stripped, commas inside them are not delimiters, and
a doubled quote is an escaped quote. Multiline values are not supported.
"""

import logging
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    bit_or,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    ltrim,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from tripflow.functions.fields import FIELD_PATTERNS, parse_field
from tripflow.functions.literals import array_literal
from tripflow.functions.numbers import zero_if_null
from tripflow.schema import RAW_COLUMNS, RAW_TYPES
from tripflow.sources.lines import (
    Paths,
    read_first_lines,
    read_monthly_lines,
    scan_monthly_lines,
)
from tripflow.storage import broadcast_if_small, materialize

log = logging.getLogger(__name__)

# A field counts as quoted only if its closing quote comes before the next unquoted comma.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD_AND_COMMA = (
    rf'\G(?: *+"(?={_INSIDE_QUOTES}" *+,))?((?<="){_INSIDE_QUOTES}|[^,]*+)(?:" *+)?,'
)

# Bit flags for the types that can be inferred for a field.
_INTEGER, _DOUBLE, _TIMESTAMP, _TEXT = 1, 2, 4, 8


def read_trips(
    spark: SparkSession,
    paths_by_month: Mapping[int, Paths],
    quoted: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Read each month's CSV files as typed raw trips, handling quoted fields if ``quoted`` is set.

    Values are parsed as in :func:`parse_trip_lines`. A file whose header has no known trip column
    would yield only nulls, so it is skipped with a warning. Files are parsed during the scan unless
    ``numbered`` is set, which adds ``line_no`` and requires an intermediate copy of the data.
    """
    raw_lines = scan_monthly_lines(spark, paths_by_month)
    first_lines = read_first_lines(raw_lines)
    arrays = [
        pa.array(column, pa.string())
        for column in (list(first_lines), list(first_lines.values()))
    ]
    files = spark.createDataFrame(pa.table(arrays, ["file_name", "header"])).coalesce(1)
    headers = _add_column_positions(files, quoted)
    has_known_column = array_max("positions") >= 0
    for file in headers.filter(~has_known_column).select("file_name").toLocalIterator():
        log.warning("Skipping %s: its header names no trip column.", file.file_name)
    lines = read_monthly_lines(spark, paths_by_month) if numbered else raw_lines
    return _parse_typed_columns(lines, headers.filter(has_known_column), quoted)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted data lines into raw trips with ``file_name``, ``line_no`` and ``file_month``.

    No line is rejected: missing, empty and malformed values become null, and unknown columns and
    extra fields are ignored. Use :func:`find_malformed_lines` to trace the source of these nulls.
    """
    return _parse_typed_columns(
        lines, _extract_headers(lines, quoted=False), quoted=False
    )


def find_malformed_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Return the data lines with too few fields, too many fields, or a malformed value.

    ``fault`` is the first of these that applies; ``bad_columns`` lists the malformed columns.
    """
    malformed_columns = [
        when(
            parse_field(_get_field(name), data_type).isNull()
            & (_get_field(name) != ""),
            name,
        )
        for name, data_type in sorted(RAW_TYPES.items())
    ]
    fault = (
        when(col("surplus") < 0, "too_few_fields")
        .when(col("surplus") > 0, "too_many_fields")
        .when(col("bad_columns") != "", "bad_value")
    )
    line_columns = ["file_name", "line_no", "line_text"]
    checked_lines = _extract_data_lines(
        lines, _extract_headers(lines, quoted), quoted
    ).select(
        *line_columns,
        (size("fields") - col("width")).alias("surplus"),
        concat_ws(",", *malformed_columns).alias("bad_columns"),
    )
    # Use explode, as a filter would be pushed below the split and repeat it for each checked field.
    return checked_lines.select(
        *line_columns,
        explode(array_compact(array(fault))).alias("fault"),
        "bad_columns",
    )


def infer_file_schemas(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Return the column name, non-empty count and inferred type per file and header position."""
    headers = _extract_headers(lines, quoted)
    text = col("text")
    type_flag = (
        when(text.rlike(FIELD_PATTERNS["bigint"]), _INTEGER)
        .when(text.rlike(FIELD_PATTERNS["double"]), _DOUBLE)
        .when(parse_field(text, "timestamp_ntz").isNotNull(), _TIMESTAMP)
        .otherwise(_TEXT)
    )
    column_stats = (
        _extract_data_lines(lines, headers, quoted)
        .select("file_name", posexplode("fields").alias("index", "field"))
        .withColumn("text", trim("field"))
        .filter(text != "")
        .groupBy("file_name", "index")
        .agg(count("*").alias("filled"), bit_or(type_flag).alias("forms"))
    )
    type_mask = col("forms")
    inferred_type = (
        when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_DOUBLE, _INTEGER | _DOUBLE), "double")
        .when(type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )
    names = _parse_header_names(lower("header"), quoted)
    header_columns = headers.select(
        "file_name", posexplode(names).alias("index", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("position"),
        "column_name",
        col("column_name").isin(*RAW_COLUMNS).alias("known"),
        zero_if_null("filled").alias("filled"),
        inferred_type.alias("inferred_type"),
    )


def _parse_typed_columns(
    lines: DataFrame, headers: DataFrame, quoted: bool
) -> DataFrame:
    def parse_column(name: str, data_type: str) -> Column:
        text = (
            _unescape_quotes(_get_field(name))
            if quoted and data_type == "string"
            else _get_field(name)
        )
        return parse_field(text, data_type).alias(name)

    metadata_columns = [
        name for name in ("file_name", "line_no", "file_month") if name in lines.columns
    ]
    typed_columns = [
        parse_column(name, data_type) for name, data_type in RAW_TYPES.items()
    ]
    return _extract_data_lines(lines, headers, quoted).select(
        *metadata_columns, *typed_columns
    )


def _extract_headers(lines: DataFrame, quoted: bool) -> DataFrame:
    """Extract each file's header from numbered lines and apply :func:`_add_column_positions`.

    Only lines up to the highest starting line number of any file are searched. That bound is
    computed without the line text and pushed down to the scan, so most of the text is not read.
    """
    file_starts = lines.groupBy("file_name").agg(F.min("line_no").alias("start"))
    candidate_lines = lines.filter(
        col("line_no") <= file_starts.agg(F.max("start")).scalar()
    )
    files = candidate_lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header")
    )
    return _add_column_positions(files, quoted)


def _add_column_positions(files: DataFrame, quoted: bool) -> DataFrame:
    """Add each header's field count (``width``) and raw column indexes (``positions``)."""
    # Raw column names are ASCII, so translate avoids loading Unicode case tables on each executor.
    lowercase_names = _parse_header_names(
        translate("header", ascii_uppercase, ascii_lowercase), quoted
    )
    positions = transform(
        array_literal(list(RAW_COLUMNS), "array<string>"),
        lambda name: (array_position(lowercase_names, name) - 1).cast("int"),
    )
    field_count = size(_split_fields(col("header"), quoted))
    return materialize(
        files.withColumns({"width": field_count, "positions": positions})
    )


def _parse_header_names(header: Column, quoted: bool) -> Column:
    names = _split_fields(header, quoted)
    return transform(
        names, lambda name: trim(_unescape_quotes(name) if quoted else name)
    )


def _extract_data_lines(
    lines: DataFrame, headers: DataFrame, quoted: bool
) -> DataFrame:
    text = col("line_text")
    return (
        lines.join(broadcast_if_small(headers), "file_name")
        .filter((text != col("header")) & (ltrim(text) != ""))
        .withColumn("fields", _split_fields(text, quoted))
    )


def _split_fields(line: Column, quoted: bool) -> Column:
    """Split a line into fields and strip enclosing quotes. Inner quotes remain escaped."""
    plain_fields = split(line, ",")
    if not quoted:
        return plain_fields
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), fields).otherwise(plain_fields)


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))


def _get_field(name: str) -> Column:
    """Return the trimmed text of raw column ``name``, or null if the header or line lacks it."""
    return expr(f"trim(get(fields, get(positions, {RAW_COLUMNS.index(name)})))")
