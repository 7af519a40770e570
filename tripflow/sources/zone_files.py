"""Read the zone lookup table from a hand-edited, quoted CSV file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
)

from tripflow.functions.fields import parse_field
from tripflow.schema import ZONE_TEXTS
from tripflow.sources.lines import read_lines
from tripflow.storage import materialize

# A field is either fully double-quoted, with inner quotes doubled, or has no quotes or commas.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE = "^" + ",".join([_FIELD] * 4) + r"\z"


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table from the CSV file at ``path``; see :func:`parse_zone_lines`.

    Raises ``ValueError`` if the file has no valid rows, since no trip could then match a zone.
    """
    zones = parse_zone_lines(read_lines(spark, path))
    if zones.isEmpty():
        raise ValueError(
            f"{path} has no line of location id, borough, zone and service zone."
        )
    return zones


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into a typed lookup table, deduplicated by location ID to prevent join fan-out.

    A line after the header is valid if it has exactly four well-formed fields and the first is an
    integer. The last valid line is kept for each ID. Strings are not trimmed and are null only when
    empty, so ``NA`` is preserved. The result is materialized to give joins an accurate size.
    """
    parsed_zones = lines.filter(
        col("line_no") > lines.agg(F.min("line_no")).scalar()
    ).select(
        "line_no",
        parse_field(_extract_unquoted_field(1), "bigint").alias("locationid"),
        *(
            parse_field(_extract_unquoted_field(n), "string").alias(name)
            for n, name in enumerate(ZONE_TEXTS, 2)
        ),
    )
    return materialize(
        parsed_zones.filter(col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(*(max_by(name, "line_no").alias(name) for name in ZONE_TEXTS))
    )


def _extract_unquoted_field(position: int) -> Column:
    """Return the unquoted field at 1-based ``position``; empty if the line is malformed."""
    field = regexp_extract("line_text", _LINE, position)
    return replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
