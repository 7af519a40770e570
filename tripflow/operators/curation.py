"""Classify each ingested row to determine whether it belongs in the clean trip table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, when

from tripflow.functions.digests import DIGEST_COLUMNS, with_digest
from tripflow.functions.literals import lookup
from tripflow.operators.deliveries import get_latest_deliveries
from tripflow.operators.prepare import ANALYSIS_NAMES
from tripflow.operators.quality import implausibility_reason
from tripflow.schema import RAW_COLUMNS, RIDE
from tripflow.storage import broadcast_if_small, materialize, release

# Maximum number of duplicates of one record that a task generates per block.
_COPIES_PER_BLOCK = 10_000


def with_outcomes(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Label every row of both tables with the first matching ``outcome``.

    - 'superseded': its month has a later delivery. Rows in ``raw`` precede all deliveries.
    - 'duplicate': it repeats a current record. One row from the earliest month is the original.
    - 'implausible': its distance, total or timestamp order is invalid.
    - 'refunded': a current row of the same ride has exactly the negated total.
    - 'kept': none of the above.

    The few suspect rows are classified once and materialized. Reading the kept rows of the result
    then scans only the current files, and reading the others scans only months with deliveries.
    Duplicates are detected by digest, so only duplicated records are shuffled in full.
    """
    all_rows = raw.unionByName(deliveries, allowMissingColumns=True)
    current, superseded = _split_current_and_superseded(
        all_rows, get_latest_deliveries(deliveries)
    )
    clean, suspect = _split_clean_and_suspect(current)

    total = col("total_amount")
    refund_key = struct(*RIDE, (-total).alias("total_amount")).alias("undone")
    refunds = materialize(suspect.filter(total < 0).select(refund_key).distinct())
    outcome = (
        when(col("is_copy"), "duplicate")
        .when(implausibility_reason().isNotNull(), "implausible")
        .when(col("undone").isNotNull(), "refunded")
        .otherwise("kept")
    )
    classified = materialize(
        _with_analysis_names(_flag_duplicates(suspect))
        .join(
            broadcast_if_small(refunds), struct(*RIDE, total) == col("undone"), "left"
        )
        .select(*all_rows.columns, outcome.alias("outcome"))
    )
    release(suspect, refunds)
    valid = clean.withColumn("outcome", lit("kept"))
    return valid.union(superseded.withColumn("outcome", lit("superseded"))).union(
        classified
    )


def _split_current_and_superseded(
    df: DataFrame, latest_by_month: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into current (a month's latest delivery or only file) and superseded."""
    month = col("file_month")
    delivery_no = col("delivery_no")
    is_current = delivery_no.eqNullSafe(lookup(latest_by_month, "file_month", "int"))
    # The lookup can't be pushed down, so add looser predicates that allow file pruning.
    has_delivery = month.isin(list(latest_by_month))
    maybe_current = (
        month.isNull()
        | ~has_delivery
        | delivery_no.isin(list(latest_by_month.values()))
    )
    maybe_superseded = month.isNull() | has_delivery
    return df.filter(maybe_current & is_current), df.filter(
        maybe_superseded & ~is_current
    )


def _split_clean_and_suspect(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows known to be clean and a materialized table of the remaining suspect rows.

    Duplicates share a ride key and absolute total, as do a charge and its refund. A plausible row
    with a unique digest of these columns is therefore clean. A hash collision marks rows as
    suspect but doesn't change their outcome.
    """
    digest = DIGEST_COLUMNS[0]
    hashed = with_digest(
        rows.withColumn("amount", F.abs("total_amount")), [*RIDE, "amount"]
    )
    duplicate_keys = materialize(
        hashed.groupBy(digest).count().filter(col("count") > 1)
    )
    joined = _with_analysis_names(hashed).join(
        broadcast_if_small(duplicate_keys), digest, "left"
    )
    is_clean = col("count").isNull() & implausibility_reason().isNull()
    clean, suspect = (
        joined.filter(cond).select(*rows.columns) for cond in (is_clean, ~is_clean)
    )
    return clean, materialize(suspect)


def _with_analysis_names(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: col(column) for column, name in ANALYSIS_NAMES.items()}
    )


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is false for exactly one row per distinct record."""
    hashed = with_digest(rows, RAW_COLUMNS)
    count = col("count")
    digest_counts = hashed.groupBy(*DIGEST_COLUMNS).agg(
        F.min("file_month").alias("first_month"), F.count("*").alias("count")
    )
    duplicate_keys = broadcast_if_small(
        materialize(digest_counts.filter(count > 1).drop("count"))
    )
    unique = hashed.join(duplicate_keys, list(DIGEST_COLUMNS), "left_anti").select(
        *rows.columns, lit(False)
    )

    block_start = col("first")
    block_end = least(col("first") + (_COPIES_PER_BLOCK - 1), count)
    is_duplicate = (col("copy") > 1) | (col("file_month") > col("first_month"))
    numbered = (
        hashed.join(duplicate_keys, list(DIGEST_COLUMNS))
        .groupBy(*rows.columns, "first_month")
        .count()
        .withColumn("first", explode(sequence(lit(1), count, lit(_COPIES_PER_BLOCK))))
        .repartition(*RIDE, "total_amount", "first")
        .withColumn("copy", explode(sequence(block_start, block_end)))
    )
    return numbered.select(*rows.columns, is_duplicate.alias("is_copy")).union(unique)
