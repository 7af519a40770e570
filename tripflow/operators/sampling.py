"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from tripflow.functions.digests import DIGEST_COLUMNS, with_digest
from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

# Maximum number of copies of a record that a task enumerates at a time.
_COPIES_PER_BLOCK = 10_000

# Number of independently ranked slices that each stratum's candidates are split into.
_SLICES = 1_024


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 100,
    seed: int = 1,
    margin: float = 6.0,
) -> DataFrame:
    """Sample ceil(n / ``one_in``) of each stratum's n rows, with a ``weight`` that sums to n.

    Every row, including duplicates, gets a sampling key (``ticket``) hashed from its content. The
    lowest keys are selected, so the sample is independent of row order and partitioning. Selection
    runs on digests, and only the selected rows are fetched. Only candidates with low keys are
    ranked, in slices, so a skewed stratum is spread across tasks. Candidates are oversampled by
    ``margin`` standard deviations, and the margin is increased if there are still too few. The
    margin does not affect the result.
    """
    stratum = struct(*strata).alias("stratum")
    sizes = df.groupBy(*strata).agg(F.count("*").alias("size")).select(stratum, "size")
    quotas, required = materialize_with_metrics(
        sizes.withColumn("quota", ceil(col("size") / one_in)), rows=F.sum("quota")
    )
    hashed = with_digest(df, df.columns)
    records = (
        hashed.groupBy(*strata, *DIGEST_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .select(stratum, *DIGEST_COLUMNS, "copies")
        .join(broadcast_if_small(quotas), "stratum")
    )
    while True:
        candidates = materialize(_build_candidates(records, seed, margin))
        slice_quotas, allocated = materialize_with_metrics(
            _allocate_slice_quotas(candidates), rows=F.sum("places")
        )
        if allocated == required:
            break
        release(candidates, slice_quotas)
        margin = 2 * margin + 1

    rank_window = Window.partitionBy("stratum", "slice").orderBy(
        "ticket", *DIGEST_COLUMNS
    )
    selected = materialize(
        candidates.join(broadcast_if_small(slice_quotas), ["stratum", "slice"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= col("places"))
        .select(
            "stratum", *DIGEST_COLUMNS, "copy", "ticket", expr("size / quota AS weight")
        )
    )
    release(quotas, candidates, slice_quotas)
    sampled = _filter_candidate_rows(hashed.select("*", stratum), selected, seed).drop(
        "stratum"
    )
    weights = broadcast_if_small(selected.select(*DIGEST_COLUMNS, "weight"))
    return (
        sampled.distinct()
        .join(weights, list(DIGEST_COLUMNS))
        .select(*df.columns, "weight")
    )


def _filter_candidate_rows(df: DataFrame, selected: DataFrame, seed: int) -> DataFrame:
    """Filter ``df`` to the records in ``selected`` without a shuffle.

    For large tables, ``selected`` is too big to broadcast. The sampling key of a record's first
    copy can be recomputed from the row, so only each stratum's maximum key and the digests of
    selected later copies are broadcast.
    """
    if (broadcast_selected := broadcast_if_small(selected)) is not selected:
        return df.join(
            broadcast_selected.select(*DIGEST_COLUMNS),
            list(DIGEST_COLUMNS),
            "left_semi",
        )
    max_keys = materialize(
        selected.groupBy("stratum").agg(F.max("ticket").alias("highest"))
    )
    duplicates = materialize(
        selected.filter("copy > 1")
        .groupBy(*DIGEST_COLUMNS)
        .count()
        .toDF(*DIGEST_COLUMNS, "wins")
    )
    return (
        df.join(broadcast_if_small(max_keys), "stratum")
        .join(broadcast_if_small(duplicates), list(DIGEST_COLUMNS), "left")
        .filter(
            (_sampling_key(lit(1), seed) <= col("highest")) | col("wins").isNotNull()
        )
    )


def _sampling_key(copy_number: Column, seed: int) -> Column:
    """Hash one copy of a record to a deterministic value in [0, 1)."""
    bits = xxhash64(lit(seed), *DIGEST_COLUMNS, copy_number.cast("bigint"))
    return shiftrightunsigned(bits, 11) / 2.0**53


def _build_candidates(records: DataFrame, seed: int, margin: float) -> DataFrame:
    """Return one row per copy whose sampling key is below the cutoff, with its ``slice``."""
    quota = col("quota")
    copies = col("copies")
    first_copy = col("first_copy")
    cutoff = (quota + (sqrt(quota) + margin) * margin) / col("size")
    last_copy = least(first_copy + (_COPIES_PER_BLOCK - 1), copies)
    return (
        records.filter((copies > 1) | (_sampling_key(lit(1), seed) < cutoff))
        .withColumn(
            "first_copy", explode(sequence(lit(1), copies, lit(_COPIES_PER_BLOCK)))
        )
        .repartition(
            records.sparkSession.sparkContext.defaultParallelism,
            *DIGEST_COLUMNS,
            first_copy,
        )
        .withColumn("copy", explode(sequence(first_copy, last_copy)))
        .withColumn("ticket", _sampling_key(col("copy"), seed))
        .filter(col("ticket") < cutoff)
        .withColumn("slice", floor(col("ticket") / cutoff * _SLICES))
        .select("stratum", "size", "quota", *DIGEST_COLUMNS, "copy", "ticket", "slice")
    )


def _allocate_slice_quotas(candidates: DataFrame) -> DataFrame:
    """Split each stratum's quota into per-slice quotas (``places``), lowest sampling keys first."""
    count = col("count")
    preceding_count = (
        F.sum(count).over(Window.partitionBy("stratum").orderBy("slice")) - count
    )
    return (
        candidates.groupBy("stratum", "quota", "slice")
        .count()
        .select(
            "stratum",
            "slice",
            least(count, col("quota") - preceding_count).alias("places"),
        )
        .filter(col("places") > 0)
    )
