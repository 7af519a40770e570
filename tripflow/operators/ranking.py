"""Ranking helpers with consistent tie-breaking for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    try_add,
    when,
)


def build_descending_order(value_col: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``value_col`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc_nulls_last(value_col), *(asc_nulls_last(name) for name in tiebreakers)]


def with_row_number(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = ("month",),
    output_col: str = "rank",
) -> DataFrame:
    """Number each group's rows from 1 in ``order``. Intended for aggregates, not trip rows."""
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    group_cols: Sequence[str] = ("month",),
) -> DataFrame:
    """Return each group's first ``k`` rows in ``order``, with ``group_cols`` and ``rank`` first.

    Spark limits each task's output to ``k`` rows per group before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in group_cols]
    return (
        with_row_number(df, order, group_cols)
        .filter(col("rank") <= k)
        .select(*group_cols, "rank", *other_cols)
    )


def sort_by_volume(
    counts: DataFrame, group_cols: Sequence[str] = ("month",)
) -> DataFrame:
    """Sort by ``group_cols``, then count descending, and add each row's ``position`` in its group.

    Ties are broken by the remaining columns, from left to right.
    """
    tiebreakers = [
        name for name in counts.columns if name not in (*group_cols, "count")
    ]
    ranked = with_row_number(
        counts, build_descending_order("count", *tiebreakers), group_cols, "position"
    )
    return ranked.orderBy(*group_cols, "position")


def with_previous_month(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add each key's ``value_cols`` from the previous month as ``prev_<column>``.

    ``df`` must have one row per month and key. Only months whose previous month is present are
    returned, each with the keys of both months; the missing side is null. Key matching is
    null-safe. Rows are exploded into their own month and the next, which avoids a self-join
    that would compute the input twice.
    """
    is_previous = col("earlier")
    month_window = Window.partitionBy("month")
    return (
        df.withColumn("earlier", explode(lit([False, True])))
        .groupBy(try_add("month", is_previous.cast("int")).alias("month"), *keys)
        .agg(
            *(F.max(when(~is_previous, col(name))).alias(name) for name in value_cols),
            *(
                F.max(when(is_previous, col(name))).alias(f"prev_{name}")
                for name in value_cols
            ),
            F.max(~is_previous).alias("now"),
            F.max(is_previous).alias("before"),
        )
        .withColumn(
            "comparable",
            F.max("now").over(month_window) & F.max("before").over(month_window),
        )
        .filter("comparable")
        .drop("now", "before", "comparable")
    )
