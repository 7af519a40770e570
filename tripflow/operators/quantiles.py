"""Exact quantiles of integer values, such as cents and seconds."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Compute the total ``trips`` and the nearest-rank quantiles of ``value_col`` per group.

    For a group of n trips, quantile q is the value at position ceil(q * n). ``histogram`` holds a
    ``count`` of trips per key and value. Sorting these counts instead of the trips bounds the
    size of a skewed group by its number of distinct values.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = col("reached")
    total = col("trips")
    quantile_exprs = [
        F.min(
            when(running_count * q.denominator >= total * q.numerator, col(value_col))
        ).alias(name)
        for name, q in quantiles.items()
    ]
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "trips": F.sum("count").over(full_window),
        }
    )
    return cumulative.groupBy(*keys).agg(F.max(total).alias("trips"), *quantile_exprs)
