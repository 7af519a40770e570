"""Detect timestamp skew, such as that caused by resent records and stuck clocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from tripflow.functions import clock

# Skew threshold. A minute with up to this many rows adds only a few megabytes to a single task.
_ROWS_PER_MINUTE = 50_000


def is_in_skewed_minute(rows: DataFrame, ts_column: str) -> Column:
    """Return a predicate for whether ``ts_column`` falls in a minute above the skew threshold.

    Partitioning by time can't spread rows with the same timestamp across tasks, and aggregating
    them costs a shuffle. This predicate limits that shuffle to the skewed rows. Building it
    eagerly scans ``rows`` and collects one count per skewed minute to the driver.
    """
    minute = floor(clock.epoch_seconds(ts_column) / 60)
    counts = rows.dropna(subset=ts_column).groupBy(minute.alias("minute")).count()
    skewed_minutes = counts.filter(col("count") > _ROWS_PER_MINUTE).collect()
    return minute.isin([row.minute for row in skewed_minutes])
