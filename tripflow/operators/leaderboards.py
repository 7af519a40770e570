"""Leaderboards of the busiest pickup zones, built from the count tables in :mod:`.demand`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tripflow.operators.ranking import (
    build_descending_order,
    with_row_number,
    top_k,
    with_previous_month,
)

# Volume thresholds above which a zone is labelled in charts.
MAJOR_PICKUPS = 7_480
MAJOR_INFLOW = 110


def top_pickup_zones(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` busiest pickup zones per month, with their ``rank``."""
    return top_k(counts, k, build_descending_order("count", "pu_zone"))


def top_zones_by_daypart(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest pickup zones per month and daypart, with their ``rank``."""
    daypart_counts = counts.filter(col("daypart").isNotNull())
    return top_k(
        daypart_counts,
        k,
        build_descending_order("count", "pu_zone"),
        ("month", "daypart"),
    )


def peak_pickups(counts: DataFrame) -> DataFrame:
    """Return the busiest zone and its pickup count per month and daypart."""
    top_zones = top_zones_by_daypart(counts, k=1)
    return top_zones.select("month", "daypart", col("count").alias("peak"), "pu_zone")


def slice_pickups(counts: DataFrame, month: int, daypart: str) -> DataFrame:
    """Filter ``counts`` to the given month and daypart."""
    return counts.filter(_in_slice(month, daypart))


def leaderboard_zones(leaderboards: DataFrame, *aggregates: Column) -> DataFrame:
    """Count each zone's leaderboard appearances as ``lists`` and compute any ``aggregates``."""
    return leaderboards.groupBy("pu_zone").agg(count("*").alias("lists"), *aggregates)


def pickup_slice(leaderboards: DataFrame, month: int, daypart: str) -> DataFrame:
    """Return every ranked zone with its ``count`` on the given leaderboard, or null if absent."""
    slice_count = F.max(when(_in_slice(month, daypart), col("count")))
    return leaderboard_zones(leaderboards, slice_count.alias("count"))


def _in_slice(month: int, daypart: str) -> Column:
    return (col("month") == month) & (col("daypart") == daypart)


def flag_major_zones(df: DataFrame, value_col: str, threshold: int) -> DataFrame:
    """Add a ``major`` flag that is true where ``value_col`` is strictly above ``threshold``."""
    return df.withColumn("major", col(value_col) > threshold)


def filter_major_zones(df: DataFrame, value_col: str, threshold: int) -> DataFrame:
    """Keep only the rows flagged by :func:`flag_major_zones`."""
    return flag_major_zones(df, value_col, threshold).filter("major").drop("major")


def pickup_share(leaderboards: DataFrame) -> DataFrame:
    """Compute each zone's ``share`` of the total pickups on its monthly leaderboard."""
    total = F.sum("count").over(Window.partitionBy("month"))
    with_totals = leaderboards.select(
        "month", "pu_zone", "count", total.alias("listed_total")
    )
    return with_totals.withColumn("share", col("count") / col("listed_total"))


def leaderboard_by_month(leaderboards: DataFrame, months: Sequence[int]) -> DataFrame:
    """Pivot ``months`` into ``zone_<month>`` and ``count_<month>`` columns, one row per rank."""
    pivoted = (
        leaderboards.filter(col("month").isin(*months))
        .groupBy("rank")
        .pivot("month", list(months))
        .agg(F.max("pu_zone").alias("zone"), F.max("count").alias("count"))
    )
    return pivoted.toDF(
        "rank", *(f"{name}_{month}" for month in months for name in ("zone", "count"))
    )


def zone_rank_movement(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return zones that 'entered', 'left' or 'stayed' in the top ``k``, with both months' ranks."""
    ranks = with_row_number(counts, build_descending_order("count", "pu_zone"))
    in_top_k = col("rank") <= k
    was_in_top_k = col("prev_rank") <= k
    movement = (
        when(in_top_k & was_in_top_k, "stayed")
        .when(in_top_k, "entered")
        .when(was_in_top_k, "left")
    )
    return (
        with_previous_month(ranks, ["pu_zone"], ["rank"])
        .withColumn("movement", movement)
        .filter(in_top_k | was_in_top_k)
    )
