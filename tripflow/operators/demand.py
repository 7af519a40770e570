"""Pickup demand reports by location and time.

Each report aggregates by location id before joining zone names, and its windows run over those
aggregates, so high-volume zones cause no skew after the first aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    rank,
    sequence,
    sqrt,
    struct,
    to_date,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from tripflow.functions import clock
from tripflow.functions.numbers import cents, zero_if_null
from tripflow.operators.enrich import with_daypart, with_pickup_zone, with_zone_names
from tripflow.operators.prepare import (
    count_pickups_and_dropoffs,
    explode_trip_endpoints,
)
from tripflow.storage import materialize


def count_pickups(trips: DataFrame, zones: DataFrame, *group_columns: str) -> DataFrame:
    """Return the trip ``count`` grouped by ``pu_zone`` and ``group_columns``."""
    by_location = trips.groupBy("src_id", *group_columns).count()
    enriched = with_zone_names(by_location, zones, pu_zone="src_id")
    return enriched.groupBy("pu_zone", *group_columns).agg(
        F.sum("count").alias("count")
    )


def count_timed_pickups(
    trips: DataFrame, zones: DataFrame, **time_slots: Column
) -> DataFrame:
    """Count ``pickups`` by zone and the named ``time_slots``, excluding null pickup times."""
    timestamped = trips.filter(col("pickup_ts").isNotNull()).withColumns(time_slots)
    return count_pickups(timestamped, zones, *time_slots).withColumnRenamed(
        "count", "pickups"
    )


def pickups_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per pickup zone and month."""
    return count_pickups(trips, zones, "month")


def pickups_by_daypart(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per daypart, pickup zone and month. Null pickup times form their own group."""
    counts = count_pickups(with_daypart(trips), zones, "month", "daypart")
    return counts.select("daypart", "pu_zone", "month", "count")


def pickup_profile(
    trips: DataFrame, zones: DataFrame, slot: Column, num_slots: int
) -> DataFrame:
    """Return zero-filled ``pickups`` per zone and 0-based ``slot``, with each slot's ``share``."""
    return (
        count_timed_pickups(trips, zones, slot=slot)
        .groupBy("pu_zone")
        .agg(
            F.sum("pickups").alias("total"),
            map_from_entries(collect_list(struct("slot", "pickups"))).alias("by_slot"),
        )
        .withColumn("slot", explode(sequence(lit(0), lit(num_slots - 1))))
        .withColumn("pickups", zero_if_null(try_element_at("by_slot", "slot")))
        .select(
            "pu_zone", "slot", "pickups", (col("pickups") / col("total")).alias("share")
        )
    )


def weekly_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickups and share for all 168 hours of the week. Monday is weekday 1."""
    hour_of_week = F.weekday(to_date("pickup_ts")) * 24 + clock.hour_of_day("pickup_ts")
    weekday = (col("slot") / 24 + 1).cast("int")
    hour = col("slot") % 24
    return pickup_profile(trips, zones, hour_of_week, 7 * 24).select(
        "pu_zone", weekday.alias("weekday"), hour.alias("hour"), "pickups", "share"
    )


def daily_pickup_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's daily pickups with a 7-day rolling sum, 7-day lag and running total."""
    zone_window = Window.partitionBy("pu_zone").orderBy(unix_date("pu_date"))
    pickups = F.sum("pickups")
    return count_timed_pickups(trips, zones, pu_date=to_date("pickup_ts")).withColumns(
        {
            "week_total": pickups.over(zone_window.rangeBetween(-6, 0)),
            "week_ago": zero_if_null(pickups.over(zone_window.rangeBetween(-7, -7))),
            "running_total": pickups.over(zone_window),
        }
    )


def unusual_demand_days(
    trips: DataFrame,
    zones: DataFrame,
    weeks: int = 4,
    min_change: float = 0.3,
    min_days: int = 3,
) -> DataFrame:
    """Flag anomalies in each borough's daily pickups, such as storms, holidays and outages.

    Each borough gets a zero-filled row for every day in the data's date range, plus any days
    outside it on which it has pickups. The baseline, ``usual``, is the median of the same weekday
    up to ``weeks`` before and after, within the range. A day is ``unusual`` if it differs from
    the baseline by more than both the fraction ``min_change`` and four Poisson standard
    deviations. The flag is null for out-of-range days and for those with fewer than ``min_days``
    comparison days.
    """
    timestamped = trips.filter(col("pickup_ts").isNotNull())
    by_location = timestamped.groupBy(
        "src_id", to_date("pickup_ts").alias("day")
    ).count()
    week_offset = col("week")
    count = col("count")
    baseline = col("usual")
    daily_counts = materialize(
        with_pickup_zone(by_location, zones)
        .groupBy("pu_borough", "day")
        .agg(F.sum(count).alias("count"))
    )
    start, end = _get_date_bounds(daily_counts)
    date_spine = (
        daily_counts.select("pu_borough")
        .distinct()
        .select("*", explode(sequence(start, end)))
    )
    max_offset = when(col("day").between(start, end), weeks).otherwise(0)
    is_anomaly = F.abs(col("pickups") - baseline) > greatest(
        baseline * min_change, sqrt(baseline) * 4
    )
    return (
        daily_counts.union(date_spine.withColumn("count", lit(0)))
        .groupBy("pu_borough", "day")
        .agg(F.sum(count).alias("count"))
        .withColumn("week", explode(sequence(-max_offset, max_offset)))
        .withColumn("pu_date", date_add("day", week_offset * 7))
        .filter((week_offset == 0) | col("pu_date").between(start, end))
        .groupBy("pu_borough", "pu_date")
        .agg(
            F.sum(when(week_offset == 0, count)).alias("pickups"),
            median(when(week_offset != 0, count)).alias("usual"),
            count_if(week_offset != 0).alias("days_compared"),
        )
        .withColumn("unusual", when(col("days_compared") >= min_days, is_anomaly))
    )


def _get_date_bounds(daily_counts: DataFrame) -> tuple[Column, Column]:
    """Return the first and last pickup dates, ignoring sparse leading and trailing months.

    Late-arriving rows and bad clocks put a few trips in unrelated months. The range therefore runs
    from the first to the last month whose busiest day reaches a tenth of the trip-weighted mean
    daily count.
    """
    day, count = col("day"), col("count")
    totals = daily_counts.groupBy(day).agg(F.sum(count).cast("double").alias("count"))
    weighted_mean = totals.agg(F.sum(count * count) / F.sum(count)).scalar()
    months = totals.groupBy(trunc(day, "month")).agg(
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        F.max(count).alias("busiest"),
    )
    bounds = months.filter(col("busiest") * 10 >= weighted_mean).agg(
        F.min("first"), F.max("last")
    )
    start, end = (lit(bound).cast("date") for bound in bounds.first())
    return start, end


def zone_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return arrivals minus departures per month, daypart and zone.

    Each pickup and dropoff is assigned to a daypart by its own timestamp.
    """
    hour = clock.hour_of_day("ts").alias("hour")
    by_location = count_pickups_and_dropoffs(
        explode_trip_endpoints(trips), "month", "location_id", hour
    )
    enriched = with_zone_names(by_location, zones, zone="location_id")
    return (
        count_pickups_and_dropoffs(
            enriched, "month", clock.daypart(col("hour")).alias("daypart"), "zone"
        )
        .withColumnsRenamed({"pickups": "departures", "dropoffs": "arrivals"})
        .withColumn("net", col("arrivals") - col("departures"))
    )


def zone_revenue_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank each month's pickup zones by exact revenue and by pickup count. Ties share a rank."""
    measures = {
        "pickups": F.count("*"),
        "revenue_cents": zero_if_null(F.sum(cents("total_fare"))),
        "tip_cents": zero_if_null(F.sum(cents("tip"))),
    }
    by_location = trips.groupBy("month", "src_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    month_window = Window.partitionBy("month")
    return (
        with_zone_names(by_location, zones, pu_zone="src_id")
        .groupBy("month", "pu_zone")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "revenue_rank", rank().over(month_window.orderBy(desc("revenue_cents")))
        )
        .withColumn("pickup_rank", rank().over(month_window.orderBy(desc("pickups"))))
    )
