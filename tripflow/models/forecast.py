"""Forecast pickup demand from each location's weekly seasonality."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, to_date

from tripflow.functions.clock import DAYPARTS
from tripflow.operators.enrich import with_daypart
from tripflow.storage import materialize

# Smoothing strength: the expected pickups at which a weekday's history and the prior weigh equally.
_PRIOR_PICKUPS = 25


def pickup_demand_forecast(
    trips: DataFrame, cutoff: date, training_days: int = 90, forecast_days: int = 28
) -> DataFrame:
    """Return ``forecast`` and ``actual`` pickups per location, date and daypart from ``cutoff`` on.

    ``baseline`` is the location's daily mean for the daypart. The forecast scales it by the
    citywide weekday lift and then by the location's own, each smoothed according to its pickup
    volume. No data from the cutoff onwards leaks into the forecast.
    """
    start_date = cutoff - timedelta(training_days)
    end_date = cutoff + timedelta(forecast_days)
    start_ts, end_ts = (
        lit(day.isoformat()).cast("timestamp_ntz") for day in (start_date, end_date)
    )
    pickup_ts = col("pickup_ts")
    counts = materialize(
        with_daypart(trips)
        .filter(
            (pickup_ts >= start_ts) & (pickup_ts < end_ts) & col("src_id").isNotNull()
        )
        .groupBy("src_id", to_date(pickup_ts).alias("pu_date"), "daypart")
        .agg(count("*").alias("actual"))
    )
    weekday = F.weekday("pu_date")
    history = counts.filter(col("pu_date") < cutoff).withColumn("weekday", weekday)
    grid = (
        history.select("src_id")
        .distinct()
        .withColumn("pu_date", explode(lit(_date_range(cutoff, forecast_days))))
        .withColumn("daypart", explode(lit(list(DAYPARTS))))
        .withColumn("weekday", weekday)
        .join(counts, ["src_id", "pu_date", "daypart"], "left")
    )
    for name, join_keys in {
        "here": ["src_id", "daypart"],
        "here_on_weekday": ["src_id", "daypart", "weekday"],
        "city": ["daypart"],
        "city_on_weekday": ["daypart", "weekday"],
    }.items():
        grid = grid.join(
            history.groupBy(*join_keys).agg(F.sum("actual").alias(name)),
            join_keys,
            "left",
        )

    weekday_counts = Counter(
        day.weekday() for day in _date_range(start_date, training_days)
    )
    num_matching_days = get(
        lit([weekday_counts[index] for index in range(7)]), "weekday"
    )
    baseline = col("here") / training_days
    city_adjusted = baseline * _smoothed_lift(
        "city_on_weekday", col("city") / training_days * num_matching_days
    )
    forecast = city_adjusted * _smoothed_lift(
        "here_on_weekday", city_adjusted * num_matching_days
    )
    return grid.fillna(0).select(
        "src_id",
        "pu_date",
        "daypart",
        "actual",
        baseline.alias("baseline"),
        forecast.alias("forecast"),
    )


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def _smoothed_lift(observed_col: str, expected: Column) -> Column:
    """Return the ratio of observed to expected pickups, shrunk towards 1 for small counts."""
    return (col(observed_col) + _PRIOR_PICKUPS) / (expected + _PRIOR_PICKUPS)
