"""Fare reports: median fares, outliers and summary statistics for groups of trips."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, var_samp

from tripflow.functions import clock
from tripflow.functions.numbers import cents
from tripflow.functions.plausibility import (
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)
from tripflow.operators.enrich import with_daypart, with_zone_names
from tripflow.operators.quantiles import histogram_quantiles
from tripflow.operators.ranking import build_descending_order, with_row_number
from tripflow.operators.routes import known_routes, with_route_names
from tripflow.storage import broadcast_if_small, materialize

# Maps each profile measure to its source column.
PROFILE_MEASURES = {
    "fare": "total_fare",
    "distance": "distance",
    "passenger": "passenger_count",
    "tip": "tip",
}
PROFILE_MEANS = tuple(f"avg_{name}" for name in PROFILE_MEASURES)
PROFILE_STATISTICS = (*PROFILE_MEANS, *(f"var_{name}" for name in PROFILE_MEASURES))


def trip_profile(trips: DataFrame, group_column: str) -> DataFrame:
    """Return the trip count and each measure's mean and sample variance per ``group_column``."""
    measures = PROFILE_MEASURES.items()
    return trips.groupBy(group_column).agg(
        count("*").alias("trips"),
        *(avg(column).alias(f"avg_{name}") for name, column in measures),
        *(var_samp(column).alias(f"var_{name}") for name, column in measures),
    )


def zone_hourly_earnings(
    trips: DataFrame, zones: DataFrame, min_trips: int = 20
) -> DataFrame:
    """Rank pickup zones within each daypart by revenue per occupied hour.

    A busy zone with short, slow rides can earn less than a quiet one. Only plausible trips count.
    A zone with fewer than ``min_trips`` of them is flagged as ``thin`` and ranks after the others.
    """
    valid_trips = trips.filter(
        has_plausible_fare() & has_plausible_distance() & has_plausible_duration()
    )
    by_location = (
        with_daypart(valid_trips)
        .groupBy("daypart", "src_id")
        .agg(
            count("*").alias("trips"),
            F.sum("total_fare").alias("takings"),
            F.sum("distance").alias("miles"),
            (F.sum(clock.minutes_between("pickup_ts", "dropoff_ts")) / 60).alias(
                "hours"
            ),
        )
    )
    rates = (
        with_zone_names(by_location, zones, pu_zone="src_id")
        .groupBy("daypart", "pu_zone")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("takings") / F.sum("hours")).alias("fare_per_hour"),
            (F.sum("miles") / F.sum("hours")).alias("miles_per_hour"),
        )
        .withColumn("thin", col("trips") < min_trips)
    )
    return with_row_number(
        rates,
        [asc("thin"), *build_descending_order("fare_per_hour", "pu_zone")],
        ["daypart"],
    )


def typical_fares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the median positive fare in ``cents`` for each route between distinct known zones."""
    paid = trips.withColumn("cents", cents("total_fare")).filter(col("cents") >= 1)
    histogram = known_routes(
        with_route_names(paid.groupBy("src_id", "dst_id", "cents").count(), zones)
    )
    between_zones = histogram.filter(col("src") != col("dst"))
    return histogram_quantiles(
        between_zones, ["src", "dst"], "cents", cents=Fraction(1, 2)
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 20, iqr_factor: int = 3
) -> DataFrame:
    """Return trips whose fare exceeds Q3 + ``iqr_factor`` * IQR for their location id pair.

    Pairs with fewer than ``min_trips`` fares have no reliable baseline and are excluded.
    """
    route_keys = ["src_id", "dst_id"]
    fares = trips.select(
        "month", *route_keys, "pickup_ts", cents("total_fare").alias("fare_cents")
    )
    fares = fares.dropna(subset=[*route_keys, "fare_cents"])
    quartiles = histogram_quantiles(
        fares.groupBy(*route_keys, "fare_cents").count(),
        route_keys,
        "fare_cents",
        q1_cents=Fraction(1, 4),
        q3_cents=Fraction(3, 4),
    )
    baselines = materialize(quartiles.filter(col("trips") >= min_trips).drop("trips"))
    q1, q3 = col("q1_cents"), col("q3_cents")
    return (
        fares.join(broadcast_if_small(baselines), route_keys)
        .filter(col("fare_cents") > q3 + (q3 - q1) * iqr_factor)
        .select(*fares.columns, q1, q3)
    )
