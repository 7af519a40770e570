"""Approximate queries that accept a stated error in exchange for speed or smaller output."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import estimates, sampling
from tripflow.sources.tables import TripData


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper fare quantiles (robust to outliers) per month and pickup zone."""
    data = TripData(spark, data_dir)
    return estimates.approx_fare_quantiles(data.trips, data.zones)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, per calendar month and overall."""
    return estimates.approx_distinct_routes(TripData(spark, data_dir).trips)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter routes: those with at least 0.5% of a month's trips."""
    return estimates.heavy_hitter_routes(TripData(spark, data_dir).trips)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a reproducible, weighted 1% sample covering every (month, pickup location) stratum."""
    raw_trips = TripData(spark, data_dir).raw_trips
    return sampling.stratified_sample(
        raw_trips, ["file_month", "pulocationid"], seed=seed
    )
