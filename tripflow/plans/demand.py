"""Queries on taxi demand by zone and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import demand, fares, leaderboards, pooling, timing
from tripflow.operators.ranking import sort_by_volume
from tripflow.sources.reports import export_report
from tripflow.sources.tables import TripData


def _load_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripData(spark, data_dir)
    return demand.pickups_by_zone(data.trips, data.zones)


def _load_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripData(spark, data_dir)
    return demand.pickups_by_daypart(data.trips, data.zones)


def pickups_by_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export trip counts per pickup zone and month, busiest first."""
    return export_report(
        sort_by_volume(_load_zone_counts(spark, data_dir)), output, "pickups_by_zone"
    )


def pickups_by_daypart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export trip counts per daypart, pickup zone and month, busiest first."""
    return export_report(
        sort_by_volume(_load_daypart_counts(spark, data_dir)),
        output,
        "pickups_by_daypart",
    )


def top_pickup_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each month's 20 busiest pickup zones."""
    top_zones = leaderboards.top_pickup_zones(_load_zone_counts(spark, data_dir))
    return export_report(top_zones, output, "top_pickup_zones", ["rank"], "by_month")


def top_zones_by_daypart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the 10 busiest pickup zones per month and daypart."""
    top_zones = leaderboards.top_zones_by_daypart(_load_daypart_counts(spark, data_dir))
    return export_report(
        top_zones,
        output,
        "top_zones_by_daypart",
        ["daypart", "month", "rank"],
        "one_file",
    )


def pickup_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's share of pickups within the monthly top 20 and flag zones to label."""
    top_zones = leaderboards.top_pickup_zones(_load_zone_counts(spark, data_dir))
    shares = leaderboards.pickup_share(top_zones)
    return leaderboards.flag_major_zones(shares, "count", leaderboards.MAJOR_PICKUPS)


def pickup_slice(
    spark: SparkSession, data_dir: str, month: int = 1, daypart: str = "morning"
) -> DataFrame:
    """Return every zone on any daypart leaderboard with its count on the selected leaderboard."""
    top_zones = leaderboards.top_zones_by_daypart(_load_daypart_counts(spark, data_dir))
    return leaderboards.pickup_slice(top_zones, month, daypart)


def peak_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest zone and its pickup count per month and daypart."""
    return leaderboards.peak_pickups(_load_daypart_counts(spark, data_dir))


def leaderboard_by_month(
    spark: SparkSession, data_dir: str, months: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Pivot the top 20 pickup zones by month, with one row per rank."""
    top_zones = leaderboards.top_pickup_zones(_load_zone_counts(spark, data_dir))
    return leaderboards.leaderboard_by_month(top_zones, months)


def zone_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that entered, left or stayed in the top 20 month over month."""
    return leaderboards.zone_rank_movement(_load_zone_counts(spark, data_dir))


def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by revenue and by pickup count to show whether the busiest earn the most."""
    data = TripData(spark, data_dir)
    return demand.zone_revenue_ranking(data.trips, data.zones)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow (arrivals minus departures) per zone, month and daypart."""
    data = TripData(spark, data_dir)
    return demand.zone_net_flow(data.trips, data.zones)


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone for every hour of the week."""
    data = TripData(spark, data_dir)
    return demand.weekly_demand_profile(data.trips, data.zones)


def daily_pickup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pickups per zone, with a seven-day rolling total and a seven-day lag."""
    data = TripData(spark, data_dir)
    return demand.daily_pickup_trend(data.trips, data.zones)


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's daily pickups with its baseline to detect storms and data gaps."""
    data = TripData(spark, data_dir)
    return demand.unusual_demand_days(data.trips, data.zones)


def zone_hourly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones within each daypart by revenue per occupied hour."""
    data = TripData(spark, data_dir)
    return fares.zone_hourly_earnings(data.trips, data.zones)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs followed by a same-location pickup within an hour, and average the wait."""
    return timing.next_pickup_wait(TripData(spark, data_dir).trips)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, i.e. its minimum fleet size."""
    return timing.peak_concurrent_trips(TripData(spark, data_dir).trips)


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pooling candidates: rides starting within five minutes of another on the same route."""
    data = TripData(spark, data_dir)
    return pooling.shareable_rides(data.trips, data.zones)
