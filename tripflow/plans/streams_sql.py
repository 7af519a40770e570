"""DuckDB batch queries that reproduce the final tables of :mod:`tripflow.plans.streams`."""

from tripflow.plans.demand_sql import TOP_ZONES_BY_DAYPART
from tripflow.plans.routes_sql import LONGEST_TRIPS, PRICIEST_TRIPS, ROUTE_STATS
from tripflow.plans.shared_sql import (
    LATEST_DELIVERIES,
    ENRICHED_TRIPS,
    RAW_COLUMNS_SQL,
    named,
)

STREAM_ENRICH_TRIPS = f"""
SELECT month, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       pu_borough, pu_zone, do_borough, do_zone, daypart,
       trip_distance AS distance, total_amount AS total_fare
FROM {ENRICHED_TRIPS}"""

STREAM_DISTINCT_TRIPS = f"SELECT DISTINCT {RAW_COLUMNS_SQL} FROM trips"

STREAM_ROUTE_STATS = ROUTE_STATS

STREAM_DAYPART_LEADERS = TOP_ZONES_BY_DAYPART

STREAM_EXTREME_TRIPS = f"""
SELECT month, 'distance' AS measure, rank, pu_zone, do_zone, max_distance AS value
FROM ({LONGEST_TRIPS})
UNION ALL
SELECT month, 'fare', rank, pu_zone, do_zone, max_fare FROM ({PRICIEST_TRIPS})"""

STREAM_PICKUP_WINDOWS = """
SELECT time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(back) AS window_start,
       pulocationid AS src_id, count(*) AS pickups,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM (SELECT *, unnest([0, 30]) AS back FROM trips WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY window_start, src_id"""

STREAM_MONTH_DELIVERIES = f"""
SELECT month, pu_zone, count(*) AS count, delivery_no
FROM {named(LATEST_DELIVERIES)} GROUP BY ALL"""
