"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.jobs`."""

from tripflow.plans.demand_sql import TOP_PICKUP_ZONES, TOP_ZONES_BY_DAYPART
from tripflow.plans.ingest_sql import INGEST_TRIP_FILES, INGEST_ZONE_LOOKUP
from tripflow.plans.routes_sql import (
    LONGEST_TRIPS,
    PRICIEST_TRIPS,
    ROUTE_STATS,
    TOP_ROUTES,
)
from tripflow.plans.shared_sql import (
    LATEST_DELIVERIES,
    RAW_COLUMNS_SQL,
    named,
    build_route_stats_sql,
    build_top_trips_sql,
)
from tripflow.schema import RIDE

_ENRICHED_TRIPS_FROM_FILES = named(
    f"(SELECT * RENAME (month AS file_month) FROM ({INGEST_TRIP_FILES}))",
    f"({INGEST_ZONE_LOOKUP})",
)

MONTHLY_REPORTS_JOB = f"""
WITH named AS MATERIALIZED {_ENRICHED_TRIPS_FROM_FILES},
saved(report, month, value) AS (
    SELECT 'routes', month, count(*) FROM named GROUP BY month, pu_zone, do_zone
    UNION ALL
    SELECT 'pickups_by_zone', month, count(*) FROM named GROUP BY month, pu_zone
    UNION ALL
    SELECT 'pickups_by_daypart', month, count(*) FROM named GROUP BY month, pu_zone, daypart
    UNION ALL
    SELECT 'longest_trips', month, value FROM ({build_top_trips_sql("trip_distance", "value", "named")})
    UNION ALL
    SELECT 'priciest_trips', month, value FROM ({build_top_trips_sql("total_amount", "value", "named")})
    UNION ALL
    SELECT 'edges', 1, count(*) FROM named WHERE month = 1 GROUP BY pu_zone, do_zone
    UNION ALL
    SELECT 'zones', 1, NULL
    FROM (SELECT DISTINCT unnest([pu_zone, do_zone]) FROM named WHERE month = 1))
SELECT report, month, count(*) AS row_count, sum(value) AS total FROM saved GROUP BY ALL"""

PUBLISH_SITE_DATA = f"""
WITH published(dataset, month, header, value) AS (
    SELECT 'routes', month, 'src,dst,count,month,avg_fare,cat', count FROM ({TOP_ROUTES})
    UNION ALL
    SELECT 'zones', month, 'PUZone,month,count', count FROM ({TOP_PICKUP_ZONES})
    UNION ALL
    SELECT 'dayparts', month, 'PUHour,PUZone,month,count', count FROM ({TOP_ZONES_BY_DAYPART})
    UNION ALL
    SELECT 'longest', month, 'Pick Up Zone,Drop Off Zone,Distance,month', max_distance
    FROM ({LONGEST_TRIPS})
    UNION ALL
    SELECT 'priciest', month, 'Pick Up Zone,Drop Off Zone,Total Fare,month', max_fare
    FROM ({PRICIEST_TRIPS}))
SELECT dataset, month, header, count(*) AS row_count, sum(value) AS total
FROM published GROUP BY ALL"""

ROUTE_REPORT_FROM_FILES = f"""
SELECT * REPLACE (if(src IS NULL OR dst IS NULL, NULL, avg_fare) AS avg_fare)
FROM ({build_route_stats_sql(_ENRICHED_TRIPS_FROM_FILES)})"""

REPORT_ROUND_TRIP = ROUTE_STATS

MERGE_MONTH_DELIVERIES = f"""
SELECT pu_zone AS src, do_zone AS dst, count(*) AS count, month, avg(total_amount) AS avg_fare,
       delivery_no
FROM {named(LATEST_DELIVERIES)} GROUP BY ALL
UNION ALL
SELECT *, NULL FROM ({ROUTE_STATS}) WHERE month NOT IN (SELECT file_month FROM trip_deliveries)"""

_RIDE_JOIN_CONDITION = " AND ".join(
    f"r.{name} IS NOT DISTINCT FROM t.{name}" for name in RIDE
)
CURATE_TRIPS_JOB = f"""
WITH filed AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY file_month ORDER BY delivery_no DESC NULLS LAST) > 1 AS superseded
    FROM (FROM trips UNION ALL BY NAME FROM trip_deliveries)),
judged AS (
    SELECT *, CASE
        WHEN superseded THEN 'superseded'
        WHEN nth > 1 THEN 'duplicate'
        WHEN (trip_distance > 0 AND trip_distance <= 100 AND total_amount > 0
              AND total_amount <= 1000 AND tpep_dropoff_datetime > tpep_pickup_datetime)
            IS NOT TRUE THEN 'implausible'
        WHEN EXISTS (FROM filed r WHERE NOT r.superseded AND r.total_amount = -t.total_amount
                     AND {_RIDE_JOIN_CONDITION}) THEN 'refunded'
        ELSE 'kept' END AS outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY superseded, {RAW_COLUMNS_SQL} ORDER BY file_month) AS nth
          FROM filed) t)
SELECT file_month AS month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       outcome, count(*) AS row_count,
       coalesce(sum(total_amount) FILTER (total_amount > 0), 0) AS charged,
       coalesce(sum(total_amount) FILTER (total_amount < 0), 0) AS credited
FROM judged GROUP BY ALL"""
