"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.routes`."""

from tripflow.plans.shared_sql import (
    KNOWN_ROUTE_FILTER,
    ENRICHED_TRIPS,
    build_route_stats_sql,
    build_rounding_sql,
    build_top_trips_sql,
)

ROUTE_STATS = build_route_stats_sql(ENRICHED_TRIPS)

ROUTE_COUNTS = f"SELECT month, src, dst, count FROM ({ROUTE_STATS})"

ROUTE_AVG_FARE = f"SELECT month, src, dst, avg_fare FROM ({ROUTE_STATS})"

ROUTE_MAX_DISTANCE = f"""
SELECT month, pu_zone AS src, do_zone AS dst, max(trip_distance) AS max_distance
FROM {ENRICHED_TRIPS} GROUP BY ALL"""

JOIN_ROUTE_METRICS = f"""
SELECT * FROM ({ROUTE_COUNTS}) LEFT JOIN ({ROUTE_MAX_DISTANCE}) USING (month, src, dst)"""

TOP_ROUTES = f"""
SELECT month, row_number() OVER (PARTITION BY month ORDER BY count DESC, src, dst)::INT AS rank,
       src, dst, count, {build_rounding_sql("avg_fare")} AS avg_fare,
       CASE WHEN count > 40000 THEN 1 WHEN count >= 20000 THEN 2 ELSE 3 END AS cat
FROM ({ROUTE_STATS}) WHERE {KNOWN_ROUTE_FILTER} QUALIFY rank <= 50"""

TOP_DESTINATIONS = f"""
SELECT month, src,
       row_number() OVER (PARTITION BY month, src ORDER BY count DESC, dst)::INT AS rank,
       dst, count, count / sum(count) OVER (PARTITION BY month, src) AS share, avg_fare
FROM ({ROUTE_STATS}) WHERE {KNOWN_ROUTE_FILTER} QUALIFY rank <= 5"""

ROUTE_TIER_SUMMARY = f"""
SELECT month,
       CASE WHEN 250 * count > total THEN 1 WHEN 500 * count >= total THEN 2 ELSE 3 END AS cat,
       count(*) AS routes, sum(count)::BIGINT AS trips, sum(count) / max(total) AS share
FROM ({ROUTE_STATS})
JOIN (SELECT file_month AS month, count(*) AS total FROM trips GROUP BY ALL) USING (month)
WHERE {KNOWN_ROUTE_FILTER} GROUP BY ALL"""

ROUTE_MONTH_OVER_MONTH = f"""
WITH routes AS ({ROUTE_STATS}),
paired AS (
    SELECT coalesce(a.month, b.month + 1) AS month,
           coalesce(a.src, b.src) AS src, coalesce(a.dst, b.dst) AS dst,
           coalesce(a.count, 0) AS count, coalesce(b.count, 0) AS prev_count,
           (coalesce(a.count, 0) - b.count) / b.count AS growth,
           a.avg_fare, b.avg_fare AS prev_avg_fare
    FROM routes a FULL JOIN routes b ON a.month = b.month + 1
        AND a.src IS NOT DISTINCT FROM b.src AND a.dst IS NOT DISTINCT FROM b.dst)
SELECT * FROM paired
WHERE month IN (SELECT month FROM routes) AND month - 1 IN (SELECT month FROM routes)"""

BOROUGH_FLOW_ROLLUP = f"""
SELECT CASE grouping(month, pu_borough, do_borough)
           WHEN 0 THEN 'pair' WHEN 1 THEN 'origin' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, pu_borough, do_borough, count(*) AS count, avg(total_amount) AS avg_fare
FROM {ENRICHED_TRIPS} GROUP BY ROLLUP (month, pu_borough, do_borough) HAVING count(*) > 0"""

ROUTE_TRAVEL_TIMES = f"""
WITH timed AS (
    SELECT pu_zone AS src, do_zone AS dst, daypart,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM {ENRICHED_TRIPS} WHERE seconds >= 1)
SELECT src, dst, daypart, count(*) AS trips,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM timed GROUP BY src, dst, daypart"""

LONGEST_TRIPS = build_top_trips_sql("trip_distance", "max_distance", ENRICHED_TRIPS)

PRICIEST_TRIPS = build_top_trips_sql("total_amount", "max_fare", ENRICHED_TRIPS)
