"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.quality`."""

from tripflow.plans.shared_sql import (
    LATEST_DELIVERIES,
    ENRICHED_TRIPS,
    RAW_COLUMNS_SQL,
    cents,
)
from tripflow.schema import RAW_COLUMNS, RIDE

TRIP_QUALITY_REPORT = """
WITH checked AS (
    SELECT file_month AS month,
           tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS missing_time,
           pulocationid IS NULL OR dolocationid IS NULL AS missing_location,
           total_amount IS NULL AS missing_total,
           tpep_dropoff_datetime <= tpep_pickup_datetime AS bad_duration,
           trip_distance <= 0 AS bad_distance,
           passenger_count <= 0 AS no_passengers,
           total_amount < 0 AS negative_total,
           round(abs(fare_amount + extra + mta_tax + tip_amount + tolls_amount
                     + improvement_surcharge - total_amount), 8) > 0.005 AS total_mismatch
    FROM trips)
SELECT month, rule, count(*) FILTER (broken) AS failed, count(*) AS trips,
       count(*) FILTER (broken) / count(*) AS share
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE month)))
GROUP BY month, rule"""

DUPLICATE_TRIPS = f"""
SELECT {RAW_COLUMNS_SQL}, count(*) AS copies, min(file_month) AS first_month, max(file_month) AS last_month
FROM trips GROUP BY ALL HAVING count(*) > 1"""

STRAY_MONTH_TRIPS = """
WITH months AS (
    SELECT file_month AS month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           count(*) AS trips, count(*) FILTER (store_and_fwd_flag = 'Y') AS held
    FROM trips GROUP BY ALL),
labels AS (
    SELECT month, sum(trips) AS total,
           first(pickup_month ORDER BY trips DESC, pickup_month)
               FILTER (pickup_month IS NOT NULL) AS main_month
    FROM months GROUP BY month)
SELECT month, pickup_month, trips, trips / total AS share, held, pickup_month <> main_month AS stray
FROM months JOIN labels USING (month)"""

ZONE_LOOKUP_COVERAGE = """
WITH ids AS (
    SELECT locationid AS id FROM zones UNION SELECT unnest([pulocationid, dolocationid]) FROM trips)
SELECT id AS location_id, zone_name,
       CASE WHEN locationid IS NULL THEN 'unlisted'
            WHEN p.n IS NULL AND d.n IS NULL THEN 'unused' ELSE 'used' END AS status,
       coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs, ids_with_name
FROM ids
LEFT JOIN (SELECT pulocationid AS id, count(*) AS n FROM trips GROUP BY ALL) p USING (id)
LEFT JOIN (SELECT dolocationid AS id, count(*) AS n FROM trips GROUP BY ALL) d USING (id)
LEFT JOIN zones ON locationid = id
LEFT JOIN (SELECT zone_name, count(*) AS ids_with_name FROM zones GROUP BY ALL) USING (zone_name)
WHERE id IS NOT NULL"""

DELIVERY_DIFF = f"""
WITH delivered AS (SELECT {RAW_COLUMNS_SQL}, file_month FROM {LATEST_DELIVERIES}),
filed AS (
    SELECT {RAW_COLUMNS_SQL}, file_month FROM trips WHERE file_month IN (SELECT file_month FROM delivered)),
outcomes AS (
    SELECT *, 'unchanged' AS outcome FROM (FROM filed INTERSECT ALL FROM delivered)
    UNION ALL SELECT *, 'removed' FROM (FROM filed EXCEPT ALL FROM delivered)
    UNION ALL SELECT *, 'added' FROM (FROM delivered EXCEPT ALL FROM filed))
SELECT file_month AS month, pulocationid AS src_id,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'removed') AS removed,
       count(*) FILTER (outcome = 'added') AS added
FROM outcomes GROUP BY ALL"""

_RIDE_KEY_SQL = ", ".join(RIDE)
_CHANGED_COLUMNS = ", ".join(
    f"if(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in RAW_COLUMNS
)
DELIVERY_EDITS = f"""
WITH delivered AS (SELECT {RAW_COLUMNS_SQL}, file_month FROM {LATEST_DELIVERIES}),
filed AS (SELECT {RAW_COLUMNS_SQL}, file_month FROM trips),
vanished AS (
    SELECT *, (file_month, {_RIDE_KEY_SQL})::VARCHAR AS ride, count(*) AS copies
    FROM (FROM filed EXCEPT ALL FROM delivered) GROUP BY ALL),
appeared AS (
    SELECT *, (file_month, {_RIDE_KEY_SQL})::VARCHAR AS ride, count(*) AS copies
    FROM (FROM delivered EXCEPT ALL FROM filed) GROUP BY ALL),
rides AS (
    SELECT a.file_month AS month, ride,
           if(count(*) = 1, list_distinct(any_value([{_CHANGED_COLUMNS}])), [NULL]) AS names
    FROM vanished a JOIN appeared b USING (ride) GROUP BY ALL)
SELECT month, column_name, sum(least(lost, gained))::BIGINT AS edited
FROM (SELECT month, ride, unnest(names) AS column_name FROM rides)
JOIN (SELECT ride, sum(copies) AS lost FROM vanished GROUP BY ride) USING (ride)
JOIN (SELECT ride, sum(copies) AS gained FROM appeared GROUP BY ride) USING (ride)
GROUP BY ALL"""

REFUND_RECONCILIATION = f"""
SELECT *, CASE WHEN {" AND ".join(f"{c} ISNULL" for c in RIDE)} THEN 'unidentified'
               WHEN charges = 0 THEN 'no_charge'
               WHEN charges < refunds THEN 'refunded_too_often' ELSE 'matched' END AS status
FROM (SELECT {_RIDE_KEY_SQL}, abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS refunds,
             count(*) FILTER (total_amount > 0) AS charges
      FROM trips GROUP BY ALL)
WHERE refunds > 0"""

CLEAN_ROUTE_STATS = f"""
SELECT month, pu_zone AS src, do_zone AS dst, count(*) AS count, avg(total_amount) AS avg_fare,
       count(*) FILTER (plausible) AS clean_count,
       avg(total_amount) FILTER (plausible) AS clean_avg_fare
FROM (SELECT *, trip_distance > 0 AND trip_distance <= 100
                AND total_amount > 0 AND total_amount <= 1000
                AND tpep_dropoff_datetime > tpep_pickup_datetime AS plausible
      FROM {ENRICHED_TRIPS})
GROUP BY ALL"""

ROUTE_FARE_OUTLIERS = f"""
WITH fares AS (
    SELECT file_month AS month, pulocationid AS src_id, dolocationid AS dst_id,
           tpep_pickup_datetime AS pickup_ts, {cents("total_amount")} AS fare_cents
    FROM trips WHERE total_amount IS NOT NULL),
quartiles AS (
    SELECT src_id, dst_id,
           list_sort(list(fare_cents))[(count(*) + 3) // 4] AS q1_cents,
           list_sort(list(fare_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM fares GROUP BY src_id, dst_id HAVING count(*) >= 20)
SELECT * FROM fares JOIN quartiles USING (src_id, dst_id)
WHERE fare_cents > q3_cents + 3 * (q3_cents - q1_cents)"""
