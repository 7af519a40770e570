"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.demand`."""

from tripflow.plans.shared_sql import ENRICHED_TRIPS, cents, daypart

PICKUPS_BY_ZONE = f"""
SELECT pu_zone, month, count(*) AS count,
       row_number() OVER (
           PARTITION BY month ORDER BY count(*) DESC, pu_zone NULLS LAST)::INT AS position
FROM {ENRICHED_TRIPS} GROUP BY pu_zone, month"""

PICKUPS_BY_DAYPART = f"""
SELECT daypart, pu_zone, month, count(*) AS count,
       row_number() OVER (
           PARTITION BY month
           ORDER BY count(*) DESC, daypart NULLS LAST, pu_zone NULLS LAST)::INT AS position
FROM {ENRICHED_TRIPS} GROUP BY daypart, pu_zone, month"""

TOP_PICKUP_ZONES = f"""
SELECT month, position AS rank, pu_zone, count FROM ({PICKUPS_BY_ZONE}) WHERE position <= 20"""

TOP_ZONES_BY_DAYPART = f"""
SELECT month, daypart,
       row_number() OVER (PARTITION BY month, daypart ORDER BY position)::INT AS rank,
       pu_zone, count
FROM ({PICKUPS_BY_DAYPART}) WHERE daypart IS NOT NULL QUALIFY rank <= 10"""

PICKUP_SHARE = f"""
SELECT month, pu_zone, count, (sum(count) OVER (PARTITION BY month))::BIGINT AS listed_total,
       count / listed_total AS share, count > 7480 AS major
FROM ({TOP_PICKUP_ZONES})"""

PICKUP_SLICE = f"""
SELECT pu_zone, count(*) AS lists, max(count) FILTER (month = 1 AND daypart = 'morning') AS count
FROM ({TOP_ZONES_BY_DAYPART}) GROUP BY pu_zone"""

PEAK_PICKUPS = f"""
SELECT month, daypart, count AS peak, pu_zone FROM ({TOP_ZONES_BY_DAYPART}) WHERE rank = 1"""

_MONTH_COLUMNS = ", ".join(
    f"max(pu_zone) FILTER (month = {m}) AS zone_{m}, max(count) FILTER (month = {m}) AS count_{m}"
    for m in (1, 2, 3, 4)
)
LEADERBOARD_BY_MONTH = f"""
SELECT rank, {_MONTH_COLUMNS} FROM ({TOP_PICKUP_ZONES}) WHERE month BETWEEN 1 AND 4 GROUP BY rank"""

ZONE_RANK_MOVEMENT = f"""
WITH ranks AS ({PICKUPS_BY_ZONE}),
paired AS (
    SELECT coalesce(a.month, b.month + 1) AS month, coalesce(a.pu_zone, b.pu_zone) AS pu_zone,
           a.position AS rank, b.position AS prev_rank
    FROM ranks a
    FULL JOIN ranks b ON a.month = b.month + 1 AND a.pu_zone IS NOT DISTINCT FROM b.pu_zone)
SELECT *, CASE WHEN rank <= 20 AND prev_rank <= 20 THEN 'stayed'
               WHEN rank <= 20 THEN 'entered' ELSE 'left' END AS movement
FROM paired
WHERE (rank <= 20 OR prev_rank <= 20)
  AND month IN (SELECT month FROM ranks) AND month - 1 IN (SELECT month FROM ranks)"""

ZONE_REVENUE_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue_cents DESC)::INT AS revenue_rank,
       rank() OVER (PARTITION BY month ORDER BY pickups DESC)::INT AS pickup_rank
FROM (SELECT month, pu_zone, count(*) AS pickups,
             coalesce(sum({cents("total_amount")}), 0)::BIGINT AS revenue_cents,
             coalesce(sum({cents("tip_amount")}), 0)::BIGINT AS tip_cents
      FROM {ENRICHED_TRIPS} GROUP BY month, pu_zone)"""

ZONE_NET_FLOW = f"""
SELECT month, daypart, zone, count(*) FILTER (step < 0) AS departures,
       count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net
FROM (SELECT month, daypart, pu_zone AS zone, -1 AS step FROM {ENRICHED_TRIPS}
      UNION ALL
      SELECT month, {daypart("tpep_dropoff_datetime")}, do_zone, 1 FROM {ENRICHED_TRIPS})
GROUP BY ALL"""

WEEKLY_DEMAND_PROFILE = f"""
WITH counts AS (
    SELECT pu_zone, isodow(tpep_pickup_datetime) AS weekday, hour(tpep_pickup_datetime) AS hour,
           count(*) AS n
    FROM {ENRICHED_TRIPS} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
slots AS (SELECT pu_zone, sum(n) AS total, unnest(range(168)) AS slot FROM counts GROUP BY pu_zone)
SELECT s.pu_zone, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour,
       coalesce(n, 0) AS pickups, coalesce(n, 0) / total AS share
FROM slots s LEFT JOIN counts c ON c.pu_zone IS NOT DISTINCT FROM s.pu_zone
    AND c.weekday = slot // 24 + 1 AND c.hour = slot % 24"""

DAILY_PICKUP_TREND = f"""
WITH days AS (
    SELECT pu_zone, tpep_pickup_datetime::DATE AS pu_date, count(*) AS pickups
    FROM {ENRICHED_TRIPS} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.pu_zone, a.pu_date, a.pickups,
       (sum(b.pickups) FILTER (a.pu_date - b.pu_date < 7))::BIGINT AS week_total,
       coalesce(max(b.pickups) FILTER (a.pu_date - b.pu_date = 7), 0) AS week_ago,
       sum(b.pickups)::BIGINT AS running_total
FROM days a JOIN days b ON a.pu_zone IS NOT DISTINCT FROM b.pu_zone AND b.pu_date <= a.pu_date
GROUP BY a.pu_zone, a.pu_date, a.pickups"""

UNUSUAL_DEMAND_DAYS = f"""
WITH days AS (
    SELECT pu_borough, tpep_pickup_datetime::DATE AS day, count(*) AS n
    FROM {ENRICHED_TRIPS} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
totals AS (SELECT day, sum(n) AS n FROM days GROUP BY day),
period AS (
    SELECT min(day) AS opens, max(day) AS closes FROM totals
    WHERE date_trunc('month', day) IN (
        SELECT date_trunc('month', day) FROM totals
        WHERE n * 10 >= (SELECT sum(n * n) / sum(n) FROM totals))),
covered AS (
    SELECT c.pu_borough, c.day, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT pu_borough, opens + unnest(range(closes - opens + 1))::INT AS day
          FROM (SELECT DISTINCT pu_borough FROM days), period) c
    LEFT JOIN days d ON c.pu_borough IS NOT DISTINCT FROM d.pu_borough AND c.day = d.day),
compared AS (
    SELECT a.pu_borough, a.day AS pu_date, a.n AS pickups, median(b.n) AS usual,
           count(b.n) AS days_compared
    FROM covered a LEFT JOIN covered b ON a.pu_borough IS NOT DISTINCT FROM b.pu_borough
        AND isodow(a.day) = isodow(b.day) AND abs(a.day - b.day) BETWEEN 7 AND 28
    GROUP BY ALL
    UNION ALL
    SELECT pu_borough, day, n, NULL, 0 FROM days, period WHERE day NOT BETWEEN opens AND closes)
SELECT *, CASE WHEN days_compared >= 3
               THEN abs(pickups - usual) > greatest(0.3 * usual, 4 * sqrt(usual)) END AS unusual
FROM compared"""

ZONE_HOURLY_EARNINGS = f"""
WITH timed AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3.6e9 AS hours
    FROM {ENRICHED_TRIPS}),
rates AS (
    SELECT daypart, pu_zone, count(*) AS trips, sum(total_amount) / sum(hours) AS fare_per_hour,
           sum(trip_distance) / sum(hours) AS miles_per_hour, count(*) < 20 AS thin
    FROM timed
    WHERE total_amount > 0 AND total_amount <= 1000 AND trip_distance > 0 AND trip_distance <= 100
      AND hours > 0 AND hours <= 3
    GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY daypart ORDER BY thin, fare_per_hour DESC, pu_zone NULLS LAST)::INT AS rank
FROM rates"""

NEXT_PICKUP_WAIT = f"""
WITH waits AS (
    SELECT d.dolocationid AS location_id, {daypart("d.tpep_dropoff_datetime")} AS daypart,
           (epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime)) // 1000000 AS wait
    FROM trips d ASOF LEFT JOIN trips p
        ON p.pulocationid = d.dolocationid AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime)
SELECT location_id, daypart, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS served,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits WHERE location_id IS NOT NULL AND daypart IS NOT NULL GROUP BY ALL"""

PEAK_CONCURRENT_TRIPS = """
WITH events AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS ts, unnest([1, -1]) AS step
    FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
levels AS (SELECT *, sum(step) OVER (ORDER BY ts) AS under_way FROM events)
SELECT ts::DATE AS pu_date, count(*) AS pickups, max(under_way)::BIGINT AS peak,
       first(ts ORDER BY under_way DESC, ts) AS peak_ts
FROM levels WHERE step = 1 GROUP BY ALL"""

SHAREABLE_RIDES = f"""
WITH rides AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ride
    FROM (SELECT DISTINCT pulocationid AS src_id, dolocationid AS dst_id, daypart, passenger_count,
                 epoch_us(tpep_pickup_datetime) AS start, tpep_dropoff_datetime
          FROM {ENRICHED_TRIPS}
          WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND passenger_count >= 1
            AND pu_zone NOT IN ('NV', 'NA') AND do_zone NOT IN ('NV', 'NA')))
SELECT src_id, dst_id, daypart, count(*) AS rides, count(*) FILTER (others > 0) AS shareable,
       sum(others)::BIGINT AS partners
FROM (SELECT a.ride, a.src_id, a.dst_id, a.daypart, count(b.ride) AS others
      FROM rides a LEFT JOIN rides b ON a.src_id = b.src_id AND a.dst_id = b.dst_id
          AND a.ride <> b.ride AND abs(a.start - b.start) <= 300e6
          AND a.passenger_count::BIGINT + b.passenger_count <= 4
      GROUP BY ALL)
GROUP BY ALL"""
