"""DuckDB SQL equivalents of the non-iterative queries in :mod:`tripflow.plans.models`."""

from tripflow.plans.shared_sql import build_rounding_sql

TRIP_FEATURES = """
SELECT [passenger_count, trip_distance, ratecodeid, pulocationid, dolocationid, payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount, file_month,
        hour(tpep_pickup_datetime)]::DOUBLE[] AS features
FROM trips WHERE list_count(features) = 14"""

PAYMENT_PROFILE = f"""
SELECT payment_type, count(*) AS trips,
       {build_rounding_sql("avg(total_amount)")} AS avg_fare,
       {build_rounding_sql("avg(trip_distance)")} AS avg_distance,
       {build_rounding_sql("avg(passenger_count)")} AS avg_passenger,
       {build_rounding_sql("avg(tip_amount)")} AS avg_tip,
       {build_rounding_sql("var_samp(total_amount)")} AS var_fare,
       {build_rounding_sql("var_samp(trip_distance)")} AS var_distance,
       {build_rounding_sql("var_samp(passenger_count)")} AS var_passenger,
       {build_rounding_sql("var_samp(tip_amount)")} AS var_tip
FROM trips GROUP BY payment_type"""

FARE_REGRESSION = """
WITH usable AS (
    SELECT file_month AS month, total_amount AS y, trip_distance AS d,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS m
    FROM trips WHERE y > 0 AND y <= 1000 AND d > 0 AND d <= 100 AND m > 0 AND m <= 180),
roles AS (SELECT *, if(month = max(month) OVER (), 'test', 'train') AS role FROM usable),
fit AS (
    SELECT var_pop(d) * var_pop(m) - covar_pop(d, m) ** 2 AS determinant,
           (covar_pop(d, y) * var_pop(m) - covar_pop(m, y) * covar_pop(d, m))
               / determinant AS per_mile,
           (covar_pop(m, y) * var_pop(d) - covar_pop(d, y) * covar_pop(d, m))
               / determinant AS per_minute,
           avg(y) - per_mile * avg(d) - per_minute * avg(m) AS intercept
    FROM roles WHERE role = 'train'),
scored AS (
    SELECT *, y - intercept - per_mile * d - per_minute * m AS miss
    FROM (SELECT *, (SELECT intercept FROM fit) AS intercept,
                 (SELECT per_mile FROM fit) AS per_mile, (SELECT per_minute FROM fit) AS per_minute
          FROM roles))
SELECT month, role, count(*) AS trips, intercept, per_mile, per_minute,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM scored GROUP BY ALL"""
