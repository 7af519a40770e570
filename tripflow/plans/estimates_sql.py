"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.estimates` with exact results."""

APPROX_HEAVY_ROUTES = """
SELECT file_month AS month, pulocationid AS src_id, dolocationid AS dst_id, count(*) AS est_count,
       (sum(count(*)) OVER (PARTITION BY file_month))::BIGINT AS month_trips
FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY file_month, pulocationid, dolocationid QUALIFY 200 * est_count >= month_trips"""
