"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.flows`."""

from tripflow.plans.routes_sql import ROUTE_COUNTS, TOP_ROUTES
from tripflow.plans.shared_sql import KNOWN_ROUTE_FILTER

FLOW_VERTICES = f"""
WITH busiest AS ({TOP_ROUTES}),
seen AS (
    SELECT month, zone, min(place) AS place
    FROM (SELECT month, unnest([src, dst]) AS zone, unnest([rank, rank + 0.5]) AS place
          FROM busiest)
    GROUP BY ALL),
inbound AS (
    SELECT month, dst AS zone, count AS last_in_count, cat FROM busiest
    QUALIFY rank = max(rank) OVER (PARTITION BY month, dst))
SELECT month, zone,
       (row_number() OVER (PARTITION BY month ORDER BY place) - 1)::INT AS vertex_index,
       last_in_count, cat
FROM seen LEFT JOIN inbound USING (month, zone)"""

FLOW_MATRIX = f"""
WITH vertices AS ({FLOW_VERTICES})
SELECT r.month, r.vertex_index AS row_index, c.vertex_index AS col_index,
       r.zone AS dst, c.zone AS src, coalesce(t.count, 0) AS count
FROM vertices r JOIN vertices c ON r.month = c.month
LEFT JOIN ({TOP_ROUTES}) t ON t.month = r.month AND t.dst = r.zone AND t.src = c.zone"""

FULL_FLOW_MATRIX = f"""
WITH routes AS (SELECT * FROM ({ROUTE_COUNTS}) WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT DISTINCT month, unnest([src, dst]) AS zone FROM routes)
SELECT r.month, r.zone AS src, (count(*) FILTER (c.zone < r.zone))::INT AS row_index,
       list(coalesce(t.count, 0) ORDER BY c.zone) AS flows
FROM vertices r JOIN vertices c ON r.month = c.month
LEFT JOIN routes t ON t.month = r.month AND t.src = r.zone AND t.dst = c.zone
GROUP BY r.month, r.zone"""


def _build_flow_totals_sql(routes_sql: str) -> str:
    return f"""
SELECT month, zone, sum(inflow)::BIGINT AS inflow, sum(outflow)::BIGINT AS outflow
FROM (SELECT month, unnest([src, dst]) AS zone,
             unnest([0, count]) AS inflow, unnest([count, 0]) AS outflow
      FROM ({routes_sql}) WHERE {KNOWN_ROUTE_FILTER})
GROUP BY ALL"""


FLOW_TOTALS = (
    f"SELECT *, inflow > 110 AS major FROM ({_build_flow_totals_sql(TOP_ROUTES)})"
)

MAJOR_ZONES = (
    f"SELECT * FROM ({_build_flow_totals_sql(ROUTE_COUNTS)}) WHERE inflow > 110"
)

RECIPROCAL_FLOWS = f"""
SELECT *, a_to_b + b_to_a AS total, if(b_to_a > a_to_b, zone_b, zone_a) AS heavy_src
FROM (SELECT month, least(src, dst) AS zone_a, greatest(src, dst) AS zone_b,
             coalesce(max(count) FILTER (src <= dst), 0) AS a_to_b,
             coalesce(max(count) FILTER (src > dst), 0) AS b_to_a
      FROM ({TOP_ROUTES}) GROUP BY month, zone_a, zone_b)"""
