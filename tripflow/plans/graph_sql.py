"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.graph`, where possible."""

from tripflow.plans.shared_sql import KNOWN_ROUTE_FILTER, ENRICHED_TRIPS

ZONE_VERTICES = (
    f"SELECT DISTINCT unnest([pu_zone, do_zone]) AS zone FROM {ENRICHED_TRIPS}"
)

ZONE_EDGES = f"SELECT pu_zone AS src, do_zone AS dst, count(*) AS weight FROM {ENRICHED_TRIPS} GROUP BY ALL"

LOCATION_VERTICES = """
SELECT id, bool_or(starts) AS is_origin, bool_or(NOT starts) AS is_destination
FROM (SELECT pulocationid AS id, true AS starts FROM trips
      UNION SELECT dolocationid, false FROM trips)
GROUP BY id"""

TRIP_EDGES = "SELECT pulocationid AS src, dolocationid AS dst FROM trips"

LOCATION_GRAPH_JOB = f"""
SELECT pulocationid AS src, dolocationid AS dst, count(*) AS count,
       pu_location_id, pu_borough, pu_zone, do_location_id, do_borough, do_zone
FROM {ENRICHED_TRIPS} GROUP BY ALL"""

DISTINCT_ENDPOINTS = f"SELECT DISTINCT pu_zone AS zone FROM {ENRICHED_TRIPS}"


def _build_endpoint_counts_sql(keyed_by: str, src_col: str, dst_col: str) -> str:
    return f"""
SELECT '{keyed_by}' AS keyed_by,
       (SELECT count(*) FROM (SELECT DISTINCT {src_col} FROM named)) AS origins,
       (SELECT count(*) FROM (SELECT DISTINCT {dst_col} FROM named)) AS destinations,
       (SELECT count(*) FROM (SELECT {src_col} FROM named UNION SELECT {dst_col} FROM named)) AS ends"""


ENDPOINT_COUNTS = f"""
WITH named AS {ENRICHED_TRIPS}
SELECT keyed_by, origins, destinations, origins + destinations AS bag_union, ends AS set_union
FROM ({_build_endpoint_counts_sql("id", "pulocationid", "dolocationid")}
      UNION ALL {_build_endpoint_counts_sql("zone", "pu_zone", "do_zone")})"""

GRAPH_SIZE = """
SELECT file_month AS month, vertices, count(*) AS edges,
       count(DISTINCT [pulocationid, dolocationid]) AS routes, count(*) AS trips
FROM trips JOIN (
    SELECT file_month, count(*) AS vertices
    FROM (SELECT DISTINCT file_month, unnest([pulocationid, dolocationid]) FROM trips)
    GROUP BY ALL) USING (file_month)
GROUP BY ALL"""

_KNOWN_GRAPH_CTES = f"""
edges AS (SELECT * FROM ({ZONE_EDGES}) WHERE {KNOWN_ROUTE_FILTER}),
vertices AS (SELECT DISTINCT unnest([src, dst]) AS zone FROM edges)"""

_REACHABILITY_CTE = """
reach(zone, other) AS (
    SELECT zone, zone FROM vertices
    UNION
    SELECT zone, dst FROM reach JOIN links ON src = other)"""

DOMINANT_FLOW_REGIONS = f"""
WITH RECURSIVE {_KNOWN_GRAPH_CTES},
main AS (
    SELECT src, first(dst ORDER BY weight DESC, dst) AS dst
    FROM edges WHERE src <> dst GROUP BY src),
links AS (SELECT src, dst FROM main UNION SELECT dst, src FROM main),
{_REACHABILITY_CTE}
SELECT zone, dst AS main_dst, min(other) AS region, count(*) AS region_size
FROM reach LEFT JOIN main ON src = zone GROUP BY ALL"""

ZONE_STRONG_COMPONENTS = f"""
WITH RECURSIVE {_KNOWN_GRAPH_CTES},
links AS (SELECT * FROM edges QUALIFY 20 * weight >= sum(weight) OVER (PARTITION BY src)),
{_REACHABILITY_CTE}
SELECT a.zone, min(a.other) AS component, count(*) AS component_size
FROM reach a JOIN reach b ON a.zone = b.other AND a.other = b.zone GROUP BY a.zone"""

MONTH_GRAPH_JOB = f"""
WITH january AS (FROM {ENRICHED_TRIPS} WHERE month = 1),
ends AS (
    SELECT 'id' AS keyed_by, pulocationid AS id, pu_zone AS zone, true AS leaves,
           dolocationid::VARCHAR AS other
    FROM january
    UNION ALL SELECT 'id', dolocationid, do_zone, false, pulocationid::VARCHAR FROM january
    UNION ALL SELECT 'zone', NULL, pu_zone, true, do_zone FROM january
    UNION ALL SELECT 'zone', NULL, do_zone, false, pu_zone FROM january)
SELECT keyed_by, id, zone,
       count(DISTINCT [other]) FILTER (leaves) AS out_degree,
       count(DISTINCT [other]) FILTER (NOT leaves) AS in_degree,
       count(*) FILTER (leaves) AS out_trips, count(*) FILTER (NOT leaves) AS in_trips
FROM ends GROUP BY ALL"""
