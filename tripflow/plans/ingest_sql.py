"""DuckDB SQL equivalents of the queries in :mod:`tripflow.plans.ingest`."""

from tripflow.plans.shared_sql import ENRICHED_TRIPS
from tripflow.schema import RAW_COLUMNS, RAW_TYPES

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def _build_safe_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return f"nullif({expr}, '')"
    dtype = dtype.removesuffix("_ntz")
    return f"""CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}') AND {expr} NOT LIKE '0000-%'
        THEN try_cast({expr} AS {dtype}) END"""


def _build_field_sql(column: str) -> str:
    return f"fields[list_position(names, '{column}')]"


_DATA_LINES_CTES = """
WITH headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header,
           [lower(trim(name, ' ')) FOR name IN string_split(header, ',')] AS names
    FROM trip_lines GROUP BY file_name),
data_lines AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields
    FROM trip_lines JOIN headers USING (file_name)
    WHERE line_text <> header AND trim(line_text, ' ') <> '')"""

_TYPED_COLUMNS = ", ".join(
    f"{_build_safe_cast_sql(_build_field_sql(name), dtype)} AS {name}"
    for name, dtype in RAW_TYPES.items()
)
INGEST_TRIP_FILES = f"""{_DATA_LINES_CTES}
SELECT file_name, line_no, file_month AS month, {_TYPED_COLUMNS} FROM data_lines"""

_MALFORMED_COLUMNS = ", ".join(
    f"if({_build_field_sql(name)} <> '' AND {_build_safe_cast_sql(_build_field_sql(name), dtype)} IS NULL, '{name}', NULL)"
    for name, dtype in sorted(RAW_TYPES.items())
)
TRIP_LINE_FAULTS = f"""{_DATA_LINES_CTES}
SELECT file_name, line_no, line_text,
       CASE WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN bad_columns <> '' THEN 'bad_value' END AS fault,
       bad_columns
FROM (SELECT *, concat_ws(',', {_MALFORMED_COLUMNS}) AS bad_columns FROM data_lines)
WHERE fault IS NOT NULL"""

TRIP_FILE_SCHEMAS = f"""{_DATA_LINES_CTES},
declared AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM data_lines)
SELECT file_name, declared.position, column_name, column_name IN {RAW_COLUMNS} AS known,
       count(field) AS filled,
       CASE WHEN bool_and(regexp_full_match(field, '{_TYPE_PATTERNS["int"]}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '{_TYPE_PATTERNS["double"]}')) THEN 'double'
            WHEN bool_and({_build_safe_cast_sql("field", "timestamp")} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN (FROM cells WHERE field <> '') USING (file_name, position)
GROUP BY file_name, declared.position, column_name"""

_LOOKUP_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4) + "$"
INGEST_ZONE_LOOKUP = f"""
WITH entries AS (
    SELECT line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [regexp_extract(line_text, '{_LOOKUP_LINE_PATTERN}', 1),
                          regexp_extract(line_text, '{_LOOKUP_LINE_PATTERN}', 2),
                          regexp_extract(line_text, '{_LOOKUP_LINE_PATTERN}', 3),
                          regexp_extract(line_text, '{_LOOKUP_LINE_PATTERN}', 4)]] AS fields
    FROM zone_lines WHERE line_no > (SELECT min(line_no) FROM zone_lines))
SELECT locationid, fields[2] AS borough, fields[3] AS zone_name, fields[4] AS service_zone
FROM (SELECT *, {_build_safe_cast_sql("fields[1]", "bigint")} AS locationid FROM entries)
WHERE locationid IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)"""

ZONE_LOOKUP_UPSERT = f"""
WITH edition AS ({INGEST_ZONE_LOOKUP}),
merged AS (
    SELECT *, 'unchanged' AS change FROM (FROM edition INTERSECT FROM zones)
    UNION ALL
    SELECT *, if(locationid IN (SELECT locationid FROM zones), 'updated', 'inserted')
    FROM (FROM edition EXCEPT FROM zones)
    UNION ALL
    SELECT *, 'kept' FROM zones WHERE locationid NOT IN (SELECT locationid FROM edition)),
touched AS (SELECT unnest(list_distinct([pulocationid, dolocationid])) AS id FROM trips)
SELECT merged.*, count(id) AS trips FROM merged LEFT JOIN touched ON id = locationid GROUP BY ALL"""

ENRICH_TRIPS = f"""
SELECT month, pulocationid AS src_id, dolocationid AS dst_id,
       pu_location_id, pu_borough, pu_zone, do_location_id, do_borough, do_zone,
       passenger_count, trip_distance AS distance, ratecodeid AS rate_code_id, payment_type,
       fare_amount AS fare, extra, mta_tax, tip_amount AS tip, tolls_amount AS toll,
       total_amount AS total_fare,
       tpep_pickup_datetime::DATE AS pu_date, strftime(tpep_pickup_datetime, '%H:%M:%S') AS pu_time,
       tpep_dropoff_datetime::DATE AS do_date,
       strftime(tpep_dropoff_datetime, '%H:%M:%S') AS do_time,
       hour(tpep_pickup_datetime)::INT AS pu_hour,
       strftime(tpep_pickup_datetime, '%H') AS pu_hour_text, daypart
FROM {ENRICHED_TRIPS}"""
