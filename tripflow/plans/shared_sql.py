"""DuckDB SQL fragments shared across queries."""

from tripflow.schema import RAW_COLUMNS

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)


def daypart(ts: str) -> str:
    """Build a SQL expression that maps timestamp ``ts`` to its daypart."""
    return f"""CASE WHEN hour({ts}) < 6 THEN 'midnight' WHEN hour({ts}) < 12 THEN 'morning'
        WHEN hour({ts}) < 18 THEN 'afternoon' WHEN hour({ts}) < 24 THEN 'evening' END"""


def cents(amount: str) -> str:
    """Build a SQL expression that converts ``amount`` to integer cents using decimal rounding."""
    return f"(round({amount}::VARCHAR::DECIMAL(38, 12), 2) * 100)::BIGINT"


def build_rounding_sql(value: str) -> str:
    """Build a SQL expression that rounds ``value`` to ten significant digits."""
    return f"printf('%.9e', {value})::DOUBLE"


def named(trips: str = "trips", zones: str = "zones") -> str:
    """Build a subquery enriching ``trips`` with month, daypart, and zone and borough names."""
    return f"""(
    SELECT t.*, file_month AS month, {daypart("tpep_pickup_datetime")} AS daypart,
           p.locationid AS pu_location_id, p.borough AS pu_borough, p.zone_name AS pu_zone,
           d.locationid AS do_location_id, d.borough AS do_borough, d.zone_name AS do_zone
    FROM {trips} t
    LEFT JOIN {zones} p ON p.locationid = t.pulocationid
    LEFT JOIN {zones} d ON d.locationid = t.dolocationid)"""


def build_route_stats_sql(enriched_trips: str) -> str:
    """Build the route statistics query over a subquery from :func:`named`."""
    return f"""
SELECT pu_zone AS src, do_zone AS dst, count(*) AS count, month, avg(total_amount) AS avg_fare
FROM {enriched_trips} GROUP BY ALL"""


def build_top_trips_sql(measure: str, alias: str, enriched_trips: str) -> str:
    """Build a query for each month's top ten trips by ``measure``."""
    return f"""
SELECT pu_zone, do_zone, {measure} AS {alias}, month,
       row_number() OVER (
           PARTITION BY month
           ORDER BY {measure} DESC NULLS LAST, pu_zone NULLS LAST, do_zone NULLS LAST)::INT AS rank
FROM {enriched_trips} QUALIFY rank <= 10"""


ENRICHED_TRIPS = named()
KNOWN_ROUTE_FILTER = "src NOT IN ('NV', 'NA') AND dst NOT IN ('NV', 'NA')"
LATEST_DELIVERIES = """(
    SELECT * FROM trip_deliveries
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY file_month))"""
