"""Explicit input table schemas, which avoid the extra scan needed for schema inference."""

# Raw trip file columns, as recorded by the taxi meter.
RAW_TYPES = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}
RAW_COLUMNS = tuple(RAW_TYPES)

# Trips have no primary key. Records that match on these columns are treated as the same ride.
RIDE = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid")

# file_month is the month label of the source file. It is never derived from a timestamp.
TRIPS = (
    ", ".join(f"{name} {dtype}" for name, dtype in RAW_TYPES.items())
    + ", file_month int"
)
TRIP_DELIVERIES = f"{TRIPS}, delivery_no int"
TRIP_LINES = "file_name string, line_no bigint, line_text string, file_month int"

ZONES = "locationid bigint, borough string, zone_name string, service_zone string"
ZONE_TEXTS = ("borough", "zone_name", "service_zone")
ZONE_LINES = "line_no bigint, line_text string"

# The lookup's placeholder names for unknown zones. These are literal strings, not nulls.
UNKNOWN_ZONES = ("NV", "NA")
