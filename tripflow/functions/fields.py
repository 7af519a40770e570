"""Strict type parsing for CSV fields.

Spark's casts are permissive: they accept ``NaN``, ``1e3``, a date without a time, or a leading tab.
Each field is therefore validated against a regex for its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

_INTEGER = r"^[+-]?[0-9]+\z"

# Required text format for each data type. Year 0000 is not a valid calendar year.
FIELD_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z",
    "timestamp_ntz": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def parse_field(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return nullif(text, lit(""))
    return when(
        (text != "") & text.rlike(FIELD_PATTERNS[data_type]), text.try_cast(data_type)
    )
