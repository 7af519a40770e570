"""Array literals and constant map lookups."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays, try_element_at


def array_literal(values: list[Any], data_type: str) -> Column:
    """Build a single literal of ``data_type`` from a possibly nested list.

    This avoids ``lit``, which makes a JVM call for each element.
    """
    return from_json(lit(json.dumps(values)), data_type)


def lookup(mapping: Mapping[int, Any], key_col: str, value_type: str) -> Column:
    """Look up ``key_col`` in a small ``mapping``, returning a ``value_type`` or null if absent."""
    keys = array_literal(list(mapping), "array<int>")
    values = array_literal(list(mapping.values()), f"array<{value_type}>")
    return try_element_at(map_from_arrays(keys, values), key_col)
