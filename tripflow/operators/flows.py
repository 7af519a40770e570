"""Zone-to-zone flow matrices and their marginal totals, for chord diagrams.

Inputs are route tables with one row per ``month``, ``src`` and ``dst``, with both zone names
non-null. The size of the zone lookup bounds the number of zones per month, and therefore every
window and array here, regardless of the trip count.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    least,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from tripflow.functions.numbers import volume_tier, zero_if_null

End = Literal["src", "dst"]
_SIDES = {"src": 0, "dst": 1}


def vertex_index(ranked_routes: DataFrame) -> DataFrame:
    """Index each month's zones from 0 by first appearance in the ranking, origins first."""
    return flow_vertices(ranked_routes).select("month", "zone", "vertex_index")


def vertex_tier(ranked_routes: DataFrame) -> DataFrame:
    """Return the tier of each zone's last-ranked inbound route as ``cat``, null if it has none."""
    return flow_vertices(ranked_routes).select("month", "zone", "cat")


def flow_vertices(ranked_routes: DataFrame) -> DataFrame:
    """Return :func:`vertex_index`, :func:`vertex_tier` and the count that determines the tier."""
    last_inbound = max_by("count", when(_is_end("dst"), col("rank")))
    index = row_number().over(Window.partitionBy("month").orderBy("first_seen")) - 1
    tier = volume_tier(col("last_in_count"))
    return (
        _ends(ranked_routes)
        .groupBy("month", "zone")
        .agg(
            F.min(_appearance_order()).alias("first_seen"),
            last_inbound.alias("last_in_count"),
        )
        .select(
            "month",
            "zone",
            index.alias("vertex_index"),
            "last_in_count",
            tier.alias("cat"),
        )
    )


def flow_matrix(ranked_routes: DataFrame, rows: End = "dst") -> DataFrame:
    """Build monthly zero-filled square matrices in long format, in :func:`vertex_index` order."""
    columns = _opposite_end(rows)
    return (
        _matrix_rows(ranked_routes, rows, _appearance_order())
        .select("*", posexplode("axis").alias("col_index", columns))
        .withColumn("count", _get_cell_value(col(columns)))
        .select("month", "row_index", "col_index", rows, columns, "count")
    )


def wide_flow_matrix(routes: DataFrame, rows: End = "src") -> DataFrame:
    """Build monthly square matrices with one ``flows`` array per zone, ordered by zone name."""
    valid_routes = routes.filter(col("src").isNotNull() & col("dst").isNotNull())
    return _matrix_rows(valid_routes, rows, col("zone")).select(
        "month", rows, "row_index", transform("axis", _get_cell_value).alias("flows")
    )


def flow_totals(routes: DataFrame) -> DataFrame:
    """Return each zone's total ``inflow`` and ``outflow`` per month. A self-loop counts in both."""
    inflow, outflow = (_sum_where(_is_end(endpoint)) for endpoint in ("dst", "src"))
    by_zone = _ends(routes).groupBy("month", "zone")
    return by_zone.agg(inflow.alias("inflow"), outflow.alias("outflow"))


def reciprocal_flows(routes: DataFrame) -> DataFrame:
    """Combine both directions of each zone pair into one row, with the busier direction's origin.

    ``zone_a`` is the name that sorts first and is used as ``heavy_src`` on ties. A self-loop
    counts once, as ``a_to_b``.
    """
    is_forward = col("src") <= col("dst")
    a_to_b, b_to_a = col("a_to_b"), col("b_to_a")
    zone_pair = [
        least("src", "dst").alias("zone_a"),
        greatest("src", "dst").alias("zone_b"),
    ]
    return (
        routes.groupBy("month", *zone_pair)
        .agg(
            _sum_where(is_forward).alias("a_to_b"),
            _sum_where(~is_forward).alias("b_to_a"),
        )
        .withColumn("total", a_to_b + b_to_a)
        .withColumn(
            "heavy_src", when(a_to_b >= b_to_a, col("zone_a")).otherwise(col("zone_b"))
        )
    )


def _matrix_rows(routes: DataFrame, rows: End, order: Column) -> DataFrame:
    """Return a row per month and zone with a sparse ``cells`` map and the month's zone ``axis``."""
    cell = when(_is_end(rows), struct(_opposite_end(rows), "count"))
    month_window = Window.partitionBy("month").orderBy("place")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _ends(routes)
        .groupBy("month", "zone")
        .agg(
            F.min(order).alias("place"),
            map_from_entries(collect_list(cell)).alias("cells"),
        )
        .select(
            "month",
            col("zone").alias(rows),
            "cells",
            (row_number().over(month_window) - 1).alias("row_index"),
            collect_list("zone").over(full_window).alias("axis"),
        )
    )


def _get_cell_value(zone: Column) -> Column:
    return zero_if_null(try_element_at("cells", zone))


def _ends(routes: DataFrame) -> DataFrame:
    """Explode each route into one row per endpoint, adding ``side`` and ``zone``."""
    return routes.select("*", posexplode(array(*_SIDES)).alias("side", "zone"))


def _is_end(endpoint: End) -> Column:
    return col("side") == _SIDES[endpoint]


def _opposite_end(endpoint: End) -> End:
    return "src" if endpoint == "dst" else "dst"


def _appearance_order() -> Column:
    return col("rank") * len(_SIDES) + col("side")


def _sum_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
