"""Monthly top-k trips by distance and total fare."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
)

from tripflow.functions.literals import lookup
from tripflow.operators.enrich import with_zone_names
from tripflow.operators.ranking import build_descending_order, top_k

# Maps each ranking measure to its source column.
MEASURES = {"distance": "distance", "fare": "total_fare"}

_BUCKETS_PER_RANK = 32


def longest_trips(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` trips by distance, reported as ``max_distance``."""
    return select_measure_report(
        top_trips_by_measure(trips, zones, {"distance": "distance"}, k), "distance"
    )


def priciest_trips(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` trips by total fare, reported as ``max_fare``."""
    return select_measure_report(
        top_trips_by_measure(trips, zones, {"fare": "total_fare"}, k), "fare"
    )


def top_trips_by_measure(
    trips: DataFrame,
    zones: DataFrame,
    measures: Mapping[str, str] = MEASURES,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` trips by ``value`` per month and ``measure``, using two shared scans.

    Duplicates are ranked separately and outliers are kept. Ties are broken by zone names, with
    nulls last.
    """
    values = map_from_arrays(lit(list(measures)), array(*measures.values()))
    candidates = _filter_top_k_candidates(trips, list(measures.values()), k).select(
        "month", "src_id", "dst_id", explode(values).alias("measure", "value")
    )
    enriched = with_zone_names(candidates, zones, pu_zone="src_id", do_zone="dst_id")
    top_trips = top_k(
        enriched,
        k,
        build_descending_order("value", "pu_zone", "do_zone"),
        ["month", "measure"],
    )
    return top_trips.select("month", "measure", "rank", "pu_zone", "do_zone", "value")


def select_measure_report(top_trips: DataFrame, measure: str) -> DataFrame:
    """Select one ``measure`` from :func:`top_trips_by_measure`, reported as ``max_<measure>``."""
    measure_rows = top_trips.filter(col("measure") == measure)
    value = col("value").alias(f"max_{measure}")
    return measure_rows.select("pu_zone", "do_zone", value, "month", "rank")


def _filter_top_k_candidates(
    trips: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Drop rows that can't be in the top ``k`` for any of ``columns``, to avoid sorting them.

    Rows are hashed into buckets. At least ``k`` rows reach the ``k``-th largest bucket maximum,
    so it is a lower bound for the top ``k``. These thresholds, one per month and column, are
    pushed down so that the Parquet scan skips most row groups. A month with a missing threshold
    keeps all its rows.
    """
    bucket = pmod(F.hash(*columns), lit(k * _BUCKETS_PER_RANK))
    maxima = trips.groupBy("month", bucket).agg(
        *(F.max(name).alias(name) for name in columns)
    )
    kth_largest = (
        get(sort_array(collect_list(name), False), k - 1).alias(name)
        for name in columns
    )
    months = maxima.groupBy("month").agg(*kth_largest).collect()
    bounded_months = [row for row in months if None not in tuple(row)]
    if not bounded_months:
        return trips
    thresholds = {
        name: {row.month: row[name] for row in bounded_months} for name in columns
    }
    has_threshold = col("month").isin([row.month for row in bounded_months])
    # Omit the month here: a predicate mixing data and partition columns wouldn't be pushed down.
    pushdown_filter = reduce(
        or_, (col(name) >= min(thresholds[name].values()) for name in columns)
    )
    exact_filter = reduce(
        or_,
        (col(name) >= lookup(thresholds[name], "month", "double") for name in columns),
    )
    candidates = trips.filter(has_threshold & pushdown_filter & exact_filter)
    if len(bounded_months) == len(months):
        return candidates
    return candidates.union(trips.filter(~has_threshold | col("month").isNull()))
