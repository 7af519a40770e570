"""Handle late-arriving and corrected monthly files.

A delivery is a full snapshot of its month, and the highest delivery number takes precedence. The
latest number for each month is collected to the driver and applied as a filter, which lets the
scan prune superseded files. A join would read them all.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tripflow.functions.literals import lookup
from tripflow.schema import RAW_COLUMNS, RIDE


def get_latest_deliveries(
    df: DataFrame, month_column: str = "file_month"
) -> dict[int, int]:
    """Return the highest ``delivery_no`` for each month that has a delivery."""
    return dict(df.groupBy(month_column).agg(F.max("delivery_no")).dropna().collect())


def filter_deliveries(deliveries: DataFrame, selected: Mapping[int, int]) -> DataFrame:
    """Filter to the deliveries in ``selected``, which maps a month to a delivery number."""
    delivery_no = col("delivery_no")
    pushdown_filter = col("file_month").isin(list(selected)) & delivery_no.isin(
        list(selected.values())
    )
    return deliveries.filter(
        pushdown_filter & (delivery_no == lookup(selected, "file_month", "int"))
    )


def delivery_diff(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count records ``unchanged``, ``removed`` and ``added`` per delivered month and pickup id.

    Records are matched on all raw columns and duplicates are counted, so an edited trip appears
    as one removal and one addition.
    """
    corrected_counts, new_month_counts = _compare_record_counts(raw, deliveries)
    unchanged = least("old", "new")
    return (
        corrected_counts.union(new_month_counts)
        .groupBy("month", col("pulocationid").alias("src_id"))
        .agg(
            F.sum(unchanged).alias("unchanged"),
            F.sum(col("old") - unchanged).alias("removed"),
            F.sum(col("new") - unchanged).alias("added"),
        )
    )


def delivery_edits(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the ``edited`` records per corrected month and raw column.

    A ride is keyed by its pickup and dropoff times and locations, using null-safe equality.
    Duplicates are counted: removed occurrences of one record are paired with added occurrences of
    another as edits. If a ride has several distinct records removed or added, the pairing is
    ambiguous and its edits are reported under a null ``column_name``.
    """
    corrected_counts, _ = _compare_record_counts(raw, deliveries)
    net_removed = col("old") - col("new")
    is_removed = net_removed > 0
    is_added = net_removed < 0
    non_key_columns = [name for name in RAW_COLUMNS if name not in RIDE]
    before, after = col("before"), col("after")
    changed = [
        when(~before[name].eqNullSafe(after[name]), name) for name in non_key_columns
    ]
    changed_column = explode_outer(when(col("paired"), array_compact(array(*changed))))
    return (
        corrected_counts.filter(is_removed | is_added)
        .groupBy("month", *RIDE)
        .agg(
            max_by(struct(*non_key_columns), is_removed).alias("before"),
            max_by(struct(*non_key_columns), is_added).alias("after"),
            least(
                *(
                    F.sum(greatest(delta, lit(0)))
                    for delta in (net_removed, -net_removed)
                )
            ).alias("edits"),
            (count("*") == 2).alias("paired"),
        )
        .filter(col("edits") > 0)
        .select("month", "edits", changed_column.alias("column_name"))
        .groupBy("month", "column_name")
        .agg(F.sum("edits").alias("edited"))
    )


def _compare_record_counts(
    raw: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return records with ``old`` and ``new`` counts, split into corrected months and new months.

    Only corrected months are shuffled, in a single aggregation that combines duplicates map-side.
    """
    month = col("file_month")
    latest_by_month = get_latest_deliveries(deliveries)
    existing = raw.filter(month.isin(list(latest_by_month)))
    delivered = filter_deliveries(deliveries, latest_by_month)
    is_correction = month.isin(
        [row.file_month for row in existing.select(month).distinct().collect()]
    )

    def with_counts(df: DataFrame, old: int, new: int) -> DataFrame:
        count_columns = lit(old).alias("old"), lit(new).alias("new")
        return df.select(month.alias("month"), *RAW_COLUMNS, *count_columns)

    corrected_counts = (
        with_counts(existing, old=1, new=0)
        .union(with_counts(delivered.filter(is_correction), old=0, new=1))
        .groupBy("month", *RAW_COLUMNS)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    return corrected_counts, with_counts(delivered.filter(~is_correction), old=0, new=1)
