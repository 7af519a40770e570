"""Ingest trip files and zone lookup updates into tables, and quarantine invalid input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripflow import storage
from tripflow.functions.digests import DIGEST_COLUMNS, with_digest
from tripflow.operators.lookup import upsert_zones
from tripflow.operators.quality import clean_route_stats, implausible_trips
from tripflow.schema import RAW_COLUMNS, TRIP_DELIVERIES, ZONES
from tripflow.sources.lines import Paths
from tripflow.sources.tables import (
    ZONE_VERSIONS,
    TripData,
    read_or_empty,
    replace_partitions,
)
from tripflow.sources.trip_files import (
    find_malformed_lines,
    parse_trip_lines,
    read_trips,
)
from tripflow.sources.zone_files import read_zones


def ingest_files(
    spark: SparkSession, trip_files: Mapping[int, Paths], zone_file: str, output: str
) -> DataFrame:
    """Load each month's CSV files and merge the lookup file into the data folder ``output``."""
    zone_updates = read_zones(spark, zone_file)
    trips = store_trips(read_trips(spark, trip_files), output)
    zones = read_or_empty(spark, TripData(spark, output).zones_path, ZONES)
    merge_zone_lookup(zones, zone_updates, output)
    return trips


def ingest_trips(lines: DataFrame, output: str) -> DataFrame:
    """Parse numbered lines into typed trips and write them with :func:`store_trips`."""
    return store_trips(parse_trip_lines(lines), output)


def store_trips(raw: DataFrame, output: str) -> DataFrame:
    """Add the months in ``raw`` to the trips table under ``output`` and return the table.

    Month partitions are write-once, because streaming readers would treat rewritten files as new
    trips. A rerun skips existing months and raises ``ValueError`` if it would change one. Use
    :func:`store_delivery` to load a corrected month.
    """
    return _write_missing_partitions(raw, f"{output}/trips.parquet", ["file_month"])


def store_delivery(raw: DataFrame, delivery_no: int, output: str) -> DataFrame:
    """Add new or corrected months to the deliveries table under ``output`` and return the table.

    As in :func:`store_trips`, each month partition of a delivery is write-once.
    """
    path = f"{output}/trip_deliveries.parquet"
    _write_missing_partitions(
        raw.withColumn("delivery_no", lit(delivery_no)),
        path,
        ["delivery_no", "file_month"],
    )
    return read_or_empty(raw.sparkSession, path, TRIP_DELIVERIES)


def _write_missing_partitions(
    raw: DataFrame, path: str, partition_columns: list[str]
) -> DataFrame:
    """Write new partitions after verifying that those already stored match the input."""
    spark = raw.sparkSession
    month = col("file_month")
    stored = read_or_empty(spark, path, raw.schema)

    def compute_checksums(
        trips: DataFrame, months: set[int]
    ) -> dict[tuple[int, ...], tuple]:
        hashed = with_digest(trips.filter(month.isin(months)), RAW_COLUMNS)
        sums = (F.sum(col(column).cast("decimal(20, 0)")) for column in DIGEST_COLUMNS)
        rows = (
            hashed.groupBy(*partition_columns).agg(count("*"), *sums).collect()
            if months
            else []
        )
        return {
            row[: len(partition_columns)]: row[len(partition_columns) :] for row in rows
        }

    incoming = compute_checksums(
        raw, {row.file_month for row in stored.select(month).distinct().collect()}
    )
    existing = compute_checksums(stored, {key[-1] for key in incoming})
    common_keys = incoming.keys() & existing.keys()
    if changed := sorted(
        key[-1] for key in common_keys if incoming[key] != existing[key]
    ):
        raise ValueError(
            f"Months {changed} are already in {path} with other trips. Load them as a new delivery."
        )
    replace_partitions(
        raw.filter(~month.isin({key[-1] for key in common_keys})),
        path,
        partition_columns,
    )
    return read_or_empty(spark, path, raw.schema)


def merge_zone_lookup(
    zones: DataFrame, zone_updates: DataFrame, output: str
) -> DataFrame:
    """Upsert ``zone_updates`` into ``zones``, save under ``output`` and return the changes.

    ``zones`` may be read from the table being overwritten. The merged lookup is committed as a
    durable version first. If the overwrite fails, readers and the next merge use that version.
    """
    merged = storage.materialize(upsert_zones(zones, zone_updates))
    lookup = merged.drop("change")
    lookup.write.parquet(
        storage.next_version_path(zones.sparkSession, f"{output}/{ZONE_VERSIONS}")
    )
    lookup.write.parquet(f"{output}/zones.parquet", mode="overwrite")
    return merged


def quarantine_malformed_lines(
    lines: DataFrame, output: str, quoted: bool = False
) -> DataFrame:
    """Quarantine malformed lines with their rejection reasons and return the saved rows."""
    return _write_quarantine(find_malformed_lines(lines, quoted), output, "lines")


def clean_route_report(trips: DataFrame, zones: DataFrame, output: str) -> DataFrame:
    """Quarantine implausible trips and return route statistics with and without them.

    Both steps use the same rule, so every trip is either counted as clean or quarantined.
    """
    _write_quarantine(implausible_trips(trips), output, "trips")
    return clean_route_stats(trips, zones)


def _write_quarantine(df: DataFrame, output: str, name: str) -> DataFrame:
    path = f"{output}/quarantine/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
