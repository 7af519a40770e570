"""Streaming jobs that write trip-level records. ``trip_stream`` is a stream of raw trips."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.functions.digests import DIGEST_COLUMNS, with_digest
from tripflow.operators.enrich import with_daypart, with_zones
from tripflow.operators.prepare import canonical_trips
from tripflow.schema import RAW_COLUMNS
from tripflow.shipping import ship_library
from tripflow.streaming.job import StreamJob, table_path
from tripflow.streaming.sinks import append_sink


def build_trip_enrichment_job(
    trip_stream: DataFrame, zones: DataFrame, folder: str
) -> StreamJob:
    """Build a job that appends each trip once, with zones and daypart, partitioned by month."""
    enriched_trips = with_daypart(
        with_zones(canonical_trips(trip_stream), zones)
    ).select(
        "month",
        "pickup_ts",
        "dropoff_ts",
        "pu_borough",
        "pu_zone",
        "do_borough",
        "do_zone",
        "daypart",
        "distance",
        "total_fare",
    )
    partitioned_writer = enriched_trips.writeStream.partitionBy("month")
    writer = partitioned_writer.format("parquet").option("path", table_path(folder))
    return StreamJob(
        trip_stream.sparkSession,
        folder,
        writer,
        enriched_trips.schema,
        writes_partitions=True,
    )


def build_trip_deduplication_job(trip_stream: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each record's first occurrence and drops duplicates, however late.

    The state stores only a digest of each record. Records are deduplicated locally before the
    shuffle, so a hot key (say, a third of the input) doesn't overload the task holding its state.
    """
    ship_library(trip_stream.sparkSession)
    hashed_trips = with_digest(trip_stream.select(*RAW_COLUMNS), RAW_COLUMNS)
    locally_deduplicated = hashed_trips.mapInArrow(
        _deduplicate_within_batches, hashed_trips.schema
    )
    new_records = locally_deduplicated.dropDuplicates(list(DIGEST_COLUMNS)).drop(
        *DIGEST_COLUMNS
    )
    writer = new_records.writeStream.foreachBatch(append_sink(folder))
    return StreamJob(
        trip_stream.sparkSession,
        folder,
        writer,
        new_records.schema,
        state_grows_with="trips",
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_digests = pa.table(batch.select(DIGEST_COLUMNS)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_rows = indexed_digests.group_by(
            list(DIGEST_COLUMNS), use_threads=False
        ).aggregate([("row", "min")])
        yield batch.take(first_rows["row_min"].combine_chunks())
