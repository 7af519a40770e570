"""Batch and streaming access to the Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow import schema, storage
from tripflow.operators.prepare import canonical_trips

# Input limit per micro-batch, to bound reprocessing on restart. The excess goes to later batches.
BATCH_BYTES = 64 * 1024**3

# Subdirectory of the data directory that stores every merged version of the zone lookup.
ZONE_VERSIONS = "zone_editions"


@dataclass(frozen=True)
class TripData:
    """A directory of ``<table>.parquet`` files or datasets. Only accessed tables need to exist."""

    spark: SparkSession
    folder: str

    @property
    def raw_trips(self) -> DataFrame:
        """One row per recorded trip: the raw columns and ``file_month``."""
        return self._read("trips", schema.TRIPS)

    @property
    def trips(self) -> DataFrame:
        """Trips with canonical column names."""
        return canonical_trips(self.raw_trips)

    @property
    def deliveries(self) -> DataFrame:
        """Raw trips for new and corrected months, with the source-assigned ``delivery_no``."""
        return self._read("trip_deliveries", schema.TRIP_DELIVERIES)

    @property
    def zones(self) -> DataFrame:
        """The zone lookup, one row per location ID."""
        return self.spark.read.schema(schema.ZONES).parquet(self.zones_path)

    @property
    def zones_path(self) -> str:
        """Path to the lookup table, or its latest complete version after an interrupted merge."""
        spark = self.spark
        table_path = self._path("zones")
        if storage.is_complete(spark, table_path):
            return table_path
        versions_desc = reversed(
            storage.list_versions(spark, f"{self.folder}/{ZONE_VERSIONS}")
        )
        return next(
            (path for path in versions_desc if storage.is_complete(spark, path)),
            table_path,
        )

    @property
    def trip_lines(self) -> DataFrame:
        """Trip CSV files as numbered lines of text."""
        return self._read("trip_lines", schema.TRIP_LINES)

    @property
    def zone_lines(self) -> DataFrame:
        """A zone lookup CSV file as numbered lines of text."""
        return self._read("zone_lines", schema.ZONE_LINES)

    @property
    def arriving_trips(self) -> DataFrame:
        """:attr:`raw_trips` as a streaming DataFrame."""
        return stream_files(self.spark, self._path("trips"), schema.TRIPS)

    @property
    def arriving_deliveries(self) -> DataFrame:
        """:attr:`deliveries` as a streaming DataFrame."""
        return stream_files(
            self.spark, self._path("trip_deliveries"), schema.TRIP_DELIVERIES
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, table_schema: str) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self._path(table))


def stream_files(
    spark: SparkSession, path: str, table_schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly added Parquet files from ``path``."""
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    # By default Spark ignores new files more than a week older than the latest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )
    return reader.schema(table_schema).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, table_schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it doesn't exist."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], table_schema).limit(0)
    read_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.read.schema(read_schema).parquet(path).select(*read_schema.names)


def replace_partitions(
    rows: DataFrame, path: str, partition: str | list[str] = "month"
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition)
