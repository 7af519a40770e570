"""Run a streaming query with its checkpoint and output table stored in one folder."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from threading import Lock, Thread
from typing import Any, Literal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripflow.sources.tables import read_or_empty

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file has its own buffers. At this limit, a task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 40

# Prevents jobs that start concurrently from seeing each other's config overrides.
_start_lock = Lock()

# One session entry per running job that relies on the _MAX_FILE_WRITERS_KEY override.
_unsorted_write_sessions: list[SparkSession] = []


def table_path(folder: str) -> str:
    """Return the path of the Parquet output table for the job in ``folder``."""
    return f"{folder}/table"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from the checkpoint in ``folder``.

    Jobs do not set a watermark: trips arrive months late and some timestamps are decades in the
    future, so any watermark would drop rows. ``state_grows_with`` selects the state store. State
    that grows with days or trips uses RocksDB, unless the session already configures a provider.

    The first run in a folder permanently fixes the number of ``state_partitions``. It defaults to
    the session's ``spark.sql.shuffle.partitions``, regardless of the number of available cores.

    With ``writes_partitions``, tasks keep one file open per output partition to avoid buffering and
    sorting all their rows. The job enables this by setting the session's
    ``spark.sql.maxConcurrentOutputFileWriters`` while it runs, unless it is already set.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    columns: StructType | str
    state_grows_with: Literal["months", "days", "trips"] = "months"
    writes_partitions: bool = False

    def start(
        self, interval: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query in the background, polling for new files every ``interval``."""
        with self._sink_settings() as settings:
            query = self._start(state_partitions, processingTime=interval)
            if self.writes_partitions:
                Thread(
                    target=_restore_conf_on_termination,
                    args=(query, settings.pop_all()),
                    daemon=True,
                ).start()
        return query

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available files, stop the query, and return :meth:`result`."""
        with self._sink_settings():
            query = self._start(state_partitions, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Read the current contents of the output table."""
        return read_or_empty(self.spark, table_path(self.folder), self.columns)

    def _start(self, state_partitions: int | None, **trigger: Any) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        # A query copies the session config on start, so the overrides can be reverted immediately.
        with _start_lock, _override_conf(
            self.spark, self._state_settings(state_partitions)
        ):
            return writer.trigger(**trigger).start()

    def _state_settings(self, state_partitions: int | None) -> dict[str, str]:
        conf, settings = self.spark.conf, {}
        if self.state_grows_with != "months" and not conf.get(
            _STATE_STORE_PROVIDER_KEY, None
        ):
            settings = {
                _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
                _TRACK_STATE_ROWS_KEY: "false",
            }
        if state_partitions is not None:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
        return settings

    def _sink_settings(self) -> ExitStack:
        # Unlike the query, the file sink reads the caller's session config on every batch.
        settings = ExitStack()
        if self.writes_partitions:
            settings.enter_context(_unsorted_writes(self.spark))
        return settings


def _restore_conf_on_termination(query: StreamingQuery, settings: ExitStack) -> None:
    # Suppress failures here; the caller can still retrieve the exception from the query.
    with settings, suppress(StreamingQueryException):
        query.awaitTermination()


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    with _start_lock:
        should_override = (
            spark in _unsorted_write_sessions
            or spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
        )
        if should_override:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, _MAX_OPEN_FILES)
            _unsorted_write_sessions.append(spark)
    try:
        yield
    finally:
        if should_override:
            with _start_lock:
                _unsorted_write_sessions.remove(spark)
                if spark not in _unsorted_write_sessions:
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
