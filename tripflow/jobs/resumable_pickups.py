"""Build the pickup report one month at a time so that an interrupted run can be resumed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.operators.demand import pickups_by_zone
from tripflow.sources.tables import read_or_empty, replace_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumablePickups:
    """Pickup counts per month and zone in ``folder``, with a commit log of completed months.

    A month is committed only after its rows are written. Uncommitted output from an interrupted
    run is ignored by :meth:`read` and overwritten by the next run.
    """

    spark: SparkSession
    folder: str

    @property
    def report_path(self) -> str:
        """Path of the report, partitioned by month."""
        return f"{self.folder}/pickups"

    def finished(self) -> DataFrame:
        """Return the commit log: each completed ``month`` and the ``run`` that committed it."""
        return read_or_empty(self.spark, self._ledger_path, "month int, run int")

    def pending(self, trips: DataFrame) -> list[int]:
        """Return the uncommitted months in ``trips``, in ascending order."""
        months = (
            trips.select("month").distinct().join(self.finished(), "month", "left_anti")
        )
        return sorted(row.month for row in months.collect())

    def run(
        self,
        trips: DataFrame,
        zones: DataFrame,
        run: int,
        max_months: int | None = None,
    ) -> list[int]:
        """Process up to ``max_months`` pending months in this ``run`` and return them."""
        months = self.pending(trips)[:max_months]
        for month in months:
            counts = pickups_by_zone(trips.filter(col("month") == month), zones)
            replace_partitions(counts, self.report_path)
            entry = self.spark.sql(
                "SELECT int(?) AS month, int(?) AS run", [month, run]
            )
            entry.write.parquet(self._ledger_path, mode="append")
            log.info("Run %d finished month %d", run, month)
        return months

    def read(self) -> DataFrame:
        """Read the counts for committed months, with the ``run`` that wrote them."""
        schema = "month int, pu_zone string, count bigint"
        return read_or_empty(self.spark, self.report_path, schema).join(
            self.finished(), "month"
        )

    @property
    def _ledger_path(self) -> str:
        return f"{self.folder}/finished_months"
