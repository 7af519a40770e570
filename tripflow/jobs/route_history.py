"""Incrementally update the saved route report as months are added and corrected."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripflow.functions.literals import lookup
from tripflow.operators.deliveries import filter_deliveries, get_latest_deliveries
from tripflow.operators.prepare import canonical_trips
from tripflow.operators.routes import route_stats
from tripflow.sources.tables import read_or_empty, replace_partitions

log = logging.getLogger(__name__)

_ROUTE_HISTORY_SCHEMA = (
    "src string, dst string, count bigint, month int, avg_fare double, delivery_no int"
)


@dataclass(frozen=True)
class RouteHistory:
    """The route report in ``folder``, partitioned by month, with each month's ``delivery_no``."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the saved report."""
        return read_or_empty(self.spark, self._path, _ROUTE_HISTORY_SCHEMA)

    def load_trips(self, trips: DataFrame, zones: DataFrame) -> None:
        """Save route statistics for ``trips``, skipping months already replaced by a delivery."""
        delivered_months = list(get_latest_deliveries(self.read(), "month"))
        report = route_stats(trips.filter(~col("month").isin(delivered_months)), zones)
        self._save(report.withColumn("delivery_no", lit(None).cast("int")))

    def merge(self, deliveries: DataFrame, zones: DataFrame) -> dict[int, int]:
        """Overwrite each month for which ``deliveries`` has a newer delivery than the saved one.

        Other partitions are untouched. Returns the delivery number for each updated month.
        """
        saved_deliveries = get_latest_deliveries(self.read(), "month")
        updates = {
            month: delivery_no
            for month, delivery_no in get_latest_deliveries(deliveries).items()
            if month not in saved_deliveries or delivery_no > saved_deliveries[month]
        }
        if updates:
            report = route_stats(
                canonical_trips(filter_deliveries(deliveries, updates)), zones
            )
            self._save(
                report.withColumn("delivery_no", lookup(updates, "month", "int"))
            )
        log.info("Merged deliveries by month: %s", updates)
        return updates

    @property
    def _path(self) -> str:
        return f"{self.folder}/route_history"

    def _save(self, report: DataFrame) -> None:
        replace_partitions(report.hint("rebalance", "month"), self._path)
