"""Numeric precision and column headers for published reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.functions.numbers import round_to_significant_digits, volume_tier
from tripflow.operators.routes import top_routes

_TRIP_ENDS = {"pu_zone": "Pick Up Zone", "do_zone": "Drop Off Zone"}

# Ordered mapping, per published dataset, from columns to the headers that charts and tables expect.
HEADERS = {
    "routes": {
        name: name for name in ("src", "dst", "count", "month", "avg_fare", "cat")
    },
    "zones": {"pu_zone": "PUZone", "month": "month", "count": "count"},
    "dayparts": {
        "daypart": "PUHour",
        "pu_zone": "PUZone",
        "month": "month",
        "count": "count",
    },
    "longest": {**_TRIP_ENDS, "max_distance": "Distance", "month": "month"},
    "priciest": {**_TRIP_ENDS, "max_fare": "Total Fare", "month": "month"},
    "clusters": {
        "prediction": "cluster",
        "avg_fare": "Mean Fare",
        "avg_distance": "Mean Distance",
        "avg_passenger": "Mean passenger count",
        "avg_tip": "Mean tip amount",
        "var_fare": "Variance Fare",
        "var_distance": "Variance Distance",
        "var_passenger": "Variance passenger count",
        "var_tip": "Variance tip amount",
    },
}


def apply_report_headers(report: DataFrame, dataset: str) -> DataFrame:
    """Select the columns published for ``dataset`` and rename them to their report headers."""
    return report.select(*HEADERS[dataset]).toDF(*HEADERS[dataset].values())


def round_to_published_precision(report: DataFrame, *columns: str) -> DataFrame:
    """Round ``columns`` to ten significant digits."""
    return report.withColumns(
        {name: round_to_significant_digits(name) for name in columns}
    )


def published_routes(routes: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` known routes per month, with rounded mean fare and volume tier ``cat``."""
    busiest = round_to_published_precision(top_routes(routes, k), "avg_fare")
    return busiest.withColumn("cat", volume_tier(col("count")))
