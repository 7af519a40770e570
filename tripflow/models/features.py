"""Feature engineering for trip clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_samp, struct

from tripflow.functions import clock

# Clustering features, in vector order. Ids and codes are treated as unscaled numeric values.
FEATURES = (
    "passenger_count",
    "distance",
    "rate_code_id",
    "src_id",
    "dst_id",
    "payment_type",
    "fare",
    "extra",
    "mta_tax",
    "tip",
    "toll",
    "total_fare",
    "month",
    "pu_hour",
)
FEATURES_WITHOUT_HOUR = FEATURES[:-1]


def trip_features(trips: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble ``columns`` into a ``features`` array, dropping trips where any of them is null.

    ``pyspark.ml.functions.array_to_vector`` turns the array into input for any MLlib estimator.
    """
    not_null_filter = " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    return (
        trips.withColumn("pu_hour", clock.hour_of_day("pickup_ts"))
        .filter(not_null_filter)
        .withColumn("features", array(*columns).cast("array<double>"))
    )


def standardise_columns(
    df: DataFrame, columns: Sequence[str], prefix: str = "z_"
) -> DataFrame:
    """Add each column's z-score, using the sample standard deviation; 0 for constant columns."""
    # Detect constant columns by range, since rounding can give them a tiny nonzero deviation.
    stats = df.agg(
        *(
            struct(avg(name), stddev_samp(name), F.max(name) > F.min(name))
            for name in columns
        )
    )
    z_scores = {
        prefix + name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, stats.first())
    }
    return df.withColumns(z_scores)
