"""Build a curated trip table from raw trips and deliveries, and account for every rejected row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, trunc, when

from tripflow.concurrency import run_concurrently
from tripflow.functions.numbers import zero_if_null
from tripflow.operators.curation import with_outcomes
from tripflow.sources.tables import read_or_empty
from tripflow.storage import materialize_with_metrics, next_version_path, release


def curate_trips(raw: DataFrame, deliveries: DataFrame, output: str) -> DataFrame:
    """Write valid ``trips`` partitioned by pickup month, the ``quarantine`` and a ``summary``.

    Each run writes a new numbered version under ``output`` and leaves earlier ones unchanged, so
    reruns neither duplicate rows nor affect readers. The summary is written last, after the output
    row count is reconciled with the input, and marks the version as complete.

    Returns the summary: row count, ``charged`` and ``credited`` per file month, pickup month and
    outcome.
    """
    spark = raw.sparkSession
    version_path = next_version_path(raw.sparkSession, output)
    pickup_month = trunc(to_date("tpep_pickup_datetime"), "month")
    classified = with_outcomes(raw, deliveries).withColumn("pickup_month", pickup_month)
    valid = classified.filter(col("outcome") == "kept").drop("outcome")
    rejected = classified.filter(col("outcome") != "kept")
    *_, input_count = run_concurrently(
        spark,
        [
            lambda: valid.write.parquet(
                f"{version_path}/trips", partitionBy="pickup_month"
            ),
            lambda: rejected.write.parquet(f"{version_path}/quarantine"),
            lambda: raw.count() + deliveries.count(),
        ],
    )

    total = col("total_amount")
    summary, metrics = materialize_with_metrics(
        read_or_empty(spark, f"{version_path}/trips", valid.schema)
        .withColumn("outcome", lit("kept"))
        .unionByName(
            read_or_empty(spark, f"{version_path}/quarantine", rejected.schema)
        )
        .groupBy(col("file_month").alias("month"), "pickup_month", "outcome")
        .agg(
            count("*").alias("row_count"),
            zero_if_null(F.sum(when(total > 0, total))).alias("charged"),
            zero_if_null(F.sum(when(total < 0, total))).alias("credited"),
        ),
        rows=zero_if_null(F.sum("row_count")),
    )
    if metrics["rows"] != input_count:
        raise ValueError(
            f"{version_path} holds {metrics['rows']} rows, but {input_count} were filed."
        )
    summary.write.parquet(f"{version_path}/summary")
    release(summary)
    return read_or_empty(spark, f"{version_path}/summary", summary.schema)
