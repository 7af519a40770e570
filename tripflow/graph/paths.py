"""Cheapest chains of rides between zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tripflow.graph.trip_graph import get_endpoint_zones
from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)


def cheapest_connections(legs: DataFrame) -> DataFrame:
    """For each pair that ``legs`` (``src``, ``dst``, positive ``cents``) connect, the best chain.

    Returns ``best_cents``, the fewest ``legs`` at that price and the ``direct_cents`` if any.
    Every pass doubles the length of the chains that are solved: a longer best chain begins with a
    best chain of exactly the current length, so only those are extended. Extensions are reduced
    to one per pair inside the task that makes them.
    """
    legs = materialize(legs.select("src", "dst", "cents"))
    # Price and length share one number, which adds and compares both and stays a hash aggregate.
    radix = 2 * get_endpoint_zones(legs).count() + 2
    cost = col("cost")
    tasks = legs.sparkSession.sparkContext.defaultParallelism

    best = legs.select("src", "dst", (col("cents") * radix + 1).alias("cost"))
    length = 1
    while True:
        heads = best.filter(cost % radix == length).toDF("src", "via", "head")
        longer = (
            heads.repartition(tasks, "src")
            .join(broadcast_if_small(best.withColumnRenamed("src", "via")), "via")
            .filter(col("src") != col("dst"))
            .select("src", "dst", col("head") + cost)
        )
        length, superseded = 2 * length, best
        best, chains = materialize_with_metrics(
            best.union(longer).groupBy("src", "dst").agg(F.min(cost).alias("cost")),
            extendable=count_if(cost % radix == length),
        )
        release(superseded)
        if not chains["extendable"]:
            break

    return best.join(legs, ["src", "dst"], "left").select(
        "src",
        "dst",
        expr(f"cost div {radix}").alias("best_cents"),
        (cost % radix).cast("int").alias("legs"),
        col("cents").alias("direct_cents"),
    )
