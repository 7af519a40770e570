"""Streaming jobs that incrementally update reports. ``trip_stream`` is a stream of raw trips.

State holds only aggregates, so it grows with time and zones but not with the number of trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date, trunc, window

from tripflow.functions.numbers import zero_if_null
from tripflow.operators.enrich import with_daypart, with_zone_names
from tripflow.operators.extremes import top_trips_by_measure
from tripflow.operators.leaderboards import top_zones_by_daypart
from tripflow.operators.prepare import canonical_trips
from tripflow.operators.ranking import build_descending_order, top_k
from tripflow.operators.routes import ROUTE, with_route_names
from tripflow.streaming.job import StreamJob
from tripflow.streaming.sinks import merge_sink, snapshot_sink, upsert_sink


def route_stats(trip_stream: DataFrame, zones: DataFrame, folder: str) -> StreamJob:
    """Build a job for trip count and mean fare by month and route, rewriting only changed months."""
    routes = (
        with_route_names(canonical_trips(trip_stream), zones)
        .groupBy(*ROUTE)
        .agg(count("*").alias("count"), avg("total_fare").alias("avg_fare"))
        .select("src", "dst", "count", "month", "avg_fare")
    )
    sink = upsert_sink(folder, "month", ROUTE)
    writer = routes.writeStream.outputMode("update").foreachBatch(sink)
    return StreamJob(trip_stream.sparkSession, folder, writer, routes.schema)


def build_pickup_windows_job(
    trip_stream: DataFrame,
    folder: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> StreamJob:
    """Build a job that counts pickups and passengers per location and sliding window.

    Late-arriving trips update the windows they belong to.
    """
    window_counts = (
        canonical_trips(trip_stream)
        .groupBy(window("pickup_ts", window_duration, slide_duration), "src_id")
        .agg(
            count("*").alias("pickups"),
            zero_if_null(F.sum("passenger_count")).alias("passengers"),
        )
        .select(
            col("window.start").alias("window_start"), "src_id", "pickups", "passengers"
        )
    )
    counts_with_month = window_counts.withColumn(
        "window_month", trunc(to_date("window_start"), "month")
    )
    sink = upsert_sink(folder, "window_month", ["window_start", "src_id"])
    writer = counts_with_month.writeStream.outputMode("update").foreachBatch(sink)
    return StreamJob(
        trip_stream.sparkSession,
        folder,
        writer,
        window_counts.schema,
        state_grows_with="days",
    )


def build_daypart_top_zones_job(
    trip_stream: DataFrame, zones: DataFrame, folder: str, k: int = 10
) -> StreamJob:
    """Build a job that ranks the top ``k`` zones by pickups per month and daypart.

    Counts keep accumulating in state for zones outside the top ``k``.
    """
    trips = with_zone_names(
        with_daypart(canonical_trips(trip_stream)), zones, pu_zone="src_id"
    )
    counts = trips.groupBy("month", "daypart", "pu_zone").count()
    sink = snapshot_sink(folder, lambda batch_df: top_zones_by_daypart(batch_df, k))
    writer = counts.writeStream.outputMode("complete").foreachBatch(sink)
    schema = "month int, daypart string, rank int, pu_zone string, count bigint"
    return StreamJob(trip_stream.sparkSession, folder, writer, schema)


def build_latest_delivery_pickups_job(
    trip_stream: DataFrame, zones: DataFrame, folder: str
) -> StreamJob:
    """Build a job that counts pickups per zone for each month's highest ``delivery_no`` so far.

    Deliveries are aggregated separately, so they can span batches and arrive out of order.
    """

    def filter_latest_delivery(batch_df: DataFrame) -> DataFrame:
        is_latest = col("delivery_no") == F.max("delivery_no").over(
            Window.partitionBy("month")
        )
        return batch_df.withColumn("latest", is_latest).filter("latest").drop("latest")

    trips = with_zone_names(canonical_trips(trip_stream), zones, pu_zone="src_id")
    counts = trips.groupBy("month", "delivery_no", "pu_zone").count()
    sink = snapshot_sink(folder, filter_latest_delivery)
    writer = counts.writeStream.outputMode("complete").foreachBatch(sink)
    schema = "month int, pu_zone string, count bigint, delivery_no int"
    return StreamJob(trip_stream.sparkSession, folder, writer, schema)


def build_top_trips_job(
    trip_stream: DataFrame, zones: DataFrame, folder: str, k: int = 10
) -> StreamJob:
    """Build a job that ranks each month's top ``k`` trips by 'distance' and by 'fare'.

    The overall top ``k`` can be computed from the existing rankings and each batch's top ``k``, so
    the output table is the only state needed.
    """

    def merge_top_k(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sort_order = build_descending_order("value", "pu_zone", "do_zone")
        return top_k(
            existing.unionByName(updates).drop("rank"),
            k,
            sort_order,
            ["month", "measure"],
        )

    sink = merge_sink(folder, "month", merge_top_k)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(top_trips_by_measure(batch_df, zones, k=k), batch_id)

    trips = canonical_trips(trip_stream).select(
        "month", "src_id", "dst_id", "distance", "total_fare"
    )
    schema = "month int, measure string, rank int, pu_zone string, do_zone string, value double"
    return StreamJob(
        trip_stream.sparkSession,
        folder,
        trips.writeStream.foreachBatch(write_batch),
        schema,
    )
