"""Export one month's trip graph, keyed by location id and by zone name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripflow.concurrency import run_concurrently
from tripflow.graph.trip_graph import to_zone_edges, vertex_degrees, weighted_edges
from tripflow.operators.enrich import with_zone_names
from tripflow.sources.reports import ReportFolder
from tripflow.storage import materialize, release


def export_month_graph(
    trips: DataFrame, zones: DataFrame, output: str, month: int = 1
) -> DataFrame:
    """Save ``id_edges``, ``id_vertices``, ``zone_edges`` and ``zone_vertices`` as CSV.

    Returns the vertices of both graphs with their degrees and trip counts; ``keyed_by`` identifies
    the graph. Raises ``ValueError`` if a graph's saved weights don't sum to the month's trip count.
    """
    trips, folder = trips.filter(col("month") == month), ReportFolder(
        trips.sparkSession, output
    )
    id_edges = materialize(weighted_edges(trips))
    trip_count = trips.count()

    def export(keyed_by: str, edges: DataFrame) -> DataFrame:
        saved = folder.save(f"{keyed_by}_edges", edges)
        if (total_weight := saved.agg(F.sum("weight")).first()[0] or 0) != trip_count:
            raise ValueError(
                f"The {keyed_by} graph weighs {total_weight} for {trip_count} trips."
            )
        vertices = folder.save(f"{keyed_by}_vertices", vertex_degrees(saved, keyed_by))
        return vertices.select(lit(keyed_by).alias("keyed_by"), "*")

    tasks = [
        lambda: export("id", id_edges),
        lambda: export("zone", to_zone_edges(id_edges, zones)),
    ]
    id_vertices, zone_vertices = run_concurrently(folder.spark, tasks)
    release(id_edges)
    all_vertices = with_zone_names(id_vertices, zones, zone="id").unionByName(
        zone_vertices, allowMissingColumns=True
    )
    return all_vertices.select("keyed_by", "id", *zone_vertices.columns[1:])
