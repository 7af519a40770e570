"""Schemas and reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or dataset with at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
