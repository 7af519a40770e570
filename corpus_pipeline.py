"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Every stage handles empty input, nulls in any column,
duplicate rows and texts of any length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripflow.llm import tasks, tokenization
from tripflow.llm.mixing import mix_sources
from tripflow.llm.near_duplicates import drop_near_duplicates
from tripflow.llm.queries import learn_corpus_lexicon
from tripflow.llm.repeats import remove_repeats
from tripflow.llm.tables import read_table
from tripflow.llm.toxicity import drop_toxic
from tripflow.storage import materialize, release


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Keep null and empty texts."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Keeps the first document of each group, one copy of duplicate rows, and all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that occur in an earlier document, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null and empty texts pass through unchanged.
    """
    return remove_repeats(docs, min_bytes=50).withColumn(
        "n_chars", length("text").cast("long")
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, using the input word count as budget.

    A document sampled twice yields two identical rows. Texts with no words appear once.
    """
    # Drop the columns added by mixing. Temporarily rename input columns that collide with them.
    mixing_columns = ("epoch", "block_order")
    safe_names = [
        tasks.get_unique_column_name(docs, c) if c.lower() in mixing_columns else c
        for c in docs.columns
    ]
    return mix_sources(docs.toDF(*safe_names)).drop(*mixing_columns).toDF(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece token IDs, verified by decoding. Nulls yield no IDs."""
    return tokenization.encode(docs, verify=True).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mixing", mixed_by_source),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor only
    reruns tasks of the current stage. Each output is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with tasks.freeing_shuffles(spark):
        for _, stage in STAGES:
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into training tokens."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
