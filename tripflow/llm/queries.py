"""Queries that run the corpus operators on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tripflow.llm import mixing, neighbours, tokenization
from tripflow.llm.lexicon_learning import learn_lexicon
from tripflow.llm.main_text import extract_main_text
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.repeats import find_repeats
from tripflow.llm.tables import read_table
from tripflow.llm.toxicity import INSULTS, Lexicon, score_toxicity


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def learn_corpus_lexicon(spark: SparkSession, corpus_dir: str) -> Lexicon:
    """Learn a weighted lexicon from the training labels, seeded with common insults."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return learn_lexicon(
        read_table(spark, corpus_dir, "documents"), train_labels, seeds=INSULTS
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, learn_corpus_lexicon(spark, corpus_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_words",
        "n_matches",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents linked by a word-bigram Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words=2
    )


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return tokenization.encode(docs, verify=True).drop("text")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's deduplication statistics and the SHA-256 of its remaining bytes.

    Passages of at least 50 bytes that also occur in an earlier document are removed.
    """
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Resample documents so that no source dominates, with at most four epochs per source."""
    return mixing.mix_sources(read_table(spark, corpus_dir, "documents"))


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )
