"""Mix sources by temperature sampling: smooth their token shares, then sample each one's budget.

A source's weight is its token share raised to an exponent between 0 (uniform weights) and 1 (the
natural distribution). Its token budget is filled by full passes over its documents plus one partial
pass. For the partial pass, documents are hashed into blocks, the blocks are permuted, and only the
block where the budget runs out is sampled per document. This avoids shuffling the texts or sorting
an entire source.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    rint,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripflow.llm import tasks
from tripflow.storage import broadcast_if_small, materialize, release

BLOCK_DOCUMENTS = 2048

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixingTarget:
    """Constraints on the sampling exponent. ``max_passes`` takes precedence over ``entropy``.

    ``entropy`` is the minimum entropy of the weights, as a fraction of that of uniform weights.
    If None, the weights are made as uniform as ``max_passes`` allows. ``max_passes`` caps how often
    any source is repeated. ``budget`` is the number of tokens to sample, by default the input total.
    """

    entropy: float | None = 0.95
    max_passes: float | None = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= (self.entropy or 0) <= 1 or (self.budget or 0) < 0:
            raise ValueError(
                "The entropy must be from 0 to 1, and the budget not negative."
            )

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Bisect for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens."""
        if not len(sizes):
            return 1.0
        budget = sizes @ source_counts if self.budget is None else self.budget

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ source_counts)

        def meets_min_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return entropy >= self.entropy * np.log(source_counts.sum()) - 1e-12

        def is_within_max_passes(exponent: float) -> bool:
            return (
                budget * compute_weights(exponent) / sizes
            ).max() <= self.max_passes * (1 + 1e-12)

        target_exponent = (
            0.0 if self.entropy is None else _bisect(meets_min_entropy, 0.0, 1.0)
        )
        if self.max_passes is None:
            return target_exponent
        if not is_within_max_passes(1.0):
            raise ValueError("No mix can draw this budget within max_passes.")
        return _bisect(is_within_max_passes, 1.0, target_exponent)


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` satisfying ``predicate``, which ``feasible`` must do."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        middle = (feasible + target) / 2
        feasible, target = (middle, target) if predicate(middle) else (feasible, middle)
    return feasible


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a token count estimate before tokenization."""
    return regexp_count(text, lit(r"\S+"))


def compute_source_weights(
    docs: DataFrame, target: MixingTarget = MixingTarget(), tokens: Column | None = None
) -> DataFrame:
    """Compute ``documents``, ``tokens``, ``exponent``, ``weight`` and ``budget`` per ``source``.

    ``tokens`` is the per-document token count and defaults to :func:`word_count`. Documents with
    no tokens are excluded. A null source is treated as its own source.
    """
    totals = materialize(
        _count_tokens(docs, tokens)
        .groupBy("source")
        .agg(count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    )
    # Safe to collect for any number of sources: T tokens allow at most sqrt(2 T) distinct sizes.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = target.exponent(sizes, source_counts)
    total_budget = float(
        sizes @ source_counts if target.budget is None else target.budget
    )
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ source_counts)
    budget = rint(weight * total_budget).cast("long")
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    target: MixingTarget = MixingTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per document for each zero-based ``epoch`` in which it is sampled.

    Each source meets its budget from :func:`compute_source_weights` to within half a document.
    Ordering by ``block_order`` interleaves the sources by block, with a new permutation per epoch.
    Sampling depends on ``seed``, ``doc_id`` and ``text``, and is independent of row order.

    Documents with no tokens, such as null and empty texts, use no budget and appear once. Long
    texts are never split. Null ids and sources are treated as regular values, and rows with the
    same source, id and text are sampled together. Other columns pass through unless their names
    collide with an output column.
    """
    token_count = coalesce(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    has_tokens = col("text").rlike(r"\S") if tokens is None else token_count > 0
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    hashed_docs = materialize(
        docs.select("source", doc_hash.alias("lot"), token_count.alias("tokens"))
    )
    weights = compute_source_weights(hashed_docs, target, col("tokens"))
    plans = materialize(
        _build_sampling_plan(
            hashed_docs.filter(col("tokens") > 0), weights, seed, block_documents
        )
    )
    release(hashed_docs)

    plan_col_name = tasks.get_unique_column_name(docs, "draw")
    plan = col(plan_col_name)
    plan_structs = broadcast_if_small(plans).select(
        struct(*plans.columns).alias(plan_col_name)
    )
    block = pmod(doc_hash, coalesce(plan["blocks"], lit(1)))
    sort_key = _document_sort_key(_block_order(seed, plan["passes"], block), doc_hash)
    in_partial_pass = coalesce(sort_key <= plan["last"], lit(False)).cast("long")
    epochs = when(has_tokens, plan["passes"] + in_partial_pass).otherwise(1).cast("int")
    return (
        docs.join(plan_structs, col("source").eqNullSafe(plan["source"]), "left")
        .withColumn("epoch", explode(when(epochs > 0, sequence(lit(0), epochs - 1))))
        .withColumn("block_order", _block_order(seed, col("epoch"), block))
        .drop(plan_col_name)
    )


def _count_tokens(docs: DataFrame, tokens: Column | None) -> DataFrame:
    token_count = (word_count() if tokens is None else tokens).cast("long")
    return docs.select("source", token_count.alias("tokens")).filter(col("tokens") > 0)


def _block_order(seed: int, epoch: Column, block: Column) -> Column:
    return xxhash64(lit(seed), "source", epoch.cast("long"), block)


def _document_sort_key(block_order: Column, doc_hash: Column) -> Column:
    """Build the key that orders a document within a pass over its source."""
    return struct(block_order.alias("block_order"), doc_hash.alias("lot"))


def _build_sampling_plan(
    hashed_docs: DataFrame, weights: DataFrame, seed: int, block_documents: int
) -> DataFrame:
    """Compute each source's ``blocks``, full ``passes`` and partial-pass cutoff key (``last``)."""
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    plans = weights.select(
        join_key,
        ceil(col("documents") / block_documents).alias("blocks"),
        expr("budget div tokens").alias("passes"),
        (col("budget") % col("tokens")).alias("rest"),
    )
    block_order = _block_order(seed, col("passes"), pmod("lot", "blocks"))
    docs_with_order = (
        hashed_docs.select("*", join_key)
        .join(broadcast_if_small(plans), "key")
        .withColumn("order", block_order)
    )

    token_count = col("tokens")
    remaining_budget = col("left")
    blocks = docs_with_order.groupBy("key", "order", "rest").agg(
        F.sum(token_count).alias("tokens")
    )
    preceding_tokens = (
        F.sum(token_count).over(Window.partitionBy("key").orderBy("order"))
        - token_count
    )
    boundary_blocks = (
        blocks.withColumn("left", col("rest") - preceding_tokens)
        .filter((remaining_budget > 0) & (remaining_budget <= token_count))
        .select("key", "order", "left")
    )
    boundary_docs = docs_with_order.join(boundary_blocks, ["key", "order"]).groupBy(
        "key", "order", "left", "lot"
    )
    cumulative_tokens = F.sum(token_count).over(
        Window.partitionBy("key").orderBy("lot")
    )
    # Sample a document if the budget covers at least half of it. A null hash sorts before them all.
    sampled_hash = when(
        2 * cumulative_tokens - token_count <= 2 * remaining_budget, col("lot")
    )
    cutoffs = (
        boundary_docs.agg(F.sum(token_count).alias("tokens"))
        .select("key", _document_sort_key(col("order"), sampled_hash).alias("place"))
        .groupBy("key")
        .agg(F.max("place").alias("last"))
    )
    return plans.join(cutoffs, "key", "left").select(
        "key.source", "blocks", "passes", "last"
    )
