"""Extract the main text of web pages using boosted trees over DOM node features.

The model estimates the probability that each node contains main text, given that its parent does.
The page is then decoded top-down, so dropping a node also drops its entire subtree.
Extraction does not require a shuffle.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tripflow.llm import arrays, markup, tasks
from tripflow.llm.boosting import BoostedTrees
from tripflow.llm.dom import Forest
from tripflow.llm.node_features import node_features
from tripflow.llm.page_layouts import generate_layout_examples

LAYOUT_EXAMPLES = 1500

_PAGE_BYTES_AT_ONCE = 1024**2


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace a ``text`` column with the main content of each complete ``html`` page.

    The main content is the article and its title, excluding menus, site headers and footers,
    sidebars, notices, adverts, forms, scripts and reader comments. Each block or ``<br>`` ends a
    line, character references are decoded and whitespace is collapsed. ``model`` defaults to
    :func:`layout_model`.

    Each row is processed independently, regardless of length, nesting depth or malformed markup.
    Pages that are null, empty or have no article yield an empty string. Other columns pass through.
    """
    model = model or layout_model()

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(main_texts(arrays.to_strings(html), model), pa.string())

    text = tasks.apply_batched_udf(
        pages.sparkSession, extract_batch, "html", "string", _PAGE_BYTES_AT_ONCE
    )
    return tasks.repartition_if_small(pages).withColumn("text", text)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> BoostedTrees:
    """Train a custom extractor on at most ``max_pages`` rows of ``html`` and main ``text``.

    After dropping nulls and duplicates, rows are sampled by hash and combined with the built-in
    layout examples.
    """
    pairs = labelled_pages.select("html", "text").dropna().distinct()
    sampled_rows = pairs.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    return _fit_model(
        [*map(tuple, sampled_rows), *generate_layout_examples(LAYOUT_EXAMPLES)]
    )


@cache
def layout_model() -> BoostedTrees:
    """Return a deterministic model trained on pages from :mod:`~tripflow.llm.page_layouts`."""
    return _fit_model(generate_layout_examples(LAYOUT_EXAMPLES))


def main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page."""
    forest = Forest(pages)
    return forest.texts(decode_tree(forest, model.log_odds(node_features(forest))))


def decode_tree(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the nodes to keep.

    ``log_odds`` holds each node's log odds of containing main text, given that its parent does.
    A node's marginal probability is the product of the conditional probabilities along its path
    from the root. It cannot exceed that of any ancestor, so thresholding at 0.5 is always
    consistent: a comment that looks like an article is still dropped along with its section.
    """
    log_probs = -np.logaddexp(0, -log_odds)
    for level in forest.levels[1:]:
        log_probs[level] += log_probs[forest.parents[level]]
    return log_probs > np.log(0.5)


def _fit_model(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit the node classifier on pairs of HTML and main text.

    A node is labelled positive if its subtree has a block that matches a line of the main text.
    """
    forest = Forest(html for html, _ in examples)
    is_main = np.zeros(len(forest.parents), bool)
    for segments, (_, text) in zip(forest.pieces, examples):
        lines = set(filter(None, text.split("\n")))
        blocks = {}
        for block, node, raw_text, _ in segments:
            blocks.setdefault((block, node), []).append(raw_text)
        for (_, node), parts in blocks.items():
            is_main[node] |= markup.plain("".join(parts)) in lines
    contains_main = forest.below(is_main) > 0
    train_mask = contains_main[forest.parents] | (forest.depths == 0)
    return BoostedTrees.fit(
        node_features(forest)[:, train_mask], contains_main[train_mask]
    )
