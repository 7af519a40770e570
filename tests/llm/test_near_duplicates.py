"""Tests for MinHash near-deduplication against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import assert_matches_sql, prose, table, words
from tests.support import assert_same_rows
from tripflow.llm import queries, queries_sql
from tripflow.llm.components import find_component_roots
from tripflow.llm.minhash import HammingIndex
from tripflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def edited(base_words, edit_count, seed):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for n in range(edit_count):
        edited_words[rng.randrange(len(base_words))] = f"edit{seed}x{n}"
    return " ".join(edited_words)


def make_edge_case_rows():
    base_words = words(120, seed=1)
    chain_words = words(400, seed=2)
    texts = [edited(base_words, 1 + n % 11, n) for n in range(150)] + [
        " ".join(base_words)
    ] * 40
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [prose(50, seed) for seed in range(10, 40)] + [
        prose(20_000, 3),
        prose(19_000, 3),
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a b c d e",
        "a b c d e f",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (7, "same id"),
        (7, "same id"),
        (None, "one"),
        (None, "all alone"),
    ]


@pytest.mark.parametrize(
    "index", [HammingIndex.for_similarity(0.8), HammingIndex(6, 8, 2)]
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 256, (500, index.symbols), np.uint8)
    # The worst case spreads the differences evenly over the chunks.
    ranks = rng.random((500, index.chunks, index.chunk_symbols)).argsort(axis=2)
    order = (ranks * index.chunks + rng.permutation(index.chunks)[:, None]).reshape(
        500, -1
    )
    for distance, should_match in (
        (index.max_distance, True),
        (index.max_distance + 1, False),
    ):
        perturbed = signatures + (order < distance).astype(np.uint8)
        assert (
            (index.keys(signatures) == index.keys(perturbed)).any(axis=1)
            == should_match
        ).all()


@pytest.mark.parametrize(("size", "block_nodes"), [(2, 8), (5, 1024)])
def test_edge_case_rows_match_brute_force(spark, size, block_nodes):
    rows = make_edge_case_rows()
    groups = near_duplicate_groups(table(spark, rows), size, block_nodes=block_nodes)
    assert_same_rows(groups, brute_force_groups(rows, size))


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATES, sample_dir)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(200)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, None),
        (5, None),
        (6, ""),
        (None, "x"),
    ]
    schema = "doc_id bigint, text string, row_key int, kept string, node int"
    docs = table(spark, [(*row, 1, "no", None) for row in rows], schema)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df, [(*row, 1, "no", None) for row in (rows[0], *rows[3:])]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
    ]
    roots = find_component_roots(table(spark, edges, "one bigint, other bigint"))
    assert_same_rows(
        roots, [(n, 0) for n in range(1, 30)] + [(n, 100) for n in range(101, 201)]
    )
