"""Tests for suffix-array deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, table
from tests.support import assert_same_rows
from tripflow.llm import queries
from tripflow.llm.repeats import find_repeats, remove_repeats
from tripflow.llm.suffixes import sort_suffixes

PASSAGE = prose(60, seed=99)


def brute_force_remove_repeats(rows, min_bytes=50):
    ranked_texts = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    earliest_rank = {}
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - min_bytes + 1):
            earliest_rank.setdefault(data[start : start + min_bytes], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if earliest_rank[data[start : start + min_bytes]] < rank:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_edge_case_rows():
    rng = random.Random(1)
    texts = [
        f"{prose(rng.randrange(30), n)} {PASSAGE[n % 7 :]} {prose(9, -n)}"
        for n in range(60)
    ]
    texts += [
        PASSAGE[:49],
        PASSAGE[:50],
        PASSAGE[1:51],
        PASSAGE[25:50],
        PASSAGE[50:75],
        None,
        "",
    ]
    texts += [
        "a" * 5000,
        "a" * 49,
        "b" + "a" * 70,
        "ab" * 900,
        "\0" * 60,
        "\0" * 55 + "x",
        "é" * 40,
    ]
    texts += [
        prose(40, 500) * 3,
        prose(40, 500)[30:] * 4,
        prose(30_000, 501),
        prose(30_000, 501)[9:],
    ]
    texts += ["".join(rng.choices("ab", (9, 1), k=300)) for _ in range(30)]
    rng.shuffle(texts)
    duplicate = prose(20, 600)
    return [
        *enumerate(texts, -5),
        (900, duplicate),
        (900, duplicate),
        (900, duplicate + "!"),
        (None, duplicate),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=120), st.integers(8, 40))
def test_suffixes_are_sorted_and_bucketed_up_to_depth(values, depth):
    data = bytes(values)
    suffixes, bucket_pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = sorted(data[start : start + depth] for start in range(len(data)))
    assert [data[start : start + depth] for start in suffixes] == prefixes
    assert list(bucket_pointers) == [
        prefixes.index(data[n : n + depth]) for n in range(len(data))
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 20_000, "common_anchor": 4},
        {"min_bytes": 8},
        {"min_bytes": 131},
    ],
)
def test_edge_case_rows_match_brute_force(spark, options):
    rows = make_edge_case_rows()
    result_df = find_repeats(table(spark, rows), **options)
    assert_same_rows(
        result_df, brute_force_remove_repeats(rows, options.get("min_bytes", 50))
    )


def test_many_duplicate_rows_match_brute_force(spark):
    rows = [
        (1, PASSAGE[:80]),
        *[(2, PASSAGE)] * 40,
        (None, PASSAGE),
        (3, None),
        (None, None),
    ]
    assert_same_rows(
        find_repeats(table(spark, rows), shard_bytes=4000),
        brute_force_remove_repeats(rows),
    )


def test_query_hashes_deduplicated_text(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force_remove_repeats(
            [(d["doc_id"], d["text"]) for d in docs]
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # The accented letters differ only in their second UTF-8 byte.
    texts = [f"{PASSAGE}é", f"new {PASSAGE}è end", PASSAGE, None, ""]
    rows = [(n, text, "s", 7, None) for n, text in enumerate(texts)]
    docs = table(
        spark, rows, "doc_id int, text string, shard string, n_bytes int, `a.b` int"
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df, [rows[0], (1, "new è end", "s", 7, None), rows[3], rows[4]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(table(spark, [])).collect() == []
