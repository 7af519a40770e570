"""Tests for I-Match fingerprints."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import left, lit

from tests.llm.corpus import prose, table, words
from tests.support import assert_same_rows
from tripflow.llm.fingerprints import IMatch, fingerprint_similarity

TEXTS = [f"The {prose(150, seed)}, the end{seed}." for seed in range(300)]


@pytest.fixture(scope="module")
def imatch(spark):
    return IMatch.fit(table(spark, [*enumerate(TEXTS), (None, None), (None, "")]))


def compute_similarities(spark, imatch, pairs):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = imatch.with_fingerprints(pairs_df, a="a", b="b")
    return [
        value
        for _, value in sorted(
            fingerprints_df.select("n", fingerprint_similarity("a", "b")).collect()
        )
    ]


def test_first_digest_hashes_sorted_terms_in_idf_range(spark, imatch):
    terms_by_doc = [
        {word.lower().strip(",.") for word in text.split()} for text in TEXTS
    ]
    doc_freqs = Counter(term for doc_terms in terms_by_doc for term in doc_terms)
    lexicon = {
        term
        for term, freq in doc_freqs.items()
        if freq > 1 and math.log(302 / freq) >= math.log(5)
    }
    assert len(imatch.lexicon.value) == len(lexicon)
    for row in imatch.with_fingerprints(table(spark, list(enumerate(TEXTS)))).collect():
        hashes = sorted(
            xxhash.xxh3_64_intdigest(term.encode())
            for term in terms_by_doc[row.doc_id] & lexicon
        )
        assert row.fingerprint[:16] == xxhash.xxh3_64_hexdigest(
            np.array(hashes, np.uint64)
        )


def test_similarity_decreases_with_edit_size(spark, imatch):
    def make_edited_pair(seed, count):
        return prose(150, seed), " ".join(
            words(150 - count, seed) + words(count, seed + 100)
        )

    pairs = [
        make_edited_pair(seed, count) for count in (0, 3, 38, 150) for seed in range(30)
    ]
    identical, small_edit, large_edit, unrelated = np.reshape(
        compute_similarities(spark, imatch, pairs), (4, 30)
    )
    assert (identical == 1).all()
    assert (
        small_edit.mean() > 2 * large_edit.mean() and large_edit.min() > unrelated.max()
    )


def test_ignores_word_order_case_common_words_and_typos(spark, imatch):
    noisy_text = " ".join(reversed(TEXTS[0].upper().split())) + " the qqqzzz"
    pairs = [
        (TEXTS[0], noisy_text),
        (TEXTS[0], f"{TEXTS[0]} " * 2000),
        (None, ""),
        ("qqq", "zzz"),
    ]
    assert compute_similarities(spark, imatch, pairs) == [1, 1, 1, 0]


@pytest.mark.parametrize(
    "exact, near", [(150, 0), (0, 150), (300, 300), (2700, 0), (0, 1200)]
)
def test_heavily_duplicated_text_remains_similar_to_its_variants(spark, exact, near):
    base_words = words(150, 1000)
    replacements = words(near + 1, 1001)
    base_text = " ".join(base_words)
    quarter_replaced = " ".join(base_words[:112] + words(38, 1002))
    variants = [
        " ".join([*base_words[: n % 150], word, *base_words[n % 150 + 1 :]])
        for n, word in enumerate(replacements)
    ]
    imatch = IMatch.fit(
        table(spark, list(enumerate(TEXTS + [base_text] * exact + variants[1:])))
    )
    pairs = [
        (base_text, other)
        for other in (f"The {base_text}", variants[0], quarter_replaced, TEXTS[0])
    ]
    common_word_sim, one_word_sim, quarter_sim, unrelated_sim = compute_similarities(
        spark, imatch, pairs
    )
    assert one_word_sim > 0.7 and quarter_sim > 0.05 > unrelated_sim
    # With enough duplicates that lack "the", its document frequency falls below the 20% cutoff.
    assert common_word_sim == 1 or exact + near >= 4 * len(TEXTS)


def test_handles_empty_input_and_column_name_collision(spark):
    empty_model = IMatch.fit(table(spark, []))
    assert empty_model.with_fingerprints(table(spark, [])).collect() == []
    docs = table(spark, [(1, "a b"), (1, "a b")]).withColumn("fingerprint", lit(0))
    first, second = empty_model.with_fingerprints(docs).collect()
    assert first == second and len(first) == 3 and isinstance(first.fingerprint, str)


def test_join_fallback_for_large_lexicon_matches_broadcast(spark, imatch):
    rows = [*enumerate(TEXTS), (None, None), (None, "")]
    join_model = IMatch.fit(table(spark, rows), broadcast_terms=10)
    assert join_model.lexicon.count() == len(imatch.lexicon.value)
    docs = table(
        spark, [*rows, rows[0], (7, "qqq zzz"), (8, prose(50_000))]
    ).withColumns({"start": left("text", lit(200)), "key": lit(1), "terms": lit(2)})
    for input_df in (docs, docs.limit(0)):
        result_df, expected_df = (
            model.with_fingerprints(input_df, text="start", fingerprint="text")
            for model in (join_model, imatch)
        )
        assert result_df.columns == expected_df.columns
        assert_same_rows(result_df, expected_df)
