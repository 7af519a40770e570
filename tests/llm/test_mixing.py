"""Tests that temperature-based source mixing meets its targets and budgets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import prose, table
from tests.support import assert_same_rows
from tripflow.llm.mixing import MixingTarget, mix_sources, compute_source_weights

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
SIZES = np.array([9000.0, 900.0, 90.0, 10.0])
ONE_EACH = np.ones(4)


def expected_weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_entropy_target():
    weights = expected_weights(MixingTarget(0.8, None).exponent(SIZES, ONE_EACH))
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(0.8)
    assert MixingTarget(0.1, None).exponent(SIZES, ONE_EACH) == 1


@pytest.mark.parametrize("entropy", [None, 0.99])
def test_max_passes_takes_precedence_over_entropy_target(entropy):
    weights = expected_weights(MixingTarget(entropy, 3).exponent(SIZES, ONE_EACH))
    assert (weights * SIZES.sum() / SIZES).max() == pytest.approx(3)


def test_infeasible_budget_raises():
    with pytest.raises(ValueError, match="max_passes"):
        MixingTarget(max_passes=2, budget=20_001).exponent(SIZES, ONE_EACH)


def test_each_source_meets_budget_regardless_of_row_order(spark):
    sources = ["hot"] * 14 + ["warm"] * 4 + ["rare", None]
    rows = [(n, prose(1 + n % 23, n), sources[n % 20]) for n in range(2000)]
    docs = table(spark, rows, SOURCE_DOCS_SCHEMA)
    budgets = {row.source: row.budget for row in compute_source_weights(docs).collect()}
    mixed_rows = mix_sources(docs, block_documents=16).collect()
    assert sum(budgets.values()) == pytest.approx(
        sum(len(row[1].split()) for row in rows), abs=2
    )
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    for source, budget in budgets.items():
        sampled_words = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert abs(sampled_words - budget) <= 23 / 2
        passes = {sample_counts[n] for n, _, doc_source in rows if doc_source == source}
        assert max(passes) - min(passes) <= 1 and max(passes) <= 4
        assert (max(passes) == 1) == (source == "hot")
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    reordered_df = table(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(3)
    assert_same_rows(mix_sources(reordered_df, block_documents=16), mixed_rows)


def test_edge_case_rows_in_balanced_corpus_are_sampled_once(spark):
    long_text = prose(50_000)
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (None, long_text, None),
        (2, long_text, None),
    ]
    rows += [(3, None, "a"), (4, "", "only empty"), (5, " ", None)]
    conflicting_columns = dict.fromkeys(("draw", "tokens", "lot", "epoch"), lit(9))
    mixed_df = mix_sources(
        table(spark, rows, SOURCE_DOCS_SCHEMA).withColumns(conflicting_columns)
    )
    assert_same_rows(mixed_df.drop("block_order"), [(*row, 9, 9, 9, 0) for row in rows])


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SOURCE_DOCS_SCHEMA)).collect() == []
