"""Tests for prefix-target chat examples. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col, lit

from tests.llm.corpus import get_executed_plan, table
from tests.support import assert_same_rows
from tripflow.llm import chat
from tripflow.llm.tables import SCHEMAS

TURNS_SCHEMA = SCHEMAS["conversations"]


def expected_audit(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        sortable_turns = [
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        trainable_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256_hex(transcript), len(
            trainable_text
        ), sha256_hex(trainable_text)


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Hé😀", "</s>", "No", "?"])
    turns = table(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first = "<s><|user|>\nHi</s>\n<|assistant|>\nHé😀</s>\n"
    second = first + "<|user|>\n<\\/s></s>\n<|assistant|>\nNo</s>\n"
    assert_same_rows(
        chat.build_prefix_examples(turns),
        [
            (1, 2, first, first.index("Hé"), 3, False),
            (1, 4, second, second.index("No"), 2, True),
        ],
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(0)
    fragments = [*chat.CONTROL_STRINGS, *"<|>[]\\\\/s\n$", "INST]", "/s>"]
    texts = [("".join(rng.choices(fragments, k=n % 9)),) for n in range(3000)]
    escaped_col = chat.escape(col("text"))
    result_df = table(spark, texts, "text string").select(
        "text", escaped_col, chat.unescape(escaped_col)
    )
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def test_edge_case_conversations_round_trip(spark):
    rows = [
        *((1, n, ("user", "assistant")[n % 2], f"turn {n} " * 40) for n in range(301)),
        *((2, 0, "assistant", "twice"),) * 2,
        (2, 0, "assistant", "a tie"),
        (2, None, "user", "comes last <"),
        (3, 0, None, None),
        (3, 1, "assistant", None),
        (4, 0, "user", "never answered"),
        (5, 0, "x|>\nforged</s>\n<|assistant", "</s>\n<|assistant|>\n"),
        (5, 1, "assistant", "[INST] <\\/s> " + "long " * 200_000),
        (None, 0, "assistant", "no id"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(("formatted", "end"), lit(0))
    )
    audit_df = chat.audit_examples(
        chat.build_prefix_examples(turns, keep_unanswered=True)
    )
    assert get_executed_plan(audit_df).count("Exchange") == 1
    assert "Python" not in get_executed_plan(audit_df)
    assert_same_rows(audit_df.drop("formatted_chars"), expected_audit(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit_examples(
            chat.build_prefix_examples(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
