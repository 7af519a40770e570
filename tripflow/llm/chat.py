"""Format conversations for fine-tuning, with one example per reply. Uses no Python UDFs.

An example is ``<s>`` followed by turns of the form ``<|role|>``, newline, text, ``</s>``, newline.
Control strings in a role or text are escaped with a backslash after their first character (an
extra one if any are already there), so text can't inject a turn and round-trips exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    left,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# The chat template's delimiters, plus instruction markers that common tokenizers treat as special.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Escape every control string in ``text``. Text without any is unchanged."""
    patterns = (rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS)
    return regexp_replace(text, "|".join(patterns), r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    patterns = (
        rf"(?<={re.escape(c[0])}\\)(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")


def build_prefix_examples(
    turns_df: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn, with that turn as target and earlier turns as context.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``, the
    example's ``n_turns``, its ``formatted`` text, its loss mask, and ``is_longest``, which flags
    each conversation's longest example. The mask covers the reply text: ``loss_length`` characters
    from the zero-based ``loss_start``. With ``keep_unanswered``, a conversation that doesn't end
    in a reply also produces an example with all turns and an empty mask.

    Null roles and texts are treated as empty. Rows are ordered by ``turn`` (nulls last), role and
    text, and duplicates are kept. Null ids form one conversation. Extra columns are ignored.
    Nothing is truncated, so a conversation, like its last example, must fit in a single string.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    normalized_df = turns_df.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    sort_keys = (col("turn").asc_nulls_last(), "role", "text")
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = concat(lit(ROLE_OPEN), escape(col("role")), lit(ROLE_CLOSE))
    # Escape after repartitioning to avoid shuffling both the raw and the escaped text.
    rendered_df = normalized_df.repartition("conv_id").withColumns(
        {"header": header, "body": escape(col("text"))}
    )
    turn_length = F.length("header") + F.length("body") + len(TURN_END)
    turn_offsets_df = rendered_df.select(
        "conv_id",
        row_number().over(running_window).cast("bigint").alias("n_turns"),
        (len(BEGIN) + F.sum(turn_length).over(running_window)).alias("end"),
        when(col("role") == ASSISTANT, F.length("body")).cast("bigint").alias("reply"),
        concat("header", "body", lit(TURN_END)).alias("piece"),
    )
    is_reply = col("reply").isNotNull()
    # Render each conversation once, then slice each example from it as a prefix while exploding.
    sorted_turns = sort_array(collect_list(struct("n_turns", "piece")))["piece"]
    conversations_df = turn_offsets_df.groupBy("conv_id").agg(
        concat(lit(BEGIN), array_join(sorted_turns, "")).alias("whole"),
        collect_list(struct("n_turns", "end", "reply")).alias("cuts"),
        F.max(when(is_reply | lit(keep_unanswered), col("n_turns"))).alias(
            "most_turns"
        ),
    )
    is_longest = col("n_turns") == col("most_turns")
    loss_length = coalesce("reply", lit(0))
    return (
        conversations_df.select("conv_id", "whole", "most_turns", inline("cuts"))
        .filter(is_reply | is_longest)
        .select(
            "conv_id",
            "n_turns",
            left("whole", col("end").cast("int")).alias("formatted"),
            (col("end") - len(TURN_END) - loss_length).alias("loss_start"),
            loss_length.alias("loss_length"),
            is_longest.alias("is_longest"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of unescaped ``role`` and ``text`` structs."""
    after_begin = substr(formatted, lit(len(BEGIN) + 1))
    raw_turns = F.filter(
        split(after_begin, re.escape(TURN_END)), lambda turn: turn != ""
    )

    def split_turn(turn: Column) -> Column:
        return split(substr(turn, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2)

    def to_turn_struct(parts: Column) -> Column:
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(transform(raw_turns, split_turn), to_turn_struct)


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Parse the examples and compute checksums of each conversation's inputs and training targets.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) come from parsing
    the longest example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all loss
    masks, in order, and ``formatted_chars`` is the total length of all examples.
    """
    start = col("loss_start").cast("int") + 1
    length = col("loss_length").cast("int")
    # Drop the contexts before aggregating: their total size is quadratic in conversation length.
    targets_df = examples_df.select(
        "conv_id",
        struct("n_turns", unescape(substr("formatted", start, length)).alias("text")),
        when(col("is_longest"), col("formatted")),
        F.length("formatted"),
    ).toDF("conv_id", "target", "longest", "size")
    conversations_df = targets_df.groupBy("conv_id").agg(
        parse_turns(F.max("longest")).alias("turns"),
        array_join(sort_array(collect_list("target"))["text"], "").alias("learned"),
        F.sum("size").alias("formatted_chars"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return conversations_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
