"""Convert conversations into training examples, one per assistant reply.

An example contains the conversation up to and including a reply, and its loss mask covers only
that reply's text. Each turn is serialized as

    <|im_start|>role<|im_sep|>text<|im_end|>

Roles and texts are escaped by inserting a backslash wherever `<` and `|` are separated by zero or
more backslashes. This prevents content from being mistaken for a special token and leaves all
other text unchanged. `unescape` restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tillroll.functions.text import null_to_empty
from tillroll.operators.groups import Groups

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"


def escape(text: Column) -> Column:
    """Escape sequences that could be mistaken for special tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def build_reply_examples(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    block_turns: int = 64,
) -> DataFrame:
    """Build one training example per reply from rows of `conv_id`, `turn`, `role` and `text`.

    The output has `conv_id`, `n_turns`, `is_whole` (whether the example covers the full
    conversation), `text`, and the loss mask span [`loss_start`, `loss_end`) in code points. With
    `keep_unanswered`, a conversation that does not end in a reply also produces one full-length
    example with an empty mask.

    Rows are sorted by `turn`, nulls last, with ties broken by role and then text. Duplicate rows
    are kept as separate turns. Null roles and texts are treated as empty, and texts are never
    truncated. Extra columns and rows with a null `conv_id` are ignored. Empty input produces
    empty output.

    Conversations longer than `block_turns` turns are split into blocks and expanded across tasks,
    so no task holds more than the longest example it has to write.
    """
    normalized_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    turn = struct(
        col("position").cast("int").alias("position"),
        (col("role") == target_role).alias("is_reply"),
        length(header).alias("header_chars"),
        concat(header, escape(col("text")), lit(TURN_END)).alias("written"),
    )
    numbered_df = (
        Groups.of(normalized_df, "conv_id")
        .ordered_by("unnumbered", "turn", "role", "text")
        .numbered("position")
        .with_aggregate("all_turns", count("*"))
        .rows()
        .select("conv_id", "all_turns", turn.alias("turn"))
    )

    def get_block_index(position: Column) -> Column:
        return floor((position - 1) / block_turns)

    def collect_turns(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("conv_id", "block", "all_turns")
        return grouped.agg(sort_array(collect_list("turn")).alias("turns"))

    # Replicate each turn to its own block and to all later blocks, which need it as context.
    target_blocks = sequence(
        get_block_index(col("turn.position")), get_block_index(col("all_turns"))
    )
    replicated_df = numbered_df.withColumn("block", explode(target_blocks))
    is_long = col("all_turns") > block_turns
    blocks_df = collect_turns(replicated_df.where(~is_long)).union(
        collect_turns(replicated_df.where(is_long).repartition("conv_id", "block"))
    )

    def is_example_end(turn: Column) -> Column:
        is_last = turn["position"] == col("all_turns")
        is_in_block = get_block_index(turn["position"]) == col("block")
        return is_in_block & (turn["is_reply"] | (is_last & lit(keep_unanswered)))

    reply_chars = length("written") - col("header_chars") - len(TURN_END)
    loss_end = (length("text") - len(TURN_END)).cast("long")
    return (
        blocks_df.select("*", inline(F.filter("turns", is_example_end)))
        .withColumn(
            "text", array_join(F.slice("turns.written", 1, col("position")), "")
        )
        .select(
            "conv_id",
            col("position").cast("long").alias("n_turns"),
            (col("position") == col("all_turns")).alias("is_whole"),
            "text",
            (loss_end - when(col("is_reply"), reply_chars).otherwise(0)).alias(
                "loss_start"
            ),
            loss_end.alias("loss_end"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of (`role`, `text`) structs."""

    def parse_turn(serialized: Column) -> Column:
        role = substr(
            substring_index(serialized, ROLE_END, 1), lit(len(TURN_START) + 1)
        )
        content = substring_index(serialized, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def masked_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    return unescape(substr(text, loss_start + 1, loss_end - loss_start))
