"""Convert chat logs to training text using only built-in Spark functions.

Services often log a snapshot of the conversation after every turn. Training on every snapshot would
duplicate the early turns, so conversations that are a prefix of another one are dropped.

Conversations are processed in blocks of consecutive turn numbers, so per-conversation windows see
only one count and one hash per block. Shared prefixes are deduplicated by hash before the anti join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factwatch.errors import ParameterError

# Two independent 64-bit hashes form a 128-bit hash of a sequence of turns.
_HASH_COLUMNS = ("lane_a", "lane_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `before_role`, role, `after_role`, text, `after_text`."""

    before_role: str
    after_role: str
    after_text: str
    trained_role: str = "assistant"


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
PLAIN = ChatTemplate("### ", ":\n", "\n\n")


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 4096
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer conversation.

    `turns_df` needs `conv_id`, `turn`, `role` and `text`; other columns are ignored. The result has
    `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`: the end-exclusive code
    point spans of the trained role's messages, including the end marker. Conversations with more
    than `turns_per_part` turns are split into parts numbered from 0 instead of being truncated.

    Conversations are deduplicated on roles and text only, keeping the smallest `conv_id` and the
    count in `n_copies`. Duplicate rows count once. Null turn numbers sort first, and ties are
    broken by role, then text. A null role becomes `unknown`, null text becomes an empty string, and
    rows with a null `conv_id` are dropped. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ParameterError("a part must hold at least one turn")
    numbered_df = _number_turns(turns_df, turns_per_part)
    deduped_df = numbered_df.join(
        _find_maximal_conversations(_compute_prefix_hashes(numbered_df)), "conv_id"
    )
    return _render(deduped_df, template, turns_per_part)


def _number_turns(turns_df: DataFrame, block_size: int) -> DataFrame:
    """Deduplicate turns and add `block`, a 1-based `position` and `final_position`."""
    turns_df = (
        turns_df.filter(col("conv_id").isNotNull())
        .select(
            "conv_id",
            "turn",
            coalesce("role", lit("unknown")).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )
        .distinct()
        .withColumn("block", greatest(floor(col("turn") / block_size), lit(0)))
    )
    conv_window = Window.partitionBy("conv_id")
    blocks_df = turns_df.groupBy("conv_id", "block").count()
    blocks_df = blocks_df.select(
        "conv_id",
        "block",
        (F.sum("count").over(conv_window.orderBy("block")) - col("count")).alias(
            "turns_before"
        ),
        F.sum("count").over(conv_window).alias("final_position"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    position = col("turns_before") + row_number().over(block_window)
    return turns_df.join(blocks_df, ["conv_id", "block"]).withColumn(
        "position", position
    )


def _compute_prefix_hashes(numbered_df: DataFrame) -> DataFrame:
    """Compute the rolling hash of the conversation prefix that ends at each turn.

    It is the XOR of per-turn hashes of position, role and text, so it can be combined across blocks.
    """
    hash_inputs = ("position", length("role"), "role", "text")
    hashed_df = numbered_df.select(
        "conv_id",
        "block",
        "position",
        (col("position") == col("final_position")).alias("is_final"),
        *(xxhash64(lit(c), *hash_inputs).alias(c) for c in _HASH_COLUMNS),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    block_window = Window.partitionBy("conv_id", "block").orderBy("position")

    def cumulative_xor(hash_col: str, window: Window, seed_col: str) -> Column:
        return bit_xor(hash_col).over(window).bitwiseXOR(col(seed_col))

    blocks_df = hashed_df.groupBy("conv_id", "block").agg(
        *(bit_xor(c).alias(c) for c in _HASH_COLUMNS)
    )
    block_prefixes_df = blocks_df.select(
        "conv_id",
        "block",
        *(
            cumulative_xor(c, conv_window, c).alias(f"{c}_before")
            for c in _HASH_COLUMNS
        ),
    )
    return hashed_df.join(block_prefixes_df, ["conv_id", "block"]).withColumns(
        {c: cumulative_xor(c, block_window, f"{c}_before") for c in _HASH_COLUMNS}
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for distinct conversations that are not a prefix of another."""
    join_keys = ["position", *_HASH_COLUMNS]
    conversations_df = (
        prefixes_df.filter("is_final")
        .groupBy(join_keys)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes_df = (
        prefixes_df.filter(~col("is_final")).select(join_keys).distinct()
    )
    return conversations_df.join(proper_prefixes_df, join_keys, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    end_offset = F.sum(length(header) + length(body)).over(part_window)
    span = struct((col("end") - length(body)).alias("start"), "end")
    turn = struct(
        "position",
        concat(header, body).alias("written"),
        when(col("role") == template.trained_role, span).alias("span"),
    )
    return (
        turns_df.withColumn("part", floor((col("position") - 1) / turns_per_part))
        .withColumn("end", end_offset)
        .groupBy("conv_id", "part", "n_copies")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            concat_ws("", "turns.written").alias("text"),
            array_compact("turns.span").alias("trained_spans"),
        )
    )
