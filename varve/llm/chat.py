"""Deduplicate chat logs and render the longest version of each conversation as training text.

Logging the full conversation on every request produces many snapshots, each a prefix of the next.
A rolling hash identifies every prefix of every conversation, so a single anti-join removes these
snapshots without pairwise comparisons. Only built-in DataFrame functions are used.

The input has one row per turn: `conv_id`, an integer `turn`, `role` and `text`. Only the relative
order of turn numbers matters. Duplicate rows count once, null turn numbers sort first, and ties
are broken by role and then by the MD5 of the text. A null role becomes "unknown", and a null text
becomes an empty string. Rows with a null `conv_id` are dropped. Texts are never truncated, other
columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from varve.llm.documents import sanitise_text
from varve.llm.sharing import store
from varve.operators.joins import lookup_join, anti_join
from varve.operators.ordering import with_row_number

TURNS_PER_PART = 1024
TURN_ORDER = ("turn", "role", "digest")
HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the role the model is trained on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate()


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the lowest id of duplicates.

    To bound row size, each conversation is split into rows of at most `turns_per_part` turns:

        conv_id, part: the conversation and zero-based part index. Concatenating the parts in order
            gives the full text.
        n_turns, n_copies: the number of turns in this part, and of copies of the full conversation.
        text: the rendered turns.
        trained_spans: zero-based `start` and `stop` code point offsets of each trained turn's text.
    """
    turns = _prepare_turns(conversations)
    part = expr(f"(position - 1) DIV {turns_per_part}")
    numbered_turns = with_row_number(
        turns.drop("text").distinct(),
        TURN_ORDER,
        "position",
        by=["conv_id"],
        size="n_turns",
    ).withColumn("part", part)
    prefixes = store(_prefix_hashes(numbered_turns))
    parts = prefixes.select("conv_id", "part").distinct()
    deduplicated_parts = lookup_join(
        parts, _find_maximal_conversations(prefixes), "conv_id", how="inner"
    )

    # Few turns overflow the first part. Materialise them so Spark sees that and broadcasts them.
    overflow_turns = store(numbered_turns.where("part > 0").select(_turn_id(), "part"))
    turns_with_part = lookup_join(
        turns.select("*", _turn_id()), overflow_turns, "turn_id"
    ).fillna(0, ["part"])
    grouped_turns = turns_with_part.groupBy("conv_id", "part").agg(
        sort_array(collect_set(struct(*TURN_ORDER, "text"))).alias("turns")
    )
    rendered_turns = transform("turns", lambda turn: _render_turn(turn, template))
    return grouped_turns.join(deduplicated_parts, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(rendered_turns, "").alias("text"),
        _loss_spans(col("turns"), template).alias("trained_spans"),
    )


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.where(isnotnull("conv_id")).select(
        "conv_id",
        col("turn").cast("bigint"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        sanitise_text("text").alias("text"),
    )
    return turns.withColumn("digest", unhex(md5("text")))


def _turn_id() -> Column:
    return struct("conv_id", *TURN_ORDER).alias("turn_id")


def _prefix_hashes(numbered_turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn, and flag `is_last`.

    The rolling hash is a cumulative XOR of the hashes of each turn and its position. XOR is
    associative, so long conversations are hashed in parallel blocks, and each block is then
    combined with the hash of the preceding blocks.
    """
    turn_hashes = numbered_turns.select(
        "conv_id",
        "part",
        "position",
        expr(f"position DIV {TURNS_PER_PART}").alias("block"),
        (col("position") == col("n_turns")).alias("is_last"),
        *(
            xxhash64(lit(name), "position", "role", "digest").alias(name)
            for name in HASH_COLUMNS
        ),
    )
    block_hashes = turn_hashes.groupBy("conv_id", "block").agg(
        *(bit_xor(h).alias(h) for h in HASH_COLUMNS)
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_hashes = block_hashes.select(
        "conv_id",
        "block",
        *(
            bit_xor(h)
            .over(conversation_window)
            .bitwiseXOR(col(h))
            .alias(f"carried_{h}")
            for h in HASH_COLUMNS
        ),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("position")
    return turn_hashes.join(preceding_hashes, ["conv_id", "block"]).select(
        "conv_id",
        "part",
        "is_last",
        *(
            bit_xor(h).over(block_window).bitwiseXOR(col(f"carried_{h}")).alias(h)
            for h in HASH_COLUMNS
        ),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for each distinct conversation that no other one extends."""
    distinct_conversations = (
        prefixes.where("is_last")
        .groupBy(*HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    return anti_join(
        distinct_conversations, prefixes.where("NOT is_last"), *HASH_COLUMNS
    ).drop(*HASH_COLUMNS)


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = concat(lit(template.before_role), turn["role"], lit(template.before_text))
    return concat(header, turn["text"], lit(template.after_text))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(_render_turn(turn, template))
        stop = end - len(template.after_text)
        span = struct((stop - length(turn["text"])).alias("start"), stop.alias("stop"))
        is_trained_role = turn["role"] == template.trained_role
        spans = when(is_trained_role, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate(turns, initial_state, accumulate_spans)["spans"]
