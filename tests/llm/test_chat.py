"""Tests for chat formatting and prefix deduplication of snapshots, using synthetic turns."""

import random

from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import collect_sorted_rows
from varve.llm.chat import ChatTemplate, format_chats

PLAIN_TEMPLATE = ChatTemplate(before_role="[", before_text="]", after_text=";")


def create_chats_df(spark, turns):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(turns, schema).coalesce(2))


def build_turn_rows(chats):
    return [
        (conv_id, 3 * n + conv_id % 2, role, text)
        for conv_id, chat in enumerate(chats)
        for n, (role, text) in enumerate(chat)
    ]


def test_prefix_deduplication_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(200)]
    prefixes = [chat[:length] for chat in chats for length in range(len(chat))]
    turns = build_turn_rows(chats)
    rng.shuffle(turns)

    formatted_df = format_chats(
        create_chats_df(spark, turns + turns[:50]), PLAIN_TEMPLATE
    )
    assert collect_sorted_rows(
        formatted_df, "conv_id", "n_turns", "n_copies", "text"
    ) == [
        (
            conv_id,
            len(chat),
            chats.count(chat),
            "".join(f"[{role}]{text};" for role, text in chat),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id and chat not in prefixes
    ]


def test_splits_long_conversation_without_losing_turns(spark, as_if_large):
    long_chat = [("user", f"turn {n}") for n in range(2500)]
    divergent_chat = [("user", "another start"), *long_chat[1:2100]]
    formatted_df = format_chats(
        create_chats_df(
            spark,
            build_turn_rows(
                [long_chat[:2100], long_chat, long_chat[:1024], divergent_chat]
            ),
        ),
        PLAIN_TEMPLATE,
    )
    parts = collect_sorted_rows(formatted_df, "conv_id", "part", "n_turns", "text")
    assert {conv_id for conv_id, *_ in parts} == {1, 3}
    assert max(n_turns for _, _, n_turns, _ in parts) <= 1024
    full_text = "".join(text for conv_id, _, _, text in parts if conv_id == 1)
    assert full_text == "".join(f"[user]{text};" for _, text in long_chat)


def test_splits_turns_with_same_turn_number_into_parts(spark):
    turns = [(1, turn, "user", str(n)) for turn in (None, 0) for n in range(125)]
    formatted_df = format_chats(
        create_chats_df(spark, turns * 2), PLAIN_TEMPLATE, turns_per_part=100
    )
    assert collect_sorted_rows(formatted_df, "part", "n_turns") == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]


def test_orders_nulls_and_ties_deterministically(spark):
    turns = [(1, None, "user", "first"), (1, 0, None, None), (1, 1, "user", "b")]
    turns += [
        (1, 1, "assistant", "a"),
        (None, 0, "user", "lost"),
        (2, -5, "user", LONG_TEXT),
    ]
    assert collect_sorted_rows(
        format_chats(create_chats_df(spark, turns), PLAIN_TEMPLATE),
        "conv_id",
        "part",
        "text",
    ) == [
        (1, 0, "[user]first;[unknown];[assistant]a;[user]b;"),
        (2, 0, f"[user]{LONG_TEXT};"),
    ]


def test_trained_spans_cover_assistant_responses(spark):
    chat = [
        ("system", "😀"),
        ("user", "hi"),
        ("assistant", "héllo"),
        ("assistant", "x"),
    ]
    (row,) = format_chats(create_chats_df(spark, build_turn_rows([chat]))).collect()
    assert row.text.startswith(
        "<|im_start|>system\n😀<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
    )
    assert [row.text[start:stop] for start, stop in row.trained_spans] == ["héllo", "x"]


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(create_chats_df(spark, [])).count() == 0
