"""Tests for folding chat event logs into messages and rendering them. All turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from actiontally.llm.chat import (
    EVENT_KINDS,
    TURN_END,
    TURN_START,
    ChatFormat,
    extract_loss_texts,
    parse_turns,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.running import get_physical_plan

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
EVENTS_SCHEMA = "conv_id INT, turn INT, message_id INT, seq INT, kind STRING, role STRING, text STRING"


def test_format_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, 7, "delta", None, " 😀"),
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 1, 0, 1, "message", "assistant", ""),
        (1, 1, 0, 2, "delta", None, "What?"),
        (1, 0, 0, 3, "edit", None, "Hello"),
        (1, 1, 0, 4, "regenerate", None, None),
        (1, 1, 0, 5, "delta", None, "Hi"),
        (1, 1, 0, 5, "delta", None, "Hi"),
        (1, 1, 0, 6, "rating", None, "good"),
        (1, 1, 0, 6, None, None, "noise"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
    ]
    events_df = with_conflicting_columns(table(spark, events, EVENTS_SCHEMA))
    expected = (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    )
    assert collect_sorted_rows(ChatFormat().format(events_df)) == [
        (1, 0, 2, expected, [(55, 4)])
    ]
    both_roles_format = ChatFormat(
        trained_roles=["user", "assistant"], train_on_end=True
    )
    assert both_roles_format.format(events_df).first().loss_spans == [
        (17, 15),
        (55, 14),
    ]


def test_fold_matches_sequential_replay_of_random_events(spark):
    rng = random.Random(1)
    events = []
    messages = {}
    roles = {}
    for seq in range(3000):
        key = (
            rng.choice([None, *range(30)]),
            rng.choice([None, -1, 0, 1, 900]),
            rng.randrange(3),
        )
        kind = rng.choice([*EVENT_KINDS, "delta", "delta"])
        role = rng.choice([None, None, "user", "tool"])
        text = rng.choice([None, "", f"<{seq}>"])
        events += [(*key, seq, kind, role, text)] * rng.randint(1, 2)
        roles[key] = role or roles.get(key, "")
        if kind != "delta":
            messages[key] = None if kind == "delete" else text or ""
        elif messages.setdefault(key, "") is not None:
            messages[key] += text or ""
    actual = (
        ChatFormat()
        .fold(table(spark, rng.sample(events, len(events)), EVENTS_SCHEMA))
        .collect()
    )
    expected = {
        (*key, roles[key], text) for key, text in messages.items() if text is not None
    }
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "%2B+ ",
        "é😀",
        "assistant",
        "",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_turn():
        return (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    conversations = [[generate_turn() for _ in range(5)] for _ in range(300)]
    conversations.append([("assistant", "<|é" * 400_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    chat_format = ChatFormat()
    formatted_col = col("formatted")
    parsed_df = chat_format.format(
        chat_format.as_events(table(spark, rows, TURNS_SCHEMA))
    ).select(
        "conv_id",
        formatted_col,
        parse_turns(formatted_col),
        extract_loss_texts(formatted_col, col("loss_spans")),
    )
    for conv, (_, text, turns, loss_texts) in zip(
        conversations, sorted(parsed_df.collect()), strict=True
    ):
        assert text.count("<|") == 2 * len(conv)
        assert turns == conv
        assert loss_texts == [content for role, content in conv if role == "assistant"]


def test_tied_duplicate_and_null_rows_are_preserved_as_turns(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, None, "user", "lost"), (None, 0, "user", "nowhere")]
    chat_format = ChatFormat()
    parts_df = chat_format.format(
        chat_format.as_events(
            with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
        )
    )
    assert collect_sorted_rows(
        parts_df.select("conv_id", "part", parse_turns(col("formatted")))
    ) == [
        (None, 0, [("user", "nowhere")]),
        (1, None, [("user", "lost")]),
        (1, 0, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]),
    ]


def test_long_conversation_is_split_with_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(5000).selectExpr(
        "id div 5000 AS conv_id", "id AS turn", "'user' AS role", "'x' AS text"
    )
    chat_format = ChatFormat(turns_per_part=1000)
    parts_df = chat_format.format(chat_format.as_events(turns_df))
    plan = get_physical_plan(parts_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert collect_sorted_rows(parts_df.select("part", "n_turns")) == [
        (part, 1000) for part in range(5)
    ]


def test_empty_event_log_returns_no_conversations(spark):
    assert ChatFormat().format(table(spark, [], EVENTS_SCHEMA)).collect() == []
