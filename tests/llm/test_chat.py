"""Tests for reply trees and chat formatting. All conversations here are synthetic."""

import random

from pyspark.sql.functions import col

from shelfclock.llm.chat_template import (
    CLOSE,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from shelfclock.llm.reply_trees import select_best_paths, turns_to_messages
from tests.llm.corpus import table
from tests.support.compare import assert_rows
from tests.support.plans import get_query_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_paths_match_reference_tree_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(25):
        paths, scores = {0: [0]}, [float(rng.randint(0, 3)) for _ in range(conv_id + 1)]
        for message_id in range(1, conv_id + 1):
            paths[message_id] = paths[
                rng.randrange(max(0, message_id - 3), message_id)
            ] + [message_id]
        parents = {message_id: [None, *path][-2] for message_id, path in paths.items()}
        rows += [
            (conv_id, message_id, parent_id, scores[message_id])
            for message_id, parent_id in parents.items()
        ]
        ranked = sorted(
            (-sum(scores[node] for node in path) / len(path), -len(path), leaf)
            for leaf, path in paths.items()
            if leaf not in parents.values()
        )
        for branch, (neg_score, _, leaf) in enumerate(ranked[:2], 1):
            expected += [
                (conv_id, branch, -neg_score, *step) for step in enumerate(paths[leaf])
            ]
    result = select_best_paths(table(spark, rows, MESSAGES_SCHEMA), branches=2)
    assert_rows(result.drop("role", "text"), expected)
    assert "WindowGroupLimit" in get_query_plan(result)


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    rows = [
        (1, 5, 99, None, None, None),
        (1, 6, 5, 1.0, "user", "a"),
        (1, 6, 5, 4.0, "user", "b"),
    ]
    rows += [
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 2),
        (2, 4, 4),
        (None, 1, None),
        (3, None, None),
    ]
    result = select_best_paths(
        table(spark, [*rows, (4, 1, None, float("nan"))], MESSAGES_SCHEMA)
    )
    orphan = (1, 1, 2.0, 0, 5, "", "")
    reply = (1, 1, 2.0, 1, 6, "user", "b")
    assert_rows(result, [orphan, reply, (4, 1, 0.0, 0, 1, "", "")])


def test_turns_round_trip_and_loss_mask_covers_assistant_text(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "<",
        "/turn>",
        CLOSE,
        ": ",
        ":",
        " ",
        "\n",
        "\r",
        "$1",
        "é😀",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            n // 4,
            n,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(600)
    ]
    long_answer = -1, 1, "assistant", "long " * 200_000
    rows += [(-1, 0, None, None), long_answer, long_answer, (-1, None, "a", "")]
    formatted = format_conversations(
        turns_to_messages(table(spark, rows[::-1], TURNS_SCHEMA))
    )
    text = col("text")
    actual = formatted.select(
        "conv_id",
        "text",
        parse_turns(text),
        extract_masked_texts(text, col("loss_mask")),
    ).collect()
    assert len(actual) == 151 and "Python" not in get_query_plan(formatted)
    for conv_id, formatted_text, turns, masked_texts in actual:
        expected = [(row[2] or "", row[3] or "") for row in rows if row[0] == conv_id]
        assert turns == expected and masked_texts == [
            content for role, content in expected if role == "assistant"
        ]
        assert (
            formatted_text.count("###")
            == formatted_text.count("</turn>")
            == len(expected)
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(
        turns_to_messages(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
