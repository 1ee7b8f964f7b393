"""Tests for linking quotations to their source messages. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import LONG_TEXT
from trastienda.llm.quotations import (
    link_quotations,
    extract_passages,
    parse_quote_levels,
)
from trastienda.llm.reply_trees import order_depth_first
from trastienda.operators.frames import create_local_dataframe

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_quotation_links(spark, rows: list[tuple]) -> list:
    conflicting_cols = dict.fromkeys(
        ["position", "lines", "rank", "reply_to"], F.lit("extra")
    )
    messages = create_local_dataframe(spark, rows, SCHEMA).withColumns(conflicting_cols)
    return link_quotations(messages).orderBy("conv_id", "position").collect()


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    texts = [
        "Shall we meet on Monday? The room is free.\nBring the plans",
        "On Friday, Ana wrote:\n\n> SHALL we meet\n> on monday?\n\nMonday suits me.",
        "> Bring the plans!\nWhich plans?",
        "> Ana wrote:\n> > Shall we meet on Monday? The room is free.\n> Monday suits me.\nMe too.",
        "> Nobody said this.\n> Said later.\nThey wrote:\nit down.",
        "Said later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    result = collect_quotation_links(
        spark, [*rows, (2, 0, "user", "> Monday suits me.\nElsewhere.")]
    )
    assert [
        (m.message_no, m.depth, m.reply_to, m.found_by, m.text) for m in result
    ] == [
        (1, 0, None, None, texts[0]),
        (2, 1, 1, "quote", "Monday suits me."),
        (4, 2, 2, "quote", "Me too."),
        (5, 3, 4, "turn", "They wrote:\nit down."),
        (6, 4, 5, "turn", "Said later."),
        (3, 1, 1, "quote", "Which plans?"),
        (1, 0, None, None, "Elsewhere."),
    ]
    assert [m.position for m in result] == [0, 1, 2, 3, 4, 5, 0]
    assert result[2].sources == [(1, 2), (2, 1)] and result[3].sources == []


def test_extracts_normalised_lines_and_sentences_as_passages(spark):
    def reference_passages(lines: list[str]) -> list[str]:
        sentences = re.split(r"(?<=[.!?])\s+", " ".join(lines))
        passages = (
            "".join(filter(str.isalnum, part.lower())) for part in [*lines, *sentences]
        )
        return [passage for passage in passages if passage]

    rng, rows = random.Random(5), []
    for line_ending in ["\n", "\r\n"] * 100:
        lines = ["-" + "".join(rng.choices("aBñÉ7.!?,¿ \t", k=12)) for _ in range(3)]
        rows.append((line_ending.join(lines), reference_passages(lines)))
    texts = create_local_dataframe(spark, rows, "text string, expected array<string>")
    expected_digests = F.transform("expected", lambda passage: F.xxhash64(passage))
    result = texts.select(
        extract_passages(parse_quote_levels(F.col("text")))["digest"], expected_digests
    ).collect()
    assert all(actual == expected for actual, expected in result)


def test_handles_null_empty_and_duplicate_messages(spark):
    rows = [
        (1, None, None, f"> {LONG_TEXT[-300:]}\nLast."),
        (1, 0, "user", LONG_TEXT),
        (1, 0, "user", LONG_TEXT),
        (1, 1, "user", None),
        (1, 1, "assistant", ">"),
        (None, 0, "user", "Nowhere."),
    ]
    assert [
        (m.turn, m.role, m.reply_to, m.text)
        for m in collect_quotation_links(spark, rows)
    ] == [
        (0, "user", None, LONG_TEXT),
        (1, "assistant", 1, ""),
        (1, "user", 2, ""),
        (None, None, 1, "Last."),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_quotation_links(spark, []) == []


def test_keeps_distinct_messages_with_same_turn_and_role_in_deterministic_order(spark):
    rows = [(1, 0, "user", text) for text in ("One.", "Two.", "> One.\nTwo.", "Two.")]
    result = collect_quotation_links(spark, rows)
    assert sorted(m.text for m in result) == ["One.", "Two.", "Two."]
    assert collect_quotation_links(spark, rows[::-1]) == result


@pytest.mark.parametrize("messages_per_row", [127, 128])
def test_orders_deep_wide_and_random_trees_depth_first(spark, messages_per_row):
    rng, numbers = random.Random(11), range(1, 129)
    parent_fns = {
        1: lambda n: n - 1,
        2: lambda n: 1,
        3: lambda n: rng.randint(1, n - 1),
    }
    rows = [
        (c, 128, n, fn(n) if n > 1 else None)
        for c, fn in parent_fns.items()
        for n in numbers
    ]
    rows += [(4, 4, 1, None), (4, 4, 2, 1), (4, 4, 3, 1), (4, 4, 4, 2)]
    replies = defaultdict(list)
    for conv_id, _, message_no, parent in rows:
        replies[conv_id, parent].append(message_no)

    def walk(conv_id: int, parent: int | None, depth: int):
        for message_no in replies[conv_id, parent]:
            yield message_no, depth
            yield from walk(conv_id, message_no, depth + 1)

    conv_ids = {conv_id for conv_id, *_ in rows}
    expected = {
        (c, n, p, depth)
        for c in conv_ids
        for p, (n, depth) in enumerate(walk(c, None, 0))
    }
    schema = "conv_id long, n_messages long, message_no long, reply_to long"
    actual = order_depth_first(
        create_local_dataframe(spark, rows, schema), messages_per_row
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
