"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from pinglake.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpora import assert_rows_equal


def _create_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return turns.selectExpr(
        "*", "'mine' AS part", "'mine' AS turns", "'mine' AS formatted"
    )


def _collect_conversations(formatted):
    text = F.col("formatted")
    rows = formatted.select(
        "conv_id",
        "part",
        parse_turns(text),
        extract_loss_text(text, F.col("loss_spans")),
    ).collect()
    return {
        (conv_id, part): (list(map(tuple, turns)), loss_text)
        for conv_id, part, turns, loss_text in rows
    }


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "</s>&"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "\U0001f600"),
        (1, 3, "user", ""),
    ]
    expected = (
        "<s><|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>\U0001f600<|im_more|>&2;&0;<|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|></s>"
    )
    formatted = format_conversations(_create_turns_df(spark, rows))
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        formatted.select("formatted", "loss_spans.start", "loss_spans.length"),
        [(expected, [72, 84], [1, 6])],
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "&",
        "&0;",
        "&2;",
        "0;",
        "<|im_",
        "end|>",
        "<",
        "\n",
        "\\",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", "long " * 200_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert _collect_conversations(
        format_conversations(_create_turns_df(spark, rows))
    ) == {
        (conv_id, 0): (
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, None, "user", "c"),
    ]
    assert _collect_conversations(
        format_conversations(
            _create_turns_df(spark, [*rows, (None, 0, "assistant", "d")])
        )
    ) == {
        (1, 0): (
            [("user", "c"), ("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
            "",
        ),
        (None, 0): ([("assistant", "d")], "d"),
    }
    assert format_conversations(_create_turns_df(spark, [])).collect() == []


def test_splits_long_conversations_regardless_of_turn_numbering(spark, no_broadcast):
    rows = [(1, i * i, "assistant", f"{i},") for i in range(250)] + [
        (None, 0, "user", "same")
    ] * 150
    actual = _collect_conversations(
        format_conversations(
            _create_turns_df(spark, [*rows, (2, 10**12, "user", "")]),
            turns_per_part=100,
        )
    )
    assert [len(actual[key][0]) for key in ((None, 0), (None, 1), (2, 0))] == [
        100,
        50,
        1,
    ]
    assert [len(actual[1, part][0]) for part in range(3)] == [100, 100, 50]
    assert "".join(actual[1, part][1] for part in range(3)) == "".join(
        f"{i}," for i in range(250)
    )


@pytest.mark.parametrize("control", ["", "<s>", "<s>x", "##", "a&b", "12"])
def test_rejects_ambiguous_templates(control):
    with pytest.raises(ValueError):
        ChatTemplate(more=control)
