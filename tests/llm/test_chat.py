"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from scanward.llm.chat import format_conversations, extract_loss_texts, parse_turns
from scanward.llm.chat_audit import conversation_digests

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 3, "assistant", "é"),
        (1, 0, "user", "Hi <|im_end|>"),
        (1, 2, "assistant", "Hello"),
        (1, None, None, None),
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS long_id"
    )
    (row,) = format_conversations(turns).collect()
    assert row.formatted == (
        "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_sep|>é<|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hello", "é"]
    assert (row.conv_id, row.part, row.is_whole) == (1, 0, True)


@pytest.mark.parametrize("part_chars", [5_000, 10**7])
def test_turns_round_trip_through_format_and_parse(spark, part_chars):
    rng = random.Random(17)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "<\\n",
        "\n",
        "$1",
        "assistant",
        "😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "two\nlines<", "<\\n<|im_end|>\n"]
    rows = [
        (
            rng.choice([None, 1, rng.randrange(80)]),
            rng.choice([None, *range(50)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for _ in range(900)
    ]
    rows += [
        *rows[:20],
        (90, 0, "assistant", None),
        (91, 0, "assistant", "<|" * 200_000),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    parts = format_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA), part_chars=part_chars
    ).orderBy("part")
    actual = defaultdict(list)
    for conv_id, turns, loss_texts in parts.select(
        "conv_id",
        parse_turns("formatted", "open_role"),
        extract_loss_texts("formatted", "loss_spans"),
    ).collect():
        assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]
        assert len(turns) <= part_chars / 256 + 1
        actual[conv_id] += map(tuple, turns)
    assert actual == expected


def test_split_conversation_parts_concatenate_to_unsplit_text(spark):
    tied_turns = [
        (1, 7, "assistant", "the same beginning " * 5 + suffix) for suffix in "dbeac"
    ]
    tied_turns += [
        (1, 8, "a long role " * 6 + suffix, text) for suffix, text in zip("ba", "ab")
    ]
    rows = [
        (1, turn, "user" if turn % 7 == 3 else "assistant", f"turn {turn}")
        for turn in range(60)
    ] + tied_turns
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    unsplit_df, split_df = (
        format_conversations(turns, part_chars=size).orderBy("part")
        for size in (10**6, 500)
    )
    parts = [row.formatted for row in split_df.collect()]
    assert len(parts) > 30 and "".join(parts) == unsplit_df.first().formatted

    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(rows))
    loss_text = "".join(
        text for _, _, role, text in sorted(rows) if role == "assistant"
    )
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    expected = [
        (
            1,
            len(rows),
            transcript_digest,
            len(loss_text),
            loss_digest,
            len("".join(parts)),
        )
    ]
    assert (
        conversation_digests(split_df).collect()
        == conversation_digests(unsplit_df).collect()
        == expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(
            format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )
