"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import executed_plan
from tests.llm.texts import LONG_TEXTS, EDGE_CASE_TEXTS, make_random_texts
from txmetrics.llm.chat import format_conversations, parse_turns, summarize_formatted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_summaries(rows):
    """Yield each conversation's id, row count, digest, and loss text length and digest."""
    rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id in {row[0] for row in rows}:
        messages = [
            row[2:] for row in sorted(row[1:] for row in rows if row[0] == conv_id)
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_merges_consecutive_rows_with_same_role_into_one_turn(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "</turn>&"),
        (1, 1, "assistant", "a<"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))

    [row] = formatted_df.collect()

    assert (
        row.text
        == "<turn>user\n&lt;/turn>&amp;</turn>\n<turn>assistant\na&lt;<part>b</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a&lt;", "b"]
    assert not re.search("EvalPython|InArrow", executed_plan(formatted_df))


@pytest.mark.parametrize("segment_rows", [256, 7])
def test_round_trip_preserves_all_rows(spark, segment_rows):
    markers = [
        "<turn>",
        "</turn>\n",
        "<part>",
        "&lt;",
        "&amp;",
        "&#10;",
        "&",
        "\n",
        "\\",
        "a",
    ]
    texts = EDGE_CASE_TEXTS + LONG_TEXTS + make_random_texts(markers, 120, 6)
    roles = ["user", "assistant", "assistant", None, "odd\n<role>", "user", "assistant"]
    rows = [
        (n % 4 or None, n // 9 or None, roles[n % 7], text)
        for n, text in enumerate(texts)
    ]
    rows += [(8, 1, "assistant", "again")] * 30 + [
        (8, 0, "user", "hi"),
        (9, 0, "user", None),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumn(
        "segment", F.lit("old")
    )

    formatted_df = format_conversations(turns_df, segment_rows=segment_rows)

    summaries = summarize_formatted(formatted_df).collect()
    assert {tuple(row)[:5] for row in summaries} == set(expected_summaries(rows))
    segments = formatted_df.select(
        "text", F.size(parse_turns(F.col("text"))).alias("size")
    ).collect()
    assert max(row.size for row in segments) <= segment_rows
    assert sum(row.formatted_chars for row in summaries) == sum(
        len(row.text) for row in segments
    )


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))

    assert summarize_formatted(formatted_df).collect() == []
