"""Tests for prefix token counts, using the tokenizers library as the reference."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import executed_plan
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    read_table_column,
    make_tokenizer_edge_cases,
)
from txmetrics.llm.inputs import tokenizer_path
from txmetrics.llm.queries import token_counts
from txmetrics.llm.token_counts import (
    prefix_token_count,
    truncate_to_budget,
    with_prefix_counts,
)
from txmetrics.sources.scratch import materialize

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_LEVEL_TOKENIZER))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def compute_prefix_counts(spark, texts):
    docs_df = documents(spark, texts).withColumn("prefix_counts", F.lit("old"))
    return with_prefix_counts(docs_df, tokenizer_path(WORD_LEVEL_TOKENIZER))


def test_prefix_counts_match_reference_tokenizer(spark, small_data, count):
    sample_texts = [
        text[:150] for text in read_table_column(small_data, "documents", "text")[:40]
    ]

    for row in compute_prefix_counts(
        spark, EDGE_CASE_TEXTS + make_tokenizer_edge_cases(1500) + sample_texts
    ).collect():
        text = row.text or ""
        assert row.prefix_counts == [
            count(text[:n]) for n in range(len(text) + 1)
        ], ascii(text)


def test_counts_long_texts_and_words_without_truncation(spark, count):
    for row in compute_prefix_counts(
        spark, [*LONG_TEXTS, "e\u0301t" * 10_000]
    ).collect():
        for n in (1, 9_999, 20_000, len(row.text)):
            assert row.prefix_counts[n] == count(row.text[:n])


def test_token_budget_queries_use_materialized_counts(spark, count):
    texts = ["an internationalization", None, "a"]
    counts_df = materialize(compute_prefix_counts(spark, texts), "counts")
    valid_lengths = [n for n in range(len(texts[0]) + 1) if count(texts[0][:n]) <= 2]
    assert valid_lengths != list(
        range(len(valid_lengths))
    ), "a longer prefix fits after a shorter one overran"

    truncated_df = truncate_to_budget(counts_df, 2)

    assert [row.text for row in collect_sorted(truncated_df)] == [
        texts[0][: valid_lengths[-1]],
        "",
        "a",
    ]
    assert "Python" not in executed_plan(truncated_df)
    size_rows = collect_sorted(counts_df.withColumn("size", prefix_token_count(10)))
    assert [row.size for row in size_rows] == [count(texts[0][:10]), 0, 1]


def test_job_counts_bytes_and_tokens(spark, small_data, count):
    texts = read_table_column(small_data, "documents", "text")

    assert [
        tuple(row)[1:] for row in collect_sorted(token_counts(spark, small_data))
    ] == [(len(text.encode()), count(text), count(text) > 2048) for text in texts]


def test_empty_input_returns_no_rows(spark):
    assert compute_prefix_counts(spark, []).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        with_prefix_counts(documents(spark, ["a"]), tokenizer_path("byte_bpe_50k.json"))
