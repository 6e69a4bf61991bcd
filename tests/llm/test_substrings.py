"""Tests checking repeated passage removal against a reference that compares words directly."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    read_table_column,
)
from txmetrics.llm.queries import repeated_passages
from txmetrics.llm.substrings import remove_repeated_passages


def brute_force_dedup(texts, window):
    """Yield each text's word count, removed word count and deduplicated text."""
    seen_ngrams = set()
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(window)
        }
        seen_ngrams.update(ngrams)
        yield len(words), len(removed), " ".join(
            w for pos, w in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize(("window", "passes"), [(1, 1), (6, 3), (50, 2)])
def test_removal_matches_brute_force(spark, window, passes):
    texts = (
        EDGE_CASE_TEXTS
        + make_random_texts("abcd", 200, 40, " ")
        + LONG_TEXTS * 2
        + ["la " * 200, "la " * 90]
    )
    docs = documents(spark, texts).withColumns(
        {"repeat_hashes": F.lit(7), "removed": F.lit("old")}
    )

    rows = collect_sorted(remove_repeated_passages(docs, window, passes))

    assert [(r.n_words, r.n_removed, r.kept_text) for r in rows] == list(
        brute_force_dedup(texts, window)
    )
    assert all(
        sum(end - start for start, end in r.removed) == r.n_removed for r in rows
    )
    assert {row.repeat_hashes for row in rows} == {7}


def test_adjacent_windows_merge_into_maximal_spans(spark):
    docs = documents(
        spark, ["a b c d x e f g", "z a b c d e f g y a b c", "a b c"], partitions=1
    )

    rows = collect_sorted(remove_repeated_passages(docs, window=3))

    assert [row.removed for row in rows] == [[], [(1, 8), (9, 12)], [(0, 3)]]
    assert [row.kept_text for row in rows] == ["a b c d x e f g", "z y", ""]


def test_duplicate_rows_get_same_result_and_null_ids_are_ignored(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    actual = remove_repeated_passages(docs, window=2).orderBy("doc_id").collect()

    assert [row.n_removed for row in actual] == [0, 0, 0, 2, 2]


def test_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [
        (1, "a b"),
        (2, "p q r s t u a b"),
        (2, "p q"),
        (2, "a b c"),
        (3, "v w x y z k l m"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    actual = remove_repeated_passages(docs, window=2).collect()

    assert {row.text: row.kept_text for row in actual if row.n_removed} == {
        "p q r s t u a b": "p q r s t u",
        "a b c": "c",
    }


def test_job_reports_digests_of_deduplicated_text(spark, small_data):
    expected = brute_force_dedup(read_table_column(small_data, "documents", "text"), 50)

    assert [
        tuple(row)[1:] for row in collect_sorted(repeated_passages(spark, small_data))
    ] == [
        (n_words, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for n_words, n_removed, kept_text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
