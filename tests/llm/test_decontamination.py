"""Tests comparing the FM-index and benchmark search with a brute-force scan."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import executed_plan
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    read_table_column,
)
from txmetrics.llm.decontamination import find_contamination, remove_contaminated_spans
from txmetrics.llm.fm_index import FmIndex, build_suffix_array
from txmetrics.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts, items, window):
    """Yield each text's word count, matched word positions and matching benchmark item ids."""
    ids_by_ngram = {}
    for item_id, tokens in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for pos in range(max(len(tokens) - window + 1, 1)):
            ids_by_ngram.setdefault(tokens[pos : pos + window], set()).add(item_id)
    ngram_sizes = set(map(len, ids_by_ngram))
    for tokens in map(words, texts):
        spans = [
            (pos, pos + size)
            for size in ngram_sizes
            for pos in range(len(tokens) - size + 1)
        ]
        matches = [
            (start, end) for start, end in spans if tokens[start:end] in ids_by_ngram
        ]
        ids = {
            item_id
            for start, end in matches
            for item_id in ids_by_ngram[tokens[start:end]]
        } - {None}
        yield len(tokens), {pos for span in matches for pos in range(*span)}, sorted(
            map(str, ids)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_matches_brute_force(symbols, pattern):
    text = [*symbols, 0]

    _, positions = FmIndex(np.array(text), 5).find(np.array([[*pattern, -1]]))

    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )
    assert sorted(positions) == [
        n for n in range(len(text)) if text[n : n + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_match_brute_force(spark, block_bytes):
    texts = (
        EDGE_CASE_TEXTS
        + LONG_TEXTS
        + make_random_texts(["a", "B", "b,", "c", "é", "É"], 150, 40, " ")
    )
    items = list(
        enumerate(
            make_random_texts("abcé", 25, 9, " ")
            + EDGE_CASE_TEXTS[:10]
            + [LONG_TEXTS[1][-60:]]
        )
    )
    items += [(3, "The SAME row"), (3, "The SAME row"), (None, "word")]
    docs = documents(spark, texts).withColumns(
        {"found": F.lit(1), "n_words": F.lit("old")}
    )
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    result_df = find_contamination(
        docs, benchmark_df, 5, block_bytes=block_bytes, shard_bytes=500
    )

    for row, (n_words, hits, ids) in zip(
        collect_sorted(result_df),
        brute_force_contamination(texts, items, 5),
        strict=True,
    ):
        assert (row.n_words, row.n_hit, row.item_ids, row.found) == (
            n_words,
            len(hits),
            ids,
            1,
        )
        assert [start for start, _ in row.hit_spans] == sorted(
            n for n in hits if n - 1 not in hits
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 4])
def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(
    spark, block_bytes
):
    rows = [
        (1, "a leak"),
        (1, "all is well"),
        (1, "a leak"),
        (None, "leak"),
        (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "row_key", F.lit(7)
    )
    benchmark_df = spark.createDataFrame([(9, "leak")], BENCHMARK_SCHEMA)

    result_df = find_contamination(docs, benchmark_df, block_bytes=block_bytes).orderBy(
        "text"
    )

    assert result_df.select(
        "n_words", "hit_spans", "contaminated", "row_key"
    ).collect() == [
        (0, [], False, 7),
        (2, [(1, 2)], True, 7),
        (2, [(1, 2)], True, 7),
        (3, [], False, 7),
        (1, [(0, 1)], True, 7),
    ]


def test_flags_five_percent_overlap_and_removes_contaminated_spans(spark):
    texts = [
        "Leak " + "x " * 19,
        "leak " + "x " * 20,
        " (One, LEAK! two leak",
        "one two",
        None,
    ]
    benchmark_df = spark.createDataFrame(
        [(1, "leak"), (2, "two one")], BENCHMARK_SCHEMA
    )

    result_df = find_contamination(documents(spark, texts, partitions=1), benchmark_df)
    rows = collect_sorted(result_df.withColumn("cut", remove_contaminated_spans()))

    assert [row.contaminated for row in rows] == [True, False, True, False, False]
    assert [row.cut for row in rows[2:]] == [" (One, two ", "one two", None]


def test_job_matches_brute_force_without_a_shuffle(spark, medium_data):
    ids, texts = (
        read_table_column(medium_data, "benchmark", name)
        for name in ("item_id", "text")
    )
    items = zip(ids, texts, strict=True)
    expected = brute_force_contamination(
        read_table_column(medium_data, "documents", "text"), items, 13
    )

    overlap_df = benchmark_overlap(spark, medium_data)

    assert [tuple(row)[1:5] for row in collect_sorted(overlap_df)] == [
        (
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
        )
        for n_words, hits, ids in expected
    ]
    assert "Exchange" not in executed_plan(overlap_df)


def test_handles_empty_documents_or_benchmark(spark):
    empty_benchmark_df, benchmark_df = (
        spark.createDataFrame(rows, BENCHMARK_SCHEMA) for rows in ([], [(1, "a")])
    )

    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    [clean_row] = find_contamination(
        documents(spark, ["a b"]), empty_benchmark_df
    ).collect()
    assert clean_row[2:] == (2, [], [], 0, False)
