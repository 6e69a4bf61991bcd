"""Tests for token datasets: token IDs, Parquet layout and indexed range reads."""

import struct
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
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
from txmetrics.llm.queries import stored_token_ids
from txmetrics.llm.token_files import (
    TokenLayout,
    read_index,
    read_token_range,
    read_tokens,
    with_token_ids,
    write_tokens,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_ids(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS + make_tokenizer_edge_cases(2000)
    docs_df = documents(spark, texts).withColumns(
        {"ids": F.lit("old"), "computed": F.lit(1)}
    )

    rows = collect_sorted(with_token_ids(docs_df, tokenizer_path(name)))

    assert [row.ids for row in rows] == reference_token_ids(texts, name)
    assert {row.computed for row in rows} == {1}


def test_job_reports_offsets_and_checksums_of_stored_tokens(spark, small_data):
    expected_ids = [
        [*token_ids, 2]
        for token_ids in reference_token_ids(
            read_table_column(small_data, "documents", "text")
        )
    ]
    offsets = accumulate(map(len, expected_ids), initial=0)

    assert [
        tuple(row)[1:] for row in collect_sorted(stored_token_ids(spark, small_data))
    ] == [
        (
            next(offsets),
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for token_ids in expected_ids
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_and_use_configured_layout(
    spark, configure, tmp_path, encoding, stored_as
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = documents(
        spark,
        [f"{text} one two three " * 20 for text in make_tokenizer_edge_cases(900)],
    )
    layout = TokenLayout(
        encoding, row_group_bytes=8 << 10, page_bytes=4 << 10, page_rows=16
    )

    write_tokens(
        docs_df, str(tmp_path), tokenizer_path(BYTE_LEVEL_TOKENIZER), 2, layout
    )

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    doc_ids = chain.from_iterable(file.read()["doc_id"].to_pylist() for file in files)
    assert len(files) > 1 and list(doc_ids) == list(range(900))
    assert all(file.num_row_groups > 1 for file in files)
    row_group = files[0].metadata.row_group(0)
    assert stored_as in row_group.column(3).encodings
    assert row_group.column(0).has_column_index and row_group.column(3).has_offset_index


def test_reads_token_range_using_index(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_tokens(
        documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        2,
    )
    all_tokens = [
        token
        for token_ids in reference_token_ids(EDGE_CASE_TEXTS)
        for token in (*token_ids, 2)
    ]

    for start, end in [
        (0, 1),
        (18, 18),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (17, 61),
    ]:
        range_df = read_token_range(spark, str(tmp_path), start, end)
        assert [
            token for row in collect_sorted(range_df) for token in row.ids
        ] == all_tokens[start:end]
    assert "GreaterThanOrEqual(doc_id" in executed_plan(range_df)


def test_write_preserves_duplicate_rows_and_null_doc_ids(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string"
    )

    write_tokens(docs_df, str(tmp_path), tokenizer_path(BYTE_LEVEL_TOKENIZER), 2)

    index_df = read_index(spark, str(tmp_path))
    assert collect_sorted(index_df, "start") == [(None, 0, 2), (1, 2, 3), (1, 5, 3)]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
    )

    assert read_tokens(spark, str(tmp_path)).isEmpty()
    assert read_token_range(spark, str(tmp_path), 0, 10).isEmpty()


def test_job_reports_each_row_once_with_null_or_duplicate_doc_ids(spark, tmp_path):
    doc_ids = [None, 1, 1, 1, 1, 2]
    texts = ["no id", "cat", "dog", "dog", "a longer one", None]
    spark.createDataFrame(
        zip(doc_ids, texts, strict=True), "doc_id long, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]

    rows = collect_sorted(stored_token_ids(spark, str(tmp_path)), "start")

    assert [row.doc_id for row in rows] == doc_ids
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [*map(len, expected_ids)]
    ).tolist()
    assert sorted(row.ids_crc32 for row in rows) == sorted(
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_ids
    )
