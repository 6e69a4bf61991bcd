"""Tests comparing the lattice encoder and the decoder with the SentencePiece library."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import executed_plan
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    read_table_column,
    make_tokenizer_edge_cases,
)
from txmetrics.llm.inputs import tokenizer_path
from txmetrics.llm.pieces import PieceModel, decode_pieces, encode_pieces, encode_words
from txmetrics.llm.queries import PIECE_MODEL, piece_round_trip


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def test_encoding_and_decoding_match_sentencepiece(spark, model, library):
    char_runs = [
        f"x{char * n}{suffix}"
        for char in " a=-.*"
        for n in range(1, 50)
        for suffix in ("", "y")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        "a▁b",
        *char_runs,
        *make_tokenizer_edge_cases(1500),
    ]
    texts += make_random_texts(list(model.ids), 3000, 4)
    docs = documents(spark, texts).withColumns(
        {"block": F.lit("own"), "ids": F.lit("old")}
    )

    encoded_df = encode_pieces(
        docs, model, ["doc_id", "block", "ids"], block_bytes=20_000
    )
    rows = collect_sorted(
        encoded_df.withColumn("decoded", decode_pieces(F.col("ids"), model))
    )

    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or ""), ascii(text)
        assert (row.decoded, row.block) == (library.decode(row.ids), "own")


def test_job_round_trips_every_document(spark, small_data, library):
    rows = collect_sorted(piece_round_trip(spark, small_data))

    texts = read_table_column(small_data, "documents", "text")
    assert [row.ids for row in rows] == library.encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_lattice_encoder_uses_no_python_udfs(spark, model):
    words_df = spark.createDataFrame([(" lattice",)], "word string")

    plan = executed_plan(encode_words(words_df, model))

    assert "collect_list" in plan and "BroadcastHashJoin" in plan
    assert "Python" not in plan and "InArrow" not in plan


def test_decoder_handles_null_and_invalid_ids(spark, model):
    utf8_lead_byte_id = model.first_byte_id + 0xC3
    rows = [
        (None,),
        ([],),
        ([1, model.ids[" a"], 2, None, -1, 10**6],),
        ([utf8_lead_byte_id],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>")

    decoded = ids_df.select(decode_pieces(F.col("ids"), model)).collect()

    assert [text for (text,) in decoded] == [None, "", "a", "\ufffd"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_token_ids(spark, model, texts):
    assert [
        row.ids for row in encode_pieces(documents(spark, texts), model).collect()
    ] == [[] for _ in texts]
