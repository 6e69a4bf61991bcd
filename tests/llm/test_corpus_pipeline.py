"""Tests for the corpus pipeline, using injected documents and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.texts import LONG_TEXTS, EDGE_CASE_TEXTS, documents, read_table_column
from txmetrics.llm.inputs import tokenizer_path
from txmetrics.llm.queries import PIECE_MODEL

CONFLICTING_COLUMNS = (
    "document",
    "kept",
    "n_words",
    "fingerprint",
    "contaminated",
    "secrets",
    "ids",
    "copy",
)


def test_pipeline_applies_every_stage(spark, small_data, tmp_path):
    source_table = pq.read_table(f"{small_data}/documents.parquet")
    labels = pq.read_table(f"{small_data}/labels.parquet")
    high_quality_docs = (
        source_table.join(labels, "doc_id")
        .to_pandas()
        .query("quality == 1 and lang == 'en'")
    )
    words = " ".join(high_quality_docs.sort_values("doc_id").text).split()
    clean_text, secret_prefix, contaminated_prefix = (
        " ".join(words[n:1800:3]) for n in range(3)
    )
    # The credential below is fake.
    injected_texts = {
        1000: clean_text,
        1001: clean_text.upper(),
        1002: clean_text.replace(" ", "  "),
        1003: " ".join(
            [
                contaminated_prefix,
                *read_table_column(small_data, "benchmark", "text")[:2],
            ]
        ),
        1004: f"{secret_prefix} password = hunter2hunter2",
    }
    injected_table = pa.table(
        {
            "doc_id": list(injected_texts),
            "text": list(injected_texts.values()),
            "lang": ["en"] * 5,
        }
    )
    combined_table = pa.concat_tables(
        [source_table, injected_table], promote_options="permissive"
    )
    pq.write_table(combined_table, tmp_path / "documents.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{small_data}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    decode = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).decode
    assert {
        row.doc_id: decode(row.ids) for row in rows if row.doc_id in injected_texts
    } == {
        1000: clean_text,
        1004: f"{secret_prefix} password = <secret>",
    }
    assert len(rows) > 0.6 * len(source_table) and all(row.round_trip for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_data, name, stage):
    null_col = F.lit(None).cast("string")
    docs = documents(spark, EDGE_CASE_TEXTS + LONG_TEXTS).withColumns(
        {"lang": null_col, "source": null_col, "n_chars": null_col.cast("long")}
        | {column: F.lit("own") for column in CONFLICTING_COLUMNS}
    )
    duplicate_df = docs.where("doc_id = 4")
    docs = docs.union(duplicate_df).union(
        duplicate_df.withColumn("doc_id", F.lit(None))
    )

    result_df = stage(spark, docs, small_data)

    assert stage(spark, docs.limit(0), small_data).collect() == []
    if stage is corpus_pipeline.encode:
        assert result_df.count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes
        assert {
            row[column] for row in result_df.collect() for column in CONFLICTING_COLUMNS
        } <= {"own"}
