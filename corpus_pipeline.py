"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last return the retained documents with their input columns. Every stage accepts an empty
DataFrame and tolerates extra columns, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.llm.decontamination import find_contamination
from txmetrics.llm.inputs import read_table, tokenizer_path
from txmetrics.llm.pieces import PieceModel
from txmetrics.llm.quality import evaluate_quality, fit_language_references
from txmetrics.llm.queries import PIECE_MODEL, encode_and_verify
from txmetrics.llm.runtime import materialize_stage
from txmetrics.llm.secret_labels import bootstrap_findings
from txmetrics.llm.secret_scan import find_secrets, masked_text, train_secret_model
from txmetrics.llm.simhash import drop_near_duplicates
from txmetrics.sources.scratch import release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    evaluated_df = evaluate_quality(
        _select_with_document(docs, "text", "lang"), fit_language_references(docs)
    )
    return evaluated_df.filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates and duplicate rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and return the rest unchanged."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(
        _select_with_document(docs, "doc_id", "text"), benchmark_df
    )
    return contamination_df.filter(~F.col("contaminated")).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each detected secret and update `n_chars`. No documents are dropped."""
    scanned_df = find_secrets(
        _select_with_document(docs, "text"),
        train_secret_model(bootstrap_findings(docs)),
    )
    masked_doc = F.col("document").withField("text", masked_text())
    if "n_chars" in docs.columns:
        masked_length = F.length(masked_text()).cast(docs.schema["n_chars"].dataType)
        masked_doc = masked_doc.withField("n_chars", masked_length)
    output_doc = F.when(F.size("secrets") > 0, masked_doc).otherwise(F.col("document"))
    return scanned_df.select(F.inline(F.array(output_doc)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece `ids`, `n_tokens` and `round_trip` by `doc_id`. Null text has no ids."""
    return encode_and_verify(docs, PieceModel(tokenizer_path(PIECE_MODEL)))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_stage(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def _select_with_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `document` struct that operators won't overwrite."""
    return docs.select(*columns, F.struct("*").alias("document"))
