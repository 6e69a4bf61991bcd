"""Jobs that run each text operator on a data directory with its production settings.

Each job returns one row per document or conversation. Large outputs are reduced to a digest, so
that results can be compared cheaply across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.llm.chat import format_conversations, summarize_formatted
from txmetrics.llm.decontamination import find_contamination
from txmetrics.llm.expressions import sanitize_text
from txmetrics.llm.inputs import read_table, tokenizer_path
from txmetrics.llm.pieces import PieceModel, decode_pieces, encode_pieces
from txmetrics.llm.quality import evaluate_quality, fit_language_references
from txmetrics.llm.runtime import materialize_stage
from txmetrics.llm.secret_labels import bootstrap_findings
from txmetrics.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    find_secrets,
    train_secret_model,
)
from txmetrics.llm.simhash import group_near_duplicates
from txmetrics.llm.substrings import remove_repeated_passages
from txmetrics.llm.token_counts import total_token_count, with_prefix_counts
from txmetrics.llm.token_files import read_checksums, write_tokens
from txmetrics.llm.toxicity import score_toxicity, train_toxicity
from txmetrics.sources.scratch import release, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back a summary of each document.

    `start` is the document's token offset, and `ids_crc32` is the checksum of its `n_tokens` ids
    encoded as little-endian 32-bit integers.
    """
    output_dir = new_scratch_path(spark, "token-ids")
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, eos_id
    )
    return read_checksums(spark, output_dir)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece `ids` and `round_trip`, true if they decode to its text."""
    model = PieceModel(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_and_verify(read_table(spark, data_dir, "documents"), model)


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids` and `round_trip`, comparing hashes to avoid a join."""
    hashed = docs.withColumn("text_hash", F.xxhash64(sanitize_text()))
    decoded = decode_pieces(F.col("ids"), model)
    return encode_pieces(hashed, model, ["doc_id", "text_hash"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.xxhash64(decoded) == F.col("text_hash")).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word passages seen in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against references fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_references(docs)).drop("text", "lang")


def toxicity_scores(
    spark: SparkSession, data_dir: str, n_folds: int = 5, max_labels: int = 500_000
) -> DataFrame:
    """Return each document's toxicity `score`. One fold of labels is `held_out` from training.

    At most `max_labels` of the remaining labels are sampled by hash. This limit allows them to be
    broadcast, which avoids shuffling the text.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    train_labels = (
        labels.filter(~held_out)
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_labels)
    )
    train_docs = materialize_stage(
        docs.join(F.broadcast(train_labels), "doc_id"), "labelled-texts"
    )
    model = train_toxicity(train_docs)
    release(train_docs)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and the matching items."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def format_and_read_back(turns: DataFrame) -> DataFrame:
    """Format and materialize conversations, then summarize each from the stored output."""
    return summarize_formatted(
        materialize_stage(format_conversations(turns), "conversations")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a rule-match digest."""
    docs = read_table(spark, data_dir, "documents")

    def filter_matches(*kinds: str) -> Column:
        return F.filter("matches", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(docs, train_secret_model(bootstrap_findings(docs))).select(
        "doc_id",
        *[
            F.size(filter_matches(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ],
        F.sha2(format_spans(filter_matches(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("matches")).alias("spans"),
        F.size(filter_matches(LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash `fingerprint` and its near-duplicate group's lowest id."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Return each document's UTF-8 byte and token counts, and whether it exceeds `max_tokens`."""
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return with_prefix_counts(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        total_token_count().alias("n_tokens"),
        (total_token_count() > max_tokens).alias("over_limit"),
    )
