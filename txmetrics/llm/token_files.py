"""Store token ids as Parquet list columns that a training job can read selectively.

A token folder contains two tables, both sorted by ascending `doc_id`:

* `tokens` has each document's `n_tokens` and `ids`. Row groups and pages are small and have page
  indexes, so reading a range of documents decodes little unrelated data.
* `index` has each document's `n_tokens` and `start`, its offset in the global token stream.
"""

import json
import os
import string
import zlib
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txmetrics.llm.runtime import STAGE_SPARK_CONF, map_texts
from txmetrics.llm.word_cache import WordCache
from txmetrics.llm.words import (
    WHITESPACE,
    content,
    split_at_boundaries,
    expand_codes,
    make_list_array,
)
from txmetrics.operators.running import with_running_sums
from txmetrics.session import default_settings

_TOKENS_SCHEMA = "doc_id long, shard int, n_tokens long, ids array<int>"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout for ids. Dictionary encoding suits natural text; delta suits sorted ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        """Return Parquet writer options. The v2 writer delta-encodes non-dictionary integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def with_token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `ids`, the token ids from the `tokenizers` library with `add_special_tokens=False`.

    Null or empty text has no ids. If the tokenizer is known to encode words independently, each
    worker encodes each distinct word once; otherwise it encodes each distinct text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        may_cut, cache = _get_encoder(definition)
        words = split_at_boundaries(texts, may_cut)
        return {"ids": expand_codes(words.by_text(), cache.lists(words.vocabulary))}

    return map_texts(docs, encode, "ids array<int>")


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: TokenLayout | None = None,
) -> None:
    """Tokenize the documents, append `eos_token_id` to each, and write a new token folder.

    Null or empty text yields only `eos_token_id`. Rows with duplicate `doc_id`s are all written
    and indexed shortest first; null `doc_id`s sort first. Empty input produces an empty folder.
    Sorting happens before tokenization because the text is smaller than its token ids.
    """
    sorted_df = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id")
    tokens_df = with_token_ids(sorted_df, tokenizer_file).select(
        "doc_id",
        F.spark_partition_id().alias("shard"),
        (F.size("ids") + 1).cast("long").alias("n_tokens"),
        F.concat("ids", F.array(F.lit(eos_token_id))).alias("ids"),
    )
    with default_settings(docs.sparkSession, STAGE_SPARK_CONF):
        tokens_df.write.options(**(layout or TokenLayout()).options()).parquet(
            f"{folder}/tokens"
        )

    index = _compute_offsets(_read_shards(docs.sparkSession, folder))
    index.write.options(**TokenLayout("delta", page_rows=8192).options()).parquet(
        f"{folder}/index"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `n_tokens` and `ids`. Filters on `doc_id` are pushed down to skip pages."""
    return _read_shards(spark, folder).drop("shard")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start` and `n_tokens` without scanning any token ids."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the index entry for each stored row and add an `ids_crc32` checksum.

    Token ids are checksummed as little-endian 32-bit integers. `doc_id` may be null or duplicated.
    """
    checksums_df = _read_shards(spark, folder).withColumn(
        "ids_crc32", _ids_crc32("ids")
    )
    return _compute_offsets(checksums_df, "ids_crc32")


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read offsets `[start, end)` of the token stream as `doc_id`, `start` and `ids` per document.

    Uses the index to read only the pages of overlapping documents. Requires unique `doc_id`s.
    """
    doc_start = F.col("start")
    overlapping_df = read_index(spark, folder).filter(
        (doc_start < end) & (doc_start + F.col("n_tokens") > start) & F.lit(start < end)
    )
    min_doc_id, max_doc_id = overlapping_df.agg(
        F.min("doc_id"), F.max("doc_id")
    ).first()
    tokens_df = read_tokens(spark, folder).filter(
        F.col("doc_id").between(min_doc_id, max_doc_id)
    )
    lower = F.greatest(doc_start, F.lit(start))
    upper = F.least(doc_start + F.col("n_tokens"), F.lit(end))
    sliced_ids = F.slice(
        "ids", (lower - doc_start + 1).cast("int"), (upper - lower).cast("int")
    )
    return (
        tokens_df.drop("n_tokens")
        .join(overlapping_df, "doc_id")
        .select("doc_id", lower.alias("start"), sliced_ids.alias("ids"))
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _compute_offsets(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's `doc_id`, `start`, `n_tokens` and `extra_cols`, which break sort ties."""
    order_by = ["doc_id", "n_tokens", *extra_cols]
    size = F.col("n_tokens")
    ends_df = with_running_sums(
        df.drop("ids"), [], order_by, {"end": size}, chunk=F.col("shard")
    )
    return ends_df.select(
        "doc_id", (F.col("end") - size).alias("start"), size, *extra_cols
    )


def _ids_crc32(column: str) -> Column:
    def compute_checksums(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(ids.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(column)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> tuple[np.ndarray, WordCache]:
    # Avoid oversubscribing CPUs: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    may_cut = _build_safe_split_table(json.loads(definition))
    if not may_cut.any():
        return may_cut, WordCache(lambda texts: _encode(tokenizer, texts.to_pylist()))
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(added_token.content.encode())
    token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
    return may_cut, WordCache(
        partial(_encode_words_batched, tokenizer, may_cut, token_bytes)
    )


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of byte pairs where splitting a text does not change its token ids.

    The byte-level pre-tokenizer always ends a word after a run of letters and before whitespace.
    Only ASCII bytes are used to detect these boundaries, and added tokens are never split.
    """
    may_cut = np.zeros((256, 256), bool)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        letters = list(string.ascii_letters.encode())
        non_letters = list((string.punctuation + string.digits).encode())
        may_cut[np.ix_(letters, non_letters)] = True
        may_cut[np.ix_(letters + non_letters, list(WHITESPACE))] = True
        for token in added:
            for pair in pairwise(token["content"].encode()):
                may_cut[pair] = False
    return may_cut


def _encode(tokenizer: Tokenizer, texts: list[bytes]) -> pa.ListArray:
    batch = tokenizer.encode_batch_fast(
        [text.decode() for text in texts], add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in batch], pa.list_(pa.int32()))


def _encode_words_batched(
    tokenizer: Tokenizer,
    may_cut: np.ndarray,
    token_bytes: np.ndarray,
    words: pa.LargeBinaryArray,
) -> pa.ListArray:
    """Encode each word, concatenating words at safe split points to amortize per-call overhead."""
    data, offsets = content(words)
    boundaries = offsets[1:-1]
    splits = [
        0,
        *boundaries[~may_cut[data[boundaries - 1], data[boundaries]]].tolist(),
        len(data),
    ]
    ids = _encode(
        tokenizer, [data[start:end].tobytes() for start, end in pairwise(splits)]
    ).values
    token_offsets = np.cumulative_sum(token_bytes[ids], include_initial=True)
    if token_offsets[-1] != len(data):
        return _encode(tokenizer, words.to_pylist())
    return make_list_array(np.searchsorted(token_offsets, offsets), ids)
