"""Exact substring deduplication across documents.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark groups the windows by hash to
find those that also occur in a document with a smaller id, and these are merged into the spans to
remove (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

Hashes are 128 bits wide, so no collisions are expected even among the 10^13 windows in 100 TB.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.llm.expressions import sanitize_text
from txmetrics.llm.runtime import (
    map_texts,
    ship_library,
    materialize_stage,
    unique_column_name,
)
from txmetrics.llm.words import (
    SLICE_BYTES,
    SPANS_TYPE,
    WHITESPACE,
    EncodedWords,
    make_translation_table,
    find_words,
    make_list_array,
    merge_word_spans,
    iter_text_slices,
)

# Bases of the two polynomial hashes modulo 2^64. Both are odd, so they have modular inverses.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_WHITESPACE_TRANSLATION_TABLE = make_translation_table(WHITESPACE)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Adds `n_words`, `n_removed`, `removed` (maximal word spans, zero-based, end exclusive) and
    `kept_text` (the remaining words, joined by single spaces). Words are split on ASCII whitespace.
    Windows are matched against the original input, so the first occurrence of a passage is kept,
    as are repeats within that document. Null or empty text has no words, and text shorter than a
    window keeps all its words. Rows that share a `doc_id` are not deduplicated against each other,
    and rows with a null `doc_id` are excluded from matching.

    Hashes are split into `passes` equal buckets, processed sequentially. More passes scan the text
    more often but use less shuffle disk; the result is the same.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    ship_library(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    duplicate_dfs = [
        materialize_stage(
            _find_repeated_windows(texts, window, bucket, passes), "repeated-windows"
        )
        for bucket in range(passes)
    ]
    hashes_col = unique_column_name(docs, "repeat_hashes")
    by_document = reduce(DataFrame.union, duplicate_dfs).groupBy("doc_id")
    return map_texts(
        docs.join(
            by_document.agg(F.collect_set("high").alias(hashes_col)), "doc_id", "left"
        ),
        partial(_remove_windows, window),
        f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string",
        hashes_col,
    ).drop(hashes_col)


def _find_repeated_windows(
    texts: DataFrame, window: int, bucket: int, n_buckets: int
) -> DataFrame:
    """Return the `doc_id` and `high` hash bits of each window that also occurs under a smaller id.

    Each text slice emits a full hash only once, with its smallest id. The slice's other documents
    with that hash are known duplicates and are salted, so frequent passages do not create hot keys.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                words = find_words(text_slice, _WHITESPACE_TRANSLATION_TABLE)
                text_idx, _, high, low = _hash_windows(words, window)
                doc_ids = batch["doc_id"].to_numpy()[row_offset + text_idx]
                order = np.flatnonzero((low >> 32) % n_buckets == bucket)
                order = order[np.argsort(doc_ids[order], kind="stable")]
                order = order[np.argsort(high[order], kind="stable")]
                yield _pre_aggregate(doc_ids[order], high[order], low[order])

    windows_df = texts.mapInArrow(hash_windows, "doc_id long, high long, low long")
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    doc_id = F.col("doc_id")
    high = F.col("high")
    is_salted = F.col("low").isNull()
    return (
        windows_df.withColumn("repeats", is_salted | (doc_id > min_doc_id))
        .filter("repeats")
        .select(
            doc_id,
            F.when(is_salted, high.bitwiseXOR(doc_id)).otherwise(high).alias("high"),
        )
    )


def _pre_aggregate(
    doc_ids: np.ndarray, high: np.ndarray, low: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate windows by hash and document. The input must be sorted in that order.

    Known duplicates get a null `low`, and their `high` is salted with the document id.
    """
    is_duplicate = np.zeros(len(doc_ids), bool)
    is_duplicate[1:] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    columns = {
        "doc_id": doc_ids,
        "high": np.where(is_duplicate, high ^ doc_ids, high),
        "low": pa.array(low, mask=is_duplicate),
    }
    return pa.record_batch(columns).filter(
        ~is_duplicate | (doc_ids != np.roll(doc_ids, 1))
    )


def _hash_windows(words: EncodedWords, window: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start position, and high and low hash bits of every window.

    Each hash is the difference of two prefix sums of `word * base^position`, shifted to position 0.
    """
    text_idx = words.text_numbers()
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + window <= words.bounds[text_idx + 1]
    )
    digests = map(
        xxhash.xxh3_128_digest, words.vocabulary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    halves = []
    for half, base in enumerate(_HASH_BASES):
        powers, inverses = (
            np.cumprod(np.full(len(text_idx), factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        sums = np.cumulative_sum(
            word_hashes[words.codes, half] * powers, include_initial=True
        )
        halves.append(
            ((sums[starts + window] - sums[starts]) * inverses[starts]).view(np.int64)
        )
    return text_idx[starts], starts, *halves


def _remove_windows(
    window: int, texts: pa.LargeBinaryArray, hashes: pa.ListArray
) -> dict[str, pa.Array]:
    """Remove from each text the windows whose high hash bits appear in that text's `hashes`."""
    words = find_words(texts, _WHITESPACE_TRANSLATION_TABLE)
    text_idx, starts, high, _ = _hash_windows(words, window)
    duplicate_keys = pc.add(hashes.flatten(), hashes.value_parent_indices())
    starts = starts[
        pc.is_in(high + text_idx, duplicate_keys).to_numpy(zero_copy_only=False)
    ]

    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    is_kept = np.cumsum(coverage_deltas[:-1]) == 0
    kept_offsets = np.cumulative_sum(is_kept, include_initial=True)[words.bounds]
    kept_words = make_list_array(
        kept_offsets, words.vocabulary.cast(pa.string()).take(words.codes[is_kept])
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(words.bounds - kept_offsets),
        "removed": merge_word_spans(starts, starts + window, words.bounds),
        "kept_text": pc.binary_join(kept_words, " "),
    }
