"""Detect benchmark contamination in training documents.

Each task processes its documents shard by shard, building an FM-index and searching it for every
benchmark n-gram. Matching is exact, and the search does not shuffle documents.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.expressions import let, sanitize_text
from txmetrics.llm.fm_index import FmIndex, concat_ranges
from txmetrics.llm.runtime import map_texts, materialize_stage, unique_column_name
from txmetrics.llm.words import (
    SPANS_TYPE,
    make_translation_table,
    expand_codes,
    find_words,
    make_list_array,
    merge_word_spans,
)

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_TRANSLATION_TABLE = make_translation_table(_SEPARATORS, lower_case=True)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag the words in each document that match a benchmark n-gram of `window` words.

    A shorter item counts as one n-gram, and an item without words has none. Matching ignores ASCII
    case. Adds `n_words`, `hit_spans` (merged word spans, zero-based and end-exclusive), `item_ids`
    (sorted as strings; items with a null id match but are not listed), `n_hit`, and `contaminated`
    (true if hits cover at least `min_hit_percent` of the words). A null or empty text has no words
    and is never contaminated.

    The benchmark's size is computed, and it is broadcast in blocks of about `block_bytes`. With
    multiple blocks, each takes one pass over the documents and the results are joined back. Either
    way, each row is evaluated on its own text, even if its `doc_id` is null or duplicated.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            _NgramIndex(block_df.toArrow(), window)
        )
        return map_texts(
            df,
            lambda texts: broadcast_index.value.search(texts),
            f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>",
            slice_bytes=shard_bytes,
        )

    if n_blocks == 1:
        results_df = search_block(docs_df, 0)
    else:
        texts_df = docs_df.select(_row_key().alias("row_key"), "text")
        pass_dfs = [
            materialize_stage(search_block(texts_df, block_id).drop("text"), "hits")
            for block_id in range(n_blocks)
        ]
        results_df = _join_pass_results(docs_df, reduce(DataFrame.union, pass_dfs))
    n_hit = F.col("n_hit")
    return results_df.withColumn(
        "n_hit",
        F.aggregate(
            "hit_spans",
            F.lit(0).cast("long"),
            lambda acc, s: acc + s["end"] - s["start"],
        ),
    ).withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def remove_contaminated_spans() -> Column:
    """Return `text` without the words in `hit_spans` and their trailing separators."""
    word_pattern = f"[^{_SEPARATOR_CLASS}]+[{_SEPARATOR_CLASS}]*"
    clean_words = F.filter(
        F.regexp_extract_all("text", F.lit(word_pattern), 0),
        lambda _, i: ~F.exists(
            "hit_spans", lambda span: (span["start"] <= i) & (i < span["end"])
        ),
    )
    leading_separators = F.regexp_extract("text", f"^[{_SEPARATOR_CLASS}]*", 0)
    clean_text = F.concat(leading_separators, F.array_join(clean_words, ""))
    return F.when(F.size("hit_spans") > 0, clean_text).otherwise(F.col("text"))


class _NgramIndex:
    """Distinct benchmark n-grams, stored as word codes and mapped to the items containing them."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by("item_id")
        words = find_words(
            items["text"].cast(pa.large_binary()).combine_chunks(),
            _WORD_TRANSLATION_TABLE,
        )
        lengths = np.diff(words.bounds)
        ngram_counts = np.where(
            lengths > window, lengths - window + 1, np.sign(lengths)
        )
        item_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        positions = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        in_bounds = positions < words.bounds[item_indices + 1, None]
        codes = np.where(in_bounds, words.codes[positions * in_bounds], -1)
        self._phrases, ngram_ids = np.unique(codes, axis=0, return_inverse=True)
        self._vocabulary = words.vocabulary

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        offsets = np.cumulative_sum(np.bincount(ngram_ids), include_initial=True)
        self._items = make_list_array(
            offsets, encoded_ids.indices.take(item_indices[np.argsort(ngram_ids)])
        )
        self._ids = encoded_ids.dictionary

    def search(self, texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        """Build an FM-index over one shard of texts and search it for every n-gram."""
        words = find_words(texts, _WORD_TRANSLATION_TABLE)
        n_texts = len(texts)
        # Terminate each text with a unique sentinel so matches cannot cross text boundaries.
        index = FmIndex(
            np.insert(words.codes + n_texts, words.bounds[1:], np.arange(n_texts))
        )
        shard_codes = pc.index_in(self._vocabulary, words.vocabulary).fill_null(
            len(words.vocabulary)
        )
        ngram_ids, positions = index.find(
            np.append(shard_codes.to_numpy() + n_texts, -1)[self._phrases]
        )

        order = np.argsort(positions)
        ngram_ids = ngram_ids[order]
        positions = positions[order]
        hits_by_text = make_list_array(
            np.searchsorted(positions, words.bounds + np.arange(n_texts + 1)), ngram_ids
        )
        starts = positions - hits_by_text.value_parent_indices().to_numpy()
        ends = starts + (self._phrases[ngram_ids] >= 0).sum(axis=1)
        items = _sort_distinct_lists(
            expand_codes(_sort_distinct_lists(hits_by_text), self._items)
        )
        return {
            "n_words": np.diff(words.bounds),
            "hit_spans": merge_word_spans(starts, ends, words.bounds),
            "item_ids": make_list_array(
                items.offsets.to_numpy(), self._ids.take(items.values)
            ),
        }


def _sort_distinct_lists(lists: pa.ListArray) -> pa.ListArray:
    """Sort and deduplicate each list of integers, dropping nulls."""
    keys = pc.add(pc.shift_left(lists.value_parent_indices(), 32), lists.flatten())
    keys = np.unique(keys.drop_null().to_numpy())
    return make_list_array(
        np.searchsorted(keys >> 32, np.arange(len(lists) + 1)), keys.astype(np.int32)
    )


def _row_key() -> Column:
    """Build a non-null join key for a text. Including the id avoids skew from duplicate texts."""
    return F.struct(
        F.xxhash64("doc_id").alias("id"), F.sha2(sanitize_text(), 256).alias("text")
    )


def _join_pass_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join the results of all passes to the documents, merging overlapping or adjacent spans."""

    def merge_span(spans: Column, span: Column) -> Column:
        def merge_or_append(last_span: Column) -> Column:
            extended = last_span.withField(
                "end", F.greatest(last_span["end"], span["end"])
            )
            merged = F.array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
            appended = F.array_append(spans, span)
            return F.when(span["start"] <= last_span["end"], merged).otherwise(appended)

        return let(F.try_element_at(spans, F.lit(-1)), merge_or_append)

    def collect_distinct(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column))))

    join_key = unique_column_name(docs_df, "row_key")
    result_col = unique_column_name(docs_df, "found")
    aggregations = {
        "n_words": F.max("n_words"),
        "hit_spans": F.aggregate(
            collect_distinct("hit_spans"), F.array().cast(SPANS_TYPE), merge_span
        ),
        "item_ids": collect_distinct("item_ids"),
    }
    result = F.struct([expr.alias(column) for column, expr in aggregations.items()])
    return (
        docs_df.withColumn(join_key, _row_key())
        .join(
            results_df.groupBy(F.col("row_key").alias(join_key)).agg(
                result.alias(result_col)
            ),
            join_key,
            "left",
        )
        .withColumns({column: F.col(result_col)[column] for column in aggregations})
        .drop(join_key, result_col)
    )
