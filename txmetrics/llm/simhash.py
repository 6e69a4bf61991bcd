"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees.

The top levels of each tree are built from a sample and partition the distinct fingerprints into
shards that overlap at their boundaries. Each shard's task then builds the rest of the tree. The
sample only affects shard balance: every close pair is found regardless of which points are sampled.
"""

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.llm.expressions import sanitize_text, split_on_whitespace
from txmetrics.llm.runtime import ship_library, materialize_stage, unique_column_name
from txmetrics.llm.vantage import (
    HALF_MASKS,
    Tree,
    find_close_pairs,
    build_tree,
    route_to_leaves,
)
from txmetrics.operators.graphs import connected_components
from txmetrics.operators.joins import null_safe_join

# Sample sizes for building the trees: the overall maximum, and the target per shard.
MAX_SAMPLE = 500_000
_SAMPLE_PER_SHARD = 64


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit `fingerprint` of the bits set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    is counted. Text shorter than a shingle is treated as one shingle; null or empty text gives 0.
    """
    ship_library(docs.sparkSession)

    def lower_ascii(word: Column) -> Column:
        translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
            translated
        )

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, pos: Column) -> Column:
            next_words = [
                F.get(words, pos + offset) for offset in range(1, shingle_words)
            ]
            return F.xxhash64(F.concat_ws(" ", first_word, *next_words))

        n_shingles = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        return F.transform(F.slice(words, 1, n_shingles), hash_shingle)

    hashes = F.transform(
        F.array(F.transform(split_on_whitespace(sanitize_text()), lower_ascii)),
        hash_shingles,
    )
    # Spark cannot pass a lambda's result directly to a Python UDF, so put a generator in between.
    hashed = docs.withColumn("fingerprint", F.explode(hashes))
    return hashed.withColumn(
        "fingerprint", F.arrow_udf(_majority_bits, "long")("fingerprint")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_points: int = 8192
) -> DataFrame:
    """Return (`src`, `dst`) edges that transitively connect all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Each shard emits
    at most one edge per point, regardless of density. Shards hold about `shard_points` points, or
    more when `MAX_SAMPLE` is too small to define that many shards.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    ship_library(spark)
    total = fingerprints.count()
    shard_points = max(shard_points, math.ceil(total * _SAMPLE_PER_SHARD / MAX_SAMPLE))
    sample_modulus = max(shard_points // _SAMPLE_PER_SHARD, 1)
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    sample = np.sort(_fingerprints_to_numpy(sample_df.limit(MAX_SAMPLE).toArrow()))
    trees = spark.sparkContext.broadcast(
        [
            build_tree(sample, mask, max_distance, shard_points // sample_modulus)
            for mask in HALF_MASKS
        ]
    )
    sharded = fingerprints.mapInArrow(
        lambda batches: _assign_shards(batches, trees.value),
        "half int, shard int, fingerprint long",
    )
    return (
        _tile_dense_shards(sharded, 2 * shard_points)
        .groupBy("half", "shard", "tiles")
        .applyInArrow(
            lambda table: _spanning_edges(table, max_distance), "src long, dst long"
        )
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the lowest id in the connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`. Exact duplicates collapse to one point, so large groups of them add no cost.
    Null and empty texts are duplicates of each other, and duplicate input rows are preserved.
    """
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprinted = materialize_stage(fingerprinted.drop("text"), "fingerprints")
    min_doc_ids = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    points = materialize_stage(min_doc_ids, "points")
    edges = materialize_stage(
        link_fingerprints(points.select("fingerprint"), max_distance), "links"
    )

    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    linked = materialize_stage(points.join(labels, "fingerprint"), "linked-points")
    component_ids = linked.groupBy("label").agg(F.min("first_id").alias("first_id"))
    relabelled = null_safe_join(linked.drop("first_id"), component_ids, ["label"]).drop(
        "label"
    )
    components = points.union(relabelled).groupBy("fingerprint")
    return null_safe_join(
        fingerprinted,
        components.agg(F.min("first_id").alias("component_id")),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per near-duplicate group.

    Rows that share an id are distinguished by their text. Rows with a null id pass through as is.
    """
    hash_col = unique_column_name(docs, "text_hash")
    row_num_col = unique_column_name(docs, "copy")
    keys = ["doc_id", hash_col]
    hashed = docs.dropna(subset="doc_id").withColumn(hash_col, F.xxhash64("text"))
    keyed = hashed.select(F.struct(*keys).alias("doc_id"), "text")
    groups = group_near_duplicates(keyed, shingle_words, max_distance)
    canonical_keys = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id.*"
    )
    deduplicated = (
        hashed.join(canonical_keys, keys, "left_semi")
        .withColumn(
            row_num_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
        )
        .filter(F.col(row_num_col) == 1)
    )
    return docs.filter("doc_id IS NULL").unionByName(
        deduplicated.drop(hash_col, row_num_col)
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        bit_counts[row] = np.unpackbits(hash_bytes[start:end], axis=1).sum(
            axis=0, dtype=np.int32
        )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _fingerprints_to_numpy(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _assign_shards(
    batches: Iterator[pa.RecordBatch], trees: list[Tree]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for half, tree in enumerate(trees):
            leaf_ids, members = zip(
                *route_to_leaves(_fingerprints_to_numpy(batch), tree), strict=True
            )
            shard_ids = np.repeat(np.array(leaf_ids, np.int32), list(map(len, members)))
            points = np.concatenate(members).view(np.int64)
            yield pa.record_batch(
                {
                    "half": np.full_like(shard_ids, half),
                    "shard": shard_ids,
                    "fingerprint": points,
                }
            )


def _tile_dense_shards(sharded: DataFrame, tile_points: int) -> DataFrame:
    """Split shards too dense for the tree into tiles, with one `tiles` key per pair of tiles."""
    dense_shards = (
        sharded.groupBy("half", "shard")
        .count()
        .filter(F.col("count") > 2 * tile_points)
    )
    n_tiles = F.coalesce(F.ceil(F.col("count") / tile_points), F.lit(1))
    tile_id = F.pmod(F.hash("fingerprint"), n_tiles)
    other_tiles = F.when(
        n_tiles > 1, F.array_remove(F.sequence(F.lit(0), n_tiles - 1), tile_id)
    )
    return (
        null_safe_join(sharded, dense_shards, ["half", "shard"])
        .withColumn("partner", F.explode_outer(other_tiles))
        .withColumn(
            "tiles",
            F.least(tile_id, "partner") * n_tiles + F.greatest(tile_id, "partner"),
        )
        .drop("count", "partner")
    )


def _spanning_edges(table: pa.Table, max_distance: int) -> pa.Table:
    """Link each point to the smallest point of its component within the shard, using union-find."""
    points = np.sort(_fingerprints_to_numpy(table))
    parent = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
            parent[nodes] = grandparents
        return grandparents

    for pairs in find_close_pairs(
        points, HALF_MASKS[table["half"][0].as_py()], max_distance
    ):
        while pairs.size:
            pairs = np.sort(find_roots(pairs), axis=0)
            pairs = pairs[:, pairs[0] < pairs[1]]
            np.minimum.at(parent, pairs[1], pairs[0])
    roots = points[find_roots(np.arange(len(points)))]
    edges = {"src": points, "dst": roots}
    return pa.table(
        {name: arr[points != roots].view(np.int64) for name, arr in edges.items()}
    )
