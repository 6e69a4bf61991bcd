"""Tests checking SimHash groups against an all-pairs fingerprint comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    read_table_column,
)
from txmetrics.llm.queries import near_duplicate_groups
from txmetrics.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    with_fingerprints,
)
from txmetrics.llm.vantage import (
    HALF_MASKS,
    find_close_pairs,
    build_tree,
    route_to_leaves,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(points, radius):
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


def reference_component_labels(n_nodes, edges):
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return list(map(find_root, range(n_nodes)))


def make_clustered_points():
    """Generate random points, random walks of up to five bit flips a step, and a dense cluster."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**64, 800, np.uint64).tolist()
    for i in range(2000):
        points.append(
            points[i] ^ sum({1 << int(bit) for bit in rng.integers(0, 64, i % 5 + 1)})
        )
    return np.unique(np.array(points + list(range(700)), np.uint64))


def test_fingerprints_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        "TWO words",
        "ÉCOLE Normale A\xa0B",
        "a b c d",
    ]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("old"))

    actual = [
        row.fingerprint % 2**64 for row in collect_sorted(with_fingerprints(docs))
    ]

    assert actual == list(map(fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_vantage_point_trees_match_brute_force(radius):
    points = make_clustered_points()

    pairs = np.hstack(
        [
            batch
            for mask in HALF_MASKS
            for batch in find_close_pairs(points, mask, radius)
        ]
    )

    assert set(zip(*pairs, strict=True)) == brute_force_close_pairs(points, radius)


def test_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)

    leaf_sizes = [
        len(members)
        for _, members in route_to_leaves(
            points, build_tree(points[:3000], HALF_MASKS[0], 3, 64)
        )
    ]

    assert sum(leaf_sizes) < 4 * len(points)
    assert sum(size**2 for size in leaf_sizes) < 0.1 * len(points) ** 2


def test_small_shards_and_tiles_preserve_connected_components(spark):
    points = make_clustered_points()
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )

    edges = np.array(
        link_fingerprints(fingerprints_df, shard_points=64).collect()
    ).view(np.uint64)

    assert reference_component_labels(
        len(points), np.searchsorted(points, edges)
    ) == reference_component_labels(len(points), brute_force_close_pairs(points, 3))


def test_job_matches_brute_force(spark, small_data, tmp_path):
    texts = read_table_column(small_data, "documents", "text")
    texts += [max(texts, key=len)[20 * n :] for n in range(80)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")

    rows = collect_sorted(near_duplicate_groups(spark, str(tmp_path)))

    assert [row.fingerprint for row in rows[:50]] == [
        f"{fingerprint(t):016x}" for t in texts[:50]
    ]
    points = np.array([int(row.fingerprint, 16) for row in rows], np.uint64)
    expected = reference_component_labels(
        len(texts), brute_force_close_pairs(points, 3)
    )
    assert [row.component_id for row in rows] == expected
    assert len(set(expected)) < len(set(points))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  b C"),
        (2, None),
        (3, " "),
        (4, "x"),
        (None, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select(F.lit("own").alias("component_id"), "*")

    deduplicated = drop_near_duplicates(docs).orderBy("doc_id").collect()

    assert deduplicated == [
        ("own", None, "x"),
        ("own", 2, None),
        ("own", 4, "x"),
        ("own", 5, "a b c"),
    ]


def test_texts_with_same_id_are_deduplicated_per_group(spark):
    rows = [(1, "a b c"), (5, "a b c"), (5, "p q r"), (5, "x y z"), (5, "X  Y Z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "text_hash", F.lit(7)
    )

    deduplicated = drop_near_duplicates(docs).collect()

    assert sorted(
        (row.doc_id, row.text[0].lower(), row.text_hash) for row in deduplicated
    ) == [
        (1, "a", 7),
        (5, "p", 7),
        (5, "x", 7),
    ]
