"""Graph algorithms on an edge DataFrame with `src` and `dst` columns.

Every step is a keyed join followed by an aggregation. Neighbours are never collected into lists,
so a hub is just a hot key. Iterative algorithms checkpoint their state to shared scratch tables.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.operators.joins import null_safe_join
from txmetrics.session import compute_task_count
from txmetrics.sources.scratch import materialize, release, materialize_and_release

# Target number of edges per task, and per salt bucket of a single node.
_TIES_PER_TASK, _TIES_PER_PIECE = 500_000, 2_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the `label` of its connected component, ignoring self-loops.

    Each node is repeatedly contracted into the minimum-hash node within two hops (Łącki et al.,
    "Connected Components at Scale via Local Contractions", 2018). A hub and its neighbours merge
    in one iteration. The hash is reseeded every iteration, so even a long chain shrinks by a
    constant factor.
    """
    remaining = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    levels: list[DataFrame] = []
    while not levels or not remaining.isEmpty():
        levels.append(
            materialize(_label_by_two_hop_min_hash(remaining, len(levels)), "labels")
        )
        contracted = _relabel_edges(remaining, levels[-1]).filter(
            F.col("src") != F.col("dst")
        )
        undirected = contracted.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        remaining = materialize_and_release(remaining, undirected.distinct(), "edges")
    return _resolve_final_labels(levels)


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    steps_per_check: int = 6,
) -> DataFrame:
    """Compute the PageRank `rank` of each `node` from distinct edges with a positive `weight`.

    Ranks sum to 1, and dangling nodes distribute their rank uniformly. Iteration stops once every
    node's relative error, extrapolated from its last change, is within `tolerance`.

    The uniformly distributed (teleport) term only scales the solution, so it is not recomputed at
    every step. It is updated at each convergence check, and the ranks are normalised at the end.
    """
    rank = F.col("rank")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = null_safe_join(edges, out_weights, ["src"]).select(
        F.col("src").alias("node"),
        "dst",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in every iteration.
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0.0))), "links"
    )

    ranks = nodes.withColumn("rank", F.lit(1.0))
    teleport = 1 - damping
    while True:
        previous_ranks = ranks
        for _ in range(steps_per_check):
            ranks = (
                null_safe_join(links, ranks.select("node", "rank"), ["node"])
                .groupBy("dst")
                .agg(
                    (teleport + damping * F.sum(rank * F.col("share"))).alias("rank"),
                    F.max(F.when(F.col("node") == F.col("dst"), rank)).alias(
                        "previous"
                    ),
                )
                .withColumnRenamed("dst", "node")
            )
        ranks = materialize_and_release(previous_ranks, ranks, "ranks")
        total, max_change, mean_loss = ranks.agg(
            F.sum(rank),
            F.max(F.abs(rank / F.col("previous") - 1)),
            F.avg(F.col("previous") - rank),
        ).first()
        if total is None or max_change * damping / (1 - damping) <= tolerance:
            return ranks.select("node", (rank / F.lit(total)).alias("rank"))
        teleport += mean_loss


def communities(edges: DataFrame, min_gain: float = 2e-3) -> DataFrame:
    """Return each `node` with its community `label`, given edges with a positive `weight`.

    Uses the Louvain method (Blondel et al., 2008) with synchronous moves. Nodes move to the
    neighbouring community with the highest modularity gain, until a full pass over all nodes gains
    less than `min_gain`. Communities are then contracted into the nodes of the next level, until
    none merge. Modularity discounts the edge weight expected from size alone, so a hub that every
    account pays does not collapse them into one community. Edge direction is ignored.
    """
    reversed_edges = edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"
    )
    level_edges = contracted = edges.select("src", "dst", "weight").union(
        reversed_edges
    )
    levels: list[DataFrame] = []
    while True:
        aggregated = contracted.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        level_edges = materialize_and_release(level_edges, aggregated, "ties")
        membership, has_merged = _find_best_partition(level_edges, min_gain)
        if has_merged or not levels:
            levels.append(membership.select("node", "label"))
        if not has_merged:
            release(level_edges)
            return _resolve_final_labels(levels)
        contracted = _relabel_edges(level_edges, levels[-1])


def directed_triangles(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each directed 3-cycle once, as an ordered array `cycle` of its edge rows.

    Edges must be distinct and contain no self-loops. Edges with different values in the `keys`
    columns belong to separate graphs.

    Two-edge paths are only built at the cycle's lowest-degree node (Suri and Vassilvitskii, 2011).
    A node has at most sqrt(2m) higher-degree neighbours, which avoids a join explosion at hubs.
    """
    degrees = (
        edges.select(*keys, F.explode(F.array("src", "dst")).alias("node"))
        .groupBy(*keys, "node")
        .count()
    )
    ranked = edges.select(*keys, "src", "dst", F.struct(*edges.columns).alias("edge"))
    for end in ("src", "dst"):
        ranked = null_safe_join(
            ranked, degrees.toDF(*keys, end, f"{end}_degree"), [*keys, end]
        )
    is_ascending = F.struct(
        F.col("src_degree").alias("degree"), F.col("src").alias("id")
    ) < F.struct(F.col("dst_degree").alias("degree"), F.col("dst").alias("id"))
    ranked = ranked.select(*keys, "src", "dst", "edge", is_ascending.alias("rises"))
    ranked = materialize(ranked, "edges")

    def alias_edges(
        df: DataFrame, src_col: str, dst_col: str, edge_col: str
    ) -> DataFrame:
        return df.drop("rises").toDF(*keys, src_col, dst_col, edge_col)

    outgoing = alias_edges(ranked.filter("rises"), "pivot", "second", "leaving")
    incoming = alias_edges(
        ranked.filter(~F.col("rises")), "third", "pivot", "returning"
    )
    return (
        outgoing.join(incoming, [*keys, "pivot"])
        .join(
            alias_edges(ranked, "second", "third", "closing"),
            [*keys, "second", "third"],
        )
        .select(*keys, F.array("leaving", "closing", "returning").alias("cycle"))
    )


def _label_by_two_hop_min_hash(edges: DataFrame, level: int) -> DataFrame:
    """Label each `node` with the minimum-hash node within two hops."""
    symmetric_edges = edges.union(edges.select("dst", "src")).toDF("node", "neighbour")
    endpoints = [
        F.struct(
            F.xxhash64(end, F.lit(str(level))).alias("hash"), F.col(end).alias("id")
        )
        for end in symmetric_edges.columns
    ]
    one_hop_min = symmetric_edges.groupBy("neighbour").agg(
        F.min(F.least(*endpoints)).alias("least")
    )
    return (
        null_safe_join(symmetric_edges, one_hop_min, ["neighbour"])
        .groupBy("node")
        .agg(F.min("least")["id"].alias("label"))
    )


def _find_best_partition(edges: DataFrame, min_gain: float) -> tuple[DataFrame, bool]:
    """Return the highest-modularity community assignment found, and whether it merges any nodes.

    Synchronous moves can overshoot, so the last assignment is not necessarily the best.
    """
    node_edges = edges.withColumnRenamed("src", "node")
    strengths = node_edges.groupBy("node").agg(
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / _TIES_PER_PIECE).alias("pieces"),
    )
    singletons = strengths.withColumns(
        {"label": F.col("node"), "next_label": F.col("node")}
    )
    membership = materialize(singletons, "members")
    total_weight = membership.agg(F.sum("strength")).first()[0]
    if total_weight is None:
        return membership, False
    tasks = compute_task_count(edges.sparkSession, edges.count(), _TIES_PER_TASK)
    adjacency = (
        _build_salted_adjacency(node_edges, membership)
        .repartition(tasks, "address")
        .persist()
    )
    try:
        # Populate the cache so the planner knows the rows are partitioned by `address`.
        adjacency.count()
        best, has_merged = _run_local_moves(
            adjacency, membership, total_weight, min_gain, tasks
        )
    finally:
        adjacency.unpersist()
    release(membership)
    return best, has_merged


def _build_salted_adjacency(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return each edge's `node`, salt count (`pieces`), `weight` and neighbour key (`address`).

    A hub has one `address` per salt bucket, which spreads its edges across tasks.
    """
    hubs = membership.filter(F.col("pieces") > 1).select("node", "pieces")
    adjacency = null_safe_join(
        edges.filter(F.col("node") != F.col("dst")), hubs, ["node"]
    )
    adjacency = null_safe_join(adjacency, hubs.toDF("dst", "dst_pieces"), ["dst"])
    dst_key = _salted_key("dst", _hash_salt("node", "dst_pieces"))
    return adjacency.fillna(1, ["pieces", "dst_pieces"]).select(
        "node", "pieces", "weight", dst_key
    )


def _salted_key(node_col: str, salt: Column) -> Column:
    return F.struct(F.col(node_col).alias("node"), salt.alias("piece")).alias("address")


def _hash_salt(key_col: str, salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(key_col), F.col(salt_count_col))


def _run_local_moves(
    adjacency: DataFrame,
    singletons: DataFrame,
    total_weight: float,
    min_gain: float,
    tasks: int,
) -> tuple[DataFrame, bool]:
    """Run the Louvain local moving phase until modularity converges.

    `singletons` is not released, as it is needed to recompute lost `adjacency` partitions.
    """
    best = membership = singletons
    best_scores: list[float] = []
    for sweep in count():
        current = membership.select(
            "node", "strength", "pieces", F.col("next_label").alias("label")
        )
        previous_states = {best, membership}
        updated = _move_nodes(adjacency, current, total_weight, sweep, tasks)
        membership = materialize(updated, "members")
        all_stable = F.every(F.col("wanted") == F.col("label"))
        raw_modularity, has_converged = membership.agg(F.sum("fit"), all_stable).first()
        # Round so that floating-point summation order does not affect comparisons.
        modularity = round(raw_modularity / total_weight, 9)
        if not best_scores or modularity > best_scores[-1]:
            best = membership
        best_scores.append(max([*best_scores[-1:], modularity]))
        release(*previous_states - {singletons, best, membership})
        # It takes two sweeps for every node to be eligible to move.
        if has_converged or (
            sweep >= 2 and best_scores[-1] - best_scores[-3] < min_gain
        ):
            break
    release(*{membership} - {best})
    return best, best_scores[-1] > best_scores[0]


def _move_nodes(
    adjacency: DataFrame,
    membership: DataFrame,
    total_weight: float,
    sweep: int,
    tasks: int,
) -> DataFrame:
    """Run one sweep of local moves.

    Returns each node's current `label`, modularity contribution (`fit`), best candidate community
    (`wanted`) and `next_label`.

    If all nodes moved at once, neighbours would just swap labels. Communities are therefore ordered
    randomly, and nodes move only up that order in one sweep and only down in the next.

    Labels are shuffled to the pre-partitioned edges. The resulting messages are then shuffled once.
    """
    community_sizes = membership.groupBy("label").agg(F.sum("strength").alias("size"))
    salt = F.col("piece")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    salted = null_safe_join(membership, community_sizes, ["label"]).withColumn(
        "piece", all_salts
    )
    labels = salted.select(_salted_key("node", salt), "label", "size")
    messages = adjacency.join(labels.hint("shuffle_hash"), "address").select(
        "node", _hash_salt("label", "pieces").alias("piece"), "label", "size", "weight"
    )
    # Every salt bucket gets the node's strength; only one gets its current community as a candidate.
    is_own_bucket = salt == _hash_salt("label", "pieces")
    self_messages = salted.withColumn("weight", F.when(is_own_bucket, 0.0))
    bucket_window = Window.partitionBy("node", "piece")
    candidates = (
        messages.unionByName(self_messages, allowMissingColumns=True)
        .repartition(tasks, "node", "piece")
        .groupBy("node", "piece", "label")
        .agg(
            F.sum("weight").alias("weight"),
            *[F.max(name).alias(name) for name in ("size", "strength", "pieces")],
            (F.count("pieces") > 0).alias("is_own"),
        )
        .withColumns(
            {name: F.max(name).over(bucket_window) for name in ("strength", "pieces")}
        )
        .filter(F.col("weight").isNotNull())
    )

    strength = F.col("strength")
    size = F.col("size")
    is_own = F.col("is_own")
    size_without_node = size - F.when(is_own, strength).otherwise(0)
    # Use single precision so that floating-point summation order does not affect tie-breaking.
    gain = (F.col("weight") - strength * size_without_node / total_weight).cast("float")
    moves = candidates.groupBy("node").agg(
        *[F.max(name).alias(name) for name in ("strength", "pieces")],
        F.max(F.when(is_own, F.col("label"))).alias("label"),
        F.sum(F.when(is_own, F.col("weight") - strength * size / total_weight)).alias(
            "fit"
        ),
        F.max(F.struct(gain.alias("gain"), is_own, "label"))["label"].alias("wanted"),
    )
    own_hash, target_hash = (
        F.xxhash64(name, F.lit(str(sweep // 2))) for name in ("label", "wanted")
    )
    can_move = (own_hash < target_hash) if sweep % 2 else (own_hash > target_hash)
    return moves.withColumn(
        "next_label", F.when(can_move, moves.wanted).otherwise(moves.label)
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for end in ("src", "dst"):
        labelled = null_safe_join(edges, labels.withColumnRenamed("node", end), [end])
        edges = labelled.withColumn(end, F.col("label")).drop("label")
    return edges


def _resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final label. Each level's labels are the next level's nodes."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        resolved = null_safe_join(
            level, resolved.toDF("label", "merged_into"), ["label"]
        ).select("node", F.coalesce("merged_into", "label").alias("label"))
    return resolved
