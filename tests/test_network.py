"""Tests for the graph algorithms and the jobs built on them."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, create_df, make_leg, create_activity_log_df, values
from tests.comparing import run_sql
from txmetrics.operators.graphs import (
    communities,
    connected_components,
    directed_triangles,
)
from txmetrics.plans.network.structure import account_flow_rank, find_communities
from txmetrics.plans.network.trails import trace_downstream_transfers
from txmetrics.schemas import FRAUD_LABELS_SCHEMA, DOUBLE, STRING, build_schema

EDGES_SCHEMA = build_schema(src=STRING, dst=STRING, weight=DOUBLE)


def collect_node_groups(rows):
    nodes_by_label = defaultdict(set)
    for node, label in rows:
        nodes_by_label[label].add(node)
    return sorted(nodes_by_label.values(), key=min)


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = [f"c{n:03d}" for n in range(200)]
    star = [f"s{n}" for n in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "s0") for leaf in star),
        ("p", "q"),
        ("q", "p"),
    ]

    result = connected_components(create_df(spark, edges, EDGES_SCHEMA))

    assert collect_node_groups(values(result, "node", "label")) == [
        set(chain),
        {"p", "q"},
        set(star),
    ]


def test_directed_triangles_match_brute_force(spark):
    rng = random.Random(2)
    edges = [
        pair
        for pair in permutations("habcdefg", 2)
        if "h" in pair or rng.random() < 0.4
    ]

    result = directed_triangles(create_df(spark, edges, EDGES_SCHEMA))

    cycles = [
        sorted((edge["src"], edge["dst"]) for edge in row.cycle)
        for row in result.collect()
    ]
    expected = [
        sorted([(a, b), (b, c), (c, a)])
        for a, b, c in permutations("habcdefg", 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= set(edges)
    ]
    assert sorted(cycles) == sorted(expected)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_flow_rank_is_within_one_percent_of_exact_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    payments = run_sql(
        "SELECT * FROM activity_log WHERE direction = 'sent' AND user_id <> counterparty",
        data_dir,
    ).to_pylist()
    ids = sorted(
        {row[column] for row in payments for column in ("user_id", "counterparty")}
    )
    adjacency = np.zeros((len(ids), len(ids)))
    for row in payments:
        adjacency[ids.index(row["user_id"]), ids.index(row["counterparty"])] += row[
            "amount"
        ]
    transition = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    transition /= transition.sum(axis=1, keepdims=True)
    exact_ranks = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition.T, np.full(len(ids), 0.15 / len(ids))
    )

    accounts, ranks, payer_counts, payee_counts = zip(
        *values(account_flow_rank(spark, data_dir))
    )

    assert list(accounts) == ids
    np.testing.assert_allclose(ranks, exact_ranks, rtol=0.01)
    assert sum(ranks) == pytest.approx(1)
    assert list(payer_counts) == list((adjacency > 0).sum(axis=0))
    assert list(payee_counts) == list((adjacency > 0).sum(axis=1))


def test_communities_are_detected_despite_shared_hub(spark):
    cliques = [[f"{name}{n}" for n in range(8)] for name in "abcd"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [(member, "hub") for clique in cliques for member in clique]
    legs = [make_leg(payer, counterparty=payee) for payer, payee in pairs]
    degenerate_legs = [
        make_leg(None),
        make_leg("a0", counterparty=None),
        make_leg("loner", counterparty="loner"),
    ]

    result = find_communities(
        create_activity_log_df(
            spark, *legs, *degenerate_legs, make_leg("a7", 990.0, counterparty="b0")
        )
    )

    non_hub_df = result.filter(F.col("account_id") != "hub")
    assert collect_node_groups(values(non_hub_df, "account_id", "community_id")) == [
        set(c) for c in cliques
    ]
    assert values(non_hub_df, "outside_amount", "account_id")[-1][1] == "a7"


def test_communities_merge_across_levels_until_convergence(spark):
    # In each group of eight, edge weights fall from pairs to fours to the whole group.
    # Edges between groups have negligible weight.
    weights = {1: 16.0, 2: 4.0, 4: 1.0}
    edges = [
        (n, n ^ bit, weight)
        for n in range(512)
        for bit, weight in weights.items()
        if n & bit
    ]
    edges += [(n, (n + 8) % 512, 0.01) for n in range(0, 512, 8)]

    result = communities(
        spark.createDataFrame(edges, "src long, dst long, weight double")
    )

    expected = [set(range(first, first + 8)) for first in range(0, 512, 8)]
    assert (
        sorted(collect_node_groups(values(result, "node", "label")), key=min)
        == expected
    )


def test_downstream_trace_requires_strictly_later_transfer_within_three_hours(spark):
    transfers = [
        make_leg("victim", counterparty="m0", tx_id="stolen"),
        make_leg("m0", counterparty="same_instant"),
        make_leg("m0", time=at(hours=3, microseconds=1), counterparty="too_late"),
        *(
            make_leg(f"m{n}", time=at(hours=3 * n + 3), counterparty=f"m{n + 1}")
            for n in range(7)
        ),
    ]

    result = trace_downstream_transfers(
        create_activity_log_df(spark, *transfers),
        create_df(spark, [("stolen", True)], FRAUD_LABELS_SCHEMA),
    )

    assert values(result, "counterparty", "hops") == [(f"m{n}", n) for n in range(6)]
