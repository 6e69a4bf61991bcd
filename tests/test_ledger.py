"""Tests for funds checks and settlement."""

import math
from collections import Counter
from itertools import groupby

import pytest

from tests.building import NOON, create_df, values
from tests.comparing import run_sql
from txmetrics.plans.ledger.funds import check_funds
from txmetrics.plans.ledger.settlement import (
    account_settlement,
    sequential_settlement,
    settle,
)
from txmetrics.schemas import ACCOUNTS_SCHEMA, TRANSFER_REQUESTS_SCHEMA
from txmetrics.sources.tables import load, table_path


def test_requests_up_to_opening_balance_are_funded_independently(spark):
    accounts_df = create_df(
        spark, [("ann", "north", 100.0), ("bob", "south", 0.0)], ACCOUNTS_SCHEMA
    )
    amounts = [100.0, 100.0, 100.001, math.nan]
    rows = [
        (request_id, "ann", "bob", amount, NOON)
        for request_id, amount in enumerate(amounts)
    ]
    rows += [(4, "Ann", None, 1.0, NOON), (5, "ann", "bob ", 1.0, NOON)]
    requests_df = create_df(spark, rows, TRANSFER_REQUESTS_SCHEMA)

    assert dict(
        values(check_funds(requests_df, accounts_df), "request_id", "status")
    ) == {
        0: "funded",
        1: "funded",
        2: "insufficient_funds",
        3: "bad_amount",
        4: "unknown_sender",
        5: "unknown_receiver",
    }
    settled_df = settle(requests_df, accounts_df)
    assert values(settled_df, "account_id", "balance") == [
        ("ann", -100.0),
        ("bob", 200.0),
    ]


def test_settlement_is_stored_as_an_accounts_table(spark, small_data, tmp_path):
    settled_df = account_settlement(
        spark, small_data, table_path(str(tmp_path), "accounts")
    )

    accounts_df = load(spark, str(tmp_path), "accounts")

    assert values(accounts_df) == values(
        settled_df, "account_id", "bank", "closing_balance"
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_sequential_settlement_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    balances = dict(values(load(spark, data_dir, "accounts"), "account_id", "balance"))
    valid_requests = [
        row
        for row in run_sql(
            "FROM transfer_requests ORDER BY requested_at", data_dir
        ).to_pylist()
        if 0 < (row["amount"] or 0) < math.inf
        and {row["send_id"], row["receive_id"]} <= balances.keys()
    ]
    outcome_counts = Counter()
    for _, daily_requests in groupby(
        valid_requests, key=lambda row: row["requested_at"].date()
    ):
        opening_balances = dict(balances)
        for row in daily_requests:
            is_funded = row["amount"] <= opening_balances[row["send_id"]]
            outcome_counts[row["send_id"], is_funded] += 1
            if is_funded:
                balances[row["send_id"]] -= row["amount"]
                balances[row["receive_id"]] += row["amount"]

    assert values(sequential_settlement(spark, data_dir)) == [
        (
            account_id,
            outcome_counts[account_id, True],
            outcome_counts[account_id, False],
            pytest.approx(balance, abs=1e-6),
        )
        for account_id, balance in sorted(balances.items())
    ]
