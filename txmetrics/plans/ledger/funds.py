"""Funds check: validate that both accounts exist and the sender's balance covers the amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.money import is_valid_amount
from txmetrics.operators.joins import null_safe_join
from txmetrics.sources.tables import load


def join_party_accounts(
    transfers: DataFrame, accounts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `send_entity`, `receive_entity` and `sender_balance` from the accounts table.

    They are null for an unknown account; `how="inner"` drops such transfers instead.
    """
    senders = accounts.select(
        F.col("account_id").alias("send_id"),
        F.col("bank").alias("send_entity"),
        F.col("balance").alias("sender_balance"),
    )
    receivers = accounts.select(
        F.col("account_id").alias("receive_id"), F.col("bank").alias("receive_entity")
    )
    return null_safe_join(
        null_safe_join(transfers, senders, ["send_id"], how),
        receivers,
        ["receive_id"],
        how,
    )


def check_funds(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add account details and the first matching `status` to each request.

    Each request is checked independently against the opening balance.
    """
    status = (
        F.when(~is_valid_amount(F.col("amount")), "bad_amount")
        .when(F.col("send_entity").isNull(), "unknown_sender")
        .when(F.col("receive_entity").isNull(), "unknown_receiver")
        .when(F.col("amount") > F.col("sender_balance"), "insufficient_funds")
        .otherwise("funded")
    )
    return join_party_accounts(requests, accounts).withColumn("status", status)


def filter_payable_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return requests with a valid amount and two known accounts, regardless of balance."""
    return join_party_accounts(
        requests.filter(is_valid_amount(F.col("amount"))), accounts, "inner"
    )


def filter_funded_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the requests that `check_funds` marks as 'funded', with their account details."""
    return filter_payable_requests(requests, accounts).filter(
        F.col("amount") <= F.col("sender_balance")
    )


def funds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds check result for every transfer request."""
    requests = load(spark, data_dir, "transfer_requests")
    return check_funds(requests, load(spark, data_dir, "accounts")).select(
        "request_id", "send_entity", "receive_entity", "sender_balance", "status"
    )
