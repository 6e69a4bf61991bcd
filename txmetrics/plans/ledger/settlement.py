"""Settlement of funded transfers between accounts and between their banks.

Every debit has a matching credit, so the total balance is constant. All requests in a batch are
checked against the pre-batch balance, so together they can overdraw an account.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_sent
from txmetrics.functions.money import sum_where
from txmetrics.functions.times import DAY, time_bucket_index, utc_date
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.running import with_running_sums
from txmetrics.plans.ingest.parsing import split_into_legs
from txmetrics.plans.ledger.funds import filter_funded_requests, filter_payable_requests
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import load, write_and_read_back


def sum_debits_and_credits(transfers: DataFrame) -> DataFrame:
    """Sum `debits` and `credits` for each account in the transfers. Supports streaming input."""
    return (
        split_into_legs(transfers)
        .groupBy(F.col("user_id").alias("account_id"))
        .agg(
            sum_where(is_sent()).alias("debits"), sum_where(~is_sent()).alias("credits")
        )
    )


def settle(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Settle the funded requests as one batch and return the updated accounts table.

    Each account has its `opening_balance`, `debits`, `credits` and new `balance`.
    """
    account_totals = sum_debits_and_credits(filter_funded_requests(requests, accounts))
    debits = F.coalesce("debits", F.lit(0.0))
    credits = F.coalesce("credits", F.lit(0.0))
    return accounts.join(account_totals, "account_id", "left").select(
        "account_id",
        "bank",
        F.col("balance").alias("opening_balance"),
        debits.alias("debits"),
        credits.alias("credits"),
        (F.col("balance") - debits + credits).alias("balance"),
    )


def settle_day_by_day(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Settle each UTC date's requests as one batch, against the previous closing balances.

    Returns each account's `closing_balance` and its funded and refused request counts.
    Dates run sequentially; each batch is a distributed join and aggregation. An account is carried
    forward only until its last request; later credits and non-senders are added at the end.
    """
    spark, day = requests.sparkSession, F.col("day")
    scratch_dir = StoragePath(spark, new_scratch_path(spark, "settlement"))
    payable = filter_payable_requests(requests, accounts).select(
        "send_id",
        "receive_id",
        "amount",
        time_bucket_index("requested_at", DAY).alias("day"),
    )
    batches = write_and_read_back(
        payable, f"{scratch_dir}/requests", partition_by=["day"]
    )
    days = sorted(
        int(name.partition("=")[2])
        for name in (scratch_dir / "requests").matches("day=*")
    )

    zero = F.lit(0).cast("long")
    last_request_days = (
        batches.groupBy("send_id").agg(F.max(day)).toDF("account_id", "last_day")
    )
    opening_ledger = accounts.select(
        "account_id",
        zero.alias("funded_count"),
        zero.alias("refused_count"),
        F.col("balance").alias("closing_balance"),
    )
    ledger = opening_ledger.join(last_request_days, "account_id")
    previous_partition = None
    for current_day in days:
        settled = _settle_batch(batches.filter(day == current_day), ledger)
        has_later_requests = F.coalesce(F.col("last_day") > current_day, F.lit(False))
        day_path = scratch_dir / f"ledger/day={current_day}"
        settled = write_and_read_back(
            settled.withColumn("open", has_later_requests),
            str(day_path),
            partition_by=["open"],
        )
        if previous_partition:
            previous_partition.remove()
        ledger = settled.filter("open").drop("open")
        previous_partition = day_path / "open=true"
    if not days:
        return opening_ledger
    final_entries = (
        spark.read.schema(opening_ledger.schema)
        .parquet(f"{scratch_dir}/ledger")
        .select(opening_ledger.columns)
    )
    non_senders = opening_ledger.join(last_request_days, "account_id", "left_anti")
    return final_entries.union(non_senders).groupBy("account_id").agg(*_ledger_sums())


def _settle_batch(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    balances = ledger.select(F.col("account_id").alias("send_id"), "closing_balance")
    amount = F.col("amount")
    is_funded = amount <= F.col("closing_balance")
    entries = split_into_legs(
        null_safe_join(batch, balances, ["send_id"], "inner")
    ).select(
        F.col("user_id").alias("account_id"),
        (is_sent() & is_funded).cast("long").alias("funded_count"),
        (is_sent() & ~is_funded).cast("long").alias("refused_count"),
        F.when(~is_funded, 0.0)
        .when(is_sent(), -amount)
        .otherwise(amount)
        .alias("closing_balance"),
    )
    combined = ledger.unionByName(entries, allowMissingColumns=True)
    return combined.groupBy("account_id").agg(
        *_ledger_sums(), F.max("last_day").alias("last_day")
    )


def _ledger_sums() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("funded_count", "refused_count", "closing_balance")
    ]


def build_account_statements(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's settled entries, numbered in time order, with a running balance."""
    funded_requests = filter_funded_requests(requests, accounts)
    entries = split_into_legs(funded_requests).select(
        F.col("user_id").alias("account_id"),
        "request_id",
        "direction",
        "requested_at",
        "amount",
    )
    statement_lines = with_running_sums(
        entries,
        ["account_id"],
        ["requested_at", "request_id", ~is_sent()],
        {
            "line_no": F.lit(1),
            "moved": F.when(is_sent(), -1).otherwise(1) * F.col("amount"),
        },
    )
    return null_safe_join(statement_lines, accounts, ["account_id"], "inner").select(
        "account_id",
        "line_no",
        "request_id",
        "direction",
        "requested_at",
        "amount",
        (F.col("balance") + F.col("moved")).alias("balance_after"),
    )


def compute_interbank_netting(legs: DataFrame) -> DataFrame:
    """Compute gross flows and the net amount the first bank owes, per UTC date and bank pair."""
    payer_bank = F.col("send_entity")
    payee_bank = F.col("receive_entity")
    return (
        legs.filter(is_sent() & (payer_bank != payee_bank))
        .groupBy(
            utc_date("event_time").alias("event_date"),
            F.least(payer_bank, payee_bank).alias("first_bank"),
            F.greatest(payer_bank, payee_bank).alias("second_bank"),
        )
        .agg(
            F.count("*").alias("tx_count"),
            sum_where(payer_bank < payee_bank).alias("first_to_second"),
            sum_where(payer_bank > payee_bank).alias("second_to_first"),
        )
        .withColumn("net_amount", F.col("first_to_second") - F.col("second_to_first"))
    )


def account_settlement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle all requests as one batch and write the result as the next accounts table."""
    settled = settle(
        load(spark, data_dir, "transfer_requests"), load(spark, data_dir, "accounts")
    )
    updated_accounts = write_and_read_back(
        settled, output or new_scratch_path(spark, "accounts")
    )
    return updated_accounts.withColumnRenamed("balance", "closing_balance")


def sequential_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the requests in daily batches, carrying balances forward."""
    requests = load(spark, data_dir, "transfer_requests")
    return settle_day_by_day(requests, load(spark, data_dir, "accounts"))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's statement for the batch of requests, showing any overdrafts."""
    requests = load(spark, data_dir, "transfer_requests")
    return build_account_statements(requests, load(spark, data_dir, "accounts"))


def interbank_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net positions between banks from the activity log."""
    return compute_interbank_netting(load(spark, data_dir, "activity_log"))
