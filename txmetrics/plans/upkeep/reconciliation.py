"""Consistency checks for the log and snapshots, and reconciliation with the account register."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.legs import by_direction, is_sent, user_bank
from txmetrics.operators.ranking import first_per_key
from txmetrics.schemas import USER_KEY
from txmetrics.sources.tables import load


def find_unbalanced_transfers(log: DataFrame) -> DataFrame:
    """Return transfers whose sent and received leg counts differ.

    Legs are matched on ID, parties, amount and time, since IDs can be missing or reused.
    A transfer delivered twice, with both legs each time, counts as balanced.
    """
    return (
        log.groupBy(
            "tx_id",
            by_direction("user_id", "counterparty").alias("send_id"),
            by_direction("counterparty", "user_id").alias("receive_id"),
            "amount",
            "event_time",
        )
        .agg(
            F.count_if(is_sent()).alias("sent_legs"),
            F.count_if(~is_sent()).alias("received_legs"),
        )
        .filter(F.col("sent_legs") != F.col("received_legs"))
    )


def find_register_mismatches(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return logged (user, bank) pairs that don't match the register, with the first `problem`."""
    log_totals = log.groupBy("user_id", user_bank().alias("logged_bank")).agg(
        F.count("*").alias("leg_count"),
        F.sum("amount").alias("total_amount"),
        F.max("event_time").alias("last_event_time"),
    )
    registered_banks = accounts.select(
        F.col("account_id").alias("user_id"), F.col("bank").alias("registered_bank")
    )
    problem = (
        F.when(F.col("user_id").isNull(), "missing_id")
        .when(F.col("registered_bank").isNull(), "unknown_account")
        .when(F.col("logged_bank").isNull(), "missing_bank")
        .when(F.col("logged_bank") != F.col("registered_bank"), "wrong_bank")
    )
    return (
        log_totals.join(registered_banks, "user_id", "left")
        .select(
            "user_id",
            "logged_bank",
            "registered_bank",
            problem.alias("problem"),
            "leg_count",
            "total_amount",
            "last_event_time",
        )
        .filter(F.col("problem").isNotNull())
    )


def find_baseline_jumps(
    snapshots: DataFrame, ratio_threshold: float = 2.0
) -> DataFrame:
    """Return snapshot rows that change abruptly from the previous row for the same key.

    Only rows whose previous snapshot has at least one leg are checked. A `problem` of 'count_fell'
    means the processor lost state. 'average_rose' and 'average_fell' mean the average changed by
    a factor of at least `ratio_threshold`, so scores are no longer comparable: fraud that inflates
    a user's average masks subsequent fraud.
    """
    avg_amount = F.col("lifetime_avg_amount")
    tx_count = F.col("lifetime_tx_count")
    deduplicated = first_per_key(
        snapshots, [*USER_KEY, "processed_at"], [avg_amount.desc(), tx_count.desc()]
    )
    window_spec = Window.partitionBy(*USER_KEY).orderBy("processed_at")
    with_previous = deduplicated.select(
        *USER_KEY,
        "processed_at",
        avg_amount,
        tx_count,
        F.lag("processed_at").over(window_spec).alias("previous_processed_at"),
        F.lag(avg_amount).over(window_spec).alias("previous_avg_amount"),
        F.lag(tx_count).over(window_spec).alias("previous_tx_count"),
    )
    previous_avg = F.col("previous_avg_amount")
    problem = (
        F.when(tx_count < F.col("previous_tx_count"), "count_fell")
        .when(avg_amount == previous_avg, None)
        .when(avg_amount >= ratio_threshold * previous_avg, "average_rose")
        .when(ratio_threshold * avg_amount <= previous_avg, "average_fell")
    )
    return with_previous.withColumn("problem", problem).filter(
        (F.col("previous_tx_count") > 0) & F.col("problem").isNotNull()
    )


def leg_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged transfers with missing or extra legs."""
    return find_unbalanced_transfers(load(spark, data_dir, "activity_log"))


def party_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged users that are missing from the register or registered with another bank."""
    log = load(spark, data_dir, "activity_log")
    return find_register_mismatches(log, load(spark, data_dir, "accounts"))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baselines whose count fell, or whose average doubled or halved, between snapshots."""
    return find_baseline_jumps(load(spark, data_dir, "lifetime_snapshots"))
