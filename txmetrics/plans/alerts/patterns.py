"""Detect suspicious patterns in a single account's transaction history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_payment, is_sent
from txmetrics.functions.scores import DEFAULT_THRESHOLDS, Thresholds, is_flagged
from txmetrics.functions.times import DAY, shift_time, time_bucket_index
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.trailing import TrailingSum, with_trailing_sums
from txmetrics.plans.alerts.scoring import score_against_snapshots
from txmetrics.schemas import TRANSFER_COLUMNS
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load

INFLOW_WINDOW = timedelta(hours=3)

# Single payments at or above this amount are assumed to be reviewed anyway.
REVIEW_LIMIT = 1000.0

# Well below one cent, and well above floating-point summation error.
_AMOUNT_TOLERANCE = 0.0001


def flag_first_payments(
    legs: DataFrame, snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return flagged sent legs that are the user's first payment to a counterparty.

    `known_counterparties` is the number of distinct accounts the user had previously paid.
    """
    payments = legs.filter(is_sent()).dropna(subset=["user_id", "counterparty"])
    first_payments = payments.groupBy("user_id", "counterparty").agg(
        F.min("event_time").alias("event_time")
    )
    counterparty_counts = with_trailing_sums(
        materialize(first_payments, "first-payments"),
        ["user_id"],
        "event_time",
        {"known_counterparties": TrailingSum(F.lit(1))},
    )
    flagged = score_against_snapshots(payments, snapshots, thresholds).filter(
        is_flagged()
    )
    return null_safe_join(
        flagged, counterparty_counts, first_payments.columns, "inner"
    ).select(*TRANSFER_COLUMNS, "score", "known_counterparties")


def find_pass_throughs(
    legs: DataFrame, lookback: timedelta = INFLOW_WINDOW, min_ratio: float = 0.9
) -> DataFrame:
    """Return sent legs that forward between `min_ratio` and 100% of the inflow within `lookback`."""
    amount = F.col("amount")
    inflow = F.col("inflow_amount")
    inflow_sums = {
        "inflow_count": TrailingSum(F.when(~is_sent(), 1), lookback),
        "inflow_amount": TrailingSum(F.when(~is_sent(), amount), lookback),
    }
    user_legs = legs.filter(F.col("user_id").isNotNull())
    return (
        with_trailing_sums(user_legs, ["user_id"], "event_time", inflow_sums)
        .filter(is_sent() & (F.col("inflow_count") > 0))
        .filter(
            amount.between(
                min_ratio * inflow - _AMOUNT_TOLERANCE, inflow + _AMOUNT_TOLERANCE
            )
        )
        .select(
            "user_id", "counterparty", "event_time", "tx_id", "amount", *inflow_sums
        )
    )


def find_split_payments(
    legs: DataFrame, limit: float = REVIEW_LIMIT, lookback: timedelta = DAY
) -> DataFrame:
    """Detect structuring: payments below `limit` to one payee that together reach it in `lookback`.

    Returns each payment at which the trailing total is at least `limit`. `part_count` and
    `combined_amount` cover the window up to and including that payment's timestamp.
    """
    amount = F.col("amount")
    sums = {
        "part_count": TrailingSum(F.lit(1), lookback, inclusive=True),
        "combined_amount": TrailingSum(amount, lookback, inclusive=True),
    }
    small_payments = legs.filter(is_payment() & (amount < limit)).select(
        *TRANSFER_COLUMNS
    )
    return with_trailing_sums(
        small_payments, ["user_id", "counterparty"], "event_time", sums
    ).filter(
        (F.col("part_count") > 1)
        & (F.col("combined_amount") >= limit - _AMOUNT_TOLERANCE)
    )


def find_dormant_reactivations(
    legs: DataFrame, dormancy: timedelta = 30 * DAY, monitoring_period: timedelta = DAY
) -> DataFrame:
    """Aggregate the legs a user sent within `monitoring_period` of each reactivation.

    A reactivation is the first leg after an inactivity gap longer than `dormancy`. Such a gap
    cannot fit inside a time bucket of width `dormancy`, so only each bucket's first and last
    timestamps are sorted, which leaves a few rows per user per year.
    """
    buckets = legs.groupBy(
        "user_id", time_bucket_index("event_time", dormancy).alias("slot")
    ).agg(F.min("event_time").alias("woke_at"), F.max("event_time").alias("last"))
    last_active = F.lag("last").over(Window.partitionBy("user_id").orderBy("slot"))
    reactivations = buckets.select(
        "user_id", last_active.alias("last_active"), "woke_at"
    ).filter(F.col("woke_at") > shift_time("last_active", dormancy))
    time = F.col("event_time")
    in_period = (time >= F.col("woke_at")) & (
        time < shift_time("woke_at", monitoring_period)
    )
    sent_legs = legs.filter(is_sent() & F.col("user_id").isNotNull())
    return (
        null_safe_join(sent_legs, reactivations, ["user_id"], "inner", in_period)
        .groupBy(reactivations.columns)
        .agg(F.count("*").alias("sent_count"), F.sum("amount").alias("sent_amount"))
    )


def new_counterparty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusually large first payments to a counterparty, a sign of account takeover."""
    activity_log = load(spark, data_dir, "activity_log")
    return flag_first_payments(
        activity_log, load(spark, data_dir, "lifetime_snapshots")
    )


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers that forward nearly all of a recent inflow, a sign of money mule activity."""
    return find_pass_throughs(load(spark, data_dir, "activity_log"))


def split_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments below 1,000 to one payee that total 1,000 or more within a day."""
    return find_split_payments(load(spark, data_dir, "activity_log"))


def dormant_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts that start sending money after more than 30 days of inactivity."""
    return find_dormant_reactivations(load(spark, data_dir, "activity_log"))
