"""Reports on scored legs: daily alert summaries, review cases and threshold backtests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_sent, user_bank
from txmetrics.functions.money import sum_where
from txmetrics.functions.scores import HIGH, MEDIUM, is_flagged
from txmetrics.functions.times import time_bucket_index, utc_date
from txmetrics.operators.sessions import sessionize
from txmetrics.plans.alerts.scoring import load_scored_log
from txmetrics.sources.tables import load

CASE_GAP = timedelta(hours=3)


def summarise_alerts(scored_legs: DataFrame) -> DataFrame:
    """Aggregate severity counts and flagged amounts and users by UTC date, bank and direction."""
    return scored_legs.groupBy(
        utc_date("event_time").alias("event_date"),
        user_bank().alias("bank"),
        "direction",
    ).agg(
        F.count("*").alias("leg_count"),
        F.count_if(F.col("score").isNull()).alias("unscored_count"),
        F.count_if(F.col("severity") == MEDIUM).alias("medium_count"),
        F.count_if(F.col("severity") == HIGH).alias("high_count"),
        sum_where(is_flagged()).alias("flagged_amount"),
        F.count_distinct(F.when(is_flagged(), F.col("user_id"))).alias("flagged_users"),
    )


def group_alerts_into_cases(
    scored_legs: DataFrame, gap: timedelta = CASE_GAP
) -> DataFrame:
    """Sessionize each user's sent and received alerts into cases, split at gaps over `gap`."""
    alert_buckets = (
        scored_legs.filter(is_flagged() & F.col("user_id").isNotNull())
        .groupBy("user_id", time_bucket_index("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("alert_count"),
            F.count_if(F.col("severity") == HIGH).alias("high_count"),
            F.sum("amount").alias("total_amount"),
            F.max("score").alias("max_score"),
        )
    )
    return (
        sessionize(alert_buckets, ["user_id"], gap)
        .groupBy("user_id", F.col("session_start").alias("case_start"))
        .agg(
            F.max("last_event_time").alias("case_end"),
            *[
                F.sum(name).alias(name)
                for name in ("alert_count", "high_count", "total_amount")
            ],
            F.max("max_score").alias("max_score"),
        )
    )


def backtest_thresholds(
    scored_legs: DataFrame, labels: DataFrame, max_threshold: int = 20
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for thresholds 1 to `max_threshold`.

    Each labelled transfer counts once, using the maximum score of its sent legs. Transfers are
    pre-aggregated by the highest integer threshold they reach, so the final window processes
    only `max_threshold` + 1 rows.
    """
    transfers = (
        scored_legs.filter(is_sent())
        .groupBy("tx_id")
        .agg(F.coalesce(F.max("score"), F.lit(0)).alias("score"))
        .join(labels, "tx_id")
        .select(
            F.floor(F.least("score", F.lit(max_threshold))).alias("threshold"),
            "is_fraud",
        )
    )
    all_thresholds = scored_legs.sparkSession.range(
        max_threshold + 1, numPartitions=1
    ).toDF("threshold")
    label_counts = (
        transfers.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.count_if("is_fraud").alias("fraud"),
            F.count_if(~F.col("is_fraud")).alias("honest"),
        )
    )
    running_window = Window.orderBy(F.desc("threshold"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("fraud").over(running_window)
    false_positives = F.sum("honest").over(running_window)
    total_fraud = F.sum("fraud").over(full_window)
    total_legitimate = F.sum("honest").over(full_window)
    return label_counts.select(
        F.col("threshold").cast("int"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (total_fraud - true_positives).alias("false_negatives"),
        (total_legitimate - false_positives).alias("true_negatives"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "alert_precision"
        ),
        F.try_divide(true_positives, total_fraud).alias("fraud_recall"),
    ).filter(F.col("threshold") > 0)


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise flagged legs, users and amounts by day, bank and direction."""
    return summarise_alerts(load_scored_log(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the log's alerts into cases so that analysts review each incident once."""
    return group_alerts_into_cases(load_scored_log(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest score thresholds 1 to 20 against confirmed fraud labels."""
    return backtest_thresholds(
        load_scored_log(spark, data_dir), load(spark, data_dir, "fraud_labels")
    )
