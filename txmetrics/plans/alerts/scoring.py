"""Score legs against a baseline: user history, a snapshot, a closed window or a peer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.legs import user_bank
from txmetrics.functions.scores import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    is_flagged,
    score,
    severity,
)
from txmetrics.operators.joins import null_safe_join, as_of_join
from txmetrics.plans.ingest.parsing import split_into_legs, parse_valid_transfers
from txmetrics.plans.metrics.lifetime import get_latest_snapshots
from txmetrics.plans.metrics.windows import flatten_stored_windows
from txmetrics.schemas import ALERTS_SCHEMA, LEG_COLUMNS, MESSAGE_KEY, USER_KEY
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load

SCORE_COLUMNS = ("lifetime_avg_amount", "score", "severity")


def add_score_and_severity(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `score` and `severity` based on the columns available in `df`.

    The baseline is `lifetime_avg_amount`, falling back to a window's `avg_amount`, then to 1.
    Without an `amount` column, as in snapshots, the scored value falls back to the lifetime
    average, then to 0.
    """
    amount_cols = [
        F.col(name) for name in ("amount", "lifetime_avg_amount") if name in df.columns
    ]
    baseline_cols = [
        F.col(name)
        for name in ("lifetime_avg_amount", "avg_amount")
        if name in df.columns
    ]
    score_col = score(
        amount_cols[0] if amount_cols else F.lit(0.0),
        baseline_cols[0] if baseline_cols else F.lit(1.0),
    )
    return df.withColumn("score", score_col).withColumn(
        "severity", severity(F.col("score"), thresholds)
    )


def score_against_own_mean(
    legs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each leg against the mean for its user and direction, including the leg itself."""
    baselines = legs.groupBy(*USER_KEY).agg(
        F.avg("amount").alias("lifetime_avg_amount")
    )
    return add_score_and_severity(null_safe_join(legs, baselines, USER_KEY), thresholds)


def get_latest_averages(snapshots: DataFrame) -> DataFrame:
    """Return the latest stored `lifetime_avg_amount` for each user and direction."""
    latest = get_latest_snapshots(
        snapshots.select(*USER_KEY, "processed_at", "lifetime_avg_amount")
    )
    return latest.drop("processed_at")


def score_against_snapshots(
    legs: DataFrame, snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each leg against its user's latest stored average. `legs` may be a stream.

    Legs without a stored average get a null score and normal severity.
    """
    return add_score_and_severity(
        null_safe_join(legs, get_latest_averages(snapshots), USER_KEY), thresholds
    )


def score_as_ingested(
    log: DataFrame, snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each logged leg against the latest snapshot as of its ingestion time."""
    with_baseline = as_of_join(
        log,
        snapshots,
        USER_KEY,
        row_time="ingested_at",
        valid_from="processed_at",
        value="lifetime_avg_amount",
    )
    return add_score_and_severity(with_baseline, thresholds)


def score_against_windows(
    legs: DataFrame, windows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each leg per `window_name` against its user's last closed window as of event time."""
    with_baseline = as_of_join(
        legs,
        windows,
        USER_KEY,
        row_time="event_time",
        valid_from="window_end",
        value="avg_amount",
        series=["window_name"],
    )
    return add_score_and_severity(with_baseline, thresholds)


def score_against_peers(
    legs: DataFrame, snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score legs with no stored average against the mean for their `bank` and direction."""
    with_bank = legs.withColumn("bank", user_bank())
    peer_averages = with_bank.groupBy("bank", "direction").agg(
        F.avg("amount").alias("avg_amount")
    )
    cold_start_legs = null_safe_join(
        with_bank, snapshots.select(*USER_KEY).distinct(), USER_KEY, "left_anti"
    )
    scored_legs = add_score_and_severity(
        null_safe_join(cold_start_legs, peer_averages, ["bank", "direction"]),
        thresholds,
    )
    return scored_legs.withColumnRenamed("avg_amount", "peer_avg_amount")


def flag_messages(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Parse raw topic records and return alerts for legs that are outliers from their user's mean.

    Computing means and scores takes two passes. The required columns are materialized first,
    because parsing again costs several times as much as reading them back.
    """
    required_cols = (
        *MESSAGE_KEY,
        "send_id",
        "receive_id",
        "amount",
        "event_time",
        "tx_id",
    )
    transfers = materialize(
        parse_valid_transfers(records).select(*required_cols), "transfers"
    )
    scored_legs = score_against_own_mean(split_into_legs(transfers), thresholds)
    return scored_legs.filter(is_flagged()).select(ALERTS_SCHEMA.names)


def load_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full activity log from `data_dir` and score it against the latest snapshots."""
    log = load(spark, data_dir, "activity_log")
    return score_against_snapshots(log, load(spark, data_dir, "lifetime_snapshots"))


def flag_unusual_transfers(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag legs in the archived topic, by default at 2x their user's lifetime average or more."""
    return flag_messages(load(spark, data_dir, "transfer_messages"), thresholds)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged leg with its score and severity against the latest stored average."""
    return load_scored_log(spark, data_dir).select(*LEG_COLUMNS, *SCORE_COLUMNS)


def snapshot_asof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged leg's score as of ingestion time, for explaining past alerts."""
    log = load(spark, data_dir, "activity_log")
    return score_as_ingested(log, load(spark, data_dir, "lifetime_snapshots")).select(
        *USER_KEY, "amount", "tx_id", "ingested_at", "processed_at", *SCORE_COLUMNS
    )


def window_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged legs flagged against recent window averages, which track behaviour drift."""
    log = load(spark, data_dir, "activity_log")
    return (
        score_against_windows(log, flatten_stored_windows(spark, data_dir))
        .filter(is_flagged())
        .select(
            *LEG_COLUMNS, "window_name", "window_end", "avg_amount", "score", "severity"
        )
    )


def cold_start_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually large legs of users with no stored average, which snapshot scoring misses."""
    log = load(spark, data_dir, "activity_log")
    return (
        score_against_peers(log, load(spark, data_dir, "lifetime_snapshots"))
        .filter(is_flagged())
        .select(*LEG_COLUMNS, "bank", "peer_avg_amount", "score", "severity")
    )
