"""Dashboard panels, computed from the activity log or its most recent time slice.

Panels count legs, so a transfer with both legs logged counts twice. All rows in a batch share the
same `ingested_at`, so rankings use the remaining columns as tie-breakers to keep refreshes
deterministic.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.money import round_to_cents
from txmetrics.functions.scores import DEFAULT_THRESHOLDS, Thresholds
from txmetrics.functions.times import (
    DAY,
    HOUR,
    SECOND,
    shift_time,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.ranking import get_max_timestamp, top_n, top_n_per_key
from txmetrics.plans.alerts.scoring import add_score_and_severity
from txmetrics.plans.metrics.lifetime import get_latest_snapshots
from txmetrics.schemas import ACTIVITY_LOG_SCHEMA, USER_KEY
from txmetrics.sources.outputs import flatten_bounds, iter_latest_windows
from txmetrics.sources.tables import load, load_with_stored_schema

LOOKBACK = timedelta(seconds=10)

# Activity feed columns, in display order.
FEED_COLUMNS = (
    "ingested_at",
    "event_time",
    "user_id",
    "direction",
    "counterparty",
    "amount",
    "tx_id",
)

# Increasing lookbacks to search for the latest rows before falling back to a full scan.
_SEARCH_LOOKBACKS = (LOOKBACK, 3 * HOUR, 7 * DAY)

# Maximum number of timeline steps in a single row's array.
_STEPS_PER_ROW = 10_000


def get_time_column(log: DataFrame) -> str:
    """Return the column name used for recency: `ingested_at` if present, else `event_time`."""
    return "ingested_at" if "ingested_at" in log.columns else "event_time"


def filter_recent(
    log: DataFrame, as_of: Column, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep rows at or after `as_of` minus `lookback`, with no upper bound to allow clock skew."""
    cutoff = shift_time(as_of, -lookback)
    if "ingest_date" in log.columns:
        log = log.filter(F.col("ingest_date") >= utc_date(cutoff))
    return log.filter(F.col(get_time_column(log)) >= cutoff)


def get_recent_or_latest(
    log: DataFrame,
    as_of: Column,
    lookback: timedelta = LOOKBACK,
    fallback_rows: int = 30,
) -> DataFrame:
    """Return all recent rows, or the latest rows if there are none, so an idle feed isn't blank."""
    recent_log = filter_recent(log, as_of, lookback)
    if recent_log.isEmpty():
        return _get_latest_rows(log, as_of, fallback_rows).drop("line_no")
    return recent_log


def compute_kpis(recent_log: DataFrame) -> DataFrame:
    """Compute one row of KPIs: leg count, distinct users, total and max amount (0 if empty)."""
    return recent_log.agg(
        F.count("*").alias("tx_count"),
        F.count_distinct("user_id").alias("active_users"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.max("amount"), F.lit(0.0)).alias("max_amount"),
    )


def build_time_series(recent_log: DataFrame, step: timedelta = SECOND) -> DataFrame:
    """Aggregate leg count and volume per `step`, zero-filling gaps between non-empty buckets."""
    bucket_totals = recent_log.groupBy(
        time_bucket_index(get_time_column(recent_log), step).alias("slot")
    ).agg(F.count("*").alias("tx_count"), F.sum("amount").alias("volume"))
    first = F.col("first")
    last = F.col("last")
    start = F.col("start")
    time_spine = (
        bucket_totals.agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
        .withColumn("start", F.explode(F.sequence(first, last, F.lit(_STEPS_PER_ROW))))
        .withColumn(
            "slot",
            F.explode(F.sequence(start, F.least(start + _STEPS_PER_ROW - 1, last))),
        )
    )
    return time_spine.join(bucket_totals, "slot", "left").select(
        (F.col("slot") - first + 1).alias("line_no"),
        time_bucket_start(F.col("slot"), step).alias("bucket_start"),
        F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
    )


def rank_directions(recent_log: DataFrame) -> DataFrame:
    """Return sent and received volume in descending order."""
    return _rank_by_volume(recent_log, "direction", limit=2)


def rank_users(recent_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top users by combined sent and received volume, excluding null user IDs."""
    return _rank_by_volume(
        recent_log.filter(F.col("user_id").isNotNull()), "user_id", limit
    )


def get_latest_legs(recent_log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest legs, projected to the available `FEED_COLUMNS`."""
    legs = recent_log.select(
        *[name for name in recent_log.columns if name in FEED_COLUMNS]
    )
    display_cols = [name for name in FEED_COLUMNS if name in legs.columns]
    return top_n(legs, _latest_first_order(legs), limit).select(
        "line_no", *display_cols
    )


def get_latest_users(log: DataFrame, as_of: Column, limit: int = 20) -> DataFrame:
    """Return the most recently active users across the full log, in either direction.

    `as_of` only sets where the search starts and does not affect the result.
    """
    log_tail = _get_log_tail(
        log, as_of, lambda df: _has_min_rows(df.select("user_id").distinct(), limit)
    )
    last_seen = log_tail.groupBy("user_id").agg(
        F.max(get_time_column(log)).alias("last_seen")
    )
    return top_n(last_seen, [F.desc("last_seen"), "user_id"], limit)


def build_user_filter(users: DataFrame) -> Column:
    """Build a null-safe predicate matching the small set of `users` from `get_latest_users`.

    The IDs are collected eagerly. Unlike a join, an IN list can be pushed down to skip pages.
    """
    user_ids = [row.user_id for row in users.select("user_id").collect()]
    user_id = F.col("user_id")
    matches_id = user_id.isin([uid for uid in user_ids if uid is not None])
    return (matches_id | user_id.isNull()) if None in user_ids else matches_id


def get_latest_scored_legs(
    log: DataFrame,
    snapshots: DataFrame,
    user_filter: Column,
    as_of: Column,
    limit: int = 40,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the latest legs matching `user_filter`, with lifetime metrics and scores.

    Both inputs are filtered to this small set of users before any sort or join.
    """
    legs = _get_latest_rows(log.filter(user_filter), as_of, limit)
    baselines = get_latest_snapshots(snapshots.filter(user_filter))
    return add_score_and_severity(null_safe_join(legs, baselines, USER_KEY), thresholds)


def get_latest_windows(
    windows: DataFrame, user_filter: Column, limit: int = 30
) -> DataFrame:
    """Return the most recently written windows matching `user_filter` for each horizon."""
    flattened = flatten_bounds(windows)
    recency_cols = [
        name for name in ("processed_at", "window_end") if name in flattened.columns
    ]
    tie_breakers = [
        name for name in flattened.columns if name not in (*recency_cols, "window_name")
    ]
    sort_order = [*map(F.desc, recency_cols), *tie_breakers]
    return top_n_per_key(
        flattened.filter(user_filter), ["window_name"], sort_order, limit
    )


def read_window_output_tail(
    spark: SparkSession, horizon_dir: str, user_filter: Column, limit: int = 30
) -> DataFrame:
    """Read only as many of a horizon's latest batches as `get_latest_windows` needs."""
    for windows in iter_latest_windows(spark, horizon_dir):
        if _has_min_rows(windows.filter(user_filter & ~F.col("is_repair")), limit):
            break
    return windows.drop("is_repair")


def get_window_table_tail(
    windows: DataFrame, user_filter: Column, limit: int = 30
) -> DataFrame:
    """Return the last day of windows if it has `limit` matches per horizon, else the full table.

    The time filter lets the scan skip older files. Only window names and timestamps are read
    from those files.
    """
    latest_per_horizon = (
        windows.groupBy("window_name")
        .agg(F.unix_micros(F.max("processed_at")))
        .collect()
    )
    latest_micros = [micros for _, micros in latest_per_horizon if micros is not None]
    cutoff = shift_time(F.timestamp_micros(F.lit(min(latest_micros, default=0))), -DAY)
    recent_windows = windows.filter(F.col("processed_at") >= cutoff)
    full_horizons = (
        recent_windows.filter(user_filter)
        .groupBy("window_name")
        .count()
        .filter(F.col("count") >= limit)
    )
    return (
        recent_windows if full_horizons.count() == len(latest_per_horizon) else windows
    )


def _get_log_tail(
    log: DataFrame, as_of: Column, has_enough_rows: Callable[[DataFrame], bool]
) -> DataFrame:
    """Return the shortest lookback slice that satisfies `has_enough_rows`, else the full log.

    Once a slice has enough rows for a latest-N query, older rows cannot change the result, and
    the time filter lets the scan skip their files.
    """
    slices = (filter_recent(log, as_of, lookback) for lookback in _SEARCH_LOOKBACKS)
    return next(filter(has_enough_rows, slices), log)


def _has_min_rows(df: DataFrame, min_rows: int) -> bool:
    return len(df.select().take(min_rows)) == min_rows


def _get_latest_rows(log: DataFrame, as_of: Column, limit: int) -> DataFrame:
    log_tail = _get_log_tail(log, as_of, lambda df: _has_min_rows(df, limit))
    return top_n(log_tail, _latest_first_order(log), limit)


def _latest_first_order(log: DataFrame) -> Sequence[Column | str]:
    time_col = get_time_column(log)
    tie_breakers = dict.fromkeys(("tx_id", "direction", *log.columns))
    return [
        F.desc(time_col),
        *[name for name in tie_breakers if name in log.columns and name != time_col],
    ]


def _rank_by_volume(recent_log: DataFrame, key: str, limit: int) -> DataFrame:
    # Round to cents so that floating-point summation order cannot decide ties.
    volumes = recent_log.groupBy(key).agg(F.sum("amount").alias("volume"))
    return top_n(volumes, [round_to_cents("volume").desc(), key], limit)


def _load_log_with_latest_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    log = load_with_stored_schema(spark, data_dir, "activity_log")
    log = log.select(
        *[name for name in ACTIVITY_LOG_SCHEMA.names if name in log.columns]
    )
    return log, get_max_timestamp(log, get_time_column(log))


def _load_recent_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_recent(*_load_log_with_latest_time(spark, data_dir))


def recent_slice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    clock_lag: timedelta = 5 * SECOND,
) -> DataFrame:
    """Return rows since `lookback` before `as_of` (default: latest log time minus `clock_lag`)."""
    log, latest_time = _load_log_with_latest_time(spark, data_dir)
    return filter_recent(
        log,
        shift_time(latest_time, -clock_lag) if as_of is None else F.lit(as_of),
        lookback,
    )


def idle_fallback_slice(
    spark: SparkSession, data_dir: str, idle_time: timedelta = HOUR
) -> DataFrame:
    """Return the rows the dashboard shows when nothing has been ingested for `idle_time`."""
    log, latest_time = _load_log_with_latest_time(spark, data_dir)
    return get_recent_or_latest(log, shift_time(latest_time, idle_time))


def activity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs for the log's last ten seconds."""
    return compute_kpis(_load_recent_log(spark, data_dir))


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leg count and volume per second for the log's last ten seconds."""
    return build_time_series(_load_recent_log(spark, data_dir)).drop("line_no")


def volume_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by direction for the log's last ten seconds; a mismatch means missing legs."""
    return rank_directions(_load_recent_log(spark, data_dir)).select(
        "direction", "volume", "line_no"
    )


def top_users_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by volume for the log's last ten seconds."""
    return rank_users(_load_recent_log(spark, data_dir))


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 legs from the log's last ten seconds."""
    return get_latest_legs(_load_recent_log(spark, data_dir))


def last_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently active users in the log."""
    return get_latest_users(*_load_log_with_latest_time(spark, data_dir))


def scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 40 legs of the last active users, with lifetime metrics and scores."""
    log, latest_time = _load_log_with_latest_time(spark, data_dir)
    snapshots = load(spark, data_dir, "lifetime_snapshots")
    return get_latest_scored_legs(
        log,
        snapshots,
        build_user_filter(get_latest_users(log, latest_time)),
        latest_time,
    )


def window_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recently written windows per horizon for the last active users."""
    user_filter = build_user_filter(
        get_latest_users(*_load_log_with_latest_time(spark, data_dir))
    )
    windows = get_window_table_tail(
        load(spark, data_dir, "stored_windows"), user_filter
    )
    return get_latest_windows(windows, user_filter)
