"""Metrics over trailing horizons that end at a given timestamp rather than a window boundary."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.money import sum_where
from txmetrics.functions.times import shift_time
from txmetrics.horizons import SLIDING_WINDOWS, SlidingWindow
from txmetrics.operators.ranking import get_max_timestamp
from txmetrics.operators.trailing import TrailingSum, with_trailing_sums
from txmetrics.schemas import LEG_COLUMNS, USER_KEY
from txmetrics.sources.tables import load


def profile_users(
    legs: DataFrame, as_of: Column, horizons: Sequence[SlidingWindow] = SLIDING_WINDOWS
) -> DataFrame:
    """Compute horizon and lifetime count, mean and distinct counterparties per user and direction.

    A horizon covers the interval `(as_of - length, as_of]`. Pre-aggregating by counterparty
    computes all distinct counts in one pass, without duplicating rows.
    """
    counterparty_aggs, user_aggs = [], []
    for label, duration in _get_horizon_durations(horizons).items():
        in_horizon = (
            F.lit(True)
            if duration is None
            else F.col("event_time") > shift_time(as_of, -duration)
        )
        count_col = f"tx_count_{label}"
        total_col = f"total_{label}"
        counterparty_aggs += [
            F.count_if(in_horizon).alias(count_col),
            sum_where(in_horizon).alias(total_col),
        ]
        is_active_counterparty = F.col("counterparty").isNotNull() & (
            F.col(count_col) > 0
        )
        user_aggs += [
            F.sum(count_col).alias(count_col),
            F.try_divide(F.sum(total_col), F.sum(count_col)).alias(
                f"avg_amount_{label}"
            ),
            F.count_if(is_active_counterparty).alias(f"counterparties_{label}"),
        ]
    return (
        legs.filter(F.col("event_time") <= as_of)
        .groupBy(*USER_KEY, "counterparty")
        .agg(*counterparty_aggs)
        .groupBy(*USER_KEY)
        .agg(*user_aggs)
    )


def add_point_in_time_features(
    legs: DataFrame, horizons: Sequence[SlidingWindow] = SLIDING_WINDOWS
) -> DataFrame:
    """Add the per-horizon and lifetime count and mean of the user's strictly earlier legs.

    Later legs never affect these features, which prevents data leakage in model training.
    """
    trailing_sums, features = {}, []
    for label, duration in _get_horizon_durations(horizons).items():
        count_col = f"tx_count_{label}"
        total_col = f"total_{label}"
        trailing_sums |= {
            count_col: TrailingSum(F.lit(1), duration),
            total_col: TrailingSum(F.col("amount"), duration),
        }
        features += [
            count_col,
            F.try_divide(total_col, count_col).alias(f"avg_amount_{label}"),
        ]
    return with_trailing_sums(legs, USER_KEY, "event_time", trailing_sums).select(
        *legs.columns, *features
    )


def _get_horizon_durations(
    horizons: Sequence[SlidingWindow],
) -> dict[str, timedelta | None]:
    return {**{horizon.name: horizon.length for horizon in horizons}, "lifetime": None}


def user_horizon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user metrics as of the latest logged event, without waiting for windows to close."""
    activity_log = load(spark, data_dir, "activity_log")
    return profile_users(activity_log, get_max_timestamp(activity_log, "event_time"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged leg with its user's rolling metrics as of just before its event time."""
    return add_point_in_time_features(
        load(spark, data_dir, "activity_log").select(*LEG_COLUMNS)
    )
