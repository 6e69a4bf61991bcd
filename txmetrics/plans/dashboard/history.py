"""Historical dashboard KPIs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.money import round_to_cents
from txmetrics.functions.times import floor_time
from txmetrics.plans.dashboard.panels import LOOKBACK, get_time_column
from txmetrics.sources.tables import load


def compute_kpi_history(log: DataFrame, interval: timedelta = LOOKBACK) -> DataFrame:
    """Compute the KPIs and the top user by volume for each non-empty `interval`."""
    user_id = F.col("user_id")
    volume = F.col("volume")
    user_metrics = log.groupBy(
        floor_time(get_time_column(log), interval).alias("interval_start"), user_id
    ).agg(
        F.count("*").alias("legs"),
        F.sum("amount").alias("volume"),
        F.max("amount").alias("largest"),
    )
    top_user = F.min(
        F.when(
            user_id.isNotNull(),
            F.struct((-round_to_cents(volume)).alias("rank"), user_id, volume),
        )
    )
    return user_metrics.groupBy("interval_start").agg(
        F.sum("legs").alias("tx_count"),
        F.count(user_id).alias("active_users"),
        F.sum(volume).alias("total_amount"),
        F.max("largest").alias("max_amount"),
        top_user["user_id"].alias("top_user"),
        top_user["volume"].alias("top_user_volume"),
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for each ten-second interval of the activity log."""
    return compute_kpi_history(load(spark, data_dir, "activity_log"))
