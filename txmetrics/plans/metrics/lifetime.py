"""Lifetime metrics per user and direction, used as baselines for scoring legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.sketches import COUNTERPARTY_ERROR
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.ranking import first_per_key
from txmetrics.schemas import DOUBLE, STRING, TIMESTAMP, USER_KEY, LONG, build_schema
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import load
from txmetrics.sources.versioned import KeyedTable

# Lifetime metrics that support incremental merges; distinct counts are not additive.
# The last two columns record the action and table version of the row's most recent merge.
MERGED_LIFETIME_SCHEMA = build_schema(
    user_id=STRING,
    direction=STRING,
    lifetime_avg_amount=DOUBLE,
    lifetime_tx_count=LONG,
    lifetime_total_amount=DOUBLE,
    processed_at=TIMESTAMP,
    merge_action=STRING,
    merge_version=LONG,
)


def summarise_lifetime(
    legs: DataFrame, distinct_error: float | None = None
) -> DataFrame:
    """Compute the mean, count, sum and distinct non-null counterparties per user and direction.

    The exact distinct count requires a shuffle on user and counterparty. With `distinct_error`
    it is approximated in fixed memory per user, which also supports streaming input.
    """
    if distinct_error is None:
        counterparty_count = F.count_distinct("counterparty")
    else:
        counterparty_count = F.approx_count_distinct("counterparty", distinct_error)
    return legs.groupBy(*USER_KEY).agg(
        F.avg("amount").alias("lifetime_avg_amount"),
        F.count("*").alias("lifetime_tx_count"),
        F.sum("amount").alias("lifetime_total_amount"),
        counterparty_count.alias("lifetime_distinct_counterparties"),
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per user and direction, breaking ties by higher metric values."""
    sort_columns = (
        "processed_at",
        "lifetime_avg_amount",
        "lifetime_tx_count",
        "lifetime_total_amount",
        "lifetime_distinct_counterparties",
    )
    order_by = [F.desc(name) for name in sort_columns if name in snapshots.columns]
    return first_per_key(snapshots, USER_KEY, order_by)


def open_merge_target(snapshots: DataFrame, path: str) -> KeyedTable:
    """Open the lifetime table at `path`, initialising it from the latest snapshots if it is new."""
    table = KeyedTable(snapshots.sparkSession, path, MERGED_LIFETIME_SCHEMA, USER_KEY)
    if not table.current().parts:
        table.replace(get_latest_snapshots(snapshots).to(MERGED_LIFETIME_SCHEMA))
    return table


def merge_new_legs(table: KeyedTable, activity_log: DataFrame) -> DataFrame:
    """Update each row with the legs ingested after its `processed_at`, and insert new keys.

    The metrics and `processed_at` are updated in one atomic upsert, so reruns are idempotent, even
    after a failure. Returns the table with this run's `merge_action` for each row.
    """
    version = table.current().number + 1
    high_water_mark = F.col("processed_at")
    new_legs = null_safe_join(activity_log, table.read(), USER_KEY).filter(
        high_water_mark.isNull() | (F.col("ingested_at") > high_water_mark)
    )
    count = F.count("*") + F.coalesce(F.max("lifetime_tx_count"), F.lit(0))
    total = F.sum("amount") + F.coalesce(F.max("lifetime_total_amount"), F.lit(0))
    updates = new_legs.groupBy(*USER_KEY).agg(
        (total / count).alias("lifetime_avg_amount"),
        count.alias("lifetime_tx_count"),
        total.alias("lifetime_total_amount"),
        F.max("ingested_at").alias("processed_at"),
        F.when(F.max(high_water_mark).isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
        F.lit(version).cast("long").alias("merge_version"),
    )
    table.upsert(updates)
    action = F.when(F.col("merge_version") == version, F.col("merge_action")).otherwise(
        "unchanged"
    )
    return table.read().withColumn("merge_action", action).drop("merge_version")


def lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's exact lifetime sent and received metrics from the activity log."""
    return summarise_lifetime(load(spark, data_dir, "activity_log"))


def approx_lifetime_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's lifetime distinct counterparties the same way as the processor."""
    return summarise_lifetime(
        load(spark, data_dir, "activity_log"), COUNTERPARTY_ERROR
    ).select(*USER_KEY, "lifetime_tx_count", "lifetime_distinct_counterparties")


def latest_lifetime_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored snapshot for each user and direction."""
    return get_latest_snapshots(load(spark, data_dir, "lifetime_snapshots"))


def lifetime_snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored lifetime metrics from the activity log."""
    snapshots = load(spark, data_dir, "lifetime_snapshots")
    table = open_merge_target(snapshots, output or new_scratch_path(spark, "lifetime"))
    return merge_new_legs(table, load(spark, data_dir, "activity_log"))
