"""Tests for the query plan properties that let jobs scale to large, skewed input."""

import re
from collections import Counter
from functools import partial
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.building import create_df, make_payload, create_topic_df, values
from tests.comparing import executed_plan
from txmetrics.functions.scores import Thresholds
from txmetrics.functions.times import HOUR
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.running import with_running_sums
from txmetrics.operators.trailing import TrailingSum, with_trailing_sums
from txmetrics.plans.alerts.scoring import (
    score_against_own_mean,
    score_against_snapshots,
    score_as_ingested,
)
from txmetrics.plans.dashboard.panels import volume_by_direction, window_feed
from txmetrics.plans.ingest.parsing import transaction_legs, parse_valid_transfers
from txmetrics.plans.ledger.funds import check_funds
from txmetrics.plans.metrics.lifetime import (
    latest_lifetime_snapshot,
    summarise_lifetime,
)
from txmetrics.plans.metrics.profiles import add_point_in_time_features
from txmetrics.schemas import ACCOUNTS_SCHEMA, MESSAGE_KEY
from txmetrics.sources.outputs import read_windows
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load, save
from txmetrics.sources.topics import FolderTopic, stream_parquet
from txmetrics.sources.versioned import KeyedTable
from txmetrics.streaming.alerts import (
    ALERTS_OUTPUT,
    start_baseline_alerts,
    start_running_alerts,
)
from txmetrics.streaming.replay import replay_settings
from txmetrics.streaming.returns import RETURNS_OUTPUT, start_return_matching
from txmetrics.streaming.sessions import start_sessions
from txmetrics.streaming.sinks import await_termination
from txmetrics.streaming.transfers import start_balances

NUM_ROWS = 60_000

# Simulate a cluster whose tables are too large to broadcast, with thresholds scaled to `NUM_ROWS`.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed_log(spark, configure):
    """Return an activity log in which one hot user has a third of the rows."""
    configure(LARGE_INPUT_CONF)
    df = spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'hot', hex(id % 997)) AS user_id",
        "'sent' AS direction",
        "hex(id % 991) AS counterparty",
        "1 + rand(1) AS amount",
        "timestamp_seconds(id) AS event_time",
        "md5(hex(id)) AS tx_id",
        "timestamp_seconds(id) AS ingested_at",
    )
    return materialize(df, "skewed")


def get_final_plan(df):
    df.toArrow()
    return executed_plan(df).partition("== Initial Plan ==")[0]


def measure_shuffle_bytes(spark, action):
    local_dir = Path(spark.conf.get("spark.local.dir"))
    files_before = set(local_dir.rglob("shuffle_*.data"))
    action()
    return sum(
        file.stat().st_size
        for file in set(local_dir.rglob("shuffle_*.data")) - files_before
    )


def make_sparse_log(spark, num_legs, is_delayed="false"):
    """Return an activity log with ten legs per user, spaced days apart."""
    seconds_expr = f"id * {120 * 86400 // num_legs}"
    df = spark.range(num_legs, numPartitions=2).selectExpr(
        f"hex(id % {num_legs // 10}) AS user_id",
        "'sent' AS direction",
        "hex(id % 991) AS counterparty",
        "1 + rand(1) AS amount",
        f"timestamp_seconds({seconds_expr}) AS event_time",
        f"timestamp_seconds({seconds_expr} + if({is_delayed}, 3600, 0)) AS ingested_at",
    )
    return materialize(df, "sparse")


def make_lifetime_snapshots(log):
    return summarise_lifetime(log).withColumn(
        "processed_at", F.timestamp_seconds(F.lit(0))
    )


@pytest.mark.parametrize(
    "score",
    [
        score_against_own_mean,
        lambda log: score_against_snapshots(log, make_lifetime_snapshots(log)),
        lambda log: score_as_ingested(log, make_lifetime_snapshots(log)),
    ],
    ids=["own_mean", "newest_snapshot", "as_ingested"],
)
def test_scoring_uses_skew_join_when_baselines_cannot_be_broadcast(skewed_log, score):
    plan = get_final_plan(score(skewed_log))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_funds_check_uses_skew_join_for_hot_sender(skewed_log):
    requests = skewed_log.withColumnsRenamed(
        {"user_id": "send_id", "counterparty": "receive_id"}
    )
    accounts = skewed_log.selectExpr(
        "user_id AS account_id", "'north' AS bank", "9D AS balance"
    )

    assert "skew=true" in get_final_plan(check_funds(requests, accounts.distinct()))


def test_row_numbering_distributes_hot_key_across_tasks(skewed_log):
    numbered_df = with_running_sums(
        skewed_log, ["user_id"], ["tx_id"], {"line": F.lit(1)}
    )

    hot_rows = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .filter("user_id = 'hot'")
        .toArrow()
    )

    assert sorted(hot_rows["line"].to_pylist()) == list(range(1, NUM_ROWS // 3 + 1))
    assert max(Counter(hot_rows["task"].to_pylist()).values()) < hot_rows.num_rows / 2


@pytest.mark.parametrize(
    "hot_time", ["event_time", "timestamp_seconds(0)"], ids=["key", "copies"]
)
def test_trailing_sums_distribute_hot_key_across_tasks(skewed_log, configure, hot_time):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "4k"})
    log = skewed_log.withColumn(
        "time", F.expr(f"if(user_id = 'hot', {hot_time}, event_time)")
    )
    sums = {"so_far": TrailingSum(F.lit(1), HOUR, inclusive=True)}

    result = with_trailing_sums(
        log, ["user_id"], "time", sums, quiet_rows=NUM_ROWS // 60
    )

    rows = result.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
    rows_per_task = Counter(row["task"] for row in rows if row["user_id"] == "hot")
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_stream_scoring_distributes_hot_user_across_tasks(spark, skewed_log, tmp_path):
    log_with_offsets = skewed_log.withColumns(
        dict.fromkeys(MESSAGE_KEY, F.lit(0).cast("long"))
    )
    save(log_with_offsets, f"{tmp_path}/legs")
    legs = stream_parquet(spark, f"{tmp_path}/legs", log_with_offsets.schema)

    settings = replay_settings(spark)
    flag_all_thresholds = Thresholds(0.01, 5)
    await_termination(
        start_baseline_alerts(
            legs, make_lifetime_snapshots(skewed_log), settings, flag_all_thresholds
        )
    )

    hot_user_alerts = spark.read.parquet(settings.output(ALERTS_OUTPUT)).filter(
        "user_id = 'hot'"
    )
    rows_per_task = [
        size
        for _, size in hot_user_alerts.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == NUM_ROWS // 3 and max(rows_per_task) < NUM_ROWS // 6


def test_return_matching_distributes_duplicates_across_state_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "12"})
    payloads = [make_payload(amount=1.0 + n * (n % 3)) for n in range(900)]
    save(create_topic_df(spark, *payloads), f"{tmp_path}/topic")
    settings = replay_settings(spark)
    records = FolderTopic(f"{tmp_path}/topic").read_stream(spark)

    await_termination(start_return_matching(parse_valid_transfers(records), settings))

    state_reader = spark.read.format("statestore").option("joinSide", "left")
    state_counts = (
        state_reader.load(settings.checkpoint(RETURNS_OUTPUT))
        .groupBy("partition_id")
        .count()
    )
    partition_sizes = [size for _, size in state_counts.collect()]
    assert max(partition_sizes) <= 3 * median(partition_sizes)


def test_small_batch_does_not_shuffle_large_stored_table(spark, configure, tmp_path):
    def list_shuffle_files():
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    transfers = spark.range(NUM_ROWS).selectExpr(
        *[f"md5(hex(id)) AS {name}" for name in ("user_id", "send_id", "tx_id")],
        *[f"timestamp_seconds(0) AS {name}" for name in ("event_time", "ingested_at")],
        *("md5(hex(id + 1)) AS receive_id", "'sent' AS direction", "1D AS amount"),
    )
    accounts = transfers.selectExpr(
        "user_id AS account_id", "'north' AS bank", "9D AS balance"
    )
    save(transfers, str(tmp_path), "append")
    settings = replay_settings(spark)
    stream_df = stream_parquet(spark, str(tmp_path), transfers.schema)
    jobs = (
        partial(start_balances, accounts=accounts),
        start_running_alerts,
        start_sessions,
    )
    await_termination(*(start_job(stream_df, settings=settings) for start_job in jobs))
    save(transfers.limit(5), str(tmp_path), "append")
    files_before = list_shuffle_files()

    await_termination(*(start_job(stream_df, settings=settings) for start_job in jobs))

    # Each stored key is 32 bytes, so shuffling the stored table would exceed this limit.
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < NUM_ROWS
    )


def test_messages_are_scanned_and_parsed_once(spark, small_data):
    plan = get_final_plan(transaction_legs(spark, small_data))
    assert (plan.count("FileScan"), plan.count("from_json")) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    plan = get_final_plan(volume_by_direction(spark, small_data))

    assert "GreaterThanOrEqual(ingested_at" in plan
    assert "struct<direction:string,amount:double,ingested_at:timestamp>" in plan


@pytest.mark.parametrize("job", [latest_lifetime_snapshot, window_feed])
def test_top_n_per_key_is_applied_before_shuffle(spark, small_data, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(job(spark, small_data))
    )


def test_key_lookup_join_count_does_not_grow_with_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ACCOUNTS_SCHEMA, ["account_id"])
    join_counts = []
    lookup_keys = spark.createDataFrame([("ann",)], "account_id string")
    for balance in range(11):
        table.upsert(
            create_df(
                spark,
                [(name, "north", balance) for name in ("ann", "bob")],
                ACCOUNTS_SCHEMA,
            )
        )
        if balance in (2, 10):
            result = table.read(
                lambda df: null_safe_join(df, lookup_keys, ["account_id"], "left_semi")
            )
            join_counts.append(get_final_plan(result).count("Join"))
            assert values(result) == [("ann", "north", balance)]

    assert join_counts[0] == join_counts[1]


def test_point_in_time_features_scale_partitions_with_input_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})

    features = add_point_in_time_features(make_sparse_log(spark, 120_000)).filter(
        "tx_count_lifetime >= 0"
    )

    partition_sizes = [
        size for _, size in features.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 60_000
