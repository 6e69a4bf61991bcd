"""Tests for scores and dashboard panels against hand-computed results for eight transfers."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    arrow,
    at,
    make_transfer_legs,
    create_df,
    make_leg,
    create_activity_log_df,
    values,
)
from tests.comparing import executed_plan
from txmetrics.functions.scores import Thresholds, is_flagged
from txmetrics.plans.alerts.scoring import (
    add_score_and_severity,
    score_against_own_mean,
)
from txmetrics.plans.dashboard.panels import (
    build_time_series,
    build_user_filter,
    get_latest_users,
    get_latest_legs,
    get_latest_scored_legs,
    filter_recent,
    get_recent_or_latest,
)
from txmetrics.plans.dashboard.refresh import DashboardInputs, refresh_panels
from txmetrics.plans.upkeep.compaction import compact
from txmetrics.schemas import (
    ACTIVITY_LOG_SCHEMA,
    LIFETIME_SNAPSHOT_SCHEMA,
    DOUBLE,
    build_schema,
)
from txmetrics.sources.outputs import LOG_OUTPUT
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import empty

TRANSFERS = [
    ("t1", "ann", "cat", 10.0, 0),
    ("t2", "ann", "cat", 10.0, 1),
    ("t3", "ann", "dan", 10.0, 1),
    ("t4", "ann", "dan", 10.0, 3),
    ("t5", "ann", "bob", 10.0, 4),
    ("t6", "ann", "dan", 250.0, 12),
    ("t7", "bob", "bob", 30.0, 12),
    ("t8", "cat", "bob", 80.0, 15),
]
LEGS = [
    leg
    for tx_id, sender, receiver, amount, offset_seconds in TRANSFERS
    for leg in make_transfer_legs(
        sender, receiver, amount, at(seconds=offset_seconds), tx_id=tx_id
    )
]


@pytest.fixture
def log(spark):
    return create_activity_log_df(spark, *LEGS)


@pytest.fixture
def inputs(tmp_path):
    """Create inputs with one valid and one corrupt log file, and no snapshots or windows."""
    log_dir = tmp_path / LOG_OUTPUT
    log_dir.mkdir()
    pq.write_table(arrow(LEGS, ACTIVITY_LOG_SCHEMA), log_dir / "part-0.parquet")
    (log_dir / "part-junk.parquet").write_bytes(b"?" * 100)
    return DashboardInputs.below(str(tmp_path))


def test_thresholds_are_inclusive_and_configurable(log):
    def collect_flagged(thresholds):
        flagged_df = score_against_own_mean(log, thresholds).filter(is_flagged())
        return values(flagged_df, "tx_id", "direction", "severity")

    assert collect_flagged(Thresholds()) == [
        ("t6", "received", "medium"),
        ("t6", "sent", "high"),
        ("t8", "received", "medium"),
    ]
    assert collect_flagged(Thresholds(medium=3, high=6)) == [("t6", "sent", "medium")]


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        ({"amount": 7.0, "lifetime_avg_amount": 0.0}, (7.0, "high")),
        (
            {"amount": 7.0, "lifetime_avg_amount": None, "avg_amount": 1.0},
            (None, "normal"),
        ),
        ({"amount": 7.0, "avg_amount": 3.5}, (2.0, "medium")),
        ({"amount": 7.0}, (7.0, "high")),
        ({"lifetime_avg_amount": 7.0}, (1.0, "normal")),
        ({"avg_amount": 7.0}, (0.0, "normal")),
    ],
)
def test_score_and_severity_use_available_columns(spark, columns, expected):
    df = create_df(spark, [columns], build_schema(**dict.fromkeys(columns, DOUBLE)))
    assert values(add_score_and_severity(df), "score", "severity") == [expected]


def test_refresh_builds_all_panels_from_consistent_snapshot(spark, inputs):
    panels = refresh_panels(spark, inputs, now=at(seconds=22))
    appended_rows = arrow([make_leg("eve", time=at(seconds=20))], ACTIVITY_LOG_SCHEMA)
    pq.write_table(appended_rows, f"{inputs.log}/part-1.parquet")

    def collect_column(panel_name, column):
        return [value for _, value in values(panels[panel_name], "line_no", column)]

    assert values(panels["activity_kpis"]) == [(6, 4, 720.0, 250.0)]
    assert collect_column("activity_timeline", "volume") == [560.0, 0.0, 0.0, 160.0]
    assert collect_column("volume_by_direction", "direction") == ["received", "sent"]
    assert collect_column("top_users_by_volume", "user_id") == [
        "ann",
        "dan",
        "bob",
        "cat",
    ]
    assert collect_column("activity_feed", "tx_id") == [
        "t8",
        "t8",
        "t6",
        "t6",
        "t7",
        "t7",
    ]
    assert collect_column("last_active_users", "user_id") == [
        "bob",
        "cat",
        "ann",
        "dan",
    ]
    assert collect_column("scored_feed", "score") == [None] * 16
    assert collect_column("window_feed", "user_id") == []


def test_refresh_falls_back_when_idle_and_returns_no_panels_without_data(
    spark, inputs, tmp_path
):
    idle_panels = refresh_panels(spark, inputs, now=at(hours=1))

    assert values(idle_panels["activity_kpis"], "tx_count") == [(16,)]
    assert refresh_panels(spark, DashboardInputs.below(str(tmp_path / "missing"))) == {}


def test_refresh_uses_event_time_when_ingested_at_is_missing(spark, inputs):
    legacy_table = arrow(LEGS, ACTIVITY_LOG_SCHEMA).drop_columns("ingested_at")
    pq.write_table(legacy_table, f"{inputs.log}/part-0.parquet")

    panels = refresh_panels(spark, inputs)

    assert values(panels["activity_kpis"]) == [(6, 4, 720.0, 250.0)]


def test_refresh_prunes_date_partitions_of_compacted_log(spark, log, tmp_path):
    inputs = DashboardInputs.below(str(tmp_path))
    compact(
        log.union(create_activity_log_df(spark, make_leg(time=at(days=-9)))), inputs.log
    )

    kpis_df = refresh_panels(spark, inputs, now=at(seconds=22))["activity_kpis"]

    assert values(kpis_df) == [(6, 4, 720.0, 250.0)]
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-03-09", executed_plan(kpis_df))


def test_refresh_with_file_limit_reads_only_latest_files(spark, inputs):
    latest_path = f"{inputs.log}/part-1.parquet"
    pq.write_table(
        arrow([make_leg("eve", time=at(seconds=20))], ACTIVITY_LOG_SCHEMA), latest_path
    )
    os.utime(latest_path, (2**31, 2**31))

    panels = refresh_panels(spark, inputs, newest_files=1)

    assert values(panels["last_active_users"], "user_id") == [("eve",)]


def test_fallback_limit_applies_only_when_recent_window_is_empty(log):
    assert (
        get_recent_or_latest(log, F.lit(at(seconds=22)), fallback_rows=1).count() == 6
    )
    assert (
        get_recent_or_latest(log, F.lit(at(seconds=25)), fallback_rows=1).count() == 2
    )
    assert (
        get_recent_or_latest(log, F.lit(at(seconds=25.000001)), fallback_rows=1).count()
        == 1
    )


@pytest.mark.parametrize(
    "now", [at(days=-9), at(seconds=24), at(hours=1), at(days=2), at(days=99)]
)
def test_latest_rows_are_independent_of_reference_time(spark, log, now):
    users_df = get_latest_users(log, F.lit(now), limit=3)
    snapshots_df = empty(spark, LIFETIME_SNAPSHOT_SCHEMA)
    feed_df = get_latest_scored_legs(
        log, snapshots_df, build_user_filter(users_df), F.lit(now), limit=6
    )

    assert values(users_df, "line_no", "user_id") == [
        (1, "bob"),
        (2, "cat"),
        (3, "ann"),
    ]
    assert values(feed_df, "line_no", "tx_id") == list(
        enumerate("t8 t8 t6 t7 t7 t5".split(), 1)
    )


def test_skips_older_rows_when_recent_rows_satisfy_limit(log):
    is_old = F.col("ingested_at") < at(seconds=12)
    user_id_or_error = F.when(is_old, F.raise_error("made-up failure")).otherwise(
        F.col("user_id")
    )
    fault_injected_df = materialize(log, "log").withColumn("user_id", user_id_or_error)

    users_df = get_latest_users(fault_injected_df, F.lit(at(seconds=22)), limit=4)

    assert values(users_df, "user_id") == [("ann",), ("bob",), ("cat",), ("dan",)]


def test_feed_uses_event_time_and_available_columns_for_legacy_schema(log):
    legacy_df = log.drop("ingested_at", "tx_id", "counterparty")

    feed_df = get_latest_legs(filter_recent(legacy_df, F.lit(at(seconds=22))))

    assert feed_df.columns == [
        "line_no",
        "event_time",
        "user_id",
        "direction",
        "amount",
    ]
    assert [amount for _, amount in values(feed_df, "line_no", "amount")] == [
        80,
        80,
        30,
        250,
        250,
        30,
    ]


def test_time_series_fills_long_gaps_with_one_second_buckets(spark):
    timeline_df = build_time_series(
        create_activity_log_df(spark, make_leg(), make_leg(time=at(seconds=25_000)))
    )

    summary_df = timeline_df.agg(
        F.count_distinct("bucket_start"), F.count("*"), F.sum("tx_count")
    )

    assert values(summary_df) == [(25_001, 25_001, 2)]
