"""Operational tests: failure recovery, continuous publishing, dashboard refreshes and archiving."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    NOON,
    at,
    create_df,
    make_leg,
    create_activity_log_df,
    create_topic_df,
    values,
    write_tables,
)
from txmetrics.functions.times import DAY, time_bucket_index
from txmetrics.horizons import THREE_HOURS
from txmetrics.plans.dashboard.refresh import (
    DashboardInputs,
    EventClock,
    refresh_panels,
)
from txmetrics.plans.ingest.delivery import find_offset_gaps
from txmetrics.plans.ingest.parsing import parse_valid_transfers
from txmetrics.plans.ledger.settlement import sequential_settlement
from txmetrics.plans.upkeep.archiving import archive_outputs, summarise_storage_tiers
from txmetrics.plans.upkeep.compaction import compact
from txmetrics.schemas import (
    ACCOUNTS_SCHEMA,
    LIFETIME_SNAPSHOT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    WINDOW_METRICS_SCHEMA,
)
from txmetrics.session import get_shuffle_partitions
from txmetrics.sources.commits import commit
from txmetrics.sources.folders import read_folder
from txmetrics.sources.outputs import (
    append_windows,
    read_lifetime,
    read_windows,
    window_output,
)
from txmetrics.sources.tables import load
from txmetrics.sources.topics import FolderTopic
from txmetrics.sources.versioned import KeyedTable, VersionedTable, tidy_versions
from txmetrics.streaming.monitoring import live_transfer_monitoring
from txmetrics.streaming.publishing import (
    ACCOUNTS_OUTPUT,
    start_publishing,
    stream_publish_transfers,
)
from txmetrics.streaming.replay import Replay, replay_settings
from txmetrics.streaming.sinks import await_termination

HOURLY = window_output(THREE_HOURS)


@pytest.fixture
def two_days_of_requests(tmp_path):
    """Write two days of requests in which Bob can only spend Ann's day 1 transfer on day 2."""
    return write_tables(
        tmp_path,
        accounts=[("ann", "north", 10.0), ("bob", "south", 0.0)],
        transfer_requests=[
            (1, "ann", "bob", 8.0, NOON),
            (2, "bob", "ann", 1.0, NOON),
            (3, "bob", "ann", 6.004, at(days=1, microseconds=7)),
            (4, "ann", "bob", 3.0, at(days=1)),
        ],
    )


def test_stream_publishing_matches_batch_settlement(spark, awkward_data):
    published = stream_publish_transfers(spark, awkward_data)

    funded = sequential_settlement(spark, awkward_data).filter("funded_count > 0")
    sender_counts = published.groupBy("send_id").count()
    assert values(sender_counts) == values(funded, "account_id", "funded_count")


def test_publishing_is_idempotent_when_failed_batch_is_retried(
    spark, two_days_of_requests
):
    requests = load(spark, two_days_of_requests, "transfer_requests")
    accounts = load(spark, two_days_of_requests, "accounts")
    settings = replay_settings(spark)
    replay = Replay(requests, time_bucket_index("requested_at", DAY))
    topic = FolderTopic(settings.output("topic"))

    for _ in replay.deliveries():
        with (
            patch.object(KeyedTable, "upsert", side_effect=OSError("made-up failure")),
            pytest.raises(StreamingQueryException, match="made-up failure"),
        ):
            await_termination(
                start_publishing(replay.stream, accounts, topic, settings)
            )
        await_termination(start_publishing(replay.stream, accounts, topic, settings))

    records = read_folder(spark, topic.path, TOPIC_RECORD_SCHEMA)
    assert values(parse_valid_transfers(records), "send_id", "amount") == [
        ("ann", 8.0),
        ("bob", 6.0),
    ]
    assert find_offset_gaps(records).isEmpty()
    balances = read_folder(spark, settings.output(ACCOUNTS_OUTPUT), ACCOUNTS_SCHEMA)
    assert values(balances, "account_id", "balance") == [
        ("ann", 2 + 6.004),
        ("bob", 8 - 6.004),
    ]


def test_live_monitoring_populates_dashboard_end_to_end(spark, two_days_of_requests):
    refreshes = []

    dashboard_rows = values(
        live_transfer_monitoring(spark, two_days_of_requests, refreshes.append)
    )

    def get_panel_rows(name):
        return [row[2:] for row in dashboard_rows if row[0] == name]

    assert refreshes[0] == []
    assert [value for _, value in get_panel_rows("activity_kpis")] == [2, 2, 12, 6]
    assert get_panel_rows("activity_timeline") == [("2025-03-10T12:00:00Z", 12.0)]
    assert get_panel_rows("activity_feed") == [("ann", 6.0), ("bob", 6.0)]
    assert get_panel_rows("scored_feed") == [
        (user, 1.0) for user in ("ann", "bob", "bob", "ann")
    ]
    assert get_panel_rows("window_feed/3_hours") == [("ann", 8.0), ("bob", 8.0)] * 15
    assert get_panel_rows("window_feed/3_months") == [("ann", 8.0), ("bob", 8.0)]


def test_low_volume_writes_few_files_regardless_of_shuffle_partitions(
    spark, configure, two_days_of_requests, tmp_path
):
    shared_dir = tmp_path / "shared"
    configure({"spark.sql.shuffle.partitions": "200"})

    with patch("txmetrics.sources.scratch.shared_folder", return_value=str(shared_dir)):
        live_transfer_monitoring(spark, two_days_of_requests)

    files_per_dir = Counter(
        file.parent for file in shared_dir.glob("stream-*/output/[lwt]*/**/*.parquet")
    )
    assert set(files_per_dir.values()) == {1}
    assert (
        len(list(shared_dir.glob("stream-*/checkpoints/lifetime/state/0/[0-9]*"))) == 1
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


def test_refresh_skips_old_batches_and_dates_when_panels_are_full(spark, tmp_path):
    inputs = DashboardInputs.below(str(tmp_path))
    clock = EventClock()
    recent_legs = [make_leg(f"user{n % 20}") for n in range(40)]
    compact(
        create_activity_log_df(spark, *recent_legs, make_leg(time=at(days=-30))),
        inputs.log,
    )
    for batch in range(11):
        rows = [
            ("user0", "sent", NOON, at(minutes=n), 1.0, 1, 1.0, 1, "3_hours")
            for n in range(8)
        ]
        append_windows(
            create_df(spark, rows, WINDOW_METRICS_SCHEMA), f"{tmp_path}/{HOURLY}", batch
        )
    refresh_panels(spark, inputs, event_clock=clock)
    # Closed date partitions are treated as immutable. If this one were re-read, this leg would be the latest.
    compact(
        create_activity_log_df(
            spark, make_leg("unseen", time=at(days=1), ingested_at=at(days=-30))
        ),
        inputs.log,
    )

    panels = refresh_panels(spark, inputs, event_clock=clock)

    scanned_partitions = {
        Path(file).parent.name for file in panels["window_feed"].inputFiles()
    }
    assert scanned_partitions == {f"batch_id={batch}" for batch in range(7, 11)}
    assert values(panels["activity_kpis"], "tx_count", "active_users") == [(40, 20)]


def test_archive_rerun_recovers_from_partial_failure(spark, tmp_path):
    live_dir = str(tmp_path / "live")
    archive_dir = str(tmp_path / "archive")
    log = create_activity_log_df(
        spark, *(make_leg(time=at(days=-age)) for age in (0, 90, 91))
    )
    compact(log, f"{live_dir}/recent_transactions")
    window = {"direction": "sent", "total_amount": 1.0, "processed_at": at(days=-91)}
    windows = create_df(spark, [window], WINDOW_METRICS_SCHEMA)
    commit(windows, f"{live_dir}/{HOURLY}", "processed_date=2024-12-08/batch_id=0")
    snapshots = [(None, "sent", 1.0, 1, 1.0, 1, at(days=-age)) for age in (91, 92)]
    lifetime_table = VersionedTable(
        spark, f"{live_dir}/lifetime", LIFETIME_SNAPSHOT_SCHEMA
    )
    lifetime_table.replace(create_df(spark, snapshots * 2, LIFETIME_SNAPSHOT_SCHEMA))

    with patch.object(VersionedTable, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive_outputs(spark, live_dir, archive_dir)
    for _ in range(2):
        archive_outputs(spark, live_dir, archive_dir)

    assert values(
        summarise_storage_tiers(spark, live_dir, archive_dir).drop(
            "key_count", "total_amount"
        )
    ) == [
        ("lifetime", "archive", date(2024, 12, 7), 2),
        ("lifetime", "live", date(2024, 12, 8), 2),
        ("recent_transactions", "archive", date(2024, 12, 8), 1),
        ("recent_transactions", "live", date(2024, 12, 9), 1),
        ("recent_transactions", "live", date(2025, 3, 9), 1),
        ("windowed", "archive", date(2024, 12, 8), 1),
    ]
    assert read_windows(spark, f"{archive_dir}/{HOURLY}").count() == 1


def test_version_cleanup_retains_one_version_per_run(spark, tmp_path):
    for _ in range(2):
        with tidy_versions():
            table = VersionedTable(spark, str(tmp_path), TOPIC_RECORD_SCHEMA)
            for _ in range(3):
                table.replace(create_topic_df(spark, b"a"))

    assert Counter(path.name.split("-")[0] for path in tmp_path.glob("v*")) == {
        "v3": 1,
        "v6": 1,
    }


def test_shuffle_partitions_on_cluster_ignore_initial_parallelism():
    spark_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    empty_conf = SimpleNamespace(get=lambda key, default="200": default)

    assert (
        get_shuffle_partitions(
            SimpleNamespace(conf=empty_conf, sparkContext=spark_context)
        )
        == 200
    )
