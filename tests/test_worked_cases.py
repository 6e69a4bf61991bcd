"""Edge-case tests that run jobs on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import (
    NOON,
    arrow,
    at,
    make_transfer_legs,
    make_leg,
    make_payload,
    values,
    write_tables,
)
from txmetrics.catalog import find_jobs
from txmetrics.functions.times import SECOND
from txmetrics.schemas import ACTIVITY_LOG_SCHEMA
from txmetrics.sources.tables import table_path

JOBS = find_jobs()
TODAY = date(2025, 3, 9)
TOMORROW = date(2025, 3, 10)
ANN_SNAPSHOTS_AVG_TEN = [
    ("ann", direction, 10.0, 1, 10.0, 1, NOON) for direction in ("sent", "received")
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows. Ann's stored average is 10."""

    def run_job(job, *columns, **tables):
        data_dir = write_tables(
            tmp_path, lifetime_snapshots=ANN_SNAPSHOTS_AVG_TEN, **tables
        )
        return values(JOBS[job](spark, data_dir), *columns)

    return run_job


def make_received_leg(user="ann", amount=10.0, time=NOON, **overrides):
    return make_leg(user, amount, time, direction="received", **overrides)


def test_kpi_history_uses_ten_second_buckets_and_ties_on_rounded_amounts(run):
    last_in_bucket = at(seconds=10, microseconds=-1)
    log = [
        make_leg("bob", 5.00390625),
        make_leg("ann", 5.0, last_in_bucket),
        make_leg(None, 9.0),
    ]

    assert run(
        "kpi_history", activity_log=[*log, make_leg(None, 2.0, at(seconds=10))]
    ) == [
        (NOON, 3, 2, 19.00390625, 9.0, "ann", 5.0),
        (at(seconds=10), 1, 0, 2.0, 2.0, None, None),
    ]


def test_daily_alert_summary_uses_inclusive_thresholds_and_groups_by_user_bank(run):
    banks = {"send_entity": "north", "receive_entity": "south"}
    log = [make_leg("ann", amount, **banks) for amount in (19.5, 20.0, 49.5, 50.0)]
    log += [
        make_leg("bob", 900.0, **banks),
        make_received_leg("ann", 1.0, at(hours=12), **banks),
    ]

    assert run("daily_alert_summary", activity_log=log) == [
        (TODAY, "north", "sent", 5, 1, 2, 1, 119.5, 1),
        (TOMORROW, "south", "received", 1, 0, 0, 0, 0.0, 0),
    ]


def test_alert_cases_split_only_on_gaps_over_three_hours(run):
    after_max_gap = at(hours=6, microseconds=1)
    log = [
        make_leg("ann", 20.0),
        make_received_leg("ann", 50.0, at(hours=3)),
        make_leg("ann", 19.0, at(hours=5)),
    ]

    assert run(
        "alert_cases", activity_log=[*log, make_leg("ann", 30.0, after_max_gap)]
    ) == [
        ("ann", NOON, at(hours=3), 2, 1, 70.0, 5.0),
        ("ann", after_max_gap, after_max_gap, 1, 0, 30.0, 3.0),
    ]


def test_backtest_deduplicates_labeled_transfers_by_max_score(run):
    log = [
        make_leg("ann", 10.0, tx_id="a"),
        make_leg("ann", 30.0, tx_id="a"),
        make_leg("ann", 20.0, tx_id="b"),
    ]
    log += [
        make_leg("bob", 900.0, tx_id="c"),
        make_received_leg("ann", 900.0, tx_id="d"),
        make_leg("ann", 900.0),
    ]
    labels = [("a", True), ("b", False), ("c", True), ("d", True)]

    assert run("threshold_backtest", activity_log=log, fraud_labels=labels) == [
        (1, 1, 1, 1, 0, 0.5, 0.5),
        (2, 1, 1, 1, 0, 0.5, 0.5),
        (3, 1, 0, 1, 1, 1.0, 0.5),
        *[(threshold, 0, 0, 2, 1, None, 0.0) for threshold in range(4, 21)],
    ]


def test_new_counterparty_alerts_keep_ties_and_count_only_earlier_counterparties(run):
    later = at(microseconds=1)
    log = [
        make_leg(amount=1.0),
        make_leg(amount=90.0, time=later),
        make_leg(amount=90.0, counterparty=None),
    ]
    log += [
        make_leg("ann", amount, later, counterparty="cat")
        for amount in (19.0, 20.0, 20.0)
    ]
    log += [make_leg("ann", 40.0, later, counterparty="dan")]
    columns = ("counterparty", "score", "known_counterparties")

    assert run("new_counterparty_alerts", *columns, activity_log=log) == [
        ("cat", 2.0, 1),
        ("cat", 2.0, 1),
        ("dan", 4.0, 1),
    ]


def test_pass_through_requires_ninety_percent_of_three_hour_inflow(run):
    log = [
        make_received_leg("ann", 60.0, at(hours=-3)),
        make_received_leg("ann", 40.0, at(microseconds=-1)),
    ]
    log += [
        make_received_leg("ann", 500.0, at(hours=-3, microseconds=-1)),
        make_received_leg("ann", 500.0),
    ]
    log += [make_leg("ann", amount) for amount in (89.99, 90.0, 100.00005, 100.01)]
    columns = ("amount", "inflow_count", "inflow_amount")

    assert run("pass_through_transfers", *columns, activity_log=log) == [
        (90.0, 2, 100.0),
        (100.00005, 2, 100.0),
    ]


def test_duplicate_amount_excludes_first_delivery_without_precision_loss(run):
    messages = [
        (1, 0, NOON, make_payload(amount=0.01, tx_id="a")),
        (0, 9, NOON, make_payload(amount=1e15, tx_id="a")),
        *[
            (0, n, at(seconds=-n), make_payload(amount=3.0, tx_id="b"))
            for n in range(3)
        ],
        *[
            (2, n, NOON, make_payload(tx_id=tx_id))
            for n, tx_id in enumerate([None, None, "c"])
        ],
    ]

    assert run("duplicate_deliveries", transfer_messages=messages) == [
        ("a", 2, 2, NOON, NOON, 0.01),
        ("b", 3, 1, at(seconds=-2), NOON, 6.0),
    ]


def test_ingest_lag_over_ten_minutes_is_late_and_percentiles_are_discrete(run):
    lags = (-0.5, 0, 600, 600.25)
    messages = [(0, n, at(seconds=lag), make_payload()) for n, lag in enumerate(lags)]

    assert run("ingest_lag_report", transfer_messages=messages) == [
        (TODAY, None, 4, 1, 1, 0.0, 600.25, 600.25)
    ]


def test_offset_gaps_are_detected_within_each_partition(run):
    positions = [(0, 5), (0, 6), (0, 8), (1, 7), (1, 3_000_000)]
    messages = [
        (*position, at(seconds=-n), None) for n, position in enumerate(positions)
    ]

    assert run("lost_offset_ranges", transfer_messages=messages) == [
        (0, 7, 7, 1, at(seconds=-1), at(seconds=-2)),
        (1, 8, 2_999_999, 2_999_992, at(seconds=-3), at(seconds=-4)),
    ]


def test_statements_order_by_time_request_then_debit_and_allow_overdrafts(run):
    accounts = [("ann", "north", 10.0), ("bob", "north", 0.0)]
    requests = [(3, "ann", "bob", 10.0, NOON), (2, "ann", "ann", 1.0, NOON)]
    requests += [(1, "ann", "bob", 4.0, at(seconds=1)), (4, "ann", "bob", 10.5, NOON)]
    columns = ("account_id", "line_no", "request_id", "balance_after")

    assert run(
        "account_statements", *columns, accounts=accounts, transfer_requests=requests
    ) == [
        ("ann", 1, 2, 9.0),
        ("ann", 2, 2, 10.0),
        ("ann", 3, 3, 0.0),
        ("ann", 4, 1, -4.0),
        ("bob", 1, 3, 10.0),
        ("bob", 2, 1, 14.0),
    ]


def test_interbank_positions_net_per_utc_date_and_sort_uppercase_first(run):
    def make_bank_transfer(payer, payee, amount, time=NOON):
        return make_transfer_legs(
            "ann", "bob", amount, time, send_entity=payer, receive_entity=payee
        )

    log = (
        make_bank_transfer("a", "B", 5.0)
        + make_bank_transfer("B", "a", 2.0)
        + make_bank_transfer("a", "B", 1.0, at(hours=12))
    )
    log += make_bank_transfer("a", "a", 9.0) + make_bank_transfer("a", None, 9.0)

    assert run("interbank_net_positions", activity_log=log) == [
        (TODAY, "B", "a", 2, 2.0, 5.0, -3.0),
        (TOMORROW, "B", "a", 1, 0.0, 1.0, -1.0),
    ]


def test_reconciliation_reports_only_mismatched_leg_counts(run):
    log = make_transfer_legs("ann", "bob", 1.0, tx_id="twice") * 2 + make_transfer_legs(
        None, "bob", 2.0
    )
    log += [make_leg(None, 2.0), make_received_leg("cat", 3.0, tx_id="half")]

    assert run("leg_reconciliation", activity_log=log) == [
        (None, None, "bob", 2.0, NOON, 2, 1),
        ("half", "bob", "cat", 3.0, NOON, 0, 1),
    ]


def test_party_register_check_reports_first_failed_rule(run):
    log = [
        make_leg(None),
        make_leg("ann "),
        make_leg("ann"),
        make_leg("ann", send_entity="north"),
    ]
    log += [
        make_received_leg(time=at(days=n), send_entity="north", receive_entity="North")
        for n in (0, 1)
    ]

    assert run(
        "party_register_check", activity_log=log, accounts=[("ann", "north", 0.0)]
    ) == [
        (None, None, None, "missing_id", 1, 10.0, NOON),
        ("ann", None, "north", "missing_bank", 1, 10.0, NOON),
        ("ann", "North", "north", "wrong_bank", 2, 20.0, at(days=1)),
        ("ann ", None, None, "unknown_account", 1, 10.0, NOON),
    ]


def test_file_manifest_recurses_only_without_top_level_files_of_any_size(run):
    files = [
        ("lifetime", f"part-{n:02}.parquet", 64, at(seconds=n // 10)) for n in range(11)
    ]
    files += [
        ("flat", "part-0.parquet", 63, NOON),
        ("flat", "a/part-1.parquet", 99, NOON),
    ]
    nested_paths = (
        "a/x.parquet",
        "_temporary/x.parquet",
        "a/x.crc.parquet",
        "a/x.PARQUET",
    )
    files += [("deep", path, 99, NOON) for path in nested_paths]
    columns = ("folder", "recency_rank", "rel_path", "selected")

    assert run("file_manifest", *columns, output_files=files) == [
        ("deep", 1, "a/x.parquet", True),
        ("lifetime", 1, "part-10.parquet", True),
        *[("lifetime", n + 2, f"part-{n:02}.parquet", n < 9) for n in range(10)],
    ]


def test_horizon_excludes_lower_bound(run):
    log = [
        make_leg(amount=2.0),
        make_leg("ann", 4.0, at(hours=-3, microseconds=1), counterparty=None),
    ]
    log += [
        make_leg("ann", 9.0, at(hours=-3), counterparty="cat"),
        make_leg("bob", 7.0, at(days=-90)),
    ]

    assert run("user_horizon_profile", activity_log=log) == [
        ("ann", "sent", 2, 3.0, 1, *(3, 5.0, 2) * 4),
        ("bob", "sent", *(0, None, 0) * 4, 1, 7.0, 1),
    ]


def test_recent_slice_and_activity_feed_support_legacy_log_schema(spark, tmp_path):
    data_dir = str(tmp_path)
    missing_columns = ["ingested_at", "tx_id", "counterparty"]
    log = arrow(
        [make_leg(amount=1.0 + age, time=at(seconds=-age)) for age in (0, 15, 16)],
        ACTIVITY_LOG_SCHEMA,
    )
    pq.write_table(
        log.drop_columns(missing_columns), table_path(data_dir, "activity_log")
    )

    as_of_slice = JOBS["recent_slice"](
        spark, data_dir, as_of=at(seconds=-14), lookback=2 * SECOND
    )

    assert values(JOBS["recent_slice"](spark, data_dir), "amount") == [(1.0,), (16.0,)]
    assert values(as_of_slice, "amount") == [(1.0,), (16.0,), (17.0,)]
    assert values(JOBS["activity_feed"](spark, data_dir)) == [
        (1, NOON, "ann", "sent", 1.0)
    ]
