"""Boundary tests for suspicious pattern detection and health checks, on small synthetic inputs."""

from datetime import timedelta

from tests.building import (
    NOON,
    at,
    create_df,
    make_leg,
    create_activity_log_df,
    make_payload,
    values,
)
from txmetrics.functions.times import HOUR, MINUTE
from txmetrics.plans.alerts.patterns import (
    find_dormant_reactivations,
    find_split_payments,
)
from txmetrics.plans.alerts.scoring import score_against_peers
from txmetrics.plans.ingest.parsing import parse_valid_transfers
from txmetrics.plans.ingest.watermarks import compare_delays
from txmetrics.plans.ledger.requests import find_double_submissions
from txmetrics.plans.upkeep.reconciliation import find_baseline_jumps
from txmetrics.schemas import (
    LIFETIME_SNAPSHOT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TRANSFER_REQUESTS_SCHEMA,
)


def test_split_payments_are_summed_per_payee_within_one_day(spark):
    log = create_activity_log_df(
        spark,
        make_leg(amount=600.0),
        make_leg(amount=400.0, time=at(days=1), tx_id="reaches_the_limit"),
        make_leg(amount=599.0, time=at(days=1, microseconds=1)),
        make_leg(amount=1000.0, time=at(hours=1)),
        make_leg(amount=900.0, counterparty="cat"),
        *[make_leg(amount=900.0, counterparty=None)] * 2,
    )

    result = find_split_payments(log)

    assert values(result, "tx_id", "part_count", "combined_amount") == [
        ("reaches_the_limit", 2, 1000.0)
    ]


def test_any_leg_reactivates_dormant_account_and_only_first_day_is_counted(spark):
    reactivated_at = at(days=30, seconds=1)
    log = create_activity_log_df(
        spark,
        make_leg(),
        make_leg(time=reactivated_at, direction="received"),
        *[make_leg(amount=7.0, time=reactivated_at + HOUR)] * 2,
        make_leg(time=reactivated_at + 24 * HOUR),
        make_leg("just_in_time"),
        make_leg("just_in_time", time=at(days=30)),
        make_leg(None),
        make_leg(None, time=at(days=99)),
    )

    assert values(find_dormant_reactivations(log)) == [
        ("ann", NOON, reactivated_at, 2, 14.0)
    ]


def test_only_users_without_baseline_are_scored_against_peers(spark):
    known_user_legs = [
        make_leg(user, 1.0, send_entity="north") for user in ("ann", "ann", None)
    ]
    log = create_activity_log_df(
        spark,
        *known_user_legs,
        make_leg("new", 37.0, send_entity="north"),
        make_leg("alone", 500.0),
    )
    snapshots = create_df(
        spark, [("ann", "sent"), (None, "sent")], LIFETIME_SNAPSHOT_SCHEMA
    )

    scored = score_against_peers(log, snapshots)

    assert values(scored, "user_id", "score") == [("alone", 1.0), ("new", 3.7)]


def test_duplicate_request_burst_ends_when_gap_exceeds_one_minute(spark):
    seconds_by_request_id = {9: 0, 3: 60, 4: 120, 5: 180.000001}
    rows = [
        (request_id, "ann", "bob", 5.0, at(seconds=seconds))
        for request_id, seconds in seconds_by_request_id.items()
    ]
    rows += [
        (6, "ann", "bob", 5.01, NOON),
        *((n, "ann", None, 5.0, NOON) for n in (7, 8)),
    ]

    result = find_double_submissions(create_df(spark, rows, TRANSFER_REQUESTS_SCHEMA))

    assert values(result, "first_request_id", "submissions", "extra_amount") == [
        (9, 3, 10.0)
    ]


def test_future_event_time_advances_watermark_past_later_batches(spark):
    midnight = at(hours=12)
    arrivals = [
        (midnight - MINUTE, make_payload(time=midnight + 10 * MINUTE)),
        (midnight - MINUTE, make_payload(time=NOON)),
        (midnight, make_payload(amount=3.0, time=midnight)),
    ]
    records = create_df(
        spark, [(0, n, *row) for n, row in enumerate(arrivals)], TOPIC_RECORD_SCHEMA
    )

    result = compare_delays(parse_valid_transfers(records), [timedelta(0), 10 * MINUTE])

    assert values(result, "delay_seconds", "late_count", "late_amount") == [
        (0, 1, 3),
        (600, 0, 0),
    ]


def test_baseline_count_drops_and_average_jumps_are_reported(spark):
    history = [(0.0, 0), (10.0, 5), (19.0, 6), (38.0, 7), (19.0, 8), (19.0, 2)]
    rows = [
        (None, "sent", *metrics, 0.0, 0, at(days=day))
        for day, metrics in enumerate(history)
    ]

    jumps = find_baseline_jumps(create_df(spark, rows * 2, LIFETIME_SNAPSHOT_SCHEMA))

    assert values(jumps, "processed_at", "problem") == [
        (at(days=3), "average_rose"),
        (at(days=4), "average_fell"),
        (at(days=5), "count_fell"),
    ]
