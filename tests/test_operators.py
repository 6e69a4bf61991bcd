"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, at, create_df, make_leg, create_activity_log_df, values
from txmetrics.functions.times import DAY, HOUR, MINUTE, SECOND, time_bucket_index
from txmetrics.horizons import SlidingWindow
from txmetrics.operators.joins import as_of_join
from txmetrics.operators.running import with_running_sums
from txmetrics.operators.sessions import sessionize
from txmetrics.operators.skew import isolate_hot_keys
from txmetrics.operators.trailing import TrailingSum, with_trailing_sums
from txmetrics.schemas import DOUBLE, STRING, TIMESTAMP, USER_KEY, LONG, build_schema
from txmetrics.sources.outputs import flatten_bounds
from txmetrics.streaming.sinks import format_interval

EVENTS_SCHEMA = build_schema(key=STRING, time=TIMESTAMP, value=DOUBLE, n=LONG)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
FIVE_MINUTES = SlidingWindow("five", 5 * MINUTE, MINUTE)


def make_random_events(count=300, seed=3):
    """Generate events before and after the epoch, with many tied timestamps and some null keys."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "cold", None]),
            EPOCH + rng.randrange(-60, 60) * 10 * MINUTE,
            float(rng.randrange(1, 99)),
            n,
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def legs(spark):
    rng = random.Random(5)
    rows = [
        make_leg(
            rng.choice(["hot", "hot", "cold", None]),
            float(rng.randrange(1, 99)),
            EPOCH + rng.randrange(-90, 90) * 20 * SECOND,
            counterparty=rng.choice(["a", "b", "c", "", None]),
        )
        for _ in range(150)
    ]
    return create_activity_log_df(spark, *rows, *rows[:20])


@pytest.mark.parametrize("by_hour", [True, False])
def test_running_sums_accumulate_across_chunks(spark, configure, by_hour):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = make_random_events()
    chunk = time_bucket_index("time", HOUR) if by_hour else None
    sums = {"line": F.lit(1), "total": F.col("value")}

    result = with_running_sums(
        create_df(spark, events, EVENTS_SCHEMA), ["key"], ["time", "n"], sums, chunk
    )

    expected = []
    for key in {event[0] for event in events}:
        key_events = sorted(
            (time, n, value) for k, time, value, n in events if k == key
        )
        totals = accumulate(value for _, _, value in key_events)
        expected += [
            (row[1], row_number, total)
            for row_number, (row, total) in enumerate(zip(key_events, totals), 1)
        ]
    assert values(result, "n", "line", "total") == sorted(expected)


@pytest.mark.parametrize(
    ("quiet_rows", "max_chunk"),
    [(0, 10 * MINUTE), (0, 3 * HOUR), (100, 3 * HOUR), (1000, 3 * HOUR)],
    ids=["short_chunks", "all_keys_busy", "one_key_busy", "all_keys_quiet"],
)
def test_trailing_sums_include_lower_bound_and_optionally_current_timestamp(
    spark, quiet_rows, max_chunk
):
    events = make_random_events()
    events += [
        (key, time - MICROSECOND, value, n + 300) for key, time, value, n in events[:40]
    ]
    value = F.col("value")
    sums = {
        "short": TrailingSum(value, HOUR),
        "long": TrailingSum(value, 4 * HOUR),
        "ever": TrailingSum(value),
        "long_until_now": TrailingSum(value, 4 * HOUR, inclusive=True),
        "ever_until_now": TrailingSum(value, inclusive=True),
    }

    events_df = create_df(spark, events, EVENTS_SCHEMA)
    result = with_trailing_sums(events_df, ["key"], "time", sums, quiet_rows, max_chunk)

    def brute_force_sum(key, event_time, spec):
        start = event_time - (spec.span or 9 * DAY)
        end = event_time + spec.inclusive * MICROSECOND
        return sum(
            value for k, time, value, _ in events if k == key and start <= time < end
        )

    assert result.columns == [*EVENTS_SCHEMA.names, *sums]
    assert values(result, "n", *sums) == [
        (n, *(brute_force_sum(key, time, spec) for spec in sums.values()))
        for key, time, _, n in events
    ]


@pytest.mark.parametrize(
    ("quiet_rows", "max_busy_keys", "expected"),
    [(999, 9, []), (100, 9, ["hot"]), (100, 0, [None, "cold", "hot"])],
    ids=["none_busy", "one_busy", "too_many_to_broadcast"],
)
def test_only_hot_keys_use_hot_key_plan(spark, quiet_rows, max_busy_keys, expected):
    result = isolate_hot_keys(
        create_df(spark, make_random_events(), EVENTS_SCHEMA),
        ["key"],
        quiet_rows,
        quiet=lambda df: df.withColumn("is_busy", F.lit(False)),
        busy=lambda df: df.withColumn("is_busy", F.lit(True)),
        max_busy_keys=max_busy_keys,
    )

    assert result.count() == 300
    assert [
        key for (key,) in values(result.filter("is_busy").select("key").distinct())
    ] == expected


@pytest.mark.parametrize("changes_per_slot", [2, 4, 100])
def test_as_of_join_picks_latest_change_and_breaks_ties_by_max_value(
    spark, changes_per_slot
):
    events = make_random_events()
    changes = make_random_events(40, seed=4)
    history = create_df(spark, [*changes, ("hot", None, 999.0, 0)], EVENTS_SCHEMA)

    result = as_of_join(
        create_df(spark, events, EVENTS_SCHEMA),
        history.toDF("key", "since", "v", "m"),
        ["key"],
        row_time="time",
        valid_from="since",
        value="v",
        changes_per_slot=changes_per_slot,
    )

    def brute_force_lookup(key, event_time):
        candidates = [
            (time, value)
            for k, time, value, _ in changes
            if k == key and time <= event_time
        ]
        return max(candidates, default=(None, None))

    expected = [(n, *brute_force_lookup(key, time)) for key, time, _, n in events]
    assert values(result, "n", "since", "v") == expected


def test_as_of_join_forward_fills_sparse_series_across_dense_series_slots(spark):
    events = make_random_events(100)
    changes = [
        (*change[:3], min(change[3] % 12, 1))
        for change in make_random_events(60, seed=6)
    ]
    changes += [
        ("hot", EPOCH + 9999 * DAY, 1.0, 1),
        ("hot", EPOCH - 9999 * DAY, 2.0, 2),
    ]

    result = as_of_join(
        create_df(spark, events, EVENTS_SCHEMA),
        create_df(spark, changes, EVENTS_SCHEMA).toDF("key", "since", "v", "kind"),
        ["key"],
        row_time="time",
        valid_from="since",
        value="v",
        series=["kind"],
        changes_per_slot=3,
    )

    expected = [
        (n, kind, *max(candidates))
        for key, event_time, _, n in events
        for kind in range(3)
        if (
            candidates := [
                (t, v)
                for k, t, v, s in changes
                if (k, s) == (key, kind) and t <= event_time
            ]
        )
    ]
    assert values(result.dropna(subset="kind"), "n", "kind", "since", "v") == expected


def aggregate_with_spark_windows(legs, horizon):
    window = F.window(
        "event_time", format_interval(horizon.length), format_interval(horizon.slide)
    )
    metrics = legs.groupBy(*USER_KEY, window).agg(
        F.avg("amount").alias("avg_amount"),
        F.count("*").alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("counterparty").alias("distinct_counterparties"),
    )
    return flatten_bounds(metrics).withColumn("window_name", F.lit(horizon.name))


def test_sessionize_measures_gap_from_end_of_enclosing_interval(spark):
    minutes = [(0, 60), (5, 6), (70, 70), (81, 82)]
    intervals = create_df(
        spark,
        [("ann", at(minutes=first), at(minutes=last)) for first, last in minutes],
        build_schema(key=STRING, first_event_time=TIMESTAMP, last_event_time=TIMESTAMP),
    )

    sessions = values(
        sessionize(intervals, ["key"], 10 * MINUTE), "session_start", "session_end"
    )

    assert sessions == [(NOON, at(minutes=70))] * 3 + [(at(minutes=81), at(minutes=82))]
