"""Tests for column expressions."""

import uuid
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, at, create_df, values
from txmetrics.functions.identifiers import name_based_uuid
from txmetrics.functions.money import is_valid_amount
from txmetrics.functions.peak_hours import is_peak_hour, is_valid_schedule
from txmetrics.functions.scores import Thresholds
from txmetrics.functions.times import (
    format_iso_seconds,
    parse_instant,
    utc_date,
    utc_hour,
)
from txmetrics.horizons import SlidingWindow
from txmetrics.schemas import STRING, TIMESTAMP, LONG, build_schema

TEXTS_SCHEMA = build_schema(n=LONG, text=STRING)


def evaluate(spark, column_fn, texts):
    df = create_df(spark, enumerate(texts), TEXTS_SCHEMA)
    return [value for _, value in values(df, "n", column_fn(F.col("text")))]


def test_parse_instant_uses_utc_unless_offset_is_specified(spark):
    expected = {
        "2025-03-09": at(hours=-12),
        "2025-03-09 12:00:00": NOON,
        "2025-03-09T02:30:00": at(hours=-9.5),
        "2025-03-09T12:00:00Z": NOON,
        "2025-03-09T12:00:00.1234567Z": at(microseconds=123456),
        "2025-03-09T14:00:00+02:00": NOON,
        "2025-03-09T08:30:00-0330": NOON,
        "2025-03-09 13:00:00+01": NOON,
    }
    assert evaluate(spark, parse_instant, expected) == list(expected.values())


def test_parse_instant_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "now",
        "2025",
        "12:00:00",
        "1735815874",
        "03/01/2025",
        "2025-02-30",
    ]
    texts += ["2025-03-09T24:00:00Z", "2025-03-09T12:00:00+25:00", "2025-03-09\n"]
    assert evaluate(spark, parse_instant, texts) == [None] * len(texts)


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        at(hours=-6.5, microseconds=900000),
    ]
    df = create_df(spark, zip(timestamps), build_schema(time=TIMESTAMP))

    assert values(
        df, utc_date("time"), utc_hour("time"), format_iso_seconds("time")
    ) == [
        (date(1969, 12, 31), 23, "1969-12-31T23:59:59Z"),
        (date(2025, 3, 9), 5, "2025-03-09T05:30:00Z"),
    ]


def test_only_finite_positive_amounts_are_valid(spark):
    texts = ["0.001", "1e308", "0", "-1", "NaN", "Infinity", None]
    valid_flags = evaluate(
        spark, lambda text: is_valid_amount(text.cast("double")), texts
    )
    assert valid_flags == [True, True, False, False, False, False, False]


def test_name_based_uuid_matches_python_uuid5(spark):
    names = ["", "é", *map(str, range(40))]
    ids = evaluate(spark, lambda text: name_based_uuid(uuid.NAMESPACE_OID, text), names)
    assert ids == [str(uuid.uuid5(uuid.NAMESPACE_OID, name)) for name in names]


def test_parses_and_validates_peak_schedules(spark):
    expected = {
        "9-12,17-20": [9, 10, 11, 17, 18, 19],
        "22-2": [0, 1, 22, 23],
        "5-5": [],
        " 07 - 9 , ,8-10": [7, 8, 9],
        "21-30": [21, 22, 23],
        f"{10**30}-{10**30 + 1}": [],
        f"{10**30 + 1}-{10**30}": list(range(24)),
        "": [],
    }

    def get_peak_hours(schedule):
        return F.filter(
            F.sequence(F.lit(0), F.lit(23)), lambda hour: is_peak_hour(hour, schedule)
        )

    assert evaluate(spark, get_peak_hours, expected) == list(expected.values())
    assert not any(
        evaluate(spark, is_valid_schedule, [None, "9", "1-2-3", "9-12,x", "+1-2"])
    )


def test_rejects_invalid_threshold_and_window_settings():
    with pytest.raises(ValueError, match="medium <= high"):
        Thresholds(medium=5, high=2)
    with pytest.raises(ValueError, match="multiple of slide"):
        SlidingWindow("uneven", timedelta(minutes=10), timedelta(minutes=3))
