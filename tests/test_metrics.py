"""Tests for incremental metric merges, peak-hour tagging and sketch-based estimates."""

from unittest.mock import patch

import numpy as np
import pytest

from tests.building import NOON, at, create_df, make_leg, create_activity_log_df, values
from tests.comparing import assert_same_rows, run_sql
from txmetrics.definitions import load_sql_definition
from txmetrics.functions.times import DAY
from txmetrics.horizons import SlidingWindow
from txmetrics.plans.metrics.lifetime import (
    approx_lifetime_counterparties,
    merge_new_legs,
    open_merge_target,
)
from txmetrics.plans.metrics.peak_hours import tag_peak_hours
from txmetrics.schemas import LIFETIME_SNAPSHOT_SCHEMA
from txmetrics.sources.outputs import read_windows
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import load

TWO_DAYS = SlidingWindow("2_days", 2 * DAY, DAY)


def test_merge_is_idempotent_across_reruns_and_failures(spark, tmp_path):
    snapshots_df = create_df(
        spark, [("ann", "sent", 10.0, 2, 20.0, 1, NOON)], LIFETIME_SNAPSHOT_SCHEMA
    )
    log_df = create_activity_log_df(
        spark,
        make_leg("ann", 999.0),
        make_leg("ann", 40.0, at(seconds=1)),
        make_leg(None, 5.0),
    )

    def run_merge():
        merged_df = merge_new_legs(
            open_merge_target(snapshots_df, str(tmp_path)), log_df
        )
        return values(
            merged_df,
            "user_id",
            "lifetime_tx_count",
            "lifetime_avg_amount",
            "merge_action",
        )

    open_merge_target(snapshots_df, str(tmp_path))
    with patch.object(StoragePath, "write_bytes", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_merge()

    assert run_merge() == [(None, 1, 5.0, "inserted"), ("ann", 3, 20.0, "updated")]
    assert run_merge() == [(None, 1, 5.0, "unchanged"), ("ann", 3, 20.0, "unchanged")]


def test_peak_hour_tagging_uses_utc_hour(spark):
    log_df = create_activity_log_df(
        spark, make_leg(time=at(microseconds=-1)), make_leg(time=NOON)
    )
    assert [
        is_peak
        for _, is_peak in values(tag_peak_hours(log_df), "event_time", "is_peak")
    ] == [True, False]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
class TestEstimates:
    @pytest.fixture
    def data_dir(self, request, data):
        return request.getfixturevalue(data)

    def test_lifetime_counterparties(self, spark, data_dir):
        approx_df = approx_lifetime_counterparties(spark, data_dir)
        exact_table = run_sql(load_sql_definition("lifetime_metrics"), data_dir).select(
            approx_df.columns
        )
        assert_same_rows(
            approx_df, exact_table, estimated="lifetime_distinct_counterparties"
        )
