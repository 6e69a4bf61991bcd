"""End-to-end CLI tests, from publishing requests to rendering the dashboard."""

from collections import Counter
from pathlib import Path

import pytest

from tests.building import (
    at,
    make_leg,
    make_payload,
    make_topic_records,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows
from txmetrics import cli
from txmetrics.plans.alerts.scoring import flag_unusual_transfers
from txmetrics.plans.ledger.funds import funds_check
from txmetrics.plans.upkeep.compaction import read_compacted
from txmetrics.plans.upkeep.files import audit_outputs
from txmetrics.sources.outputs import LOG_OUTPUT
from txmetrics.sources.tables import table_path
from txmetrics.streaming.alerts import RUNNING_ALERTS_OUTPUT


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli.options, "build_session", lambda *_: spark)

    def run_command(command, *args, **options):
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *args, *option_args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_from_publish_to_dashboard(
    spark, small_data, tmp_path, run
):
    topic_dir = tmp_path / "topic"
    output_base = tmp_path / "out"
    requests_path, accounts_path = (
        table_path(small_data, name) for name in ("transfer_requests", "accounts")
    )
    assert "still empty" in run("dashboard", output_base=output_base)

    run(
        "publish",
        topic_folder=topic_dir,
        requests=requests_path,
        accounts=accounts_path,
        tx_type="gift",
    )
    run(
        "process",
        "--once",
        topic_folder=topic_dir,
        output_base=output_base,
        checkpoint_base=tmp_path / "state",
        horizons="3_months",
        watermark="5 minutes",
    )
    dashboard_output = run("dashboard", "--at-end-of-log", output_base=output_base)
    run("audit", output_base=output_base, save=tmp_path / "audit")
    run("compact", log=output_base / LOG_OUTPUT, table=tmp_path / "compacted")

    expected_leg_count = (
        2 * funds_check(spark, small_data).filter("status = 'funded'").count()
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert (
        dict(values(audit_df, "output_name", "row_count"))[LOG_OUTPUT]
        == expected_leg_count
    )
    assert Counter(values(audit_df, "status", "bad_file_count")) == {
        ("OK", 0): 3,
        ("WAIT", 0): 3,
    }
    assert (
        read_compacted(spark, str(tmp_path / "compacted")).count() == expected_leg_count
    )
    assert "gift" in dashboard_output and "3_months" in dashboard_output


def test_running_alerts_from_processor_log_match_batch_alerts(
    spark, small_data, tmp_path, run
):
    path_options = {
        "output_base": tmp_path / "out",
        "checkpoint_base": tmp_path / "state",
    }
    topic_dir = table_path(small_data, "transfer_messages")

    run("process", "--once", "--horizons", topic_folder=topic_dir, **path_options)
    run(
        "stream", "running", "--once", log=tmp_path / "out" / LOG_OUTPUT, **path_options
    )

    alerts_df = spark.read.parquet(str(tmp_path / "out" / RUNNING_ALERTS_OUTPUT))
    columns = ("user_id", "direction", "tx_id", "score")
    expected_df = flag_unusual_transfers(spark, small_data)
    assert_same_rows(alerts_df.select(*columns), expected_df.select(*columns))


def test_backfilled_windows_can_be_repaired(spark, tmp_path, run):
    data_dir = write_tables(
        tmp_path,
        transfer_messages=make_topic_records([make_payload()]),
        activity_log=[make_leg(), make_leg(ingested_at=at(days=1))],
    )

    run(
        "backfill",
        messages=table_path(data_dir, "transfer_messages"),
        output_base=tmp_path / "out",
    )
    run(
        "repair",
        log=table_path(data_dir, "activity_log"),
        horizon="3_weeks",
        output_base=tmp_path / "out",
        save=tmp_path / "repaired",
    )

    repaired_df = spark.read.parquet(str(tmp_path / "repaired"))
    assert (
        values(repaired_df, "user_id", "old_tx_count", "tx_count")
        == [("ann", 1, 2)] * 84
    )


def test_flag_command_applies_custom_thresholds(spark, small_data, tmp_path, run):
    messages_path = table_path(small_data, "transfer_messages")

    run("flag", messages=messages_path, medium=3, high=3, save=tmp_path / "alerts")

    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    expected_count = (
        flag_unusual_transfers(spark, small_data).filter("score >= 3").count()
    )
    assert values(alerts_df, "severity") == [("high",)] * expected_count != []


def test_listed_job_can_be_run_by_name(small_data, run):
    assert "activity_kpis: " in run("jobs")
    assert "active_users" in run("run", "activity_kpis", data_dir=small_data)


def test_run_command_keeps_output_and_cleans_up_scratch_tables(
    spark, small_data, tmp_path, run
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    run("run", "account_statements", data_dir=small_data)
    run("run", "account_settlement", data_dir=small_data, output=tmp_path / "accounts")

    assert set(checkpoint_dir.iterdir()) == paths_before
    assert "balance" in spark.read.parquet(str(tmp_path / "accounts")).columns


def test_topic_based_streaming_jobs_produce_output(spark, small_data, tmp_path, run):
    def get_table_path(name):
        return table_path(small_data, name)

    output_base = tmp_path / "out"
    model_path = tmp_path / "model"
    run(
        "train",
        log=get_table_path("activity_log"),
        labels=get_table_path("fraud_labels"),
        model=model_path,
    )
    inputs_by_job = {
        "alerts": {"lifetime": get_table_path("lifetime_snapshots")},
        "balances": {"accounts": get_table_path("accounts")},
        "fraud": {"model": model_path},
    }
    jobs = [
        *inputs_by_job,
        "dedup",
        "quarantine",
        "returns",
        "sessions",
        "timeline",
        "totals",
    ]
    for job in jobs:
        path_options = {
            "output_base": output_base,
            "checkpoint_base": tmp_path / "state",
        }
        input_options = {
            "topic_folder": get_table_path("transfer_messages"),
            **inputs_by_job.get(job, {}),
        }
        run("stream", job, "--once", **path_options, **input_options)

    audit_df = audit_outputs(
        spark,
        str(output_base),
        [output_dir.name for output_dir in output_base.iterdir()],
    )
    assert [row_count > 0 for (row_count,) in values(audit_df, "row_count")] == [
        True
    ] * len(jobs)


@pytest.mark.parametrize(
    "argv",
    [
        ["run", "no_such_job", "--data-dir=x"],
        ["run", "activity_kpis", "--data-dir=x", "--output=x"],
        ["dashboard", "--log=x"],
        ["dashboard", "--output-base=x", "--lookback=3 months"],
        ["process", "--kafka-topic=x", "--output-base=x", "--checkpoint-base=x"],
    ],
)
def test_rejects_invalid_or_missing_arguments(argv):
    with pytest.raises(SystemExit):
        cli.main(argv)
