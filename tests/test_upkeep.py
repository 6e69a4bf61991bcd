"""Tests for output audits and compaction. All corrupt files are synthetic."""

import os
from datetime import date

import pyarrow.parquet as pq

from tests.building import (
    arrow,
    at,
    create_df,
    make_leg,
    create_activity_log_df,
    values,
)
from txmetrics.plans.upkeep.compaction import (
    compact,
    read_compacted,
    compute_control_totals,
)
from txmetrics.plans.upkeep.files import audit_outputs
from txmetrics.schemas import ACTIVITY_LOG_SCHEMA, LIFETIME_SNAPSHOT_SCHEMA
from txmetrics.sources.versioned import VersionedTable


def read_file_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_audit_counts_valid_and_corrupt_files_without_modifying_them(spark, tmp_path):
    log_dir = tmp_path / "the log"
    for folder in (log_dir, tmp_path / "bare", tmp_path / "marked"):
        folder.mkdir()
    for age, size in enumerate((2, 0, 5)):
        pq.write_table(
            arrow([make_leg()] * size, ACTIVITY_LOG_SCHEMA),
            log_dir / f"part-{age}.parquet",
        )
        os.utime(log_dir / f"part-{age}.parquet", (9000 - age, 9000 - age))
    for size in (0, 10, 100):
        (log_dir / f"part-junk-{size}.parquet").write_bytes(b"?" * size)
    for marker in (
        log_dir / "_SUCCESS",
        log_dir / ".part-9.parquet.crc",
        tmp_path / "marked/_SUCCESS",
    ):
        marker.touch()
    contents_before = read_file_contents(tmp_path)

    report = values(
        audit_outputs(spark, str(tmp_path), ["the log", "bare", "marked", "missing"])
    )

    assert report == [
        ("bare", "WAIT", 0, 0, 0, 0),
        ("marked", "OK", 0, 0, 0, 0),
        ("missing", "WAIT", 0, 0, 0, 0),
        ("the log", "OK", 7, 3, 3, 2),
    ]
    assert read_file_contents(tmp_path) == contents_before


def test_audit_detects_corrupt_footers_and_pages_despite_valid_magic_bytes(
    spark, tmp_path
):
    for name in ("good", "corrupt"):
        table = arrow([make_leg(f"user{n}") for n in range(5)], ACTIVITY_LOG_SCHEMA)
        pq.write_table(table, tmp_path / f"part-{name}.parquet")
    corrupt_file = tmp_path / "part-corrupt.parquet"
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 60 + corrupt_file.read_bytes()[64:])
    (tmp_path / "part-framed.parquet").write_bytes(b"PAR1" + b"?" * 92 + b"PAR1")

    report = audit_outputs(spark, str(tmp_path.parent), [tmp_path.name])

    assert values(report, "row_count", "bad_file_count", "file_count") == [(5, 2, 1)]


def test_audit_counts_only_current_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "lifetime"), LIFETIME_SNAPSHOT_SCHEMA)
    for users in (["ann"], ["ann", "bob"]):
        table.replace(create_df(spark, zip(users), LIFETIME_SNAPSHOT_SCHEMA))

    report = audit_outputs(spark, str(tmp_path), ["lifetime"])

    assert values(report, "row_count", "bad_file_count") == [(2, 0)]


def test_compacting_one_date_overwrites_only_that_partition(spark, tmp_path):
    first_day_legs = [make_leg(time=at(hours=11, minutes=59))] * 9
    compact(
        create_activity_log_df(
            spark, *first_day_legs, make_leg(time=at(hours=12))
        ).repartition(5),
        str(tmp_path),
    )
    first_day_contents = read_file_contents(tmp_path / "ingest_date=2025-03-09")

    updated_log = create_activity_log_df(
        spark, make_leg(), make_leg(time=at(hours=12)), make_leg(time=at(hours=13))
    )
    compact(updated_log, str(tmp_path), only_date=date(2025, 3, 10))

    assert read_file_contents(tmp_path / "ingest_date=2025-03-09") == first_day_contents
    assert len(list(tmp_path.glob("*/*.parquet"))) == 2
    control_totals = compute_control_totals(read_compacted(spark, str(tmp_path)))
    assert values(control_totals, "ingest_date", "row_count", "distinct_row_count") == [
        (date(2025, 3, 9), 9, 1),
        (date(2025, 3, 10), 2, 2),
    ]
