"""Tests for readers, versioned tables, topics and scratch space. All corrupt files are synthetic."""

import os
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import NOON, arrow, at, create_df, create_topic_df, values
from txmetrics.schemas import (
    MESSAGE_KEY,
    STRING,
    TOPIC_RECORD_SCHEMA,
    LONG,
    WINDOW_METRICS_SCHEMA,
    build_schema,
)
from txmetrics.session import default_settings
from txmetrics.sources.folders import read_folder, read_folders, read_with_merged_schema
from txmetrics.sources.outputs import flatten_bounds, read_windows
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import empty
from txmetrics.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from txmetrics.sources.versioned import KeyedTable, VersionedTable

ROW_SCHEMA = build_schema(key=STRING, n=LONG)


def write_file(path, *numbers, modified=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow([("k", n) for n in numbers], ROW_SCHEMA), path)
    if modified:
        os.utime(path, (modified, modified))


def collect_numbers(df):
    return [n for (n,) in values(df, "n")]


def test_corrupt_files_and_missing_folders_are_skipped(spark, tmp_path):
    write_file(tmp_path / "part-0.parquet", 1, 1, 2)
    valid_bytes = (tmp_path / "part-0.parquet").read_bytes()
    for index, content in enumerate(
        [b"", b"?" * 10, b"?" * 100, valid_bytes[: len(valid_bytes) // 2]]
    ):
        (tmp_path / f"part-bad-{index}.parquet").write_bytes(content)
    for ignored_path in (
        "_temporary/part-1.parquet",
        "nested/part-2.parquet",
        "stray.parquet",
    ):
        write_file(tmp_path / ignored_path, 99)

    df = read_folders(spark, [str(tmp_path), str(tmp_path / "missing")], ROW_SCHEMA)

    assert values(df, "n", "source_file") == [(n, "part-0.parquet") for n in (1, 1, 2)]


def test_read_falls_back_to_nested_files_without_top_level_files(spark, tmp_path):
    write_file(tmp_path / "day=1/part-0.parquet", 1)
    write_file(tmp_path / "a/b/other.parquet", 2)
    write_file(tmp_path / "day=1/_temporary/part-1.parquet", 99)

    assert collect_numbers(read_folder(spark, str(tmp_path), ROW_SCHEMA)) == [1, 2]


def test_file_deleted_after_listing_is_skipped(spark, tmp_path):
    write_file(tmp_path / "part-0.parquet", 1)
    write_file(tmp_path / "part-1.parquet", 2)
    df = read_folder(spark, str(tmp_path), ROW_SCHEMA)
    (tmp_path / "part-1.parquet").unlink()

    assert collect_numbers(df) == [1]


def test_newest_files_are_selected_by_size_and_mtime_only(spark, tmp_path):
    folder = tmp_path / "odd [name] {1}%"
    for n in (1, 2, 3):
        write_file(folder / f"part-{9 - n} [{n}]%.parquet", n, modified=1000 * n)
    (folder / "part-tiny.parquet").write_bytes(b"?" * 63)
    (folder / "part-junk.parquet").write_bytes(b"?" * 64)

    df = read_folder(spark, str(folder), ROW_SCHEMA, newest_files=3)

    assert collect_numbers(df) == [2, 3]
    assert len(df.inputFiles()) == 3


def test_schema_merge_aligns_by_name_and_returns_present_columns(spark, tmp_path):
    old_dir, new_dir, corrupt_dir = (tmp_path / name for name in ("old", "new", "junk"))
    write_file(new_dir / "part-0.parquet", 2)
    for folder in (old_dir, corrupt_dir):
        folder.mkdir()
        (folder / "part-junk.parquet").write_bytes(b"?" * 100)
    pq.write_table(pa.table({"unknown": [True], "n": [1]}), old_dir / "part-0.parquet")

    assert read_with_merged_schema(spark, [str(old_dir)], ROW_SCHEMA).columns == ["n"]
    assert read_with_merged_schema(spark, [str(corrupt_dir)], ROW_SCHEMA).columns == [
        "key",
        "n",
    ]
    assert values(
        read_with_merged_schema(spark, [str(old_dir), str(new_dir)], ROW_SCHEMA)
    ) == [(None, 1), ("k", 2)]


def test_read_windows_flattens_bounds_from_any_layout(spark, tmp_path):
    start, end = NOON, at(hours=3)
    layouts = [
        {"window_start": start, "window_end": end},
        {"window": {"start": start, "end": end}},
        {"time_window": {"start_ts": start, "end_ts": end}},
    ]
    for n, row in enumerate(layouts):
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"part-{n}.parquet")

    windows = read_windows(spark, str(tmp_path))

    assert windows.columns == WINDOW_METRICS_SCHEMA.names
    assert values(windows, "window_start", "window_end") == [(start, end)] * 3
    assert flatten_bounds(windows) is windows


def test_versioned_table_has_snapshot_isolation_and_atomic_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ROW_SCHEMA)
    assert collect_numbers(table.read()) == []
    table.replace(create_df(spark, [("a", 1)], ROW_SCHEMA))
    snapshot = table.read()
    table.replace(create_df(spark, [("a", 2)], ROW_SCHEMA))
    table.append(create_df(spark, [("a", 3)], ROW_SCHEMA), batch_id=7, mark=5)

    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            snapshot.withColumn("n", F.raise_error("made-up failure").cast("long"))
        )

    assert collect_numbers(snapshot) == [1]
    assert collect_numbers(table.read()) == [2, 3]
    assert table.current().notes == {"mark": 5}
    assert table.holds_batch(7) and not table.holds_batch(8)
    with pytest.raises(RuntimeError, match="new output folder"):
        table.holds_batch(0)


def test_writer_removes_only_its_own_superseded_files(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ROW_SCHEMA).replace(
        create_df(spark, [("a", 1)], ROW_SCHEMA)
    )
    table = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, grace=timedelta(0))
    for n in (2, 3):
        table.replace(create_df(spark, [("a", n)], ROW_SCHEMA))
    table.append(create_df(spark, [("a", 4)], ROW_SCHEMA))

    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("v*")) == [
        "v1",
        "v3",
        "v4",
    ]
    assert collect_numbers(table.read()) == [3, 4]


def test_upserts_overwrite_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], max_upserts=2)
    expected = {}
    for changes in [
        {"a": 1, None: 1, "z": 1},
        {None: 2, "b": 2},
        {"b": 3},
        {"a": 4},
        {None: 5},
    ]:
        table.upsert(create_df(spark, changes.items(), ROW_SCHEMA))
        expected |= changes
        assert Counter(values(table.read())) == Counter(expected.items())
    assert len(table.current().parts) == 2


def test_newest_files_are_selected_without_reading_contents(spark, tmp_path, configure):
    # With this limit, reading the contents of any listed file raises an error.
    configure({"spark.sql.sources.binaryFile.maxLength": "1"})
    for number in (1, 2, 3):
        write_file(tmp_path / f"part-{number}.parquet", number, modified=1000 * number)

    assert collect_numbers(
        read_folder(spark, str(tmp_path), ROW_SCHEMA, newest_files=2)
    ) == [2, 3]


def test_folder_topic_never_reuses_partition_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(create_topic_df(spark, b"a", b"a", None).repartition(2))

    stored_records = read_folder(spark, topic.path, TOPIC_RECORD_SCHEMA)

    assert len(set(values(stored_records, *MESSAGE_KEY))) == 6
    assert values(stored_records, "msg_value") == [(None,)] * 2 + [(b"a",)] * 4


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    topic = KafkaTopic("broker.invalid:9092", "transfers", max_records_per_batch=500)
    source = spark.sql(
        "SELECT X'00' AS key, X'7B7D' AS value, 3 AS partition, 9L AS offset, now() AS timestamp"
    )

    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "transfers",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.sink_options()["topic"] == "transfers"
    assert from_kafka_records(source).dtypes == empty(spark, TOPIC_RECORD_SCHEMA).dtypes


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    partitions_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {unset_key: "7", partitions_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(partitions_key)) == ("7", "3")
    assert spark.conf.get(unset_key, None) is None
