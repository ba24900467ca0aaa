"""Tests for the files and directory layouts that the archive jobs write to disk."""

import shutil
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logflow.jobs import archiving, auditing, live_tables, monitoring, reading
from logflow.model import RECORD_ID_COLS
from logflow.sources.data_folder import read_table
from logflow.sources.record_table import (
    APPEND_DAY_COL,
    TOPIC_BUCKET_COL,
    NUM_TOPIC_BUCKETS,
    RecordTable,
)
from logflow.sources.sinks import read_output
from logflow.sources.tables import LOG_SCHEMA
from tests.support import START_TIME, add_tables, to_multiset, record, rows


def read_distinct_log(spark, data_dir):
    return read_table(spark, data_dir, "log_records").distinct()


def read_archive(spark, path):
    return read_output(spark, str(path), LOG_SCHEMA)


def list_subdirectories(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_rerun_repairs_interrupted_load(spark, tmp_path):
    log = [record(n, topic) for topic in ("001", "A", "a") for n in (0, 1, 1440)]
    records_df = read_distinct_log(spark, add_tables(tmp_path, log_records=log))
    path = tmp_path / "table"
    table = RecordTable(spark, str(path), ["topic", APPEND_DAY_COL])
    table.merge(records_df)
    assert list_subdirectories(path) == ["_spans", "topic=001", "topic=A", "topic=a"]
    assert list_subdirectories(path / "topic=a") == [
        "append_day=2025-03-01",
        "append_day=2025-03-02",
    ]

    # Simulate a partial job commit: one topic's files remain in a completed task's temp directory.
    task_dir = path / "_temporary" / "0" / "task_202503010000000000_0001_m_000000"
    task_dir.mkdir(parents=True)
    shutil.move(path / "topic=A", task_dir)
    for _ in range(2):
        table.merge(records_df)
        assert rows(table.read().select(*records_df.columns)) == rows(records_df)


def test_topics_are_bucketed_into_sorted_daily_files(spark, tmp_path):
    topics = ["", "001", "1", "A", "a", *(f"t{n}" for n in range(60))]
    days = (1, 9, 11)
    log = [
        record(day, topic, at=START_TIME.replace(day=day))
        for topic in topics
        for day in days
    ]
    data_dir = add_tables(tmp_path, log_records=[*log, *log[::2]])
    path = tmp_path / "out" / "table"
    for _ in range(2):
        totals_df = archiving.archive_log_incremental(spark, data_dir, str(path.parent))
        assert rows(totals_df) == sorted(
            (topic, appended_at.date(), 1, len(value), zlib.crc32(value))
            for topic, *_, value, _, appended_at in log
        )
    files = list(path.glob("topic*/append_day=*/*.parquet"))
    assert 0 < len(files) <= NUM_TOPIC_BUCKETS * len(days)
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        assert columns["topic"] == sorted(columns["topic"])
        for topic, appended_at in zip(columns["topic"], columns["appended_at"]):
            bucket = zlib.crc32(topic.encode()) % NUM_TOPIC_BUCKETS
            assert (
                file.parent
                == path / f"topic_bucket={bucket}" / f"append_day={appended_at.date()}"
            )
    stored_df = RecordTable.open(spark, str(path)).read()
    assert rows(stored_df.drop(TOPIC_BUCKET_COL, APPEND_DAY_COL)) == sorted(log)


def test_existing_topic_partitioning_is_preserved(spark, tmp_path):
    data_dir = add_tables(tmp_path, log_records=[record(0), record(0, "b")])
    path = tmp_path / "table"
    initial_df = read_distinct_log(spark, data_dir).filter("topic = 'a'")
    RecordTable(spark, str(path), ["topic", APPEND_DAY_COL]).merge(initial_df)
    totals_df = archiving.archive_log_incremental(spark, data_dir, str(tmp_path))
    assert rows(totals_df.select("topic", "records")) == [("a", 1), ("b", 1)]
    assert list_subdirectories(path) == ["_spans", "topic=a", "topic=b"]


def test_retention_writes_retained_records_and_bounds_of_emptied_partitions(
    spark, tmp_path
):
    minutes_per_day = 1440
    log = [
        record(0),
        record(14 * minutes_per_day, at=START_TIME.replace(day=14)),
        record(15 * minutes_per_day, at=START_TIME),
    ]
    data_dir = add_tables(
        tmp_path,
        log_records=[*log, *log, record(3, partition=1)],
        topic_settings=[("a", "delete", 24)],
    )
    archiving.apply_retention(spark, data_dir, str(tmp_path / "out"))
    assert rows(read_archive(spark, tmp_path / "out" / "log")) == log[1:]
    bounds_df = spark.read.parquet(str(tmp_path / "out" / "bounds"))
    assert rows(bounds_df) == [
        ("a", 0, 14 * minutes_per_day, 15 * minutes_per_day + 1),
        ("a", 1, 4, 4),
    ]


def test_compaction_preserves_binary_values_and_quarantines_null_keys(spark, tmp_path):
    retained = record(2, value=b"\xff")
    null_key_record = record(3, key=None)
    deleted = [record(1, key=b"gone"), record(4, key=b"gone", value=None)]
    log = [record(0), retained, null_key_record, null_key_record, *deleted]
    data_dir = add_tables(
        tmp_path, log_records=log, topic_settings=[("a", "compact", None)]
    )
    archiving.compact_keyed_topics(spark, data_dir, str(tmp_path / "out"))
    assert rows(read_archive(spark, tmp_path / "out" / "log")) == [retained]
    assert rows(read_archive(spark, tmp_path / "out" / "quarantine")) == [
        null_key_record
    ]


def test_offset_mapping_restores_original_log_after_repartition(
    spark, awkward_dir, tmp_path
):
    mapping_df = archiving.repartition_by_key(spark, awkward_dir, str(tmp_path))
    new_log_df = read_archive(spark, tmp_path / "log").withColumnsRenamed(
        {"partition_id": "new_partition", "msg_offset": "new_offset"}
    )
    old_log_df = read_distinct_log(spark, awkward_dir).filter(
        F.col("topic") == "meter.readings"
    )
    restored_df = new_log_df.join(mapping_df, ["new_partition", "new_offset"]).select(
        *old_log_df.columns
    )
    assert to_multiset(restored_df) == to_multiset(old_log_df)


def test_every_record_is_routed_or_quarantined_unchanged(spark, awkward_dir, tmp_path):
    live_tables.stream_route_by_topic(spark, awkward_dir, str(tmp_path))
    assert {"topic=001", "topic=meter.readings"} <= set(
        list_subdirectories(tmp_path / "topics")
    )
    log_df = read_distinct_log(spark, awkward_dir)
    routed_df = (
        RecordTable(spark, str(tmp_path / "topics"), ["topic"])
        .read()
        .select(*log_df.columns)
    )
    assert to_multiset(routed_df) + to_multiset(
        read_archive(spark, tmp_path / "quarantine")
    ) == to_multiset(log_df)


def test_backfill_writes_offset_ranges(spark, awkward_dir, tmp_path):
    replayed_df = reading.replay_time_window(spark, awkward_dir, str(tmp_path))
    expected_df = replayed_df.groupBy(*RECORD_ID_COLS[:2]).agg(
        F.min("msg_offset"), F.max("msg_offset") + 1
    )
    assert rows(spark.read.parquet(str(tmp_path / "ranges"))) == rows(expected_df)
    assert list_subdirectories(tmp_path) == ["backfill", "ranges"]


def test_expired_records_are_partitioned_by_group(spark, awkward_dir, tmp_path):
    recovered_df = monitoring.expired_unread_records(spark, awkward_dir, str(tmp_path))
    groups = {group for (group,) in rows(recovered_df.select("group_id"))}
    assert len(list_subdirectories(tmp_path / "recovered")) == len(groups) > 1


def test_every_printed_line_is_recovered_or_quarantined(spark, tmp_path):
    lines = [
        "chatter)",
        "(a,one",
        "two)",
        "(a,cut off",
        "(a,)",
        "(b,unknown)",
        "(a,never ends",
    ]
    printed_rows = [(1, "out", 40_000 * n, line) for n, line in enumerate(lines)]
    data_dir = add_tables(
        tmp_path, printed_lines=printed_rows * 2, topic_settings=[("a", "delete", None)]
    )
    recovered_df = auditing.recover_printed_messages(
        spark, data_dir, str(tmp_path / "out")
    )
    assert rows(recovered_df.select("lines", "message")) == [(1, ""), (2, "one\ntwo")]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert to_multiset(quarantine_df) == Counter(printed_rows[n] for n in (0, 3, 5, 6))
