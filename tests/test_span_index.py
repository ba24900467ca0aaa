"""Tests for planning offset bounds, reads and batches from an archive's span index."""

import zlib
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest

from logflow.__main__ import main
from logflow.jobs import archiving, consuming, reading
from logflow.jobs.common import BILLING_TOPICS
from logflow.model import RECORD_ID_COLS
from logflow.sources import archive_files, parts
from logflow.sources.archive_files import ArchiveFiles
from logflow.sources.data_folder import read_table
from logflow.sources.files import Location
from logflow.sources.parts import PartFolder
from logflow.sources.record_table import RecordTable
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import LOG_SCHEMA
from logflow.streaming import admission
from logflow.streaming.handlers import chain_handlers
from tests.support import START_TIME, add_file, record, rows, ruined
from tests.test_consumer import ConsumerHarness, following, wait_for

BILLING_SCOPE_FIELDS = ("mykafka", "/consumers/offsets", "billing")


@pytest.fixture
def rig(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


@pytest.fixture
def listed(monkeypatch):
    """Record the data file names returned by directory listings.

    Also simulates a file system with high-resolution modification times.
    """
    file_names = []
    original_children = Location.children
    original_modified = Location.modified

    def spy_children(location):
        children = original_children(location)
        file_names.extend(name for name in children if name.endswith(".parquet"))
        return children

    monkeypatch.setattr(Location, "children", spy_children)
    monkeypatch.setattr(
        Location, "modified", lambda location: original_modified(location) | 1
    )
    return file_names


def add(rig, offsets, **record_kwargs):
    return add_file(
        rig.folder, "log_records", [record(n, **record_kwargs) for n in offsets]
    )


def test_bounds_combine_index_and_unindexed_files(rig):
    indexed_files = [add(rig, [5, 7, 2**40]), add(rig, [3], topic="001")]
    main(["index", rig.source().path])
    add(rig, [-2])
    add(rig, [9], partition=1)
    job_args = rig.spark, str(rig.folder)
    with ruined(indexed_files):
        assert rows(archiving.topic_partitions(*job_args)) == [
            ("001", 0),
            ("a", 0),
            ("a", 1),
        ]
        assert rows(archiving.earliest_offsets(*job_args)) == [
            ("001", 0, 3),
            ("a", 0, -2),
            ("a", 1, 9),
        ]
        assert [row[2] for row in rows(archiving.latest_offsets(*job_args))] == [
            4,
            2**40 + 1,
            10,
        ]


def test_restart_skips_file_listing_and_reads_only_required_files(
    rig, listed, monkeypatch
):
    files = [add(rig, [2 * n, 2 * n + 1]) for n in range(200)]
    rig.source().index.update()
    rig.save(397)
    listed.clear()
    requested_files = set()
    original_read = ArchiveFiles.read

    def spy_read(archive, names):
        requested_files.update(names := list(names))
        return original_read(archive, names)

    monkeypatch.setattr(ArchiveFiles, "read", spy_read)
    monkeypatch.setattr(
        ArchiveFiles, "scan", Mock(side_effect=AssertionError("listed by Spark"))
    )
    rig.consumer().catch_up()
    assert (rig.batches, listed) == ([[397, 398, 399]], [])
    assert requested_files == {file.name for file in files[-2:]}


def test_lists_only_landing_dirs_without_directory_mtimes(
    spark, tmp_path, listed, monkeypatch
):
    monkeypatch.setattr(archive_files, "_STAMPING_SCHEMES", ())
    path = str(tmp_path / "archive")

    def append_record(day, offset):
        df = spark.createDataFrame([record(offset)], LOG_SCHEMA).coalesce(1)
        df.write.mode("append").parquet(f"{path}/day={day}")

    append_record(1, 0)
    SpanIndex(spark, path).update()
    append_record(2, 1)
    listed.clear()
    assert rows(SpanIndex(spark, path, ["day=2", "day=3"]).bounds()) == [("a", 0, 0, 2)]
    assert len(listed) == 1
    append_record(1, 2)
    assert rows(SpanIndex(spark, path).bounds()) == [("a", 0, 0, 3)]


def test_merge_lists_and_opens_only_new_and_overlapping_files(spark, tmp_path, listed):
    def merge(*offsets):
        records_df = spark.createDataFrame(map(record, offsets), LOG_SCHEMA)
        RecordTable(spark, str(tmp_path / "table")).merge(records_df)
        return set(tmp_path.glob("table/*.parquet"))

    initial_files = merge(0, 2)
    non_overlapping_files = merge(100_000) - initial_files
    listed.clear()
    with ruined(non_overlapping_files):
        merge(1, 2, 200_000)
    index = SpanIndex(spark, str(tmp_path / "table"))
    assert index.unindexed() == listed == []
    assert rows(index.scan().select("msg_offset")) == [
        (n,) for n in (0, 1, 2, 100_000, 200_000)
    ]


def test_merge_deduplicates_against_file_added_by_another_writer(rig):
    table = RecordTable(rig.spark, rig.source().path)
    table.merge(rig.spark.createDataFrame([record(0)], LOG_SCHEMA))
    add(rig, [1])
    table.merge(rig.spark.createDataFrame([record(1), record(2)], LOG_SCHEMA))
    assert rows(table.read()) == [record(n) for n in range(3)]


def test_merge_retry_after_crash_before_indexing_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    log = [record(n, topic) for topic in ("", "001", "a b+é/=%{*}:") for n in range(2)]
    records_df = spark.createDataFrame(log, LOG_SCHEMA)
    path = str(tmp_path / "a b+c")
    RecordTable(spark, path, ["topic"]).merge(records_df.filter("msg_offset = 0"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(PartFolder, "publish", Mock(side_effect=OSError("killed")))
        RecordTable(spark, path, ["topic"]).merge(records_df)
    RecordTable(spark, path, ["topic"]).merge(records_df)
    start_offsets_df = records_df.filter("msg_offset = 0").selectExpr(
        "topic", "partition_id", "0L AS low"
    )
    assert rows(SpanIndex(spark, path).seek(start_offsets_df, "low")) == log


def test_compacted_index_still_covers_every_file(rig, monkeypatch):
    monkeypatch.setattr(parts, "FOLD_AT", 2)
    index = rig.source().index
    for offset in (7, 3):
        add(rig, [offset])
        index.update()
    spans_df, live_parts = index.read_since(set())
    assert len(live_parts) == 1
    assert rows(spans_df.selectExpr("first_offset", "inline(words)")) == [
        (3, 0, 8),
        (7, 0, 128),
    ]


def test_update_removes_deleted_files_from_index(rig):
    expired_file = add(rig, [0, 1])
    add(rig, [2])
    rig.source().index.update()
    expired_file.unlink()
    rig.source().index.update()
    rig.consumer().catch_up()
    assert rig.batches == [[2]]


def test_first_limited_batch_is_committed_before_other_files_are_opened(rig):
    files = [add(rig, range(first, first + 100, 10)) for first in range(0, 1000, 100)]
    rig.source().index.update()
    with ruined(files[2:]):
        consumer = rig.consumer(
            chain_handlers(rig.remember, lambda *_: consumer.stop()), batch_limit=15
        )
        consumer.catch_up()
    assert (rig.batches, rig.saved()) == ([list(range(0, 150, 10))], {0: 141})


def test_waves_deliver_each_record_once_in_order_within_batch_limit(rig, monkeypatch):
    monkeypatch.setattr(admission, "MIN_WAVE_RECORDS", 1)
    monkeypatch.setattr(admission, "WAVE_BATCHES", 1)
    offsets = [segment * 70_000 + n * 50 for segment in range(3) for n in range(3)]
    # Duplicates double the index's record counts, so some waves are smaller than planned.
    for partition in (0, 0, 1):
        add(rig, offsets, partition=partition)
    rig.source().index.update()
    batches = []
    consumer = rig.consumer(
        lambda batch_df, _: batches.append(rows(batch_df.select(*RECORD_ID_COLS))),
        batch_limit=8,
    )
    consumer.catch_up()
    assert max(map(len, batches)) == 8 and len(batches) <= 2 * 18 / 8 + 1
    for partition in (0, 1):
        assert [
            n for batch in batches for _, p, n in batch if p == partition
        ] == offsets


def test_follow_consumes_new_late_and_reindexed_files_once(rig):
    add(rig, [0, 5])
    rig.source().index.update()
    with following(rig.consumer()):
        wait_for(lambda: rig.batches)
        add(rig, [3, 5, 6])
        wait_for(lambda: len(rig.batches) == 2)
        rig.source().index.update()
        add(rig, [7])
        wait_for(lambda: len(rig.batches) == 3)
    assert (rig.batches, rig.saved()) == ([[0, 5], [3, 6], [7]], {0: 8})


def test_ordered_archive_does_not_redeliver_file_indexed_after_delivery(rig):
    ordered_source = replace(rig.source(), ordered=True)
    rig.source = lambda: ordered_source
    ordered_source.index.update()
    add(rig, [0, 1])
    consumer = rig.consumer()
    consumer.catch_up()
    add(rig, [2])
    ordered_source.index.update()
    consumer.catch_up()
    assert rig.batches == [[0, 1], [2]]


def test_range_scan_skips_files_outside_its_ranges(rig):
    files = [add(rig, range(first, first + 10)) for first in (0, 10, 20)]
    rig.source().index.update()
    ranges = [
        (job_id, 1, START_TIME, "a", 0, low, low + 2, 1)
        for job_id, low in enumerate((8, 20))
    ]
    add_file(rig.folder, "batch_ranges", ranges)
    with ruined(files[1:2]):
        result_df = reading.offset_range_scan(rig.spark, str(rig.folder))
        assert rows(result_df.select("job_id", "msg_offset")) == [
            (0, 8),
            (0, 9),
            (1, 20),
            (1, 21),
        ]


def test_consume_indexed_archive_drains_backlog_in_fewest_limited_batches(
    spark, awkward_dir
):
    batch_ranges = rows(
        consuming.consume_indexed_archive(spark, awkward_dir, batches_per_archive=6)
    )
    log = rows(read_table(spark, awkward_dir, "log_records").distinct())
    commits = rows(read_table(spark, awkward_dir, "offset_commits"))
    committed_offsets = {
        row[4:6]: row[6] for row in commits if row[1:4] == BILLING_SCOPE_FIELDS
    }
    positions, batch_sizes = {}, Counter()
    for key in {row[:2] for row in log if row[0] in BILLING_TOPICS}:
        offsets = [row[2] for row in log if row[:2] == key]
        positions[key] = min(
            max(committed_offsets.get(key, 0), min(offsets)), max(offsets) + 1
        )
    for batch_no, topic, partition, low, high, count, checksum in batch_ranges:
        range_records = [
            row for row in log if row[:2] == (topic, partition) and low <= row[2] < high
        ]
        assert (low, high) == (positions[topic, partition], range_records[-1][2] + 1)
        assert (count, checksum) == (
            len(range_records),
            sum(zlib.crc32(row[4] or b"") for row in range_records),
        )
        positions[topic, partition] = high
        batch_sizes[batch_no] += count
    assert all(row[2] < positions[row[:2]] for row in log if row[0] in BILLING_TOPICS)
    batch_limit = -(-len(log) // 6)
    assert max(batch_sizes.values()) <= batch_limit
    assert (
        sorted(batch_sizes)
        == list(range(1, -(-batch_sizes.total() // batch_limit) + 1))
        and len(batch_sizes) > 1
    )
