"""Tests for consumer batching, shutdown, failure recovery and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logflow.jobs.drills import CrashingStore, InjectedFailure
from logflow.model import Scope
from logflow.operators.records import topic_and_message
from logflow.plans.workspace import materialize
from logflow.sources import parts
from logflow.sources.data_folder import read_table
from logflow.sources.logs import ParquetLog
from logflow.sources.offset_store import OffsetStore
from logflow.sources.record_table import APPEND_DAY_COL, RecordTable
from logflow.sources.tables import table_path
from logflow.streaming import consumer as consumer_module
from logflow.streaming.consumer import (
    Consumer,
    UnknownTopicError,
    resolve_resume_offsets,
)
from logflow.streaming.drain import drain
from logflow.streaming.handlers import PartitionTotals, make_text_writer
from tests.support import (
    add_file,
    simulate_executor_loss,
    record,
    rows,
    session_settings,
)

GROUP = Scope("g")


class ConsumerHarness:
    """Topic ``a`` log with file-derived bounds, an offset store and a list of delivered batches."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.batches = []

    def append(self, offsets, partition=0):
        add_file(
            self.folder,
            "log_records",
            [record(n, partition=partition) for n in offsets],
        )

    def store(self):
        return OffsetStore(self.spark, str(self.folder / "store"))

    def save(self, offset):
        schema = "topic STRING, partition_id LONG, until_offset LONG"
        self.store().save(GROUP, self.spark.createDataFrame([("a", 0, offset)], schema))

    def saved(self, scope=GROUP):
        return {
            partition: offset
            for _, partition, offset in rows(self.store().saved(scope))
        }

    def source(self):
        return ParquetLog(self.spark, table_path(str(self.folder), "log_records"))

    def remember(self, records_df, ranges_df):
        self.batches.append(
            [offset for (offset,) in rows(records_df.select("msg_offset"))]
        )

    def consumer(self, handler=None, store=None, scope=GROUP, topics=("a",), **options):
        source = self.source()
        start_offsets_df = resolve_resume_offsets(source, self.store(), scope, topics)
        store = store or self.store()
        handler = handler or self.remember
        return Consumer(source, store, scope, start_offsets_df, handler, **options)


@pytest.fixture
def rig(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def wait_for(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


@contextmanager
def following(consumer):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(consumer.follow, timedelta(milliseconds=200))
        try:
            yield
        finally:
            consumer.stop()
        future.result()


def test_resumes_from_last_committed_offset(rig):
    rig.append(range(3))
    rig.consumer().catch_up()
    assert (rig.batches, rig.saved()) == ([[0, 1, 2]], {0: 3})
    rig.consumer().catch_up()
    assert (rig.batches, rig.saved()) == ([[0, 1, 2]], {0: 3})
    rig.append([3, 7])
    rig.consumer().catch_up()
    assert (rig.batches, rig.saved()) == ([[0, 1, 2], [3, 7]], {0: 8})


@pytest.mark.parametrize(
    ("saved", "batches"), [(2, [[5, 6, 7]]), (6, [[6, 7]]), (500, [])]
)
def test_committed_offset_is_clamped_to_retained_range(rig, saved, batches):
    rig.append([5, 6, 7])
    rig.save(saved)
    rig.consumer().catch_up()
    assert (rig.batches, rig.saved()) == (batches, {0: 8})


def test_rewinding_one_group_does_not_affect_another(rig):
    other_scope = Scope("g", namespace="staging")
    rig.append(range(4))
    rig.consumer().catch_up()
    rig.consumer(scope=other_scope).catch_up()
    rig.save(2)
    rig.consumer(scope=other_scope).catch_up()
    rig.consumer().catch_up()
    assert rig.batches == [[0, 1, 2, 3], [0, 1, 2, 3], [2, 3]]


def test_handler_error_propagates_without_committing_offsets(rig):
    def failing_handler(records_df, ranges_df):
        raise ConnectionError("sink is down")

    rig.append(range(3))
    with pytest.raises(ConnectionError, match="sink is down"):
        rig.consumer(failing_handler).catch_up()
    assert rig.saved() == {}
    assert not rig.spark.streams.active


def test_crash_before_commit_replays_only_uncommitted_batch(rig):
    rig.append([0, 1])
    rig.append([2, 3])
    crashing_store = CrashingStore(rig.spark, rig.store().parts.path, None, saves=1)
    with pytest.raises(InjectedFailure):
        rig.consumer(store=crashing_store, batch_limit=2).catch_up()
    assert rig.saved() == {0: 2}
    rig.consumer().catch_up()
    assert (rig.batches, rig.saved()) == ([[0, 1], [2, 3], [2, 3]], {0: 4})


def test_topic_without_partitions_fails_at_startup(rig):
    rig.append([0])
    with pytest.raises(UnknownTopicError, match="' b'"):
        rig.consumer(topics=["a", " b"])


def test_delivers_late_records_and_drops_duplicates(rig, monkeypatch):
    monkeypatch.setattr(parts, "FOLD_AT", 3)
    (rig.folder / "log_records.parquet").mkdir()
    schema = "topic STRING, partition_id LONG, start_offset LONG"
    start_offsets_df = rig.spark.createDataFrame([("a", 0, 0), ("a", 1, 9)], schema)
    consumer = Consumer(
        rig.source(), rig.store(), GROUP, start_offsets_df, rig.remember
    )
    for offsets, partition in [
        ([0, 0, 5], 0),
        ([5], 0),
        ([3, 0, 70], 0),
        ([70, 3, 4], 0),
        ([9], 1),
    ]:
        rig.append(offsets, partition)
        consumer.catch_up()
    assert rig.batches == [[0, 5], [3, 70], [4], [9]]
    columns = ["partition_id", "batch_no", "from_offset", "until_offset", "records"]
    assert rows(consumer.ranges().select(*columns)) == [
        *[
            (0, 1, 0, 6, 2),
            (0, 2, 6, 6, 0),
            (0, 3, 6, 71, 2),
            (0, 4, 71, 71, 1),
            (0, 5, 71, 71, 0),
        ],
        *[(1, batch_no, 9, 9, 0) for batch_no in range(1, 5)],
        (1, 5, 9, 10, 1),
    ]


def test_handler_receives_mapped_rows_and_idle_partition_ranges(rig):
    rig.append([4])
    rig.append([8], partition=1)
    rig.save(5)
    received = []
    rig.consumer(
        lambda records_df, ranges_df: received.extend(
            [rows(records_df), rows(ranges_df)]
        ),
        mapper=topic_and_message,
    ).catch_up()
    assert received == [[("a", "8")], [("a", 0, 5, 5, 0, 0), ("a", 1, 8, 9, 1, 1)]]


def test_follow_reads_new_records_but_not_new_partitions(rig):
    rig.append([0])
    with following(rig.consumer()):
        wait_for(lambda: rig.batches)
        rig.append([50], partition=1)
        rig.append([0, 1])
        wait_for(lambda: len(rig.batches) == 2)
    assert (rig.batches, rig.saved()) == ([[0], [1]], {0: 2})
    rig.consumer().catch_up()
    assert (rig.batches[2:], rig.saved()) == ([[50]], {0: 2, 1: 51})


def test_clamped_start_offset_is_committed_while_log_is_idle(rig):
    (rig.folder / "log_records.parquet").mkdir()
    add_file(rig.folder, "partition_bounds", [("a", 0, 10, 20)])
    rig.save(500)
    source = ParquetLog.in_folder(rig.spark, str(rig.folder))
    start_offsets_df = resolve_resume_offsets(source, rig.store(), GROUP, ["a"])
    with following(
        Consumer(source, rig.store(), GROUP, start_offsets_df, rig.remember)
    ):
        wait_for(lambda: rig.saved() == {0: 20})
    assert rig.batches == []


def test_text_writer_appends_across_batches(rig):
    rig.append([0, 1])
    rig.append([2])
    rig.consumer(make_text_writer(str(rig.folder / "lines")), batch_limit=2).catch_up()
    text = "".join(path.read_text() for path in (rig.folder / "lines").glob("*.txt"))
    assert sorted(text.splitlines()) == ["(a,0)", "(a,1)", "(a,2)"]


def test_small_batch_writes_one_file_regardless_of_shuffle_partitions(rig):
    rig.append(range(100))
    with session_settings(rig.spark, {"spark.sql.shuffle.partitions": "200"}):
        rig.consumer(make_text_writer(str(rig.folder / "lines"))).catch_up()
    assert len(list((rig.folder / "lines").glob("*.txt"))) == 1


def test_partition_totals_are_idempotent_on_replay(rig):
    path = str(rig.folder / "totals")
    rig.append([5, 6])
    rig.append([10])
    crashing_store = CrashingStore(rig.spark, rig.store().parts.path, None, saves=1)
    with pytest.raises(InjectedFailure):
        rig.consumer(
            PartitionTotals(rig.spark, path), crashing_store, batch_limit=2
        ).catch_up()
    rig.append([11])
    totals = PartitionTotals(rig.spark, path)
    rig.consumer(totals).catch_up()
    assert rows(totals.read().drop("checksum")) == [("a", 0, 5, 12, 4, 6)]


def test_interrupted_drain_resumes_from_last_commit(rig):
    rig.append([0, 1, 1, 2, 100, 101, 102, 2**40])
    source = rig.source()

    def run_drain(store):
        start_offsets_df = materialize(
            resolve_resume_offsets(rig.source(), rig.store(), GROUP, ["a"])
        )
        drain(
            source,
            start_offsets_df,
            store,
            GROUP,
            3,
            lambda round_no, records_df: rig.remember(records_df, None),
        )

    with pytest.raises(InjectedFailure):
        run_drain(CrashingStore(rig.spark, rig.store().parts.path, None, saves=1))
    run_drain(rig.store())
    assert rig.batches == [[0, 1, 2], [100, 101, 102], [100, 101], [102, 2**40]]
    assert rig.saved() == {0: 2**40 + 1}


def test_consumes_archive_partitioned_by_topic_and_day(rig):
    rig.append([0, 1, 1440])
    path = str(rig.folder / "archive")
    log_df = read_table(rig.spark, str(rig.folder), "log_records")
    RecordTable(rig.spark, path, ["topic", APPEND_DAY_COL]).merge(log_df)
    source = ParquetLog(rig.spark, path, ordered=True)
    received = []
    start_offsets_df = resolve_resume_offsets(source, rig.store(), GROUP, ["a"])
    consumer = Consumer(
        source,
        rig.store(),
        GROUP,
        start_offsets_df,
        lambda records_df, _: received.extend(rows(records_df)),
    )
    consumer.catch_up()
    assert received == rows(log_df)


def test_follow_reads_new_file_with_old_modification_time(rig):
    rig.append([0])
    with following(rig.consumer()):
        wait_for(lambda: rig.batches)
        add_file(rig.folder, "log_records", [record(1)], age=timedelta(days=30))
        wait_for(lambda: len(rig.batches) == 2)
    assert rig.batches == [[0], [1]]


def test_batch_is_recomputed_after_executor_loss(rig):
    def collect_with_executor_loss(records_df, ranges_df):
        simulate_executor_loss(rig.spark)
        rig.remember(records_df, ranges_df)
        simulate_executor_loss(rig.spark)

    rig.append([0, 0, 1])
    consumer = rig.consumer(collect_with_executor_loss, batch_limit=2)
    consumer.catch_up()
    rig.append([1, 2, 3, 4])
    consumer.catch_up()
    assert (rig.batches, rig.saved()) == ([[0, 1], [2, 3], [4]], {0: 5})


def test_consumer_can_follow_after_catch_up(rig):
    rig.append([0, 1, 5])
    consumer = rig.consumer()
    consumer.catch_up()
    rig.append([1, 2, 5])
    with following(consumer):
        wait_for(lambda: len(rig.batches) == 2)
        rig.append([3, 0, 6])
        wait_for(lambda: len(rig.batches) == 3)
    assert (rig.batches, rig.saved()) == ([[0, 1, 5], [2], [3, 6]], {0: 7})


def test_each_catch_up_filter_produces_separate_batch(rig):
    rig.append(range(5))
    offset_col = F.col("msg_offset")
    rig.consumer().catch_up(offset_col < 2, offset_col.between(2, 3))
    assert (rig.batches, rig.saved()) == ([[0, 1], [2, 3]], {0: 4})


@pytest.mark.parametrize(("limit", "saves"), [(1, 3), (2, 1), (2, 2), (4, 1)])
def test_no_data_loss_after_crash_with_batch_limit(rig, limit, saves):
    rig.append([0, 5])
    rig.append([4, 2, 3, 1, 2])
    crashing_store = CrashingStore(rig.spark, rig.store().parts.path, None, saves)
    with pytest.raises(InjectedFailure):
        rig.consumer(store=crashing_store, batch_limit=limit).catch_up()
    *committed_batches, _ = rig.batches
    assert max(map(len, rig.batches)) <= limit
    rig.batches.clear()
    rig.consumer().catch_up()
    assert sum(committed_batches + rig.batches, []) == [0, 1, 2, 3, 4, 5]


def test_ordered_delivery_within_and_across_batches(rig):
    for offsets in ([11, 0, 2, 4, 5, 10], [9, 1, 3, 7, 6, 8, 3]):
        rig.append(offsets)
        rig.append([offset * 1000 for offset in offsets], partition=1)
    offsets_by_partition = {0: [], 1: []}

    def collect_offsets(records_df, ranges_df):
        for row in records_df.toLocalIterator():
            offsets_by_partition[row.partition_id].append(row.msg_offset)

    rig.consumer(collect_offsets, batch_limit=10, in_order=True).catch_up()
    assert offsets_by_partition == {0: list(range(12)), 1: list(range(0, 12_000, 1000))}
    with pytest.raises(ValueError, match="batch limit"):
        rig.consumer(in_order=True)


@pytest.mark.parametrize(
    ("offsets", "per_task", "shuffled"),
    [([0, 1, 2], 2, 0), ([0, 1, 1, 2], 2, 1), ([0, 1, 1, 2], 4, 0)],
)
def test_payloads_are_shuffled_only_for_duplicates_in_large_batches(
    rig, monkeypatch, offsets, per_task, shuffled
):
    monkeypatch.setattr(consumer_module, "_RECORDS_PER_TASK", per_task)
    plans = []

    def capture_plan(records_df, ranges_df):
        plans.append(records_df._jdf.queryExecution().executedPlan().toString())
        rig.remember(records_df, ranges_df)

    rig.append(offsets)
    rig.consumer(capture_plan).catch_up()
    assert rig.batches == [[0, 1, 2]]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*msg_value", plans[0])) == shuffled
    )
    assert ("LeftAnti" in plans[0]) == bool(shuffled)
