"""Tests for data skipping, predicate pushdown and minimizing payload shuffles."""

import re
import zlib
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from logflow.functions.times import utc_datetime
from logflow.jobs import archiving, reading
from logflow.model import RECORD_ID_COLS, Scope
from logflow.operators import records as record_operators
from logflow.operators import reduction, seek
from logflow.operators.copies import assign_balanced_files
from logflow.operators.profiles import sample_by_topic
from logflow.operators.ranges import get_records_in_ranges
from logflow.operators.records import (
    MAX_TIME_INTERVALS,
    census_with_repeats,
    deduplicate_records,
    any_interval_matches,
    build_hour_filter,
    get_time_intervals,
)
from logflow.plans.joins import BROADCAST_BYTES_CONF, join_lookup
from logflow.plans.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Scratch,
    materialize,
    working_tables,
)
from logflow.sources.data_folder import read_table, read_pruned_log
from logflow.sources.logs import ParquetLog
from logflow.sources.offset_store import OffsetStore
from logflow.sources.record_table import RecordTable
from logflow.sources.state import StateStore
from logflow.sources.tables import LOG_COLUMNS, LOG_SCHEMA, table_path
from logflow.streaming.consumer import Consumer
from logflow.streaming.counting_views import CommandReplies, KeySessions
from logflow.streaming.handlers import make_text_writer
from logflow.streaming.ledger import LEDGER
from tests.support import (
    START_TIME,
    add_file,
    add_tables,
    to_multiset,
    at_minute,
    record,
    rows,
    session_settings,
    spark_work,
)

RANGES_SCHEMA = "topic STRING, partition_id LONG, from_offset LONG, until_offset LONG"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute a narrow, single-scan plan and return the scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_restart_skips_most_of_archive_with_many_partitions(spark, tmp_path):
    """Use 600 partitions with unrelated offset ranges, loaded in five increments."""
    base_offset = F.col("id") % 600 * 7919 % 1000 * 1000
    log_df = spark.range(60_000).select(
        F.lit("a").alias("topic"),
        (F.col("id") % 600).alias("partition_id"),
        (base_offset + F.expr("id div 600")).alias("msg_offset"),
        *(F.lit(b"x").alias(name) for name in ("msg_key", "msg_value")),
        *(
            F.timestamp_seconds("id").alias(name)
            for name in ("created_at", "appended_at")
        ),
    )
    path = table_path(str(tmp_path), "log_records")
    for first, last in [(0, 24), (25, 49), (50, 74), (75, 96), (97, 99)]:
        RecordTable(spark, path).merge(
            log_df.filter((F.col("msg_offset") % 1000).between(first, last))
        )
    latest_df = log_df.filter("msg_offset % 1000 = 99").select(*RECORD_ID_COLS)
    start_offsets_df = latest_df.withColumnRenamed("msg_offset", "start_offset")
    assert (
        count_scanned_rows(read_pruned_log(spark, str(tmp_path), start_offsets_df))
        == 1800
    )

    # Unindexed files must still be read.
    add_file(tmp_path, "log_records", [record(100)])
    consumed_ids = []
    consumer = Consumer(
        ParquetLog(spark, path),
        OffsetStore(spark, str(tmp_path / "store")),
        Scope("g"),
        start_offsets_df,
        lambda batch_df, _: consumed_ids.extend(rows(batch_df.select(*RECORD_ID_COLS))),
    )
    consumer.catch_up()
    assert consumed_ids == sorted([*rows(latest_df), ("a", 0, 100)])


@pytest.mark.parametrize("partitions", [2, 100, 130])
def test_range_reads_push_down_both_bounds_for_any_partition_count(
    spark, tmp_path, monkeypatch, partitions
):
    monkeypatch.setattr(seek, "MAX_LISTED_PARTITIONS", 120)
    ranges = [(f"t{p % 3}", p, 10 * p, 10 * p + 2) for p in range(partitions)]
    log = [
        record(start + delta, topic, p)
        for topic, p, start, _ in ranges
        for delta in range(-1, 3)
    ]
    source = ParquetLog(
        spark, table_path(add_tables(tmp_path, log_records=log), "log_records")
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        result_df = source.read(spark.createDataFrame(ranges, RANGES_SCHEMA))
        max_start = 10 * (partitions - 1)
        assert f"GreaterThanOrEqual(msg_offset,{max_start})" in get_executed_plan(
            result_df
        )
        assert f"LessThan(msg_offset,{max_start + 2})" in get_executed_plan(result_df)
    assert rows(result_df.select(*RECORD_ID_COLS)) == sorted(
        row[:3] for row in log if row[2] % 10 < 2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rewritten_archive_is_balanced_complete_and_seekable(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    spans = rows(
        archiving.rewrite_seekable_archive(spark, data_dir, str(tmp_path), max_files=8)
    )
    records = rows(read_table(spark, data_dir, "log_records").distinct())
    assert (
        rows(
            spark.read.schema(LOG_SCHEMA)
            .parquet(f"{tmp_path}/log")
            .select(*LOG_COLUMNS)
        )
        == records
    )
    assert len(list(tmp_path.glob("log/file_no=*/*.parquet"))) <= 8
    rows_per_file = Counter()
    for topic, partition, first, last, file_no, count, checksum in spans:
        span_records = [
            r for r in records if r[:2] == (topic, partition) and first <= r[2] <= last
        ]
        assert (count, checksum) == (
            len(span_records),
            sum(zlib.crc32(r[4] or b"") for r in span_records),
        )
        rows_per_file[file_no] += count
    assert (
        rows_per_file.total() == len(records)
        and max(rows_per_file.values()) <= len(records) / 8 + 64
    )

    topic, partition, first, last, *_ = spans[0]
    ranges_df = spark.createDataFrame(
        [(topic, partition, first, last + 1)], RANGES_SCHEMA
    )
    for other_file_no in set(rows_per_file) - {spans[0][4]}:
        # Corrupt the other files so that the read fails if it opens any of them.
        for file in tmp_path.glob(f"log/file_no={other_file_no}/*.parquet"):
            file.write_bytes(b"not Parquet")
    assert ParquetLog(spark, f"{tmp_path}/log").read(ranges_df).count() == spans[0][5]


def test_balanced_files_use_one_task_each_and_deduplicate_with_one_sort(
    spark, tmp_path
):
    log = [record(n, key=None, partition=n % 3) for n in range(3_200)] + [
        record(0, value=None)
    ]
    data_dir = add_tables(tmp_path, log_records=[*log, *log[::7], *[log[-1]] * 50])
    assigned_df = assign_balanced_files(read_table(spark, data_dir, "log_records"), 32)
    assert (
        "Aggregate" not in get_executed_plan(assigned_df)
        and get_executed_plan(assigned_df).count("Sort [") == 1
    )
    rows_with_task = rows(assigned_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:-2] for row in rows_with_task) == Counter(log)
    assert {row[-2:] for row in rows_with_task} == {(n, n) for n in range(32)}


def test_group_resumes_on_mirror_with_exactly_its_unconsumed_records(spark, tmp_path):
    commits = [
        (n, "x", "/", "g", topic, 0, 7, START_TIME)
        for n, topic in enumerate(["a", "gone"])
    ]
    data_dir = add_tables(
        tmp_path / "old",
        log_records=map(record, [1, 3, 3, 8, 70, 99]),
        partition_bounds=[("a", 0, 2, 99), ("empty", 0, 5, 5)],
        offset_commits=commits,
    )
    mirror_dir = str(tmp_path / "new")
    translated_offsets_df = archiving.mirror_log_with_offsets(
        spark, data_dir, mirror_dir
    )
    assert rows(translated_offsets_df) == [("x", "/", "g", "a", 0, 7, 1, 2, 8)]
    pending_df = reading.pending_messages(
        spark, mirror_dir, Scope("g", "x", "/"), ["a"]
    )
    assert rows(pending_df) == [("a", "70"), ("a", "8")]
    assert rows(read_table(spark, mirror_dir, "partition_bounds")) == [
        ("a", 0, 0, 3),
        ("empty", 0, 0, 0),
    ]
    assert rows(spark.read.parquet(f"{mirror_dir}/orphaned").select("topic")) == [
        ("gone",)
    ]


def test_range_scan_shuffles_payloads_once(spark, sample_dir, without_broadcasts):
    plan = get_executed_plan(reading.offset_range_scan(spark, sample_dir))
    # An exchange shuffles payloads if its nearest source is the scan that reads them.
    plan_above_scan = plan.split("msg_value:binary")[0].split("SortMergeJoin")[1]
    assert plan_above_scan.count("Exchange") == 1
    assert not re.search(r"Exchange hashpartitioning\(.*msg_value", plan)


@pytest.mark.parametrize(("cells", "most_shuffled"), [(1 << 21, 0.02), (64, 0.05)])
def test_selective_ranges_shuffle_small_fraction_of_log(
    spark, monkeypatch, without_broadcasts, cells, most_shuffled
):
    monkeypatch.setattr(reduction, "MAX_CELLS", cells)
    log_df = spark.range(400_000).selectExpr(
        "'a' AS topic", "0L AS partition_id", "id AS msg_offset"
    )
    log_df = materialize(log_df.withColumn("msg_value", F.hex("msg_offset")))
    ranges = [
        ("a", 0, n * 4001 + shift, n * 4001 + 40)
        for n in range(100)
        for shift in (0, 30)
    ]
    with spark_work(spark) as metrics:
        result = get_records_in_ranges(
            log_df, spark.createDataFrame(ranges, RANGES_SCHEMA), "msg_value"
        )
        result = rows(result.select("from_offset", "msg_offset"))
    assert result == [(low, n) for *_, low, high in ranges for n in range(low, high)]
    assert metrics["rows_shuffled"] < most_shuffled * 400_000


def test_overlapping_and_adjacent_intervals_are_merged(spark):
    intervals = [(0, 9), (2, 3), (2, 4), (5, 10), (11, 11), (13, 20), (13, 20)]
    intervals_df = spark.createDataFrame(
        [("a", 0, *bounds) for bounds in intervals], RANGES_SCHEMA
    )
    merged_df = reduction.merge_intervals(
        intervals_df.toDF("topic", "partition_id", "first", "last")
    )
    assert rows(merged_df) == [("a", 0, 0, 11), ("a", 0, 13, 20)]


def test_ordered_batch_shuffles_only_aggregates_and_runs_few_jobs(
    spark, tmp_path, monkeypatch
):
    add_file(
        tmp_path, "log_records", (record(n, partition=n % 2) for n in range(20_000))
    )
    source = ParquetLog(spark, table_path(str(tmp_path), "log_records"), ordered=True)
    start_offsets_df = source.bounds(None).withColumn(
        "start_offset", F.col("earliest_offset")
    )
    store = OffsetStore(spark, f"{tmp_path}/store")
    original_take_in = Consumer._take_in
    batch_metrics = []

    def take_in_with_metrics(*args):
        with spark_work(spark) as metrics:
            original_take_in(*args)
        batch_metrics.append(metrics)

    monkeypatch.setattr(Consumer, "_take_in", take_in_with_metrics)
    consumer = Consumer(
        source,
        store,
        Scope("g"),
        start_offsets_df,
        make_text_writer(f"{tmp_path}/lines"),
    )
    consumer.catch_up()
    totals_df = consumer.ranges().select("until_offset", "records")
    assert rows(totals_df) == [(19_999, 10_000), (20_000, 10_000)]
    [metrics] = batch_metrics
    assert metrics["jobs"] <= 7 and metrics["rows_shuffled"] <= 6


def test_outlier_timestamp_does_not_widen_hour_filter(spark):
    timestamps = [
        (utc_datetime(1970, 1, 1),),
        (START_TIME,),
        (START_TIME + timedelta(minutes=61),),
        (None,),
    ]
    hour_filter = build_hour_filter(
        spark.createDataFrame(timestamps, "at TIMESTAMP"), "at"
    )
    hours_df = spark.range(500_000).toDF("hour").filter(hour_filter)
    assert rows(hours_df) == [(0,), (483_552,), (483_553,)]


def test_time_filters_fall_back_to_range_above_max_listed_hours(spark, monkeypatch):
    monkeypatch.setattr(record_operators, "MAX_LISTED_HOURS", 1)
    hours_df = spark.range(9).selectExpr(
        "id AS hour", "timestamp_seconds(id * 3600) AS at"
    )
    timestamps_df = hours_df.filter("hour IN (2, 5)")
    interval_filter = any_interval_matches(
        get_time_intervals(timestamps_df, "at"), F.col("at").between
    )
    for condition in (build_hour_filter(timestamps_df, "at"), interval_filter):
        assert rows(hours_df.filter(condition).select("hour")) == [
            (2,),
            (3,),
            (4,),
            (5,),
        ]


def test_removes_duplicates_when_too_many_to_broadcast(spark, without_broadcasts):
    log_df = spark.createDataFrame(map(record, [0, 1, 1, 70]), LOG_SCHEMA)
    assert rows(deduplicate_records(log_df, census_with_repeats(log_df))) == list(
        map(record, [0, 1, 70])
    )


def test_late_row_does_not_cause_full_ledger_scan(spark, tmp_path):
    state = StateStore(spark, str(tmp_path), [LEDGER])
    for hour in range(1, 6):
        ledger_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
            "'a' AS topic", "0L AS partition_id", "id AS word", "1L AS mask"
        )
        is_late = F.col("word") % 50_000 == 0
        state.commit(
            {
                LEDGER: ledger_df.withColumn(
                    "hour", F.when(is_late, 0).otherwise(hour).cast("long")
                )
            }
        )
    batch_df = spark.createDataFrame(
        [(utc_datetime(1970, 1, 1),), (utc_datetime(1970, 1, 1, 5),)], "at TIMESTAMP"
    )
    assert (
        count_scanned_rows(state.read(LEDGER, build_hour_filter(batch_df, "at")))
        <= 200_000
    )


def test_time_intervals_cover_all_timestamps_and_exclude_longest_gaps(spark):
    hours = [n * n for n in range(MAX_TIME_INTERVALS + 3)]
    timestamps_df = spark.createDataFrame(
        [(at_minute(60 * n),) for n in hours] + [(None,)], "at TIMESTAMP"
    )
    interval_filter = any_interval_matches(
        get_time_intervals(timestamps_df, "at"), F.col("at").between
    )
    all_hours = [(n, at_minute(60 * n)) for n in range(-1, hours[-1] + 2)]
    covered_df = (
        spark.createDataFrame(all_hours, "n INT, at TIMESTAMP")
        .filter(interval_filter)
        .select("n")
    )
    assert rows(covered_df) == [(n,) for n in sorted({*range(10), *hours})]


@pytest.mark.parametrize(
    "open_view",
    [KeySessions, lambda spark, path: CommandReplies(spark, path, "c", "r")],
)
def test_late_row_does_not_make_view_read_intervening_days(spark, tmp_path, open_view):
    view = open_view(spark, str(tmp_path))

    def make_batch(*offsets_and_days):
        log = [
            record(n, t, at=at_minute(1440 * day))
            for n, day in offsets_and_days
            for t in "cr"
        ]
        return view.prepare(spark.createDataFrame(log, LOG_SCHEMA))

    view.apply(make_batch(*zip(range(30), range(30))))
    original_read = view.state.read
    view.state.read = Mock(wraps=original_read)
    view.changes(make_batch((100, 0), (101, 29)))
    tables_and_conditions = [call.args[:2] for call in view.state.read.call_args_list]
    assert {original_read(*args).count() for args in tables_and_conditions} == {2}


def test_lookup_join_broadcasts_only_within_byte_limit(spark):
    lookup_df = spark.range(3).select("id", F.repeat(F.lit("k"), 1000).alias("key"))
    for limit, expect_broadcast in (("4000", True), ("2000", False)):
        with session_settings(spark, {BROADCAST_BYTES_CONF: limit}):
            assert (
                "BroadcastExchange"
                in get_executed_plan(join_lookup(spark.range(9), lookup_df, ["id"]))
            ) == expect_broadcast


def test_large_sample_selects_records_with_lowest_hashes(spark, tmp_path):
    data_dir = add_tables(
        tmp_path, log_records=[*map(record, range(3000)), record(0, "small")]
    )
    log_df = read_table(spark, data_dir, "log_records")
    lowest_hashes_df = (
        log_df.filter("topic = 'a'").orderBy(F.xxhash64(*RECORD_ID_COLS)).limit(1500)
    )
    expected = to_multiset(lowest_hashes_df.select(*RECORD_ID_COLS)) + Counter(
        [("small", 0, 0)]
    )
    assert (
        to_multiset(sample_by_topic(log_df, 1500).select(*RECORD_ID_COLS)) == expected
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        df = scratch.table(spark.range(3))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3 and file.exists()
    assert not file.parent.parent.exists()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_overlapping_scratch_contexts_restore_conf_after_last_exit(spark):
    first = Scratch(spark).__enter__()
    second = Scratch(spark).__enter__()
    first.__exit__()
    conf_after_first_exit = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    second.__exit__()
    assert (conf_after_first_exit, spark.conf.get(SHUFFLE_CLEANUP_CONF)) == (
        "true",
        "false",
    )


def test_working_tables_deletes_tables_materialized_in_its_context(spark):
    with working_tables(spark):
        scoped_df = materialize(spark.range(3))
    files = [df.inputFiles()[0] for df in (scoped_df, materialize(spark.range(3)))]
    assert [Path(file.removeprefix("file://")).exists() for file in files] == [
        False,
        True,
    ]
