"""Boundary tests for the audit and offset range jobs, using hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from logflow.jobs import auditing, consuming, monitoring, reading
from logflow.jobs.common import BILLING_SCOPE
from tests.support import START_TIME, add_tables, at_minute, record, rows

SCOPE = (BILLING_SCOPE.namespace, BILLING_SCOPE.root_path, BILLING_SCOPE.group_id)
DAY, TICK = 24 * 60, timedelta(microseconds=1)


def make_batch_range(
    job_id, minute, from_offset, until_offset, partition=0, run_id=1, task_ms=5
):
    """Build a ``batch_ranges`` row for topic ``a``."""
    return (
        job_id,
        run_id,
        at_minute(minute),
        "a",
        partition,
        from_offset,
        until_offset,
        task_ms,
    )


def job(job_id, group=BILLING_SCOPE.group_id):
    return (job_id, *SCOPE[:2], group, "a", None, None, None)


def commit(seq, offset, committed_at, partition=0):
    return (seq, *SCOPE, "a", partition, offset, committed_at)


@pytest.fixture
def past_batches(tmp_path):
    """Write batch ranges and a log with offsets 0, 1, 3, 4 and 9, where offset 1 is duplicated."""
    ranges = [
        *[make_batch_range(1, 0, 0, 3)] * 2,
        make_batch_range(1, 0, 5, 2, partition=1),
        make_batch_range(1, 1, 1, 4),
        make_batch_range(1, 2, 5, 9),
        make_batch_range(1, 3, 9, 10, task_ms=None),
    ]
    return add_tables(
        tmp_path, log_records=map(record, [0, 1, 1, 3, 4, 9]), batch_ranges=ranges
    )


def test_offset_range_scan(spark, past_batches):
    assert rows(reading.offset_range_scan(spark, past_batches)) == [
        (1, at_minute(0), "a", 0, 0, "0"),
        (1, at_minute(0), "a", 0, 1, "1"),
        (1, at_minute(1), "a", 0, 1, "1"),
        (1, at_minute(1), "a", 0, 3, "3"),
        (1, at_minute(3), "a", 0, 9, "9"),
    ]


def test_batch_counts(spark, past_batches):
    assert rows(reading.batch_counts(spark, past_batches)) == [
        (1, at_minute(0), 2, 1, 3, 2, False),
        (1, at_minute(1), 1, 0, 3, 2, False),
        (1, at_minute(2), 1, 1, 4, 0, True),
        (1, at_minute(3), 1, 0, 1, 1, False),
    ]


def test_delivery_audit(spark, past_batches):
    assert rows(auditing.delivery_audit(spark, past_batches)) == [
        (1, "a", 0, 0, 9, 1, 2, 1, 1),
        (1, "a", 1, 5, 2, 0, 0, 0, 0),
    ]


def test_batch_offset_ranges(spark, tmp_path):
    midnight = at_minute(DAY)
    log = [
        record(1),
        record(2),
        record(8, at=midnight - TICK),
        *[record(5, at=midnight)] * 2,
    ]
    data_dir = add_tables(
        tmp_path,
        log_records=log,
        partition_bounds=[("a", 0, 0, 6), ("a", 1, 7, 7)],
        offset_commits=[commit(1, 2, START_TIME)],
    )
    assert rows(reading.batch_offset_ranges(spark, data_dir, topics=["a"])) == [
        (date(2025, 3, 1), "a", 0, 2, 9, 2),
        (date(2025, 3, 1), "a", 1, 7, 7, 0),
        (date(2025, 3, 2), "a", 0, 9, 9, 1),
        (date(2025, 3, 2), "a", 1, 7, 7, 0),
    ]


def test_stalled_partitions(spark, tmp_path):
    def make_repeated_commits(partition, *timestamps):
        return [
            commit(partition * 10 + n, 5, ts, partition)
            for n, ts in enumerate(timestamps, 1)
        ]

    end, cutoff = at_minute(DAY), at_minute(DAY - 60)
    commits = [
        commit(0, 4, START_TIME),
        *make_repeated_commits(0, START_TIME, at_minute(1), end) * 2,
        *make_repeated_commits(1, START_TIME, at_minute(1), end - TICK),
        *make_repeated_commits(2, START_TIME, end) * 2,
        *make_repeated_commits(3, START_TIME, at_minute(1), end),
    ]
    append_times = {
        4: START_TIME,
        5: START_TIME,
        300: cutoff,
        600: cutoff + TICK,
        5000: START_TIME,
        9000: end,
    }
    log = [
        record(n, partition=p, at=ts)
        for n, ts in append_times.items()
        for p in (0, 0, 1, 2)
    ]
    log += [record(4, partition=3), record(5, partition=3, at=cutoff + TICK)]
    data_dir = add_tables(tmp_path, log_records=log, offset_commits=commits)
    assert rows(monitoring.stalled_partitions(spark, data_dir)) == [
        (*SCOPE, "a", 0, 5, 3, START_TIME, end, 3)
    ]


def test_lag_history(spark, tmp_path):
    commits = [
        commit(1, 90, at_minute(20)),
        commit(2, 4, at_minute(10)),
        commit(3, 7, at_minute(20), 1),
    ]
    polls = [
        ("a", p, at_minute(minute), 0, 10) for p in (0, 0, 1) for minute in (9, 10, 20)
    ]
    polls += [("a", 0, at_minute(30), 0, None), ("a", 1, at_minute(30), None, 3)]
    data_dir = add_tables(tmp_path, offset_commits=commits, offset_polls=polls)
    assert rows(monitoring.lag_history(spark, data_dir)) == [
        (*SCOPE, "a", at_minute(10), 1, 6, 6),
        (*SCOPE, "a", at_minute(20), 2, 9, 6),
        (*SCOPE, "a", at_minute(30), 1, 0, 0),
    ]


def test_uncommitted_ranges(spark, tmp_path):
    ranges = [make_batch_range(1, 0, 0, 5, p) for p in (0, 1, 2)] + [
        make_batch_range(1, 100, 5, 8),
        make_batch_range(2, 0, 0, 5),
    ]
    ranges += [
        make_batch_range(1, 200, 8, 8),
        make_batch_range(1, 300, 8, 9, task_ms=None),
    ]
    commits = [
        commit(1, 5, at_minute(15)),
        commit(2, 5, at_minute(-15) - TICK, 1),
        commit(3, 5, at_minute(-15), 2),
        commit(4, 9, at_minute(100)),
    ]
    data_dir = add_tables(
        tmp_path,
        batch_ranges=ranges,
        offset_commits=commits,
        consumer_jobs=[job(1), job(2, "")],
    )
    assert rows(auditing.uncommitted_ranges(spark, data_dir)) == [
        (1, at_minute(0), "a", 1, 0, 5, True),
        (1, at_minute(100), "a", 0, 5, 8, False),
    ]


def test_concurrent_writers(spark, tmp_path):
    def make_run_ranges(job_id, first_minute, last_minute, partitions, run_id=1):
        return [
            make_batch_range(job_id, minute, 0, 0, p, run_id, None)
            for minute in (first_minute, last_minute)
            for p in partitions
        ]

    ranges = [
        *make_run_ranges(1, 0, 10, [0, 1, 2]),
        *make_run_ranges(2, 10, 20, [1, 2, 3]),
        *make_run_ranges(2, 11, 30, [0], run_id=2),
        *make_run_ranges(3, 0, 30, [9]),
        *make_run_ranges(4, 0, 30, [0, 1]),
    ]
    jobs = [job(1), job(2), job(3), job(4, "Billing")]
    data_dir = add_tables(tmp_path, batch_ranges=ranges, consumer_jobs=jobs)
    assert rows(auditing.concurrent_writers(spark, data_dir)) == [
        (1, 1, 2, 1, at_minute(10), at_minute(10), 2)
    ]


def test_initial_load_includes_negative_offsets(spark, tmp_path):
    log = [record(offset) for offset in range(-2, 2)]
    data_dir = add_tables(tmp_path, log_records=log, partition_bounds=[("a", 0, -2, 2)])
    assert rows(consuming.consume_new_group(spark, data_dir)) == [("a", 0, 4, 6, 2)]
    mapped_df = consuming.map_messages(spark, data_dir, topic="a")
    assert rows(mapped_df.select("msg_offset")) == [(-2,), (-1,), (0,), (1,)]


def test_non_empty_batches_at_interval_boundaries(spark, tmp_path):
    interval = timedelta(seconds=5)
    append_times = [
        START_TIME,
        START_TIME + interval - TICK,
        START_TIME + interval,
        START_TIME + 9 * interval + TICK,
    ]
    log = [record(n, at=ts) for n, ts in enumerate(append_times)]
    data_dir = add_tables(tmp_path, log_records=[*log, log[0], record(9, "other")])
    assert rows(reading.non_empty_batches(spark, data_dir, ["a"])) == [
        (START_TIME + batch_no * interval, size, 1, size)
        for batch_no, size in ((1, 2), (2, 1), (10, 1))
    ]
