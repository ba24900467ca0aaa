"""Tests for late records, which arrive in the log after higher offsets have been committed."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logflow.functions.times import utc_datetime
from logflow.jobs.drills import CrashingStore, InjectedFailure
from logflow.operators.records import word_census
from logflow.sources import parts
from logflow.sources.tables import LOG_SCHEMA
from logflow.streaming import memory as memory_module
from logflow.streaming.memory import PersistedGapLedger
from logflow.streaming.settings import JobSettings
from tests.support import record, rows, spark_work
from tests.test_consumer import GROUP, ConsumerHarness


@pytest.fixture
def rig(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def run(rig, offsets=(), **options):
    if offsets:
        rig.append(offsets)
    rig.consumer(late_records=True, **options).catch_up()


def collect_gaps(rig):
    return [row[2:] for row in rows(rig.store().unseen(GROUP))]


def test_late_record_is_delivered_once_after_restart(rig):
    rig.append([0, 5, 2**40])
    rig.source().index.update()
    run(rig)
    run(rig, [3, 3, 5])
    run(rig)
    assert (rig.batches, rig.saved()) == ([[0, 5, 2**40], [3]], {0: 2**40 + 1})
    assert collect_gaps(rig) == [(1, 3), (4, 5), (6, 2**40)]


def test_restart_with_filter_scans_log_once_to_plan_and_once_to_deliver(rig):
    rig.append(range(0, 20_000, 2))
    rig.source().index.update()
    rig.append(range(1, 20_000, 2))
    gap_starts = range(0, 20_000, 5_000)
    schema = "topic STRING, partition_id LONG, unseen_from LONG"
    gaps_df = rig.spark.createDataFrame(
        [("a", 0, start) for start in gap_starts], schema
    )
    ranges_df = gaps_df.limit(1).selectExpr(
        "topic", "partition_id", "20000L AS until_offset"
    )
    rig.store().save(
        GROUP, ranges_df, gaps_df.selectExpr("*", "unseen_from + 3 AS unseen_until")
    )
    consumer = rig.consumer(late_records=True)
    with spark_work(rig.spark) as metrics:
        consumer.catch_up(F.col("msg_offset") % 5_000 > 0)
    assert rig.batches == [[start + n for start in gap_starts for n in (1, 2)]]
    assert collect_gaps(rig) == [(start, start + 1) for start in gap_starts]
    assert metrics["rows_read"] < 2.1 * 20_000


def test_stream_only_source_supports_batch_limit_and_gap_tracking(rig):
    log = rig.source()
    rig.source = lambda: SimpleNamespace(
        ordered=False, bounds=log.bounds, stream=log.stream
    )
    run(rig, [9, 0, 5, 5], batch_limit=2)
    run(rig, [3])
    assert (rig.batches, collect_gaps(rig)) == (
        [[0, 5], [9], [3]],
        [(1, 3), (4, 5), (6, 9)],
    )


def test_late_delivery_is_disabled_by_default(rig):
    options = {
        "topic": "a",
        "groupId": "g",
        "offsetStore": "s",
        "output": "o",
        "log": "l",
    }
    conf = {f"spark.app.{name}": value for name, value in options.items()}
    assert not JobSettings.from_conf(conf).late_records
    assert JobSettings.from_conf(conf | {"spark.app.lateRecords": "true"}).late_records
    for offsets in ([0, 5], [3]):
        rig.append(offsets)
        rig.consumer().catch_up()
    assert (rig.batches, collect_gaps(rig)) == ([[0, 5]], [])


def test_crash_before_commit_leaves_gap_open(rig):
    run(rig, [0, 5])
    with pytest.raises(InjectedFailure):
        run(
            rig,
            [1, 4, 7],
            store=CrashingStore(rig.spark, rig.store().parts.path, None, saves=0),
        )
    assert (rig.saved(), collect_gaps(rig)) == ({0: 6}, [(1, 5)])
    run(rig, batch_limit=2)
    assert (rig.batches[2:], collect_gaps(rig)) == ([[1, 4], [7]], [(2, 4), (6, 7)])


def test_rewind_redelivers_from_new_offset_and_preserves_earlier_gaps(rig):
    run(rig, [0, 6, 9])
    rig.save(3)
    run(rig, [2, 4, 8])
    assert (rig.batches[1], collect_gaps(rig)) == (
        [2, 4, 6, 8, 9],
        [(1, 2), (3, 4), (5, 6), (7, 8)],
    )


def test_restart_expires_only_gaps_beyond_lateness_horizon(rig, caplog):
    run(rig, [0, 5, 7, 20])
    rig.append([3, 6, 10])
    options = {"topic": "a", "groupId": "g", "lateRecords": "true", "lateOffsets": "16"}
    options |= {"offsetStore": f"{rig.folder}/store", "output": f"{rig.folder}/out"}
    conf = {f"spark.app.{name}": value for name, value in options.items()}
    settings = JobSettings.from_conf(conf | {"spark.app.log": rig.source().path})
    settings.consumer(rig.spark, rig.remember).catch_up()
    assert (rig.batches[1], collect_gaps(rig)) == ([6, 10], [(8, 10), (11, 20)])
    assert "giving up 1 gaps" in caplog.text


def test_lateness_horizon_bounds_gap_state_in_long_running_consumer(rig, monkeypatch):
    monkeypatch.setattr(memory_module, "SAVES_PER_REVIEW", 2)
    store, gap_starts_per_batch = rig.store(), []
    ledger = PersistedGapLedger(store, GROUP, 4)
    schema = "topic STRING, partition_id LONG, from_offset LONG"
    for position in (0, 20, 40):
        positions_df = rig.spark.createDataFrame([("a", 0, position)], schema)
        odd_offset_records = map(record, range(position + 1, position + 20, 2))
        bitmap_df = word_census(
            rig.spark.createDataFrame(odd_offset_records, LOG_SCHEMA)
        )
        ranges_df = positions_df.selectExpr("*", "from_offset + 20 AS until_offset")
        store.save(GROUP, ranges_df, ledger.note(bitmap_df, positions_df))
        gap_starts_per_batch.append([start for start, _ in collect_gaps(rig)])
    assert gap_starts_per_batch == [
        list(range(start, end, 2)) for start, end in [(0, 20), (0, 40), (36, 60)]
    ]


def test_gaps_match_undelivered_offsets_across_merges_compaction_and_sharding(
    rig, monkeypatch
):
    monkeypatch.setattr(parts, "FOLD_AT", 2)
    rng, store = random.Random(1), rig.store()
    ledger, position = PersistedGapLedger(store, GROUP), -70
    # Use runs of consecutive offsets so that gaps open and close both within and across bitmap words.
    offset_runs = [range(start, start + 7) for start in range(position, 700, 7)]
    rng.shuffle(offset_runs)
    delivered = set()
    schema = "topic STRING, partition_id LONG, from_offset LONG"
    maintenance_steps = [
        lambda: None,
        lambda: store.compact(utc_datetime(2999, 1, 1)),
        lambda: store.shard(3),
    ]
    for batch_index, run_maintenance in enumerate(
        [*maintenance_steps, maintenance_steps[0]]
    ):
        offsets = [
            n
            for offset_run in offset_runs[batch_index::4]
            for n in offset_run
            if rng.random() < 0.9
        ]
        positions_df = rig.spark.createDataFrame([("a", 0, position)], schema)
        bitmap_df = word_census(
            rig.spark.createDataFrame(map(record, offsets), LOG_SCHEMA)
        )
        delivered.update(offsets)
        position = max(delivered) + 1
        ranges_df = positions_df.selectExpr("*", f"{position}L AS until_offset")
        store.save(GROUP, ranges_df, ledger.note(bitmap_df, positions_df))
        run_maintenance()
        gap_offsets = [n for start, end in collect_gaps(rig) for n in range(start, end)]
        assert gap_offsets == sorted(set(range(-70, position)) - delivered)
        assert all(end in delivered for _, end in collect_gaps(rig))
