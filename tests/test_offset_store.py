"""Tests for saving, reading, compacting and migrating offsets."""

import itertools
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logflow.functions.times import utc_datetime
from logflow.jobs import store as jobs
from logflow.jobs.live_tables import stream_lag_monitor
from logflow.jobs.offsets import committed_offsets, scoped_offsets
from logflow.model import ENTRY_COLS, Scope
from logflow.operators import nodes
from logflow.sources import offset_store, parts
from logflow.sources.data_folder import read_table
from logflow.sources.files import Location
from logflow.sources.offset_store import OffsetStore
from logflow.sources.tables import table_path
from logflow.streaming.latest_views import LagMonitor
from tests.support import START_TIME, add_tables, to_multiset, at_minute, rows

G1 = Scope("g1", "app1")
COMMIT_HISTORY = [
    (1, "app1", "/consumers/offsets", "g1", "a", 0, 99, at_minute(9)),
    (2, "app1", "/consumers/offsets", "g1", "a", 1, 40, START_TIME),
    (3, "app1", "/consumers/offsets", "g1", "b", 0, 7, START_TIME),
    (4, "app1", "/consumers/offsets", "g1", "a", 0, 20, START_TIME),
    (5, "app1", "/consumers/offsets", "G1", "a", 0, 3, START_TIME),
    (6, "app1", "/other", "g1", "a", 0, 4, START_TIME),
    (2**62, "app2", "/consumers/offsets", "g1", "a", 0, 5, START_TIME),
]


@pytest.fixture
def open_store(spark, tmp_path):
    history_path = table_path(
        add_tables(tmp_path, offset_commits=COMMIT_HISTORY), "offset_commits"
    )
    return lambda: OffsetStore(spark, str(tmp_path / "store"), history_path)


def make_end_offsets_df(spark, *end_offsets):
    return spark.createDataFrame(
        list(end_offsets), "topic STRING, partition_id INT, until_offset INT"
    )


def test_last_write_wins_within_each_scope(open_store):
    assert rows(open_store().saved(G1, ["a"])) == [("a", 0, 20), ("a", 1, 40)]
    assert open_store().saved(Scope("g3", "app1")).isEmpty()


def test_store_is_empty_until_first_save(spark, tmp_path):
    store = OffsetStore(spark, str(tmp_path / "new"))
    assert store.saved(G1).isEmpty()
    assert not (tmp_path / "new").exists()
    store.save(G1, make_end_offsets_df(spark, ("001", 0, 3)))
    assert rows(store.saved(G1)) == [("001", 0, 3)]


def test_rejects_plain_table_as_store_path(spark, tmp_path):
    plain_table_path = table_path(
        add_tables(tmp_path, offset_commits=COMMIT_HISTORY), "offset_commits"
    )
    with pytest.raises(ValueError, match="plain table"):
        OffsetStore(spark, plain_table_path)


def test_saves_supersede_history_and_leave_other_offsets_unchanged(spark, open_store):
    store = open_store()
    other_scope = Scope("g1", "app2")
    before = to_multiset(store.current().select(*ENTRY_COLS, "committed_offset"))
    for offset in (9, 2, 1):
        store.save(
            other_scope, make_end_offsets_df(spark, ("a", 0, offset), ("c", 5, offset))
        )
    after = to_multiset(open_store().current().select(*ENTRY_COLS, "committed_offset"))
    assert sorted(row[3:] for row in after - before) == [("a", 0, 1), ("c", 5, 1)]
    assert [row[3:] for row in before - after] == [("a", 0, 5)]
    sequence_numbers = rows(store.commits().select("commit_seq"))
    assert len(set(sequence_numbers)) == len(sequence_numbers)


@pytest.mark.parametrize("ahead_of_the_clock", [False, True])
def test_last_write_wins_with_alternating_writers(
    spark, tmp_path, open_store, ahead_of_the_clock
):
    consumer_store, operator_store = (
        (
            open_store()
            if ahead_of_the_clock
            else OffsetStore(spark, str(tmp_path / "new"))
        )
        for _ in range(2)
    )
    for writer, offset in (
        (consumer_store, 10),
        (operator_store, 4),
        (consumer_store, 12),
        (operator_store, 5),
    ):
        writer.save(G1, make_end_offsets_df(spark, ("a", 0, offset)))
        assert ("a", 0, offset) in rows(consumer_store.saved(G1))


def test_writer_merges_parts_despite_interleaved_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "FOLD_AT", 3)
    writer, compactor = (OffsetStore(spark, str(tmp_path)) for _ in range(2))
    for offset in range(6):
        writer.save(G1, make_end_offsets_df(spark, ("a", 0, offset)))
        if offset == 1:
            compactor.compact(keep_since=utc_datetime(2999, 1, 1))
            for retired_part in compactor.parts.retired():
                shutil.rmtree(tmp_path / retired_part)
                (tmp_path / "_published" / retired_part).unlink()
    assert len(compactor.parts.live()) == 3
    assert rows(compactor.commits().select("committed_offset")) == [
        (n,) for n in range(1, 6)
    ]


def test_different_scopes_can_save_concurrently(spark, tmp_path):
    def save_offset(n):
        OffsetStore(spark, str(tmp_path)).save(
            Scope(f"g{n}"), make_end_offsets_df(spark, ("a", 0, n))
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(save_offset, range(4)))
    saved_df = (
        OffsetStore(spark, str(tmp_path))
        .current()
        .select("group_id", "committed_offset")
    )
    assert rows(saved_df) == [(f"g{n}", n) for n in range(4)]


def test_failed_save_commits_nothing(spark, open_store):
    failing_expr = F.when(
        F.col("partition_id") == 1, F.raise_error("disk full")
    ).otherwise(0)
    ranges_df = make_end_offsets_df(spark, ("a", 0, 0), ("a", 1, 0)).withColumn(
        "until_offset", failing_expr
    )
    with pytest.raises(PySparkException):
        open_store().save(G1, ranges_df)
    assert rows(open_store().commits()) == COMMIT_HISTORY


def test_compaction_preserves_current_offsets_and_is_idempotent(spark, open_store):
    store = open_store()
    store.save(G1, make_end_offsets_df(spark, ("b", 0, 6)))
    current_offsets = rows(store.current())
    for _ in range(2):
        store.compact(keep_since=utc_datetime(2999, 1, 1))
        assert rows(open_store().current()) == current_offsets
        assert open_store().commits().count() == len(current_offsets)


@pytest.mark.parametrize("markers", [0, 1, 2])
def test_compaction_is_crash_safe_at_each_marker_write(
    spark, open_store, monkeypatch, markers
):
    open_store().save(G1, make_end_offsets_df(spark, ("b", 0, 6)))
    store = open_store()
    current_offsets = rows(store.current())
    original_touch = Location.touch
    allowed_writes = iter(range(markers))

    def touch_or_fail(location):
        if next(allowed_writes, None) is None:
            raise OSError("killed")
        original_touch(location)

    monkeypatch.setattr(Location, "touch", touch_or_fail)
    with pytest.raises(OSError, match="killed"):
        store.compact(keep_since=utc_datetime(2999, 1, 1))
    assert rows(open_store().current()) == current_offsets


def test_restore_appends_commits_and_preserves_history(spark, awkward_dir, tmp_path):
    restored_df = jobs.restore_offsets_as_of(spark, awkward_dir, str(tmp_path))
    store = OffsetStore(
        spark, str(tmp_path / "store"), table_path(awkward_dir, "offset_commits")
    )
    expected = to_multiset(restored_df.select(*ENTRY_COLS, "restored_offset"))
    assert expected and expected <= to_multiset(
        store.current().select(*ENTRY_COLS, "committed_offset")
    )
    assert to_multiset(read_table(spark, awkward_dir, "offset_commits")) <= to_multiset(
        store.commits()
    )


def test_commit_offsets_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        jobs.commit_offsets(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert rows(second_df.drop("previous_offset")) == rows(
        first_df.drop("previous_offset")
    )
    assert second_df.filter("previous_offset != committed_offset").isEmpty()


def test_rejected_seek_requests_are_written_with_reason(spark, awkward_dir, tmp_path):
    outcomes_df = jobs.apply_seek_requests(spark, awkward_dir, str(tmp_path))
    rejected_df = outcomes_df.filter("outcome != 'applied'").select(
        "request_id", "outcome"
    )
    written_df = spark.read.parquet(str(tmp_path / "rejected_requests"))
    assert rows(written_df.select(*rejected_df.columns)) == rows(rejected_df)


def test_migration_quarantines_invalid_leaf_nodes_and_ignores_other_roots(
    spark, tmp_path
):
    root = "/app1/consumers/offsets"
    node_rows = [
        (f"{root}/g1/a/0", b"8", at_minute(1)),
        (f"{root}/g1/a/1", b"9", START_TIME),
        (f"{root}/g1/b/0", b"broken", at_minute(1)),
        ("/app2/consumers/offsets/g1/a/0", b"1", at_minute(1)),
    ]
    data_dir = add_tables(
        tmp_path, offset_commits=COMMIT_HISTORY, store_nodes=node_rows
    )
    output_dir = tmp_path / "out"
    jobs.migrate_offset_store(spark, data_dir, str(output_dir), "app1")
    store = OffsetStore(
        spark, str(output_dir / "store"), table_path(data_dir, "offset_commits")
    )
    new_commits = [
        row[1:7] for row in to_multiset(store.commits()) if row not in COMMIT_HISTORY
    ]
    assert new_commits == [("app1", "/consumers/offsets", "g1", "a", 0, 8)]
    assert rows(spark.read.parquet(str(output_dir / "quarantine")).select("path")) == [
        node_rows[2][:1]
    ]


def test_jobs_read_live_store_but_modify_it_only_when_store_dir_is_set(spark, tmp_path):
    seek_request = (1, G1.namespace, G1.root_path, G1.group_id, "a", 0, 2, START_TIME)
    data_dir = add_tables(
        tmp_path, partition_bounds=[("a", 0, 0, 9)], seek_requests=[seek_request]
    )
    store_dir = table_path(data_dir, "offset_commits")
    monitor_dir = str(tmp_path / "monitor")
    for offset in (5, 6):
        OffsetStore(spark, store_dir).save(
            G1, make_end_offsets_df(spark, ("a", 0, offset))
        )
    assert rows(
        stream_lag_monitor(spark, data_dir, monitor_dir).select("total_lag")
    ) == [(3,)]

    assert rows(jobs.apply_seek_requests(spark, data_dir)) == [(1, "applied", 6, 2)]
    assert rows(scoped_offsets(spark, data_dir, G1, ["a"])) == [("a", 0, 6)]
    assert rows(jobs.apply_seek_requests(spark, data_dir, store_dir=store_dir)) == [
        (1, "applied", 6, 2)
    ]
    retained_df = jobs.compact_offset_store(
        spark, data_dir, keep_since=utc_datetime(2999, 1, 1), store_dir=store_dir
    )
    assert retained_df.count() == 1
    assert rows(scoped_offsets(spark, data_dir, G1, ["a"])) == [("a", 0, 2)]
    assert rows(
        stream_lag_monitor(spark, data_dir, monitor_dir).select("total_lag")
    ) == [(7,)]


def test_export_import_round_trip(spark, open_store):
    current_df = (
        open_store().current().filter("namespace = 'app1' AND root_path != '/other'")
    )
    exported_df = nodes.offsets_to_nodes(open_store().current()).withColumns(
        {
            "node_data": F.col("node_data").cast("binary"),
            "modified_at": F.lit(START_TIME),
        }
    )
    imported_df = nodes.get_importable_offsets(
        nodes.parse_leaf_nodes(exported_df, "app1", "/consumers/offsets")
    )
    assert rows(imported_df.drop("modified_at")) == rows(
        current_df.select(*ENTRY_COLS, "committed_offset")
    )


def test_import_rejects_entire_group_with_invalid_leaf_node(spark, tmp_path):
    invalid_nodes = {
        "p/a/x": b"25",
        "q/a/0": b"",
        "r/a/0": b" 25",
        "s/a/0": b"25.0",
        "t/a/0": b"9223372036854775808",
    }
    valid_nodes = {
        "p/a/0": b"1",
        "g/a/0": b"+25",
        "g/a/01": b"-1",
        "g/a": b"inner",
        "g/a/0/owner": b"me",
    }
    node_rows = [
        (f"/app/root/{path}", data, START_TIME)
        for path, data in {**invalid_nodes, **valid_nodes}.items()
    ]
    data_dir = add_tables(tmp_path, store_nodes=node_rows)
    output_dir = tmp_path / "out"
    imported_df = jobs.import_offset_nodes(
        spark, data_dir, str(output_dir), "app", "/root"
    )
    assert rows(imported_df) == [("g", "a", 0, 25), ("g", "a", 1, -1)]
    rejected_df = spark.read.parquet(str(output_dir / "rejected_groups")).select("path")
    assert rows(rejected_df) == [(f"/app/root/{path}",) for path in invalid_nodes]


def test_store_persists_history_path(spark, tmp_path):
    history_path = table_path(
        add_tables(tmp_path, offset_commits=COMMIT_HISTORY), "offset_commits"
    )
    data_dir = str(tmp_path / "live")
    store_dir = table_path(data_dir, "offset_commits")
    OffsetStore(spark, store_dir, history_path).save(
        Scope("new"), make_end_offsets_df(spark, ("a", 0, 1))
    )
    groups_df = committed_offsets(spark, data_dir).select("group_id").distinct()
    assert rows(groups_df) == [("G1",), ("g1",), ("new",)]
    assert rows(OffsetStore(spark, store_dir).saved(G1, ["a"])) == [
        ("a", 0, 20),
        ("a", 1, 40),
    ]
    with pytest.raises(ValueError, match="starts from"):
        OffsetStore(spark, store_dir, str(tmp_path / "another"))


def test_last_write_wins_despite_clock_skew(spark, tmp_path, monkeypatch):
    consumer_store, operator_store = (
        OffsetStore(spark, str(tmp_path)) for _ in range(2)
    )
    consumer_store.save(G1, make_end_offsets_df(spark, ("a", 0, 10)))
    with monkeypatch.context() as clock_patch:
        one_day_ahead_ns = time.time_ns() + 86_400 * 10**9
        clock_patch.setattr(
            offset_store, "time", SimpleNamespace(time_ns=lambda: one_day_ahead_ns)
        )
        operator_store.save(G1, make_end_offsets_df(spark, ("a", 0, 4)))
    consumer_store.save(G1, make_end_offsets_df(spark, ("a", 0, 12)))
    assert rows(operator_store.saved(G1)) == [("a", 0, 12)]


def test_first_save_after_reopening_reads_only_latest_part(
    spark, tmp_path, monkeypatch
):
    history_path = table_path(
        add_tables(tmp_path, offset_commits=COMMIT_HISTORY[:-1]), "offset_commits"
    )
    seconds = itertools.count(60, 60)
    fake_clock = SimpleNamespace(time_ns=lambda: next(seconds) * 10**9)
    monkeypatch.setattr(offset_store, "time", fake_clock)
    for offset in range(3):
        OffsetStore(spark, str(tmp_path / "store"), history_path).save(
            G1, make_end_offsets_df(spark, ("a", 0, offset))
        )
    store = OffsetStore(spark, str(tmp_path / "store"))
    latest_part, store.read_parts = store.parts.live()[-1], Mock(wraps=store.read_parts)
    fake_clock.time_ns = lambda: 0
    store.save(G1, make_end_offsets_df(spark, ("a", 0, 1)))
    store.read_parts.assert_called_once_with([latest_part])
    assert ("a", 0, 1) in rows(store.saved(G1))


def test_save_supersedes_compacted_history_with_sequence_ahead_of_clock(
    spark, open_store
):
    open_store().compact(keep_since=START_TIME)
    other_scope = Scope("g1", "app2")
    open_store().save(other_scope, make_end_offsets_df(spark, ("a", 0, 1)))
    assert rows(open_store().saved(other_scope)) == [("a", 0, 1)]


def test_published_marker_count_stays_bounded_across_saves(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "FOLD_AT", 2)
    store = OffsetStore(spark, str(tmp_path))
    for offset in range(8):
        store.save(G1, make_end_offsets_df(spark, ("a", 0, offset)))
    assert len(Location(spark, str(tmp_path / "_published")).children()) == 1
    assert store.parts.retired() == []
    assert rows(store.commits().select("committed_offset")) == [(n,) for n in range(8)]


def test_lag_monitor_tracks_bounds_and_ignores_unpublished_saves(
    spark, tmp_path, open_store, monkeypatch
):
    bounds = [("a", 0, 0, 25), ("b", 0, 0, 10)]
    schema = "topic STRING, partition_id LONG, earliest_offset LONG, latest_offset LONG"
    monitor = LagMonitor(
        spark, str(tmp_path / "monitor"), lambda: spark.createDataFrame(bounds, schema)
    )
    store = open_store()

    def collect_lags(lag_df):
        return rows(G1.select(lag_df).select("topic", "total_lag"))

    assert collect_lags(monitor.poll(store)) == [("a", 5), ("b", 3)]
    with monkeypatch.context() as failure_patch, pytest.raises(OSError, match="killed"):
        failure_patch.setattr(Location, "touch", Mock(side_effect=OSError("killed")))
        store.save(G1, make_end_offsets_df(spark, ("a", 0, 24)))
    store.save(G1, make_end_offsets_df(spark, ("b", 0, 9)))
    assert collect_lags(monitor.poll(store)) == [("a", 5), ("b", 1)]
    bounds[:] = [("a", 0, 0, 1000)]
    query = monitor.watch(store, timedelta(seconds=1))
    try:
        deadline = time.monotonic() + 90
        while query.lastProgress is None and time.monotonic() < deadline:
            time.sleep(0.1)
        assert collect_lags(monitor.read()) == [("a", 980)]
    finally:
        query.stop()
