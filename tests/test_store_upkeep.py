"""Tests for sharding the offset store by scope and cleaning up obsolete files."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from logflow.functions.times import utc_datetime
from logflow.jobs.offsets import scoped_offsets
from logflow.jobs.store import shard_offset_store
from logflow.model import Scope
from logflow.sources import parts
from logflow.sources.files import Location
from logflow.sources.offset_store import OffsetStore
from logflow.sources.parts import PartFolder
from logflow.sources.tables import table_path
from tests.support import add_tables, rows
from tests.test_consumer import ConsumerHarness
from tests.test_offset_store import G1, COMMIT_HISTORY, make_end_offsets_df

ZERO_DURATION = timedelta(0)


@pytest.fixture
def open_store(spark, tmp_path):
    history_path = table_path(
        add_tables(tmp_path, offset_commits=COMMIT_HISTORY * 2), "offset_commits"
    )
    return lambda **options: OffsetStore(
        spark, str(tmp_path / "store"), history_path, **options
    )


def test_group_reads_and_writes_only_its_own_shard(spark, tmp_path):
    path = table_path(str(tmp_path), "offset_commits")
    scope = Scope("g 7é", "n", "/r")
    offsets_df = spark.range(10_000).selectExpr(
        *("'n' AS namespace", "'/r' AS root_path", "concat('g ', id, 'é') AS group_id"),
        *("'001' AS topic", "0 AS partition_id", "id AS committed_offset"),
    )
    OffsetStore(spark, path, shards=16).write(offsets_df)
    shard_sizes = dict(
        rows(OffsetStore(spark, path).commits_by_shard().groupBy("shard_no").count())
    )
    assert shard_sizes == Counter(
        Scope(f"g {n}é", "n", "/r").shard(16) for n in range(10_000)
    )
    assert max(shard_sizes.values()) < 1.2 * 10_000 / 16

    shard_dir = f"/shard_no={scope.shard(16)}/"
    files_before = set(Path(path).rglob("*"))
    committed_df = scoped_offsets(spark, str(tmp_path), scope, ["001"])
    assert rows(committed_df) == [("001", 0, 7)] and all(
        shard_dir in file for file in committed_df.inputFiles()
    )
    store = OffsetStore(spark, path)
    store.save(scope, make_end_offsets_df(spark, ("001", 0, 3)))
    assert all(
        shard_dir in str(file) for file in set(Path(path).rglob("*")) - files_before
    )
    assert (
        rows(store.saved(scope)) == [("001", 0, 3)]
        and store.saved(Scope("unknown")).isEmpty()
    )
    with pytest.raises(ValueError, match="16 shards"):
        OffsetStore(spark, path, shards=8)


def test_running_writer_switches_to_its_shard_after_sharding(spark, open_store):
    # This scope's existing commit sequence numbers are far ahead of the current timestamp.
    writer, scope = open_store(), Scope("g1", "app2")
    writer.save(scope, make_end_offsets_df(spark, ("a", 0, 9)))
    open_store().shard(4)
    for store, offset in ((writer, 2), (open_store(), 1)):
        store.save(scope, make_end_offsets_df(spark, ("a", 0, offset)))
        assert rows(open_store().saved(scope)) == [("a", 0, offset)]
    assert all(part.startswith("shard_no=") for part in open_store().live_parts())
    current_offsets = rows(writer.current())
    writer.compact(keep_since=utc_datetime(2999, 1, 1))
    assert rows(
        open_store().current()
    ) == current_offsets and writer.commits().count() == len(current_offsets)


@pytest.mark.parametrize("markers", [0, 1, 2])
def test_sharding_can_be_retried_after_failure_at_any_marker(
    open_store, monkeypatch, markers
):
    current_offsets = rows(open_store().current())
    original_touch = Location.touch
    allowed_calls = iter(range(markers))

    def touch_or_fail(location):
        if next(allowed_calls, None) is None:
            raise OSError("killed")
        original_touch(location)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Location, "touch", touch_or_fail)
        open_store().shard(4)
    assert rows(open_store().current()) == current_offsets
    open_store().shard(4)
    assert rows(open_store().commits()) == COMMIT_HISTORY


def test_compacted_parts_stay_readable_until_grace_period_ends(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(parts, "FOLD_AT", 2)
    store = open_store(shards=2)
    store.save(G1, make_end_offsets_df(spark, ("b", 0, 1)))
    snapshot_df = store.saved(G1, ["b"])
    store.save(G1, make_end_offsets_df(spark, ("b", 0, 2)))
    assert store.expire() == [] and rows(snapshot_df) == [("b", 0, 1)]
    store.grace = ZERO_DURATION
    store.save(G1, make_end_offsets_df(spark, ("b", 0, 3)))
    assert len(list(Path(store.parts.path).glob("shard_no=*/0*"))) == 2
    assert store.commits().count() == 2 * len(COMMIT_HISTORY) + 3


def test_file_count_stays_bounded_over_many_writes(spark, tmp_path):
    folder = PartFolder(spark, str(tmp_path / "parts"))

    def stage_table(*_):
        (tmp_path / "staged").mkdir()
        return {"rows": Location(spark, str(tmp_path / "staged"))}

    owned_parts, max_file_count = [], 0
    for part_no in range(300):
        owned_parts = folder.fold(
            [*owned_parts, folder.publish(stage_table(), part_no)], stage_table
        )
        folder.sweep(ZERO_DURATION)
        max_file_count = max(
            max_file_count, len(list((tmp_path / "parts").rglob("0*")))
        )
    assert (
        max_file_count <= 2 * 2 * parts.FOLD_AT and sorted(owned_parts) == folder.live()
    )


def test_files_from_previous_run_are_reported_but_never_deleted(
    spark, tmp_path, open_store
):
    previous_store = open_store()
    previous_store.save(G1, make_end_offsets_df(spark, ("b", 0, 1)))
    [part], path = previous_store.parts.live(), previous_store.parts.path
    shard_offset_store(
        spark, str(tmp_path), f"{tmp_path}/out", 2, ZERO_DURATION, store_dir=path
    )
    to_remove_df = spark.read.parquet(f"{tmp_path}/out/to_remove").select("path")
    assert rows(to_remove_df) == [
        (f"{path}/{prefix}{part}",) for prefix in ("", "_published/", "_retired/")
    ]
    assert Path(path, part).exists()
    assert (
        open_store().expire() == [] and (tmp_path / "offset_commits.parquet").exists()
    )


def test_follow_deletes_expired_batch_reports(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path)
    harness.append(range(3))

    def stop_after_last_batch(batch_df, ranges_df):
        if ranges_df.first().until_offset == 3:
            consumer.stop()

    consumer = harness.consumer(stop_after_last_batch, batch_limit=1)
    consumer.follow(ZERO_DURATION, keep_reports=ZERO_DURATION)
    assert [report.name for report in Path(consumer.run_dir, "ranges").iterdir()] == [
        "batch_no=3"
    ]
    assert harness.saved() == {0: 3}
