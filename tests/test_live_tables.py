"""Check that streaming tables reach the same result regardless of batching, ordering or restarts."""

import shutil
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from logflow.jobs.catalog import discover_jobs
from logflow.jobs.sql import get_sql_queries
from logflow.sources import parts
from logflow.sources.parts import PartFolder
from logflow.sources.state import DELETED_COL, StateStore, StateTable
from logflow.sources.tables import LOG_SCHEMA, stream_files, table_path
from logflow.streaming.counting_views import CommandReplies, KeySessions
from logflow.streaming.enrichment import EnrichedReadings
from logflow.streaming.latest_views import LatestByKey
from tests.support import (
    add_file,
    assert_tables_equal,
    at_minute,
    query_duckdb,
    record,
    rows,
)

LIVE_TABLES = [
    name
    for name, job in discover_jobs().items()
    if job.__module__.endswith("live_tables")
]
STREAMED_FILES = ("log_records.parquet", "offset_commits.parquet")


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_matches_sql_after_restarts_late_rows_and_batch_replay(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(parts, "FOLD_AT", 3)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(*STREAMED_FILES)
    )
    job = discover_jobs()[name]
    for file_index in range(3):
        for table in STREAMED_FILES:
            (data_dir / table).mkdir(exist_ok=True)
            shutil.copy(
                sorted(Path(awkward_dir, table).iterdir())[file_index], data_dir / table
            )
        job(spark, str(data_dir), str(output_dir))
        if file_index == 1:
            # Delete the checkpoint's commit entry so that Spark replays the batch, as after a crash.
            for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
            job(spark, str(data_dir), str(output_dir))
    assert_tables_equal(
        job(spark, str(data_dir), str(output_dir)),
        query_duckdb(awkward_dir, get_sql_queries()[name]),
    )


def stream_one_file_per_batch(spark, data_dir, *batches):
    for records in batches:
        add_file(data_dir, "log_records", records)
    return stream_files(spark, table_path(str(data_dir), "log_records"), LOG_SCHEMA, 1)


def test_late_record_merges_two_sessions(spark, tmp_path):
    stream_df = stream_one_file_per_batch(
        spark, tmp_path, [record(0), record(60), record(91)], [record(30)]
    )
    sessions_df = KeySessions(spark, str(tmp_path / "view")).catch_up(stream_df)
    assert rows(sessions_df) == [
        ("k", at_minute(0), at_minute(60), 3, 5),
        ("k", at_minute(91), at_minute(91), 1, 2),
    ]


def test_late_record_does_not_restore_deleted_key(spark, tmp_path):
    stream_df = stream_one_file_per_batch(
        spark,
        tmp_path,
        [record(1), record(2, key=b"j")],
        [record(9, value=None)],
        [record(5)],
    )
    latest_df = LatestByKey(spark, str(tmp_path / "view")).catch_up(stream_df)
    assert rows(latest_df) == [("j", 0, 2, at_minute(2), "2")]


def test_matches_reply_that_arrives_before_its_command(spark, tmp_path):
    stream_df = stream_one_file_per_batch(
        spark,
        tmp_path,
        [record(20, "r")],
        [record(10, "c"), record(9, "c")],
        [record(15, "r")],
    )
    matches_df = CommandReplies(spark, str(tmp_path / "view"), "c", "r").catch_up(
        stream_df
    )
    assert rows(matches_df.select("msg_offset", "replies", "replied_at")) == [
        (9, 1, at_minute(15)),
        (10, 2, at_minute(15)),
    ]


def test_merging_limits_part_count_and_preserves_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "FOLD_AT", 2)
    table = StateTable("t", "k BIGINT, v INT", ("k",))
    for version in range(7):
        changes_df = spark.range(version, version + 2).select(
            F.col("id").alias("k"),
            F.lit(version).alias("v"),
            ((F.col("id") == version) & (F.col("id") % 2 == 0)).alias(DELETED_COL),
        )
        StateStore(spark, str(tmp_path), [table]).commit({table: changes_df})
    assert len(PartFolder(spark, str(tmp_path)).live()) == 3
    reopened_store = StateStore(spark, str(tmp_path), [table])
    assert rows(reopened_store.read(table)) == [(1, 1), (3, 3), (5, 5), (7, 6)]


def test_commit_is_atomic_across_tables(spark, tmp_path):
    first_table = StateTable("first", "id BIGINT")
    second_table = StateTable("second", "id BIGINT")
    store = StateStore(spark, str(tmp_path), [first_table, second_table])
    failing_df = spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.commit({first_table: spark.range(1), second_table: failing_df})
    assert (
        StateStore(spark, str(tmp_path), [first_table, second_table])
        .read(first_table)
        .isEmpty()
    )


def test_late_update_re_enriches_affected_readings(spark, tmp_path):
    readings = [record(n, "r") for n in (5, 10, 300, 9_000)] + [
        record(11, "r", key=None)
    ]
    stream_df = stream_one_file_per_batch(
        spark,
        tmp_path,
        [*readings, record(10, "s"), record(8_000, "s", value=None)],
        [record(200, "s"), record(199, "r")],
        [record(7_999, "r")],
    )
    enriched_df = EnrichedReadings(spark, str(tmp_path / "view"), "r", "s").catch_up(
        stream_df
    )
    assert rows(enriched_df.select("msg_offset", "status", "state")) == [
        *[
            (5, "unknown", None),
            (10, "found", "10"),
            (11, "unknown", None),
            (199, "found", "10"),
        ],
        *[(300, "found", "200"), (7_999, "found", "200"), (9_000, "deleted", None)],
    ]


def test_late_update_reads_history_only_for_affected_bucket(spark, tmp_path):
    def make_batch_df(*keys_and_days, topics="rs"):
        records = [
            record(100 * day + key, topic, key=b"%d" % key, at=at_minute(1440 * day))
            for key, day in keys_and_days
            for topic in topics
        ]
        return spark.createDataFrame(records, LOG_SCHEMA)

    view = EnrichedReadings(spark, str(tmp_path), "r", "s")
    view.apply(make_batch_df(*product(range(100), range(1, 31))))
    original_read = view.state.read
    view.state.read = Mock(wraps=original_read)
    view.apply(make_batch_df((7, 0), *product(range(100), [31]), topics="s"))
    pruned_reads = [
        call.args[:2] for call in view.state.read.call_args_list if len(call.args) > 1
    ]
    assert len(pruned_reads) == 2 and all(
        29 <= original_read(*args).count() < 300 for args in pruned_reads
    )
