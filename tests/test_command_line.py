"""Tests for the command-line interface, run against the shared test SparkSession."""

import json
from types import SimpleNamespace

import pytest

from logflow import __main__ as command_line
from logflow.jobs.catalog import discover_jobs
from logflow.model import Scope
from logflow.sources.offset_store import OffsetStore
from logflow.sources.tables import table_path
from tests.support import START_TIME, add_tables, at_minute, record, rows


@pytest.fixture
def main(spark, monkeypatch):
    builder = SimpleNamespace(getOrCreate=lambda: spark)
    monkeypatch.setattr(command_line, "session_builder", lambda name: builder)
    return command_line.main


def test_help_lists_every_job(main, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_consume_prints_report_writes_output_and_commits_offsets(
    spark, main, tmp_path, capsys
):
    data_dir = add_tables(
        tmp_path, log_records=[record(4), record(5), record(0, "other")]
    )
    conf = {
        "log": table_path(data_dir, "log_records"),
        "topic": "a,",
        "groupId": "g",
        "offsetStore": tmp_path / "store",
        "output": tmp_path / "out",
    }
    main(
        [
            "consume",
            "--once",
            "--report",
            *(f"--conf=spark.app.{k}={v}" for k, v in conf.items()),
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        '1 start {"topic":"a","partition_id":0,"at_offset":4}',
        '2 smallest {"topic":"a","partition_id":0,"at_offset":4}',
        '3 largest {"topic":"a","partition_id":0,"at_offset":6}',
        '4 batch1 {"topic":"a","partition_id":0,"at_offset":4,"until_offset":6}',
    ]
    assert rows(spark.read.text(str(tmp_path / "out" / "lines"))) == [
        ("(a,4)",),
        ("(a,5)",),
    ]
    assert rows(OffsetStore(spark, str(tmp_path / "store")).saved(Scope("g"))) == [
        ("a", 0, 6)
    ]


def test_job_parameters_are_accepted_as_cli_options(spark, main, tmp_path):
    data_dir = add_tables(
        tmp_path,
        log_records=map(record, range(5)),
        partition_bounds=[("a", 0, 0, 5)],
        offset_commits=[(1, "app", "/deep/root", "g", "a", 0, 1, START_TIME)],
    )
    chunks_path = str(tmp_path / "chunks")
    seeks_path = str(tmp_path / "seeks")
    options = ["--scope=/app/deep/root/g", "--topics=a,b", "--chunk-records=3"]
    main(["split_backlog", data_dir, *options, f"--save-result={chunks_path}"])
    assert rows(spark.read.parquet(chunks_path)) == [
        ("a", 0, 0, 1, 4, 3),
        ("a", 0, 1, 4, 5, 1),
    ]
    main(
        [
            "offsets_for_time",
            data_dir,
            "--moment=2025-03-01T00:02",
            f"--save-result={seeks_path}",
        ]
    )
    assert rows(spark.read.parquet(seeks_path)) == [("a", 0, 2, at_minute(2))]


def run_consume_command(main, folder, *flags, **overrides):
    conf = {
        "log": table_path(str(folder), "log_records"),
        "topic": "a",
        "groupId": "g",
        "offsetStore": folder / "store",
        "output": folder / "out",
    }
    options = (
        f"--conf=spark.app.{name}={value}" for name, value in (conf | overrides).items()
    )
    main(["consume", "--once", *flags, *options])


def test_report_lists_all_partitions_in_order(main, tmp_path, capsys):
    add_tables(
        tmp_path, log_records=[record(0, partition=n) for n in reversed(range(197))]
    )
    run_consume_command(main, tmp_path, "--report")
    lines = [line.split(" ", 2) for line in capsys.readouterr().out.splitlines()]
    for section in ("start", "smallest", "largest", "batch1"):
        entries = [json.loads(entry) for _, name, entry in lines if name == section]
        assert [entry["partition_id"] for entry in entries] == list(range(197))


def test_start_position_overrides_committed_offsets_only_when_set(
    spark, main, tmp_path
):
    requests = [
        (n, "default", "/consumers/offsets", "g", "a", n, 2, START_TIME) for n in (0, 7)
    ]
    add_tables(tmp_path, log_records=map(record, range(3)), seek_requests=requests)
    seek_conf = {
        "startAt": "given",
        "seekRequests": table_path(str(tmp_path), "seek_requests"),
    }
    for overrides in (
        {"startAt": "LARGEST"},
        {},
        seek_conf,
        {"startAt": "Smallest"},
        {},
    ):
        run_consume_command(main, tmp_path, **overrides)
    lines = rows(spark.read.text(str(tmp_path / "out" / "lines")))
    assert lines == [("(a,0)",), ("(a,1)",), ("(a,2)",), ("(a,2)",)]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert rows(rejected_df.select("request_id", "outcome")) == [
        (7, "unknown_partition")
    ]
    with pytest.raises(ValueError, match="startAt"):
        run_consume_command(main, tmp_path, startAt="newest")


def test_full_result_is_written_by_default(spark, main, tmp_path, capsys):
    main(["topic_message", add_tables(tmp_path, log_records=map(record, range(80)))])
    count, path = capsys.readouterr().out.splitlines()[-1].split(" rows in ")
    assert int(count) == spark.read.parquet(path).count() == 80


@pytest.mark.parametrize("job", ["restore_offsets_as_of", "compact_offset_store"])
def test_modifying_external_store_requires_explicit_date(main, tmp_path, job):
    with pytest.raises(ValueError, match="must be given"):
        main([job, str(tmp_path), f"--store-dir={tmp_path}/store"])
