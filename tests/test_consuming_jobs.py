"""Tests for the output files and committed offsets of the consuming jobs."""

import pytest

from logflow.jobs import consuming
from logflow.jobs.common import open_store
from logflow.model import Scope
from logflow.streaming.consumer import UnknownTopicError
from tests.support import START_TIME, add_tables, record, rows

MINE = Scope("g", "mine")
THEIRS = Scope("g", "theirs")
BYSTANDER = Scope("G", "mine")


@pytest.fixture
def data(tmp_path):
    def make_commit(seq, scope, topic, offset):
        return (
            seq,
            scope.namespace,
            scope.root_path,
            scope.group_id,
            topic,
            0,
            offset,
            START_TIME,
        )

    def make_seek_request(request_id, topic, target_offset):
        return (
            request_id,
            "mine",
            MINE.root_path,
            "g",
            topic,
            0,
            target_offset,
            START_TIME,
        )

    return add_tables(
        tmp_path,
        log_records=[record(0), record(1), record(2, value=b"x\ny"), record(7, "b")],
        partition_bounds=[("a", 0, 0, 3), ("a", 1, 4, 4), ("b", 0, 7, 8)],
        offset_commits=[
            make_commit(1, MINE, "a", 1),
            make_commit(2, MINE, "b", 0),
            make_commit(3, BYSTANDER, "a", 0),
        ],
        seek_requests=[
            make_seek_request(1, "a", 0),
            make_seek_request(2, "a", 2),
            make_seek_request(3, "b", 99),
        ],
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_output_lines(directory):
    return sorted(
        "".join(path.read_text() for path in directory.glob("*.txt")).splitlines()
    )


def saved(spark, data_dir, output_dir, scope):
    return rows(open_store(spark, data_dir, str(output_dir)).saved(scope))


def test_consume_writes_lines_reports_ranges_and_commits_idle_partitions(
    spark, data, out
):
    for _ in range(2):
        result_df = consuming.consume_topics(spark, data, str(out), MINE, ["a"])
        assert rows(result_df) == [("a", "(a,1)"), ("a", "(a,x\ny)")]
    assert read_output_lines(out / "lines") == ["(a,1)", "(a,x", "y)"]
    assert saved(spark, data, out, MINE) == [("a", 0, 3), ("a", 1, 4), ("b", 0, 0)]
    ranges_df = spark.read.parquet(*map(str, out.glob("runs/*/ranges/*")))
    assert rows(ranges_df.select("partition_id", "from_offset", "until_offset")) == [
        (0, 1, 3),
        (0, 3, 3),
        (1, 4, 4),
        (1, 4, 4),
    ]


def test_unknown_topic_fails_before_writing_output(spark, data, out):
    with pytest.raises(UnknownTopicError):
        consuming.consume_topics(spark, data, str(out), MINE, ["a", "A"])
    assert not out.exists()


def test_output_and_offsets_are_isolated_per_application(spark, data, out):
    consuming.consume_isolated_scopes(spark, data, str(out), [MINE, THEIRS], ["a"])
    assert read_output_lines(out / "application-0" / "lines") == ["(a,1)", "(a,x", "y)"]
    assert read_output_lines(out / "application-1" / "lines") == [
        "(a,0)",
        "(a,1)",
        "(a,x",
        "y)",
    ]
    assert saved(spark, data, out, MINE) == [("a", 0, 3), ("a", 1, 4), ("b", 0, 0)]
    assert saved(spark, data, out, THEIRS) == [("a", 0, 3), ("a", 1, 4)]
    assert saved(spark, data, out, BYSTANDER) == [("a", 0, 0)]


def test_explicit_offsets_apply_only_accepted_seek_requests(spark, data, out):
    result_df = consuming.consume_from_explicit_offsets(spark, data, str(out), MINE)
    assert rows(result_df) == [("a", 0, 2, "x\ny")]
    assert saved(spark, data, out, MINE) == [("a", 0, 3), ("b", 0, 0)]
    rejected_df = spark.read.parquet(str(out / "rejected")).select(
        "request_id", "outcome"
    )
    assert rows(rejected_df) == [(1, "superseded"), (3, "out_of_range")]
