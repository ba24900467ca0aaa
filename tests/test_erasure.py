"""Tests for in-place erasure of deleted keys from an archive. All keys are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from logflow.jobs.archiving import erase_deleted_keys
from logflow.sources.data_folder import read_table
from logflow.sources.erasing import erase_keys
from logflow.sources.parts import PartFolder
from logflow.sources.record_table import APPEND_DAY_COL, RecordTable
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import LOG_COLUMNS, LOG_SCHEMA
from tests.support import add_file, record, rows
from tests.test_consumer import ConsumerHarness

STATE_TOPIC = "device.state"
ERASED_RECORDS = [
    record(1, key=b"x"),
    record(9, key=b"x"),
    record(2, STATE_TOPIC, key=b"x"),
]
ERASED_RECORDS += [record(4, "emptied", key=b"x")]
RETAINED_RECORDS = [
    record(9, STATE_TOPIC, key=b"x", value=None),
    record(10, "later", key=b"x"),
    record(5, key=b"X"),
]
RETAINED_RECORDS += [record(3, key=b""), record(11, STATE_TOPIC, key=b"", value=None)]
RETAINED_RECORDS += [
    record(6, key=b"back"),
    record(7, STATE_TOPIC, key=b"back", value=None),
]
RETAINED_RECORDS += [
    record(8, STATE_TOPIC, key=b"back", value=b""),
    record(2000, "next day"),
]


@pytest.fixture
def table(spark, tmp_path):
    table = RecordTable(spark, str(tmp_path / "archive"), [APPEND_DAY_COL])
    table.merge(spark.createDataFrame(ERASED_RECORDS + RETAINED_RECORDS, LOG_SCHEMA))
    return table


def read_without_index(table):
    """Return the table's rows directly from its Parquet files, bypassing the index."""
    return rows(
        table.spark.read.schema(LOG_SCHEMA).parquet(table.path).select(*LOG_COLUMNS)
    )


def files(table):
    return set(Path(table.path).glob("append_day=*/*.parquet"))


def test_erasure_rewrites_only_affected_files_and_preserves_bounds(table, tmp_path):
    bounds = rows(table.index.bounds())
    files_before = files(table)
    assert erase_keys(table, STATE_TOPIC, f"{tmp_path}/erased") == []
    assert (
        read_without_index(table) == sorted(RETAINED_RECORDS)
        and rows(table.index.bounds()) == bounds
    )
    files_after = files(table)
    assert [file.parent.name for file in files_before & files_after] == [
        "append_day=2025-03-02"
    ]
    erase_keys(table, STATE_TOPIC, f"{tmp_path}/erased")
    assert files(table) == files_after


@pytest.mark.parametrize(
    "step",
    [(PartFolder, "publish"), (SpanIndex, "retire"), (RecordTable, "clear_retired")],
)
def test_interrupted_erasure_resumes_without_data_loss(
    table, tmp_path, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(*step, Mock(side_effect=OSError("killed")))
        erase_keys(table, STATE_TOPIC, f"{tmp_path}/erased")
    assert set(RETAINED_RECORDS) <= set(rows(table.read().select(*LOG_COLUMNS)))
    erase_keys(table, STATE_TOPIC, f"{tmp_path}/erased")
    assert read_without_index(table) == sorted(RETAINED_RECORDS)


def test_external_files_are_listed_for_removal_and_group_resumes_from_commit(
    spark, tmp_path
):
    harness = ConsumerHarness(spark, tmp_path)
    data_dir = str(tmp_path)
    external_file = add_file(
        tmp_path, "log_records", ERASED_RECORDS + RETAINED_RECORDS + ERASED_RECORDS
    )
    harness.save(4)
    totals_df = erase_deleted_keys(
        spark, data_dir, f"{data_dir}/out", archive_dir=harness.source().path
    )
    assert ("emptied", 0, 1, 0, 0, 4, 5) in rows(totals_df)
    assert rows(spark.read.parquet(f"{data_dir}/out/to_remove").select("path")) == [
        (str(external_file),)
    ]
    assert external_file.exists() and rows(
        read_table(spark, data_dir, "log_records")
    ) == sorted(RETAINED_RECORDS)
    harness.consumer().catch_up()
    assert harness.batches == [[5, 6]]


def test_rerun_does_not_restore_erased_records(spark, tmp_path):
    add_file(tmp_path, "log_records", ERASED_RECORDS + RETAINED_RECORDS)
    first_result, second_result = (
        rows(erase_deleted_keys(spark, str(tmp_path), f"{tmp_path}/out"))
        for _ in range(2)
    )
    assert first_result == second_result and sum(row[2] for row in first_result) == len(
        ERASED_RECORDS
    )
    assert read_without_index(RecordTable(spark, f"{tmp_path}/out/archive")) == sorted(
        RETAINED_RECORDS
    )
