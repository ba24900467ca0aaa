"""Test helpers for building small input tables and comparing results."""

import itertools
import os
import time
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from logflow.functions.times import utc_datetime
from logflow.plans.joins import BROADCAST_ROWS_CONF
from logflow.sources.tables import SCHEMAS, table_path

START_TIME = utc_datetime(2025, 3, 1)
NO_BROADCAST_CONF = {
    BROADCAST_ROWS_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}
_file_counter = itertools.count()


def at_minute(minutes):
    return START_TIME + timedelta(minutes=minutes)


def record(offset, topic="a", partition=0, key=b"k", value=..., at=None, created=None):
    """Build a ``log_records`` row. By default, the value and timestamp derive from the offset."""
    value = str(offset).encode() if value is ... else value
    return (
        topic,
        partition,
        offset,
        key,
        value,
        created,
        at or at_minute(offset % 10_000),
    )


def add_file(data_dir, table_name, records, age=timedelta(0)):
    """Atomically append rows to a table as one Parquet file, by default with the latest mtime."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = next(_file_counter)
    temp_path = table_dir / f".{file_index}"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in records], schema),
        temp_path,
    )
    os.utime(temp_path, (time.time(), time.time() + file_index - age.total_seconds()))
    return temp_path.rename(table_dir / f"part-{file_index}.parquet")


def add_tables(data_dir, **records_by_table):
    """Append one file to each given table and return the data directory."""
    for table_name, records in records_by_table.items():
        add_file(data_dir, table_name, records)
    return str(data_dir)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(table_path(str(data_dir), table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def to_multiset(table):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples, with UTC timestamps."""
    columns = (
        (
            column.cast(_ARROW_TYPES["TIMESTAMP"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in as_arrow(table).columns
    )
    return Counter(zip(*(column.to_pylist() for column in columns)))


def rows(table):
    """Return the rows as a sorted list, with nulls first."""
    return sorted(
        to_multiset(table).elements(), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_tables_equal(actual, expected):
    """Assert that two tables have the same column names and rows, ignoring row order."""
    actual = as_arrow(actual)
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def spark_work(spark):
    """Collect this thread's ``jobs``, ``rows_read`` and ``rows_shuffled`` metrics for a block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    stage_ids = set()
    for job_id in job_ids:
        # In a long session, the status store evicts skipped stages first. They did no work, so
        # they may be missing, but every other stage must still be retained.
        job_stage_ids = list(tracker.getJobInfo(job_id).stageIds)
        retained_ids = [
            stage_id for stage_id in job_stage_ids if tracker.getStageInfo(stage_id)
        ]
        assert (
            len(job_stage_ids) - len(retained_ids)
            <= status_store.job(job_id).numSkippedStages()
        )
        stage_ids.update(retained_ids)
    for stage_id in stage_ids:
        stage = status_store.lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


@contextmanager
def ruined(files):
    """Temporarily corrupt files so that any read that opens one fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
