"""Read-only reports on job subscriptions and offsets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.times import utc_datetime
from logflow.jobs.common import BILLING_SCOPE, BILLING_TOPICS, get_all_start_offsets
from logflow.model import PARTITION_COLS, Scope
from logflow.operators import archive, commits, starts, subscriptions
from logflow.sources.data_folder import read_tables, read_scope_commits
from logflow.sources.files import Location
from logflow.sources.tables import COMMITS_SCHEMA, empty_table, table_path


def subscribed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each job's topic list into the live partitions that it would be assigned."""
    jobs, bounds = read_tables(spark, data_dir, "consumer_jobs", "partition_bounds")
    return subscriptions.get_partition_assignments(jobs, bounds).select(
        "job_id", *PARTITION_COLS
    )


def validate_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that would fail at startup, with the reason for each failure."""
    jobs, bounds = read_tables(spark, data_dir, "consumer_jobs", "partition_bounds")
    return subscriptions.find_startup_problems(jobs, bounds)


def migration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that must migrate clusters together because a group has only one broker list."""
    jobs, bounds = read_tables(spark, data_dir, "consumer_jobs", "partition_bounds")
    return subscriptions.group_connected_topics(jobs, bounds)


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed offset per scope and partition. A missing store is treated as empty."""
    return commits.get_current_offsets(_read_commits_or_empty(spark, data_dir))


def scoped_offsets(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Return one scope's committed offsets, excluding other scopes with the same group ID."""
    return commits.get_committed_offsets(
        _read_commits_or_empty(spark, data_dir, scope), scope, topics
    )


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset each job would resume from in each partition if it restarted now."""
    return get_all_start_offsets(spark, data_dir).select(
        "job_id", *PARTITION_COLS, "start_offset"
    )


def offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each job's committed offsets that are missing, expired, past the log end or orphaned."""
    tables = read_tables(
        spark, data_dir, "consumer_jobs", "partition_bounds", "offset_commits"
    )
    return starts.compare_offsets(*tables)


def reset_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest or latest offsets of each job's partitions, per its reset policy."""
    return starts.get_reset_policy_offsets(
        *read_tables(spark, data_dir, "consumer_jobs", "partition_bounds")
    )


def offsets_for_time(
    spark: SparkSession, data_dir: str, moment: datetime = utc_datetime(2025, 3, 10, 12)
) -> DataFrame:
    """Return the offset to seek to in each live partition to read all records since ``moment``."""
    log, bounds = read_tables(spark, data_dir, "log_records", "partition_bounds")
    return archive.get_offsets_for_time(log, bounds, moment)


def _read_commits_or_empty(
    spark: SparkSession, data_dir: str, scope: Scope | None = None
) -> DataFrame:
    if Location(spark, table_path(data_dir, "offset_commits")).exists():
        return read_scope_commits(spark, data_dir, scope)
    return empty_table(spark, COMMITS_SCHEMA)
