"""Jobs that monitor consumer lag and the risk of data loss."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.payloads import message_text
from logflow.functions.times import DAY, HOUR, utc_datetime
from logflow.jobs.common import get_all_start_offsets, resolve_output_dir
from logflow.model import ENTRY_COLS
from logflow.operators import backlog, lag
from logflow.operators.commits import get_current_offsets
from logflow.plans.workspace import materialize
from logflow.sources.data_folder import read_table, read_tables
from logflow.sources.sinks import write_table


def group_lag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumer lag by topic, group and namespace, with a grand total."""
    return lag.compute_lag_rollup(get_all_start_offsets(spark, data_dir))


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each group's lag over time from the broker polls and the commit history."""
    return lag.compute_lag_history(
        *read_tables(spark, data_dir, "offset_polls", "offset_commits")
    )


def backlog_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each job's backlog in records, bytes and age; offset gaps make lag overstate it."""
    start_offsets = materialize(get_all_start_offsets(spark, data_dir))
    return backlog.compute_backlog_by_topic(
        read_table(spark, data_dir, "log_records"), start_offsets
    )


def retention_risk(
    spark: SparkSession,
    data_dir: str,
    horizon: datetime = utc_datetime(2025, 3, 15, 18),
) -> DataFrame:
    """Find jobs whose unread records expire before ``horizon``."""
    log, topic_settings = read_tables(spark, data_dir, "log_records", "topic_settings")
    start_offsets = materialize(get_all_start_offsets(spark, data_dir))
    return backlog.find_expiring_backlog(log, start_offsets, topic_settings, horizon)


def safe_trim_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's reclaimable volume and highest trim offset that loses no unread data."""
    trim_offsets = materialize(
        backlog.get_min_start_offsets(get_all_start_offsets(spark, data_dir))
    )
    return backlog.with_reclaimable_totals(
        read_table(spark, data_dir, "log_records"), trim_offsets
    )


def expired_unread_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover from the archive each group's expired, unread records, which a restart would skip."""
    log, bounds, commits = read_tables(
        spark, data_dir, "log_records", "partition_bounds", "offset_commits"
    )
    expired_ranges = materialize(
        backlog.find_expired_ranges(get_current_offsets(commits), bounds)
    )
    path = f"{resolve_output_dir(spark, out_dir, 'expired_unread_records')}/recovered"
    recovered = write_table(
        backlog.get_expired_records(log, expired_ranges), path, ["group_id"]
    )
    return recovered.select(*ENTRY_COLS, "msg_offset", message_text())


def stalled_partitions(
    spark: SparkSession,
    data_dir: str,
    min_commits: int = 3,
    min_span: timedelta = DAY,
    grace: timedelta = HOUR,
) -> DataFrame:
    """Find groups that repeatedly committed the same offset while records were pending."""
    log, commits = read_tables(spark, data_dir, "log_records", "offset_commits")
    stalled_offsets = materialize(
        lag.find_stalled_offsets(commits, min_commits, min_span)
    )
    return lag.with_overdue_records(stalled_offsets, log, grace)


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits that rewound a group's offset, with the number of records each replayed."""
    return lag.find_rewinds(
        *read_tables(spark, data_dir, "offset_commits", "log_records")
    )


def log_truncations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decreases in a partition's end offset, and the groups committed past the new end."""
    polls, commits = read_tables(spark, data_dir, "offset_polls", "offset_commits")
    return lag.with_scopes_ahead(materialize(lag.find_truncations(polls)), commits)


def approx_commit_latency(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the latency between a record's append and its commit by a group."""
    commits, log = read_tables(spark, data_dir, "offset_commits", "log_records")
    return lag.compute_commit_latency(commits, log, percentiles)
