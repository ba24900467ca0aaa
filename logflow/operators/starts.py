"""Resolve consumer start offsets by reconciling committed offsets with the log's current bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.offsets import offset_status, reset_offset, start_offset
from logflow.model import ENTRY_COLS, PARTITION_COLS, SCOPE_COLS
from logflow.operators.commits import get_current_offsets
from logflow.operators.subscriptions import (
    get_partition_assignments,
    explode_subscriptions,
    filter_jobs_with_group,
)


def resolve_start_offsets(bounds: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return one scope's ``start_offset`` per live partition, with its bounds and committed offset.

    A partition without a committed offset starts at its earliest record. Committed offsets of
    partitions that no longer exist are ignored.
    """
    return bounds.join(committed_offsets, PARTITION_COLS, "left").withColumn(
        "start_offset", start_offset()
    )


def reset_uncommitted_to_earliest(starts: DataFrame) -> DataFrame:
    """Start partitions without a committed offset at their earliest offset, even if it is negative."""
    is_uncommitted = F.col("committed_offset").isNull()
    start = F.when(is_uncommitted, F.col("earliest_offset")).otherwise(
        F.col("start_offset")
    )
    return starts.withColumn("start_offset", start)


def resolve_job_start_offsets(
    jobs: DataFrame, bounds: DataFrame, commits: DataFrame
) -> DataFrame:
    """Resolve start offsets like ``resolve_start_offsets``, for all jobs with a consumer group."""
    assignments = get_partition_assignments(
        filter_jobs_with_group(jobs).select("job_id", *SCOPE_COLS, "topic_list"), bounds
    )
    committed_offsets = get_current_offsets(commits).select(
        *ENTRY_COLS, "committed_offset"
    )
    return assignments.join(committed_offsets, ENTRY_COLS, "left").withColumn(
        "start_offset", start_offset()
    )


def compare_offsets(
    jobs: DataFrame, bounds: DataFrame, commits: DataFrame
) -> DataFrame:
    """Compare each job's bounds, committed offsets and start offsets, including deleted partitions."""
    subscriptions = explode_subscriptions(filter_jobs_with_group(jobs)).select(
        "job_id", *SCOPE_COLS, "topic"
    )
    live_partitions = subscriptions.join(bounds, "topic").drop(*SCOPE_COLS)
    committed_offsets = subscriptions.join(
        get_current_offsets(commits), [*SCOPE_COLS, "topic"]
    )
    start = F.when(F.col("earliest_offset").isNotNull(), start_offset())
    return live_partitions.join(
        committed_offsets, ["job_id", *PARTITION_COLS], "full"
    ).select(
        "job_id",
        *PARTITION_COLS,
        "earliest_offset",
        "latest_offset",
        "committed_offset",
        start.alias("start_offset"),
        offset_status().alias("status"),
        (F.col("latest_offset") - start).alias("backlog"),
    )


def get_reset_policy_offsets(jobs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the offsets selected by each job's reset policy. An unknown policy yields no rows."""
    return (
        get_partition_assignments(jobs, bounds)
        .select(
            "job_id",
            *PARTITION_COLS,
            reset_offset(F.col("reset_policy")).alias("reset_offset"),
        )
        .filter(F.col("reset_offset").isNotNull())
    )
