"""Query an offset store's commit history and plan writes to it.

The commit with the highest ``commit_seq`` is the current one, regardless of its offset or its
timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.times import DAY
from logflow.model import ENTRY_COLS, PARTITION_COLS, SCOPE_COLS, Scope
from logflow.operators.records import filter_topics
from logflow.operators.subscriptions import get_job_scopes, explode_subscriptions
from logflow.plans.joins import join_aggregate
from logflow.plans.ordered import running_max, with_running_aggregates, time_blocks


def latest_by_commit(column: str) -> Column:
    """Return an aggregate expression that selects ``column`` from a group's latest commit."""
    return F.max_by(column, "commit_seq").alias(column)


def get_current_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each scope and partition."""
    return commits.groupBy(*ENTRY_COLS).agg(
        latest_by_commit("committed_offset"),
        F.max("commit_seq").alias("commit_seq"),
        latest_by_commit("committed_at"),
    )


def get_committed_offsets(
    commits: DataFrame, scope: Scope, topics: Sequence[str] | None = None
) -> DataFrame:
    """Return the scope's current ``committed_offset`` for each partition of ``topics``."""
    scope_commits = filter_topics(scope.select(commits), topics)
    return scope_commits.groupBy(*PARTITION_COLS).agg(
        latest_by_commit("committed_offset")
    )


def get_offsets_at_polls(commits: DataFrame, polls: DataFrame) -> DataFrame:
    """As-of join each poll to the offset of every scope that had committed in its partition.

    Polls and commits are merged into one timeline per scope and partition to avoid comparing each
    poll with every commit. ``polls`` must have one row per partition and ``polled_at``.
    """
    entries = commits.groupBy(*ENTRY_COLS).agg(
        F.min("committed_at").alias("first_commit_at")
    )
    poll_events = (
        polls.join(entries, PARTITION_COLS)
        .filter(F.col("polled_at") >= F.col("first_commit_at"))
        .select(*ENTRY_COLS, F.col("polled_at").alias("at"), "latest_offset")
    )
    commit_events = commits.select(
        *ENTRY_COLS, F.col("committed_at").alias("at"), "commit_seq", "committed_offset"
    )
    events = (
        commit_events.unionByName(poll_events, allowMissingColumns=True)
        .groupBy(*ENTRY_COLS, "at")
        .agg(
            F.max("commit_seq").alias("commit_seq"),
            latest_by_commit("committed_offset"),
            F.max("latest_offset").alias("latest_offset"),
        )
    )
    commit = F.struct("commit_seq", "committed_offset")
    timeline = with_running_aggregates(
        events, ENTRY_COLS, ["at"], time_blocks("at", DAY), earlier=running_max(commit)
    )
    return timeline.filter(F.col("latest_offset").isNotNull()).select(
        *ENTRY_COLS,
        F.col("at").alias("polled_at"),
        "latest_offset",
        F.greatest(commit, "earlier")["committed_offset"].alias("committed_offset"),
    )


def get_retained_commits(commits: DataFrame, keep_since: datetime) -> DataFrame:
    """Return all commits since ``keep_since`` plus any older current commits, deduplicated."""
    is_recent = F.col("committed_at") >= F.lit(keep_since)
    old_but_current = get_current_offsets(commits).filter(~is_recent)
    return commits.filter(is_recent).distinct().unionByName(old_but_current)


def get_offsets_to_restore(commits: DataFrame, as_of: datetime) -> DataFrame:
    """Return the entries whose offset at ``as_of`` differs from their current offset."""
    seq_as_of = F.when(F.col("committed_at") <= F.lit(as_of), F.col("commit_seq"))
    return (
        commits.groupBy(*ENTRY_COLS)
        .agg(
            F.max_by("committed_offset", "commit_seq").alias("current_offset"),
            F.max_by("committed_offset", seq_as_of).alias("restored_offset"),
        )
        .withColumn("offsets_back", F.col("current_offset") - F.col("restored_offset"))
        .filter(F.col("offsets_back") != 0)
    )


def get_last_finished_offsets(ranges: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the end offsets of each job's last finished batch, to commit under the job's scope.

    If jobs share a scope and partition, the latest batch is used, with ties broken by highest job id.
    """
    last_batches = (
        ranges.groupBy("job_id", "batch_time")
        .agg(F.bool_and(F.col("task_ms").isNotNull()).alias("finished"))
        .filter("finished")
        .groupBy("job_id")
        .agg(F.max("batch_time").alias("batch_time"))
        .join(get_job_scopes(jobs), "job_id")
    )
    last_end_offset = F.max_by("until_offset", F.struct("batch_time", "job_id"))
    return (
        ranges.join(last_batches, ["job_id", "batch_time"])
        .groupBy(*ENTRY_COLS)
        .agg(last_end_offset.alias("committed_offset"))
    )


def diff_offsets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``get_current_offsets`` snapshots of the same store."""
    previous = before.select(
        *ENTRY_COLS,
        F.col("committed_offset").alias("previous_offset"),
        F.col("commit_seq").alias("previous_seq"),
    )
    has_new_commit = ~F.col("commit_seq").eqNullSafe(F.col("previous_seq"))
    return after.join(previous, ENTRY_COLS, "left").select(
        *ENTRY_COLS,
        "previous_offset",
        "committed_offset",
        has_new_commit.alias("written"),
    )


def validate_seek_requests(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add each request's ``outcome``. Only the latest request for an entry can be ``applied``."""
    latest_requests = requests.groupBy(*ENTRY_COLS).agg(
        F.max("request_id").alias("newest_id")
    )
    target = F.col("target_offset")
    outcome = (
        F.when(F.col("request_id") < F.col("newest_id"), "superseded")
        .when(target.isNull(), "no_target")
        .when(F.col("earliest_offset").isNull(), "unknown_partition")
        .when(
            ~target.between(F.col("earliest_offset"), F.col("latest_offset")),
            "out_of_range",
        )
        .otherwise("applied")
    )
    return (
        join_aggregate(requests, latest_requests, ENTRY_COLS)
        .join(bounds, PARTITION_COLS, "left")
        .select(*requests.columns, outcome.alias("outcome"))
    )


def find_unused_entries(
    commits: DataFrame, jobs: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Find committed offsets that no job will read again, each with the first matching reason."""
    entries = (
        commits.distinct()
        .groupBy(*ENTRY_COLS)
        .agg(
            latest_by_commit("committed_offset"),
            latest_by_commit("committed_at"),
            F.count("*").alias("commits"),
        )
    )
    checks = {
        "no_job": jobs.select(*SCOPE_COLS),
        "unsubscribed": explode_subscriptions(jobs).select(*SCOPE_COLS, "topic"),
        "partition_gone": bounds.select(*PARTITION_COLS),
    }
    for reason, active_keys in checks.items():
        lookup = active_keys.distinct().withColumn(f"not_{reason}", F.lit(True))
        entries = join_aggregate(entries, lookup, active_keys.columns, "left")
    reason = F.coalesce(
        *(F.when(F.col(f"not_{name}").isNull(), name) for name in checks)
    )
    return entries.select(
        *ENTRY_COLS,
        reason.alias("reason"),
        "committed_offset",
        "committed_at",
        "commits",
    ).filter(F.col("reason").isNotNull())
