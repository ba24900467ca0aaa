"""Current and historical consumer group lag, and detection of truncations, rewinds and stalls."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import floor_divide
from logflow.functions.offsets import offset_status, start_offset, width
from logflow.functions.sketches import approx_quantiles
from logflow.functions.times import (
    DAY,
    MILLISECOND,
    to_micros,
    micros_between,
    add_duration,
)
from logflow.model import ENTRY_COLS, PARTITION_COLS, SCOPE_COLS
from logflow.operators.commits import get_offsets_at_polls
from logflow.operators.ranges import count_records_in_ranges, get_records_in_ranges
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import (
    running_max,
    running_min,
    with_running_aggregates,
    sequence_blocks,
    time_blocks,
    with_previous_row,
)
from logflow.plans.workspace import materialize

# Grouping columns for each level of the lag rollup.
LAG_LEVELS = {
    "topic": [*SCOPE_COLS, "topic"],
    "group": SCOPE_COLS,
    "namespace": ["namespace"],
    "all": [],
}

_MIN_OFFSET = -(2**63)
# Min/max append times are computed per block of 2 ** 8 offsets.
_BLOCK_BITS = 8


def compute_lag_rollup(starts: DataFrame) -> DataFrame:
    """Aggregate offset lag at every level of ``LAG_LEVELS``. Jobs that share a scope count once."""
    lags = starts.select(
        *ENTRY_COLS, width("start_offset", "latest_offset").alias("lag")
    ).distinct()
    group_cols = LAG_LEVELS["topic"]
    num_rolled_up = F.bit_count(F.grouping_id())
    level = F.coalesce(
        *(
            F.when(num_rolled_up == len(group_cols) - len(level_cols), name)
            for name, level_cols in LAG_LEVELS.items()
        )
    )
    totals = lags.groupingSets(list(LAG_LEVELS.values()), *group_cols).agg(
        level.alias("level"),
        F.count("*").alias("partitions"),
        F.count_if(F.col("lag") > 0).alias("lagging"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
    )
    return totals.select(
        "level", *group_cols, "partitions", "lagging", "total_lag", "max_lag"
    )


def compute_topic_lag(current_offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute lag per scope and topic, over the live partitions that have a committed offset."""
    return (
        current_offsets.join(bounds, PARTITION_COLS)
        .groupBy(*SCOPE_COLS, "topic")
        .agg(
            F.count("*").alias("partitions"),
            F.sum(width(start_offset(), "latest_offset")).alias("total_lag"),
            F.count_if(offset_status() != "in_range").alias("out_of_range"),
            F.max("commit_seq").alias("last_commit_seq"),
        )
    )


def compute_lag_history(polls: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute lag per scope and topic at each broker poll."""
    lag = width("committed_offset", "latest_offset")
    return (
        get_offsets_at_polls(commits, _get_successful_polls(polls))
        .groupBy(*SCOPE_COLS, "topic", "polled_at")
        .agg(
            F.count("*").alias("partitions"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_truncations(polls: DataFrame) -> DataFrame:
    """Find the polls where a partition's end offset decreased since the previous poll."""
    ordered = with_previous_row(
        _get_successful_polls(polls),
        PARTITION_COLS,
        ["polled_at"],
        time_blocks("polled_at", DAY),
        "latest_offset",
    )
    return (
        ordered.withColumn("previous_latest", F.col("previous.latest_offset"))
        .withColumn("lost_offsets", F.col("previous_latest") - F.col("latest_offset"))
        .filter(F.col("lost_offsets") > 0)
        .select(
            *PARTITION_COLS,
            "polled_at",
            "previous_latest",
            "latest_offset",
            "lost_offsets",
        )
    )


def with_scopes_ahead(truncations: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the number of scopes committed past the new end offset to each ``find_truncations`` row."""
    affected_commits = join_lookup(
        commits, truncations.select(*PARTITION_COLS), PARTITION_COLS, "left_semi"
    )
    scopes_ahead = (
        get_offsets_at_polls(affected_commits, truncations)
        .filter(F.col("committed_offset") > F.col("latest_offset"))
        .groupBy(*PARTITION_COLS, "polled_at")
        .agg(F.count("*").alias("scopes_ahead"))
    )
    return truncations.join(
        scopes_ahead, [*PARTITION_COLS, "polled_at"], "left"
    ).fillna(0, ["scopes_ahead"])


def find_rewinds(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Find the commits that moved an offset backwards, and count the records each one replayed."""
    history = commits.select("commit_seq", *ENTRY_COLS, "committed_offset").distinct()
    ordered = with_previous_row(
        history,
        ENTRY_COLS,
        ["commit_seq"],
        sequence_blocks("commit_seq"),
        "committed_offset",
    )
    replayed_ranges = ordered.select(
        "commit_seq",
        *ENTRY_COLS,
        F.col("committed_offset").alias("from_offset"),
        F.col("previous.committed_offset").alias("until_offset"),
    ).filter(F.col("from_offset") < F.col("until_offset"))
    return count_records_in_ranges(log, materialize(replayed_ranges)).select(
        "commit_seq",
        *ENTRY_COLS,
        F.col("until_offset").alias("previous_offset"),
        F.col("from_offset").alias("committed_offset"),
        F.col("records").alias("replayed_records"),
    )


def find_stalled_offsets(
    commits: DataFrame, min_commits: int, min_duration: timedelta
) -> DataFrame:
    """Find the entries whose latest commits all have the same offset.

    There must be at least ``min_commits`` such commits, spanning at least ``min_duration``.
    """
    offset = F.col("committed_offset")
    ordered = with_running_aggregates(
        commits.distinct(),
        ENTRY_COLS,
        ["commit_seq"],
        sequence_blocks("commit_seq"),
        lowest_later=running_min(offset, after=True),
        highest_later=running_max(offset, after=True),
    )
    return (
        ordered.filter(
            F.least(offset, "lowest_later") == F.greatest(offset, "highest_later")
        )
        .groupBy(*ENTRY_COLS, offset.alias("stuck_offset"))
        .agg(
            F.count("*").alias("commits"),
            F.min("committed_at").alias("since"),
            F.max("committed_at").alias("last_at"),
        )
        .filter(F.col("commits") >= min_commits)
        .filter(micros_between("since", "last_at") >= to_micros(min_duration))
    )


def with_overdue_records(
    stalled: DataFrame, log: DataFrame, grace: timedelta
) -> DataFrame:
    """Keep the stalled entries that have overdue records, and add the count of those records.

    ``stalled`` is the materialized output of ``find_stalled_offsets``. A record is overdue if it is
    at or above the stalled offset and was appended at least ``grace`` before the last commit.

    Append times mostly increase with offsets. Records below a lower bound are therefore all overdue
    and are counted by rank, records at or above an upper bound are never overdue, and only the range
    between the two bounds is checked record by record.
    """
    min_offsets = materialize(
        stalled.groupBy(*PARTITION_COLS).agg(F.min("stuck_offset").alias("lowest"))
    )
    unread = join_lookup(log, min_offsets, PARTITION_COLS).filter(
        F.col("msg_offset") >= F.col("lowest")
    )
    deadline_bounds = materialize(
        _with_deadline_bounds(
            stalled.withColumn("deadline", add_duration("last_at", -grace)), unread
        )
    )
    split_offset = F.greatest("stuck_offset", F.least("all_old_below", "none_old_from"))
    overdue_ranges = deadline_bounds.withColumns(
        {"from_offset": F.col("stuck_offset"), "until_offset": split_offset}
    )
    scan_ranges = deadline_bounds.withColumns(
        {"from_offset": split_offset, "until_offset": F.col("none_old_from")}
    )
    scanned_records = get_records_in_ranges(unread, scan_ranges, "appended_at")
    scanned_records = scanned_records.filter(F.col("appended_at") <= F.col("deadline"))
    return (
        count_records_in_ranges(unread, overdue_ranges)
        .select(*stalled.columns, "records")
        .unionByName(
            scanned_records.select(*stalled.columns, F.lit(1).alias("records"))
        )
        .groupBy(*stalled.columns)
        .agg(F.sum("records").alias("waiting_records"))
        .filter(F.col("waiting_records") > 0)
    )


def _with_deadline_bounds(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Add the ``all_old_below`` and ``none_old_from`` offset bounds for each row's ``deadline``.

    Deadlines are merged into a timeline with the min and max append times of each offset block.
    Rows with no record appended by their deadline are dropped.
    """
    block_stats = log.groupBy(
        *PARTITION_COLS, F.shiftright("msg_offset", _BLOCK_BITS)
    ).agg(
        F.min("appended_at").alias("oldest"),
        F.max("appended_at").alias("newest"),
        F.min("msg_offset").alias("begin"),
        (F.max("msg_offset") + 1).alias("end"),
    )
    unpivoted_stats = F.expr(
        "stack(2, newest, begin, NULL, oldest, NULL, end) AS (at, begin, end)"
    )
    block_events = block_stats.select(
        *PARTITION_COLS, unpivoted_stats, F.lit(False).alias("asks")
    )
    deadlines = rows.select(*PARTITION_COLS, F.col("deadline").alias("at")).distinct()
    deadlines = deadlines.withColumn("asks", F.lit(True))
    timeline = with_running_aggregates(
        block_events.unionByName(deadlines, allowMissingColumns=True),
        PARTITION_COLS,
        ["at", "asks"],
        time_blocks("at", DAY),
        all_old_below=running_min("begin", after=True),
        none_old_from=running_max("end"),
    )
    deadline_bounds = timeline.filter(
        F.col("asks") & F.col("none_old_from").isNotNull()
    )
    deadline_bounds = deadline_bounds.select(
        *PARTITION_COLS, F.col("at").alias("deadline"), "all_old_below", "none_old_from"
    )
    return rows.join(deadline_bounds, [*PARTITION_COLS, "deadline"])


def compute_commit_latency(
    commits: DataFrame, log: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate append-to-commit latency quantiles per scope and topic.

    Latency runs from a record's append to the first commit past its offset. Only a commit that
    exceeds all earlier offsets covers new records, and the ranges of those commits do not overlap,
    so each record is matched once per scope.
    """
    ordered = with_running_aggregates(
        commits.distinct(),
        ENTRY_COLS,
        ["commit_seq"],
        sequence_blocks("commit_seq"),
        highest_before=running_max("committed_offset"),
    )
    committed_ranges = ordered.select(
        *ENTRY_COLS,
        "committed_at",
        F.coalesce("highest_before", F.lit(_MIN_OFFSET)).alias("from_offset"),
        F.col("committed_offset").alias("until_offset"),
    )
    latency = floor_divide(
        micros_between("appended_at", "committed_at"), to_micros(MILLISECOND)
    )
    return (
        get_records_in_ranges(log, committed_ranges, "appended_at")
        .groupBy(*SCOPE_COLS, "topic")
        .agg(
            F.count("*").alias("records"), *approx_quantiles(latency, percentiles, "ms")
        )
    )


def _get_successful_polls(polls: DataFrame) -> DataFrame:
    successful = polls.filter(F.col("latest_offset").isNotNull())
    return successful.select(*PARTITION_COLS, "polled_at", "latest_offset").distinct()
