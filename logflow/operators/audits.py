"""Audits of past runs' offset ranges against each other, the offset store and the log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.offsets import width
from logflow.functions.times import DAY, interval_index, add_duration
from logflow.model import ENTRY_COLS, PARTITION_COLS, SCOPE_COLS
from logflow.operators.ranges import count_records_in_ranges
from logflow.operators.subscriptions import get_job_scopes
from logflow.plans.joins import join_ranges, join_aggregate
from logflow.plans.ordered import (
    counter_blocks,
    with_running_aggregates,
    running_sum,
    time_blocks,
    with_previous_row,
)
from logflow.plans.workspace import materialize

BATCH_COLS = ["job_id", "batch_time"]
RANGE_COLS = [*BATCH_COLS, *PARTITION_COLS, "from_offset", "until_offset"]
_JOB_PARTITION_COLS = ["job_id", *PARTITION_COLS]


def get_finished_ranges(ranges: DataFrame) -> DataFrame:
    """Return the distinct ranges whose output completed."""
    return ranges.filter(F.col("task_ms").isNotNull()).select(*RANGE_COLS).distinct()


def find_discontinuities(ranges: DataFrame) -> DataFrame:
    """Find ranges that do not start where the job's previous range in that partition ended."""
    ranges_with_previous = with_previous_row(
        ranges.select(*RANGE_COLS, "run_no").distinct(),
        _JOB_PARTITION_COLS,
        ["batch_time"],
        time_blocks("batch_time", DAY),
        "until_offset",
        "run_no",
    )
    offset_delta = F.col("from_offset") - F.col("previous.until_offset")
    return ranges_with_previous.filter(offset_delta != 0).select(
        *BATCH_COLS,
        *PARTITION_COLS,
        F.col("previous.until_offset").alias("previous_until"),
        "from_offset",
        F.when(offset_delta < 0, "replayed").otherwise("skipped").alias("kind"),
        F.abs(offset_delta).alias("offsets"),
        (F.col("run_no") != F.col("previous.run_no")).alias("after_restart"),
    )


def find_uncommitted_ranges(
    ranges: DataFrame, jobs: DataFrame, commits: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Find finished, non-empty ranges whose end was not committed within ``tolerance`` of the batch.

    An idle partition commits the same offset repeatedly, so commits are pre-aggregated to the first
    and last in each time bucket. Buckets are as wide as the tolerance window around a batch, so the
    window always covers the end of one bucket and the start of the next.
    """
    bucket_width = 2 * tolerance
    commit_buckets = commits.groupBy(
        *ENTRY_COLS,
        F.col("committed_offset").alias("until_offset"),
        interval_index("committed_at", bucket_width).alias("slot"),
    ).agg(
        F.min("committed_at").alias("first_at"), F.max("committed_at").alias("last_at")
    )
    start_time = add_duration("batch_time", -tolerance)
    end_time = add_duration("batch_time", tolerance)
    in_window = F.col("first_at").between(start_time, end_time) | F.col(
        "last_at"
    ).between(start_time, end_time)
    range_status = (
        get_finished_ranges(ranges.filter(F.col("from_offset") < F.col("until_offset")))
        .join(get_job_scopes(jobs), "job_id")
        .withColumn(
            "slot",
            F.explode(
                F.array(
                    *(interval_index(t, bucket_width) for t in (start_time, end_time))
                )
            ),
        )
        .join(commit_buckets, [*ENTRY_COLS, "until_offset", "slot"], "left")
        .groupBy(*RANGE_COLS)
        .agg(F.bool_or(in_window.eqNullSafe(True)).alias("saved"))
    )
    batch_status = range_status.groupBy(*BATCH_COLS).agg(
        F.bool_or("saved").alias("partly_saved")
    )
    uncommitted = range_status.filter(~F.col("saved"))
    return join_aggregate(uncommitted, batch_status, BATCH_COLS).select(
        *RANGE_COLS, "partly_saved"
    )


def count_deliveries(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Count the records each job missed, delivered once or delivered repeatedly, by partition.

    Uses a sweep line instead of joining records to ranges. Each range emits +1 at the rank of its
    first record and -1 after its last, so the running sum is the delivery count.
    """
    step = (F.col("records") > 0).cast("int")
    start_event = F.struct(F.col("from_rank").alias("rank"), step.alias("step"))
    end_event = F.struct(F.col("until_rank").alias("rank"), (-step).alias("step"))
    min_cols = {"span_from": "from_offset", "first_rank": "from_rank"}
    max_cols = {"span_until": "until_offset", "last_rank": "until_rank"}
    events = (
        count_records_in_ranges(log, get_finished_ranges(ranges))
        .select("*", F.inline(F.array(start_event, end_event)))
        .groupBy(*_JOB_PARTITION_COLS, "rank")
        .agg(
            F.sum("step").alias("step"),
            *(F.min(source).alias(name) for name, source in min_cols.items()),
            *(F.max(source).alias(name) for name, source in max_cols.items()),
        )
    )
    depths = with_running_aggregates(
        events,
        _JOB_PARTITION_COLS,
        ["rank"],
        counter_blocks("rank"),
        depth=running_sum("step"),
    )
    depth_before = F.col("depth")
    depth_after = F.col("depth") + F.col("step")

    def count_delivered(min_deliveries: int) -> Column:
        # An interval's length is its end rank minus its start rank, so sum the signed boundaries.
        sign = (depth_before >= min_deliveries).cast("int") - (
            depth_after >= min_deliveries
        ).cast("int")
        return F.sum(F.col("rank") * sign)

    total_deliveries = F.sum(-F.col("rank") * F.col("step"))
    records_in_span = width(F.min("first_rank"), F.max("last_rank"))
    return depths.groupBy(*_JOB_PARTITION_COLS).agg(
        F.min("span_from").alias("span_from"),
        F.max("span_until").alias("span_until"),
        (records_in_span - count_delivered(1)).alias("missed"),
        (count_delivered(1) - count_delivered(2)).alias("single"),
        count_delivered(2).alias("repeated"),
        (total_deliveries - count_delivered(1)).alias("extra_deliveries"),
    )


def find_conflicting_runs(ranges: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find pairs of concurrent runs of different jobs that consumed the same scope and partition.

    Two runs overlap if and only if one starts while the other is active. A range join of start
    times against run intervals therefore pairs only runs that actually overlap.
    """
    scopes = get_job_scopes(jobs)
    shared_scopes = (
        scopes.groupBy(*SCOPE_COLS)
        .agg(F.count("*").alias("jobs"))
        .filter(F.col("jobs") > 1)
    )
    run_cols = ["job_id", "run_no"]
    run_partitions = (
        ranges.groupBy(*run_cols, *PARTITION_COLS)
        .agg(
            F.min("batch_time").alias("first_at"), F.max("batch_time").alias("last_at")
        )
        .join(join_aggregate(scopes, shared_scopes, SCOPE_COLS, "left_semi"), "job_id")
    )
    run_intervals = run_partitions.groupBy(*run_cols).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    # This struct totally orders the runs, so exactly one run in each overlapping pair is the later.
    sort_key = F.struct("first_at", *run_cols, "last_at")
    assignments = materialize(
        join_aggregate(
            run_partitions.drop("first_at", "last_at"), run_intervals, run_cols
        )
    )
    pairs = join_ranges(
        assignments.select(*ENTRY_COLS, sort_key.alias("later")),
        assignments.select(*ENTRY_COLS, sort_key.alias("earlier")),
        ENTRY_COLS,
        F.unix_micros("later.first_at"),
        F.unix_micros("earlier.first_at"),
        F.unix_micros("earlier.last_at"),
    ).filter("later > earlier AND later.job_id != earlier.job_id")
    run_ids = [
        F.struct(f"{side}.job_id", f"{side}.run_no") for side in ("earlier", "later")
    ]
    run_a = F.least(*run_ids)
    run_b = F.greatest(*run_ids)
    return (
        pairs.groupBy("earlier", "later")
        .agg(F.count("*").alias("shared_partitions"))
        .select(
            run_a["job_id"].alias("job_a"),
            run_a["run_no"].alias("run_a"),
            run_b["job_id"].alias("job_b"),
            run_b["run_no"].alias("run_b"),
            F.col("later.first_at").alias("overlap_start"),
            F.least("earlier.last_at", "later.last_at").alias("overlap_end"),
            "shared_partitions",
        )
    )
