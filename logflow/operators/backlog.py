"""Operators for measuring consumer backlog, assessing retention risk and splitting it into ranges.

A partition's pending records are those in a consumer's ``[start_offset, latest_offset)`` range.
Every ``start_offsets`` argument must be materialized, because it is read more than once.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import explode_numbers, floor_divide
from logflow.functions.payloads import payload_bytes
from logflow.model import ENTRY_COLS, PARTITION_COLS
from logflow.operators.archive import get_retention_times
from logflow.operators.ranges import rank_offsets, get_records_in_ranges
from logflow.operators.records import (
    select_distinct_records,
    build_offset_bitmaps,
    bitmap_record_count,
)
from logflow.operators.seek import read_pending_records, filter_records_between
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import (
    counter_blocks,
    running_min,
    with_running_aggregates,
    running_sum,
)
from logflow.plans.workspace import materialize


def with_pending_totals(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Add the backlog's ``records``, ``payload_bytes`` and ``oldest_at`` to each start offset.

    Start offsets are unioned with the records as marker rows, and each marker aggregates all the
    rows after it. Each partition is therefore scanned once, however many jobs subscribe to it.
    """
    scan_ranges = start_offsets.groupBy(*PARTITION_COLS, "latest_offset").agg(
        F.min("start_offset").alias("lowest")
    )
    pending = filter_records_between(
        log, materialize(scan_ranges), "lowest", "latest_offset"
    )
    records = select_distinct_records(
        pending, payload_bytes(), "appended_at"
    ).withColumn("count", F.lit(1))
    markers = start_offsets.select(
        *PARTITION_COLS, F.col("start_offset").alias("msg_offset")
    ).distinct()
    running_totals = with_running_aggregates(
        records.unionByName(
            markers.withColumn("count", F.lit(0)), allowMissingColumns=True
        ),
        PARTITION_COLS,
        ["msg_offset", "count"],
        counter_blocks("msg_offset"),
        records=running_sum("count", after=True),
        payload_bytes=running_sum("payload_bytes", after=True),
        oldest_at=running_min("appended_at", after=True),
    )
    marker_totals = (
        running_totals.filter(F.col("count") == 0)
        .withColumnRenamed("msg_offset", "start_offset")
        .drop("appended_at", "count")
    )
    return start_offsets.join(marker_totals, [*PARTITION_COLS, "start_offset"])


def compute_backlog_by_topic(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Compute the pending record count, payload size and oldest append time per job and topic."""
    return (
        with_pending_totals(log, start_offsets)
        .groupBy("job_id", "topic")
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("oldest_at").alias("oldest_at"),
        )
    )


def find_expiring_backlog(
    log: DataFrame,
    start_offsets: DataFrame,
    topic_settings: DataFrame,
    horizon: datetime,
) -> DataFrame:
    """Summarize the pending records that expire before ``horizon``, per job and topic."""
    retention = get_retention_times(topic_settings)

    def expiry_time(timestamp_col: str) -> Column:
        return F.timestamp_micros(
            F.unix_micros(timestamp_col) + F.col("retention_micros")
        )

    expiring = join_lookup(log, retention, ["topic"]).filter(
        expiry_time("appended_at") < F.lit(horizon)
    )
    return (
        with_pending_totals(expiring, start_offsets)
        .filter(F.col("records") > 0)
        .groupBy("job_id", "topic")
        .agg(
            F.sum("records").alias("records_at_risk"),
            F.count("*").alias("partitions_at_risk"),
            F.min("oldest_at").alias("oldest_at"),
        )
        .join(retention, "topic")
        .select(
            "job_id",
            "topic",
            "records_at_risk",
            "partitions_at_risk",
            expiry_time("oldest_at").alias("first_expiry"),
        )
    )


def get_min_start_offsets(start_offsets: DataFrame) -> DataFrame:
    """Return each partition's minimum start offset across jobs. No job will read below it again."""
    return start_offsets.groupBy(*PARTITION_COLS, "earliest_offset").agg(
        F.count("*").alias("jobs"),
        F.min("start_offset").alias("trim_offset"),
        F.min_by("job_id", F.struct("start_offset", "job_id")).alias("slowest_job"),
    )


def with_reclaimable_totals(log: DataFrame, trim_offsets: DataFrame) -> DataFrame:
    """Add each partition's record count and payload size in ``[earliest_offset, trim_offset)``."""
    consumed_records = filter_records_between(
        log, trim_offsets, "earliest_offset", "trim_offset"
    )
    reclaimable_totals = (
        select_distinct_records(consumed_records, payload_bytes())
        .groupBy(*PARTITION_COLS)
        .agg(
            F.count("*").alias("free_records"),
            F.sum("payload_bytes").alias("free_bytes"),
        )
    )
    return (
        trim_offsets.join(reclaimable_totals, PARTITION_COLS, "left")
        .fillna(0, ["free_records", "free_bytes"])
        .drop("earliest_offset")
    )


def find_expired_ranges(committed_offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Find the offset range that the brokers deleted before it was read, per scope and partition."""
    return (
        committed_offsets.join(bounds, PARTITION_COLS)
        .filter(F.col("committed_offset") < F.col("earliest_offset"))
        .select(
            *ENTRY_COLS,
            F.col("committed_offset").alias("from_offset"),
            F.col("earliest_offset").alias("until_offset"),
        )
    )


def get_expired_records(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the archived records in ``ranges``, once per scope.

    ``ranges`` must be the materialized output of ``find_expired_ranges``.
    """
    scan_ranges = ranges.groupBy(*PARTITION_COLS).agg(
        F.min("from_offset").alias("lowest"), F.max("until_offset").alias("highest")
    )
    candidates = filter_records_between(
        log, materialize(scan_ranges), "lowest", "highest"
    )
    content_cols = ["msg_key", "msg_value", "created_at", "appended_at"]
    return get_records_in_ranges(candidates, ranges, *content_cols).select(
        *ENTRY_COLS, "msg_offset", *content_cols
    )


def split_into_chunks(
    log: DataFrame, start_offsets: DataFrame, chunk_size: int
) -> DataFrame:
    """Split each partition's backlog into contiguous ranges of up to ``chunk_size`` records."""
    chunk_no = floor_divide(F.col("rank"), chunk_size)
    chunks = (
        rank_offsets(build_offset_bitmaps(read_pending_records(log, start_offsets)))
        .groupBy(*PARTITION_COLS, chunk_no.alias("chunk_no"))
        .agg(F.min("msg_offset").alias("first_offset"), F.count("*").alias("records"))
    )
    # A chunk's first offset is also the exclusive end of the previous chunk.
    is_current_chunk = F.col("step") == 0
    chunk_bounds = (
        chunks.withColumn("step", explode_numbers(range(2)))
        .groupBy(*PARTITION_COLS, (F.col("chunk_no") - F.col("step")).alias("chunk_no"))
        .agg(
            F.max(F.when(is_current_chunk, F.col("first_offset"))).alias(
                "first_offset"
            ),
            F.max(F.when(~is_current_chunk, F.col("first_offset"))).alias(
                "next_offset"
            ),
            F.max(F.when(is_current_chunk, F.col("records"))).alias("records"),
        )
        .filter(F.col("chunk_no") >= 0)
    )
    from_offset = F.when(F.col("chunk_no") == 0, F.col("start_offset")).otherwise(
        F.col("first_offset")
    )
    return join_lookup(chunk_bounds, start_offsets, PARTITION_COLS).select(
        *PARTITION_COLS,
        "chunk_no",
        from_offset.alias("from_offset"),
        F.coalesce("next_offset", "latest_offset").alias("until_offset"),
        "records",
    )


def split_into_slices(offset_bitmaps: DataFrame, num_slices: int) -> DataFrame:
    """Split each partition into ``num_slices`` equal slices and return each slice's ``until_offset``.

    The slice size is rounded up, so a small partition may have fewer slices.
    """
    slice_size = floor_divide(bitmap_record_count() + num_slices - 1, num_slices)
    slice_sizes = offset_bitmaps.groupBy(*PARTITION_COLS).agg(slice_size.alias("quota"))
    return (
        join_lookup(
            rank_offsets(offset_bitmaps), materialize(slice_sizes), PARTITION_COLS
        )
        .groupBy(*PARTITION_COLS, F.expr("rank div quota").alias("share"))
        .agg((F.max("msg_offset") + 1).alias("until_offset"))
        .drop("share")
    )


def get_next_slice_ranges(slices: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's range from its ``from_offset`` to the end of its next slice."""
    return (
        slices.join(positions, PARTITION_COLS)
        .filter(F.col("until_offset") > F.col("from_offset"))
        .groupBy(*PARTITION_COLS, "from_offset")
        .agg(F.min("until_offset").alias("until_offset"))
    )
