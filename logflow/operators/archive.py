"""Operators for inspecting and rewriting an archived log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.offsets import width
from logflow.functions.payloads import payload_checksum, payload_bytes
from logflow.functions.times import HOUR, to_micros
from logflow.model import PARTITION_COLS
from logflow.operators.ranges import bitmap_word_blocks
from logflow.operators.records import (
    select_distinct_records,
    build_offset_bitmaps,
    bitmap_record_count,
    explode_offset_bitmaps,
)
from logflow.operators.seek import filter_records_between
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import running_max, with_row_number, with_running_aggregates


def get_partition_extents(log: DataFrame) -> DataFrame:
    """Return each partition's earliest offset (inclusive) and latest offset (exclusive)."""
    return log.groupBy(*PARTITION_COLS).agg(
        _earliest_offset().alias("earliest_offset"),
        _latest_offset().alias("latest_offset"),
    )


def get_offset_bounds(log: DataFrame) -> DataFrame:
    """Return each partition's offset bounds and record count in a single pass over the offsets."""
    return (
        build_offset_bitmaps(
            log, earliest_offset=_earliest_offset(), latest_offset=_latest_offset()
        )
        .groupBy(*PARTITION_COLS)
        .agg(
            F.min("earliest_offset").alias("earliest_offset"),
            F.max("latest_offset").alias("latest_offset"),
            bitmap_record_count(),
        )
    )


def get_offsets_for_time(
    log: DataFrame, bounds: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the lowest retained offset appended at or after ``timestamp``, else ``latest_offset``."""
    recent_records = log.filter(F.col("appended_at") >= F.lit(timestamp))
    first_offsets = (
        filter_records_between(
            recent_records, bounds, "earliest_offset", "latest_offset"
        )
        .groupBy(*PARTITION_COLS)
        .agg(
            _earliest_offset().alias("found"),
            F.min_by("appended_at", "msg_offset").alias("found_at"),
        )
    )
    return bounds.join(first_offsets, PARTITION_COLS, "left").select(
        *PARTITION_COLS,
        F.coalesce("found", "latest_offset").alias("seek_offset"),
        "found_at",
    )


def get_time_window_ranges(
    log: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return each partition's smallest offset range covering all appends in a time window."""
    in_window = (F.col("appended_at") >= F.lit(start_time)) & (
        F.col("appended_at") < F.lit(end_time)
    )
    return get_partition_extents(log.filter(in_window)).toDF(
        *PARTITION_COLS, "from_offset", "until_offset"
    )


def find_offset_gaps(log: DataFrame, topic_settings: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between records, flagging those in compacted topics."""
    mask = F.col("mask")
    offset_bitmaps = with_running_aggregates(
        build_offset_bitmaps(log),
        PARTITION_COLS,
        ["word"],
        bitmap_word_blocks(),
        last_before=running_max(bitmaps.highest_offset(mask)),
    )
    # An offset can only end a gap if the preceding bit in its bitmap word is unset.
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    candidates = explode_offset_bitmaps(offset_bitmaps, run_starts)
    previous_offset = F.coalesce(
        bitmaps.highest_offset(bitmaps.mask_below("msg_offset")), "last_before"
    )
    gaps = candidates.select(
        *PARTITION_COLS,
        (previous_offset + 1).alias("gap_from"),
        F.col("msg_offset").alias("gap_until"),
    ).filter(F.col("gap_from") < F.col("gap_until"))
    return join_lookup(gaps, topic_settings, ["topic"], "left").select(
        *gaps.columns,
        width("gap_from", "gap_until").alias("missing"),
        F.col("cleanup_policy").eqNullSafe("compact").alias("compacted"),
    )


def compute_coverage(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count each partition's archived records below, within and above the brokers' offset range."""
    expired_count = bitmaps.count_offsets_below("earliest_offset")
    below_latest_count = bitmaps.count_offsets_below(
        F.greatest("earliest_offset", "latest_offset")
    )
    counts = (
        join_lookup(build_offset_bitmaps(log), bounds, PARTITION_COLS, "left")
        .groupBy(*PARTITION_COLS)
        .agg(
            bitmap_record_count().alias("archived"),
            F.sum(expired_count).alias("expired"),
            F.sum(below_latest_count - expired_count).alias("retained"),
        )
    )
    is_live = F.col("earliest_offset").isNotNull()
    coverage_metrics = {
        "expired": F.col("expired"),
        "retained": F.col("retained"),
        "ahead": F.col("archived") - F.col("expired") - F.col("retained"),
        "missing": width("earliest_offset", "latest_offset") - F.col("retained"),
    }
    return (
        counts.join(bounds, PARTITION_COLS, "full")
        .fillna(0, ["archived", "expired", "retained"])
        .select(
            *PARTITION_COLS,
            is_live.alias("live"),
            "archived",
            *(
                F.when(is_live, count).alias(name)
                for name, count in coverage_metrics.items()
            ),
        )
    )


def compute_content_totals(records: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count, size and checksum of deduplicated ``records`` for content comparison."""
    return records.groupBy(*group_cols).agg(
        F.count("*").alias("records"),
        F.sum(payload_bytes()).alias("payload_bytes"),
        F.sum(payload_checksum()).alias("checksum"),
    )


def get_retention_times(topic_settings: DataFrame) -> DataFrame:
    """Return ``retention_micros`` for each topic with time-based retention."""
    hours = F.col("retention_hours").cast("long")
    expiring_topics = topic_settings.filter(
        (F.col("cleanup_policy") == "delete") & hours.isNotNull()
    )
    return expiring_topics.select(
        "topic", (hours * to_micros(HOUR)).alias("retention_micros")
    )


def compute_bounds_after_retention(
    log: DataFrame, topic_settings: DataFrame, now: datetime
) -> DataFrame:
    """Compute each partition's offset bounds after trimming its leading expired records.

    Trimming stops at the first unexpired record, so the log stays contiguous.
    """
    age_micros = F.unix_micros(F.lit(now)) - F.unix_micros("appended_at")
    is_retained = F.col("retention_micros").isNull() | (
        age_micros <= F.col("retention_micros")
    )
    first_retained_offset = F.min(F.when(is_retained, F.col("msg_offset")))
    return (
        join_lookup(log, get_retention_times(topic_settings), ["topic"], "left")
        .groupBy(*PARTITION_COLS)
        .agg(
            F.coalesce(first_retained_offset, _latest_offset()).alias(
                "earliest_offset"
            ),
            _latest_offset().alias("latest_offset"),
        )
    )


def get_retained_records(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the distinct records at or above ``earliest_offset``, preserving the log's schema."""
    retained = join_lookup(log, bounds, PARTITION_COLS).filter(
        F.col("msg_offset") >= F.col("earliest_offset")
    )
    return retained.select(*log.columns).distinct()


def compute_trim_totals(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute the kept and deleted totals from trimming each partition to ``earliest_offset``."""
    is_deleted = F.col("msg_offset") < F.col("earliest_offset")
    return (
        join_lookup(
            select_distinct_records(log, payload_bytes()), bounds, PARTITION_COLS
        )
        .groupBy(*PARTITION_COLS, F.col("earliest_offset").alias("new_earliest"))
        .agg(
            F.count_if(~is_deleted).alias("kept"),
            F.count_if(is_deleted).alias("deleted"),
            F.sum(F.when(is_deleted, F.col("payload_bytes")).otherwise(0)).alias(
                "deleted_bytes"
            ),
        )
    )


def filter_compacted_topics(log: DataFrame, topic_settings: DataFrame) -> DataFrame:
    """Filter the log to topics with the ``compact`` cleanup policy."""
    compacted_topics = topic_settings.filter(
        F.col("cleanup_policy") == "compact"
    ).select("topic")
    return join_lookup(log, compacted_topics, ["topic"], "left_semi")


def compact_by_key(log: DataFrame) -> DataFrame:
    """Return the latest record for each key in each partition, unless it is a tombstone.

    ``versions`` is the key's record count. Both aggregations combine map-side, so few of a hot
    key's superseded payloads are shuffled.
    """
    content_cols = [
        name for name in log.columns if name not in (*PARTITION_COLS, "msg_key")
    ]
    offset_bitmaps = build_offset_bitmaps(
        log.filter(F.col("msg_key").isNotNull()),
        "msg_key",
        newest=F.max_by(F.struct(*content_cols), "msg_offset"),
    )
    return (
        offset_bitmaps.groupBy(*PARTITION_COLS, "msg_key")
        .agg(
            F.max_by("newest", "word").alias("newest"),
            bitmap_record_count().alias("versions"),
        )
        .select(*PARTITION_COLS, "msg_key", "newest.*", "versions")
        .filter(F.col("msg_value").isNotNull())
        .select(*log.columns, "versions")
    )


def assign_partitions_by_key(log: DataFrame, partition_count: int) -> DataFrame:
    """Assign each record a ``new_partition`` by key hash and a ``new_offset`` in append-time order."""
    target_partition = F.pmod(
        F.coalesce(F.crc32("msg_key"), "partition_id"), F.lit(partition_count)
    )
    assigned = log.distinct().withColumn("new_partition", target_partition.cast("int"))
    order_cols = ["appended_at", "partition_id", "msg_offset"]
    return with_row_number(
        assigned, ["topic", "new_partition"], order_cols, "new_offset"
    )


def _earliest_offset() -> Column:
    return F.min("msg_offset")


def _latest_offset() -> Column:
    return F.max("msg_offset") + 1
