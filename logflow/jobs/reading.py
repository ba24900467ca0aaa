"""Batch jobs that read the log without modifying committed offsets."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.payloads import message_text, format_record_line
from logflow.functions.times import utc_datetime
from logflow.jobs.common import (
    BILLING_SCOPE,
    BILLING_TOPICS,
    get_group_start_offsets,
    resolve_output_dir,
)
from logflow.model import RECORD_ID_COLS, Scope
from logflow.operators import archive, ranges, records, seek, traffic
from logflow.operators.audits import RANGE_COLS
from logflow.sources.data_folder import (
    open_log_index,
    read_table,
    read_tables,
    read_pruned_log,
)
from logflow.sources.sinks import write_table
from logflow.streaming.batches import BATCH_INTERVAL


def decode_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each raw log row to text and write the result. Invalid bytes never fail the job."""
    decoded_df = records.decode(read_table(spark, data_dir, "log_records"))
    return write_table(
        decoded_df, f"{resolve_output_dir(spark, out_dir, 'decode_records')}/records"
    )


def subscribe_topics(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = BILLING_TOPICS
) -> DataFrame:
    """Return deduplicated archived records for the given topics, with key and value as text."""
    log_df = records.filter_topics(read_table(spark, data_dir, "log_records"), topics)
    return records.decode(
        records.select_distinct_records(log_df, "msg_key", "msg_value")
    )


def topic_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic and message of every archived record, as a basic consumer would see them."""
    log_df = read_table(spark, data_dir, "log_records")
    return records.topic_and_message(
        records.select_distinct_records(log_df, "msg_value")
    )


def record_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive as ``(topic,message)`` text and return the physical lines read back."""
    output_path = f"{resolve_output_dir(spark, out_dir, 'record_sink')}/lines"
    log_df = read_table(spark, data_dir, "log_records")
    records.select_distinct_records(log_df, "msg_value").select(
        format_record_line()
    ).write.text(output_path)
    return spark.read.text(output_path, lineSep="\n").toDF("line")


def pending_messages(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Return the messages a consumer group would receive if it restarted now."""
    start_offsets = get_group_start_offsets(spark, data_dir, scope, topics)
    pending_df = seek.read_pending_records(
        read_pruned_log(spark, data_dir, start_offsets), start_offsets
    )
    return records.topic_and_message(
        records.select_distinct_records(pending_df, "msg_value")
    )


def offset_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every past batch using its reported offset ranges."""
    ranges_df = (
        read_table(spark, data_dir, "batch_ranges").select(*RANGE_COLS).distinct()
    )
    log_df = open_log_index(spark, data_dir).seek_ranges(ranges_df)
    records_df = ranges.get_records_in_ranges(log_df, ranges_df, "msg_value")
    return records_df.select("job_id", "batch_time", *RECORD_ID_COLS, message_text())


def batch_offset_ranges(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Split a group's unread records into daily batches, each with an offset range per partition."""
    start_offsets = get_group_start_offsets(spark, data_dir, scope, topics)
    return ranges.build_daily_ranges(
        read_pruned_log(spark, data_dir, start_offsets), start_offsets
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in every past batch and flag empty batches."""
    return ranges.compute_batch_sizes(
        *read_tables(spark, data_dir, "log_records", "batch_ranges")
    )


def non_empty_batches(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = BILLING_TOPICS,
    interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Return a subscription's non-empty batch intervals and their sizes."""
    log_df = records.filter_topics(read_table(spark, data_dir, "log_records"), topics)
    return traffic.simulate_trigger_batches(log_df, interval)


def replay_time_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = BILLING_TOPICS,
    since: datetime = utc_datetime(2025, 3, 4, 6),
    before: datetime = utc_datetime(2025, 3, 6, 18),
) -> DataFrame:
    """Backfill a past time window as complete offset ranges, which are written to ``ranges``."""
    output_dir = resolve_output_dir(spark, out_dir, "replay_time_window")
    log_df = records.filter_topics(read_table(spark, data_dir, "log_records"), topics)
    ranges_df = write_table(
        archive.get_time_window_ranges(log_df, since, before), f"{output_dir}/ranges"
    )
    replayed_df = seek.read_ranges(log_df, ranges_df).select(*log_df.columns).distinct()
    return records.addressed_messages(
        write_table(replayed_df, f"{output_dir}/backfill")
    )
