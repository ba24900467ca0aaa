"""Jobs that incrementally maintain tables from a stream.

Each job processes the available records and returns the table. Rerunning with the same ``out_dir``
resumes where the last run stopped. Use ``View.start`` to update the same table continuously.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.payloads import payload_checksum
from logflow.jobs.common import resolve_output_dir
from logflow.model import RECORD_ID_COLS
from logflow.operators.records import filter_topics
from logflow.sources.data_folder import read_table, stream_table
from logflow.sources.offset_store import OffsetStore, is_offset_store
from logflow.sources.tables import table_path
from logflow.streaming.counting_views import (
    CommandReplies,
    HourlyVolume,
    KeySessions,
    UniqueMessages,
)
from logflow.streaming.enrichment import EnrichedReadings
from logflow.streaming.latest_views import LagMonitor, LatestByKey
from logflow.streaming.routing import TopicRouter


def stream_route_by_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route records to a directory per known topic or to quarantine, and return their totals."""
    load_settings = partial(read_table, spark, data_dir, "topic_settings")
    router = TopicRouter(
        spark, resolve_output_dir(spark, out_dir, "route_by_topic"), load_settings
    )
    return (
        router.catch_up(_read_log_stream(spark, data_dir))
        .groupBy("topic", "destination")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("partition_id").alias("partitions"),
            F.sum(payload_checksum()).alias("checksum"),
        )
    )


def stream_latest_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = "device.state",
) -> DataFrame:
    """Maintain each device's current state by applying upserts and deletes from a keyed topic."""
    view = LatestByKey(spark, resolve_output_dir(spark, out_dir, "latest_by_key"))
    return view.catch_up(filter_topics(_read_log_stream(spark, data_dir), [topic]))


def stream_drop_producer_retries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages that a producer resent under new offsets."""
    view = UniqueMessages(
        spark, resolve_output_dir(spark, out_dir, "drop_producer_retries")
    )
    return view.catch_up(_read_log_stream(spark, data_dir)).select(
        *RECORD_ID_COLS, "copies"
    )


def stream_window_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each topic's records and late arrivals in hourly event-time windows."""
    view = HourlyVolume(spark, resolve_output_dir(spark, out_dir, "window_volume"))
    return view.catch_up(_read_log_stream(spark, data_dir))


def stream_key_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = "gateway.access",
) -> DataFrame:
    """Sessionize each key's records with a 30-minute inactivity gap."""
    view = KeySessions(spark, resolve_output_dir(spark, out_dir, "key_sessions"))
    return view.catch_up(filter_topics(_read_log_stream(spark, data_dir), [topic]))


def stream_match_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    command_topic: str = "device.commands",
    reply_topic: str = "device.replies",
) -> DataFrame:
    """Join each command to its replies within the next ten minutes, keeping unmatched commands."""
    out = resolve_output_dir(spark, out_dir, "match_replies")
    view = CommandReplies(spark, out, command_topic, reply_topic)
    return view.catch_up(_read_log_stream(spark, data_dir)).drop(
        "msg_key", "appended_at"
    )


def stream_lag_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of consumer lag per group and topic from the offset commits."""
    load_bounds = partial(read_table, spark, data_dir, "partition_bounds")
    monitor = LagMonitor(
        spark, resolve_output_dir(spark, out_dir, "lag_monitor"), load_bounds
    )
    commits_path = table_path(data_dir, "offset_commits")
    if is_offset_store(spark, commits_path):
        return monitor.poll(OffsetStore(spark, commits_path))
    return monitor.catch_up(stream_table(spark, data_dir, "offset_commits"))


def stream_enrich_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reading_topic: str = "meter.readings",
    state_topic: str = "device.state",
) -> DataFrame:
    """As-of join each reading to its device's state. Late state updates correct earlier results."""
    out = resolve_output_dir(spark, out_dir, "enrich_as_of")
    view = EnrichedReadings(spark, out, reading_topic, state_topic)
    readings = view.catch_up(_read_log_stream(spark, data_dir))
    return readings.select("partition_id", "msg_offset", "status", "state_at", "state")


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_records")
