"""Per-key event correlation over time: sessionization and command/reply matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.times import (
    interval_index,
    to_micros,
    micros_between,
    add_duration,
)
from logflow.plans.ordered import (
    running_min,
    with_running_aggregates,
    running_sum,
    time_blocks,
)


def build_partial_sessions(records: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each key's records into ``gap``-wide time buckets, which never span sessions.

    This limits skew: even a hot key produces at most one row per bucket.
    """
    return (
        records.groupBy("key_text", interval_index("appended_at", gap).alias("slot"))
        .agg(
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
            F.count("*").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .drop("slot")
    )


def with_session_start(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start`` to partial or existing sessions. Rows at most ``gap`` apart share it."""
    key_window = Window.partitionBy("key_text").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("reach").isNull() | (
        micros_between("reach", "first_at") > to_micros(gap)
    )
    return (
        partial_sessions.withColumn("reach", max_previous_end)
        .withColumn(
            "session_start",
            F.max(F.when(is_new_session, F.col("first_at"))).over(key_window),
        )
        .drop("reach")
    )


def match_replies(
    commands: DataFrame, replies: DataFrame, timeout: timedelta
) -> DataFrame:
    """Add each command's count of same-key ``replies`` within ``timeout`` and first ``replied_at``.

    To avoid a pairwise join, this builds a per-key timeline with a reverse cumulative reply count.
    Each command takes the difference between the counts at the start and end of its timeout window.
    """
    window_end = add_duration("appended_at", timeout + timedelta.resolution)
    endpoints = commands.select(
        "*", F.posexplode(F.array("appended_at", window_end)).alias("end", "at")
    )
    reply_events = replies.select(
        "msg_key", F.col("appended_at").alias("at"), F.lit(1).alias("here")
    )
    counts_by_time = (
        reply_events.unionByName(
            endpoints.select("msg_key", "at", F.lit(0).alias("here"))
        )
        .groupBy("msg_key", "at")
        .agg(F.sum("here").alias("here"))
    )
    reply_time = F.when(F.col("here") > 0, F.col("at"))
    timeline = with_running_aggregates(
        counts_by_time,
        ["msg_key"],
        ["at"],
        time_blocks("at", timeout),
        later=running_sum("here", after=True),
        next_at=running_min(reply_time, after=True),
    )
    is_window_start = F.col("end") == 0
    remaining_replies = F.col("here") + F.col("later")
    reply_count = F.sum(
        F.when(is_window_start, remaining_replies).otherwise(-remaining_replies)
    )
    first_reply_at = F.min(F.when(is_window_start, F.coalesce(reply_time, "next_at")))
    return (
        endpoints.join(timeline, ["msg_key", "at"])
        .groupBy(*commands.columns)
        .agg(
            reply_count.alias("replies"),
            F.when(reply_count > 0, first_reply_at).alias("replied_at"),
        )
    )
