"""Views that count records: hourly volume, resent messages, sessions and replies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero, sums
from logflow.functions.payloads import key_text, payload_bytes
from logflow.functions.times import (
    HOUR,
    MINUTE,
    interval_start,
    to_micros,
    micros_between,
    add_duration,
)
from logflow.model import RECORD_ID_COLS, PARTITION_COLS
from logflow.operators.activity import (
    match_replies,
    build_partial_sessions,
    with_session_start,
)
from logflow.operators.records import (
    any_interval_matches,
    epoch_hour,
    build_hour_filter,
    filter_topics,
    get_time_intervals,
)
from logflow.sources.state import DELETED_COL, StateTable
from logflow.sources.tables import LOG_SCHEMA
from logflow.streaming.ledger import LEDGER
from logflow.streaming.views import Changes, CountingView


class HourlyVolume(CountingView):
    """Record, byte and late-record counts per topic and event-time hour."""

    VOLUME = StateTable(
        "volume",
        "topic STRING, window_start TIMESTAMP, records BIGINT, payload_bytes BIGINT,"
        " late_records BIGINT",
        ("topic", "window_start"),
    )
    tables = (VOLUME, LEDGER)

    def __init__(
        self, spark: SparkSession, path: str, late_after: timedelta = 10 * MINUTE
    ):
        super().__init__(spark, path)
        self._late_after = late_after

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *RECORD_ID_COLS, "created_at", "appended_at", payload_bytes()
        )

    def changes(self, records: DataFrame) -> Changes:
        window_start = interval_start(
            F.coalesce("created_at", "appended_at"), HOUR
        ).alias("window_start")
        is_late = micros_between("created_at", "appended_at") > to_micros(
            self._late_after
        )
        counts = records.groupBy("topic", window_start).agg(
            F.count("*").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.count_if(is_late).alias("late_records"),
        )
        agg_exprs = sums("records", "payload_bytes", "late_records")
        return {self.VOLUME: self.state.add_to(self.VOLUME, counts, *agg_exprs)}


class UniqueMessages(CountingView):
    """Deduplicated messages: the first record of each, with the number of ``copies`` produced.

    Duplicates share a partition, creation time, key and value. Without a creation time, a resend
    is indistinguishable from a new message, so the offset becomes part of the deduplication key.
    """

    MESSAGES = StateTable(
        "messages",
        f"{LOG_SCHEMA}, own_offset BIGINT, copies BIGINT, hour BIGINT",
        (*PARTITION_COLS, "hour", "created_at", "msg_key", "msg_value", "own_offset"),
        layout="hour",
    )
    tables = (MESSAGES, LEDGER)

    def changes(self, records: DataFrame) -> Changes:
        created_at = F.col("created_at")
        agg_exprs = [
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("appended_at", "msg_offset").alias("appended_at"),
            *sums("copies"),
        ]
        messages = (
            records.withColumn(
                "own_offset", F.when(created_at.isNull(), F.col("msg_offset"))
            )
            .withColumns({"copies": F.lit(1), "hour": epoch_hour("created_at")})
            .groupBy(*self.MESSAGES.keys)
            .agg(*agg_exprs)
        )
        if self.state.is_empty:
            return {self.MESSAGES: messages}
        hour_filter = build_hour_filter(records, "created_at")
        return {
            self.MESSAGES: self.state.add_to(
                self.MESSAGES, messages, *agg_exprs, where=hour_filter
            )
        }


class KeySessions(CountingView):
    """Activity sessions per key, including open ones. A late record can merge two sessions."""

    SESSIONS = StateTable(
        "sessions",
        "key_text STRING, first_at TIMESTAMP, last_at TIMESTAMP, records BIGINT,"
        " payload_bytes BIGINT",
        ("key_text", "first_at"),
        layout="last_at",
    )
    tables = (SESSIONS, LEDGER)

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 30 * MINUTE):
        super().__init__(spark, path)
        self._gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        keyed_records = stream.filter(F.col("msg_key").isNotNull())
        return keyed_records.select(
            *RECORD_ID_COLS, key_text(), "appended_at", payload_bytes()
        )

    def changes(self, records: DataFrame) -> Changes:
        partial_sessions = build_partial_sessions(records, self._gap).withColumn(
            "new", F.lit(True)
        )
        if not self.state.is_empty:
            partial_sessions = partial_sessions.unionByName(
                self._within_reach(records).withColumn("new", F.lit(False))
            )
        sessionized = with_session_start(partial_sessions, self._gap)
        upserts = (
            sessionized.groupBy("key_text", F.col("session_start").alias("first_at"))
            .agg(
                F.max("last_at").alias("last_at"),
                *sums("records", "payload_bytes"),
                F.bool_or("new").alias("new"),
            )
            .filter("new")
        )
        deletes = sessionized.filter(
            ~F.col("new") & (F.col("first_at") > F.col("session_start"))
        )
        changed_sessions = upserts.unionByName(deletes.drop("session_start"))
        return {self.SESSIONS: changed_sessions.withColumn(DELETED_COL, ~F.col("new"))}

    def _within_reach(self, records: DataFrame) -> DataFrame:
        def is_within_gap(start: Column, end: Column) -> Column:
            meets_lower_bound = F.col("last_at") >= add_duration(start, -self._gap)
            return meets_lower_bound & (
                F.col("first_at") <= add_duration(end, self._gap)
            )

        time_filter = any_interval_matches(
            get_time_intervals(records, "appended_at"), is_within_gap
        )
        return self.state.read(
            self.SESSIONS, time_filter, among=records.select("key_text")
        )


class CommandReplies(CountingView):
    """Commands matched to their replies within a timeout, regardless of arrival order."""

    _RECORD = (
        "partition_id BIGINT, msg_offset BIGINT, msg_key BINARY, appended_at TIMESTAMP"
    )
    _ID = ("partition_id", "msg_offset")
    COMMANDS = StateTable(
        "commands",
        f"{_RECORD}, replies BIGINT, replied_at TIMESTAMP",
        _ID,
        layout="appended_at",
    )
    REPLIES = StateTable("replies", _RECORD, _ID, layout="appended_at")
    tables = (COMMANDS, REPLIES, LEDGER)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        command_topic: str,
        reply_topic: str,
        timeout: timedelta = 10 * MINUTE,
    ):
        super().__init__(spark, path)
        self._command_topic = command_topic
        self._reply_topic = reply_topic
        self._wait = timeout

    def prepare(self, stream: DataFrame) -> DataFrame:
        commands_and_replies = filter_topics(
            stream, [self._command_topic, self._reply_topic]
        )
        return commands_and_replies.select(*RECORD_ID_COLS, "msg_key", "appended_at")

    def changes(self, records: DataFrame) -> Changes:
        has_key = or_zero(F.octet_length("msg_key")) > 0
        commands = filter_topics(records, [self._command_topic]).drop("topic")
        replies = (
            filter_topics(records, [self._reply_topic]).filter(has_key).drop("topic")
        )
        candidate_commands = commands.filter(has_key)
        candidate_replies = replies
        if not self.state.is_empty:
            appended_at = F.col("appended_at")
            timeout = self._wait
            intervals = get_time_intervals(records, "appended_at")
            command_filter = any_interval_matches(
                intervals,
                lambda start, end: appended_at.between(
                    add_duration(start, -timeout), end
                ),
            )
            reply_filter = any_interval_matches(
                intervals,
                lambda start, end: appended_at.between(
                    add_duration(start, -timeout), add_duration(end, timeout)
                ),
            )
            stored_commands = self.state.read(
                self.COMMANDS, command_filter, among=replies.select("msg_key")
            )
            candidate_commands = candidate_commands.unionByName(
                stored_commands.select(*commands.columns)
            )
            stored_replies = self.state.read(
                self.REPLIES, reply_filter, among=records.select("msg_key")
            )
            candidate_replies = candidate_replies.unionByName(stored_replies)
        keyless_commands = commands.filter(~has_key).withColumn("replies", F.lit(0))
        matched = match_replies(candidate_commands, candidate_replies, self._wait)
        return {
            self.COMMANDS: matched.unionByName(
                keyless_commands, allowMissingColumns=True
            ),
            self.REPLIES: replies,
        }
