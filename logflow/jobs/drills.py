"""Recovery drills that simulate a stop, crash or sink failure on a consumer group's real backlog.

Each drill commits to a separate offset store seeded from the production offsets, so the real group
is unaffected. Each restart reopens that store and carries over no other state from the prior run.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero
from logflow.functions.payloads import message_text
from logflow.functions.times import utc_datetime
from logflow.jobs.common import (
    BILLING_SCOPE,
    BILLING_TOPICS,
    open_store,
    resolve_output_dir,
)
from logflow.model import RECORD_ID_COLS, PARTITION_COLS, Scope
from logflow.sources.data_folder import read_table
from logflow.sources.logs import ParquetLog
from logflow.sources.offset_store import OffsetStore
from logflow.sources.record_table import APPEND_DAY_COL, RecordTable
from logflow.sources.sinks import read_output
from logflow.sources.tables import MESSAGES_SCHEMA, table_path
from logflow.streaming.consumer import Consumer, BatchHandler, resolve_resume_offsets
from logflow.streaming.handlers import make_parquet_writer


class InjectedFailure(Exception):
    """Raised by a drill to simulate a failure."""


class CrashingStore(OffsetStore):
    """An offset store that allows ``saves`` commits, then raises before writing the next one."""

    def __init__(self, spark: SparkSession, path: str, history: str | None, saves: int):
        super().__init__(spark, path, history)
        self._saves_left = saves

    def save(
        self, scope: Scope, ranges: DataFrame, unseen: DataFrame | None = None
    ) -> None:
        if self._saves_left == 0:
            raise InjectedFailure("crash between output and save")
        self._saves_left -= 1
        super().save(scope, ranges, unseen)


@dataclass(frozen=True)
class _FailureDrill:
    spark: SparkSession
    data_dir: str
    out: str
    scope: Scope
    topics: Sequence[str]

    @property
    def source(self) -> ParquetLog:
        return ParquetLog.in_folder(self.spark, self.data_dir)

    def store(self) -> OffsetStore:
        return open_store(self.spark, self.data_dir, self.out)

    def crashing_store(self, saves: int) -> OffsetStore:
        history = table_path(self.data_dir, "offset_commits")
        return CrashingStore(self.spark, self.store().parts.path, history, saves)

    def saved(self, col_name: str) -> DataFrame:
        return (
            self.store()
            .saved(self.scope)
            .withColumnRenamed("committed_offset", col_name)
        )

    def starts(self) -> DataFrame:
        return resolve_resume_offsets(
            self.source, self.store(), self.scope, self.topics
        )

    def run(
        self,
        handler: BatchHandler,
        store: OffsetStore | None = None,
        starts: DataFrame | None = None,
    ) -> Consumer:
        starts = self.starts() if starts is None else starts
        store = store or self.store()
        return Consumer(
            self.source, store, self.scope, starts, handler, f"{self.out}/runs"
        )

    def output(self, run_no: int) -> BatchHandler:
        columns = [F.lit(run_no).alias("run_no"), *RECORD_ID_COLS, message_text()]
        return make_parquet_writer(f"{self.out}/records", columns)

    def delivered(self) -> DataFrame:
        return read_output(
            self.spark, f"{self.out}/records", f"run_no INT, {MESSAGES_SCHEMA}"
        )


def consume_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    stop_at: datetime = utc_datetime(2025, 3, 12),
) -> DataFrame:
    """Stop the consumer at append time ``stop_at``, restart it, and return each run's records."""
    drill = _FailureDrill(
        spark, data_dir, resolve_output_dir(spark, out_dir, "stop_drill"), scope, topics
    )
    drill.run(drill.output(1)).catch_up(_before(stop_at))
    drill.run(drill.output(2)).catch_up()
    return drill.delivered()


def consume_replay_after_crash(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    saved_until: datetime = utc_datetime(2025, 3, 10),
    crash_at: datetime = utc_datetime(2025, 3, 12),
) -> DataFrame:
    """Crash between a batch's write and its commit, restart, and count deliveries per record."""
    drill = _FailureDrill(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "crash_drill"),
        scope,
        topics,
    )
    crashing_consumer = drill.run(drill.output(1), drill.crashing_store(saves=1))
    with suppress(InjectedFailure):
        crashing_consumer.catch_up(
            _before(saved_until), ~_before(saved_until) & _before(crash_at)
        )
    drill.run(drill.output(2)).catch_up()
    return (
        drill.delivered()
        .groupBy(*RECORD_ID_COLS)
        .agg(F.count("*").cast("int").alias("deliveries"))
    )


def consume_failed_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    outage_at: datetime = utc_datetime(2025, 3, 11),
) -> DataFrame:
    """Fail the sink at ``outage_at`` so the run stops with no further commits, then restart."""
    drill = _FailureDrill(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "outage_drill"),
        scope,
        topics,
    )
    write_batch = drill.output(1)

    def write_until_outage(records: DataFrame, ranges: DataFrame) -> None:
        if not records.filter(~_before(outage_at)).isEmpty():
            raise InjectedFailure("the output is unavailable")
        write_batch(records, ranges)

    with suppress(InjectedFailure):
        drill.run(write_until_outage).catch_up(_before(outage_at), ~_before(outage_at))
    restarted_consumer = drill.run(drill.output(2))
    restarted_consumer.catch_up()
    return (
        restarted_consumer.summary()
        .join(drill.saved("saved_at_end"), PARTITION_COLS)
        .select(
            *PARTITION_COLS,
            F.col("committed_offset").alias("saved_after_failure"),
            F.col("delivered").alias("delivered_after_restart"),
            "saved_at_end",
        )
    )


def consume_added_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    started_at: datetime = utc_datetime(2025, 3, 9),
) -> DataFrame:
    """Run with only the partitions known at ``started_at``, then restart to discover new ones."""
    drill = _FailureDrill(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "partition_drill"),
        scope,
        topics,
    )
    polls = read_table(spark, data_dir, "offset_polls")
    known_partitions = (
        polls.filter(F.col("polled_at") < F.lit(started_at))
        .select(*PARTITION_COLS)
        .distinct()
    )
    first_consumer = drill.run(
        drill.output(1),
        starts=drill.starts().join(known_partitions, PARTITION_COLS, "left_semi"),
    )
    first_consumer.catch_up(_within_bounds())
    second_consumer = drill.run(drill.output(2))
    second_consumer.catch_up(_within_bounds())
    first_run_counts = first_consumer.summary().select(
        *PARTITION_COLS, F.col("delivered").alias("first_run")
    )
    return (
        second_consumer.summary()
        .join(first_run_counts, PARTITION_COLS, "left")
        .select(
            *PARTITION_COLS,
            F.col("first_run").isNotNull().alias("known_at_first"),
            or_zero("first_run").alias("first_run"),
            F.col("delivered").alias("second_run"),
        )
    )


def stream_exactly_once_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Merge a group's records into a table exactly once, despite a crash before an offset commit.

    The restart uses the first run's committed offsets without clamping them. They can exceed the
    partition bounds fetched before that run, and rewinding them would only replay more records.
    """
    drill = _FailureDrill(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "exactly_once"),
        scope,
        topics,
    )
    table = RecordTable(spark, f"{drill.out}/table", [APPEND_DAY_COL])

    def merge_batch(records: DataFrame, ranges: DataFrame) -> None:
        table.merge(records)

    crashing_consumer = drill.run(merge_batch, drill.crashing_store(saves=1))
    with suppress(InjectedFailure):
        crashing_consumer.catch_up(_within_bounds(), ~_within_bounds())
    resume_offsets = drill.saved("start_offset").join(
        crashing_consumer.starts, PARTITION_COLS, "left_semi"
    )
    drill.run(merge_batch, starts=resume_offsets).catch_up()
    return table.read().select(*RECORD_ID_COLS, "appended_at", message_text())


def _before(moment: datetime) -> Column:
    return F.col("appended_at") < F.lit(moment)


def _within_bounds() -> Column:
    return F.col("msg_offset") < F.col("latest_offset")
