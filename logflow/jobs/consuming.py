"""Consumer jobs. Each job processes the records currently available in the log, then returns."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import count, islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero
from logflow.functions.payloads import (
    payload_checksum,
    message_text,
    format_record_line,
)
from logflow.functions.times import utc_datetime, utc_date
from logflow.jobs.common import (
    BILLING_SCOPE,
    BILLING_TOPICS,
    NAMESPACE,
    get_group_start_offsets,
    open_store,
    resolve_output_dir,
)
from logflow.model import (
    RECORD_ID_COLS,
    ENTRY_COLS,
    PARTITION_COLS,
    PARTITION_SCHEMA,
    Scope,
)
from logflow.operators.commits import validate_seek_requests
from logflow.operators.records import (
    addressed_messages,
    build_offset_bitmaps,
    bitmap_record_count,
)
from logflow.operators.seek import read_pending_records
from logflow.operators.starts import (
    resolve_start_offsets,
    reset_uncommitted_to_earliest,
)
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import with_running_aggregates, running_sum
from logflow.plans.workspace import materialize
from logflow.sources.data_folder import read_table, read_pruned_log
from logflow.sources.files import Location
from logflow.sources.logs import ParquetLog
from logflow.sources.offset_store import DEFAULT_SHARDS, OffsetStore
from logflow.sources.record_table import APPEND_DAY_COL
from logflow.sources.sinks import create_append_writer, read_output, write_report
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import LOG_SCHEMA, MESSAGES_SCHEMA, table_path
from logflow.streaming.consumer import Consumer, resolve_resume_offsets
from logflow.streaming.drain import drain
from logflow.streaming.handlers import (
    PartitionTotals,
    chain_handlers,
    make_text_writer,
    parse_readings,
    make_parquet_writer,
)
from logflow.streaming.report import RunReport, parse_report
from logflow.streaming.settings import JobSettings

logger = logging.getLogger(__name__)

FIRST_LOAD_SCOPE = Scope("first-load", NAMESPACE)
READINGS = Scope("readings-table", NAMESPACE)
# Three applications that share a consumer group ID.
BILLING_SCOPES = (
    BILLING_SCOPE,
    Scope("billing", "staging"),
    Scope("billing", NAMESPACE, "/replay/offsets"),
)
_LINES_PER_FILE = 100_000


def consume_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Resume a consumer group, write each new record as a line, and commit after every batch.

    Messages can contain newlines, so the text output cannot be parsed back into records. The
    lines are therefore also written to a Parquet table, which the job returns.
    """
    settings = _build_settings(
        data_dir, resolve_output_dir(spark, out_dir, "consume_topics"), scope, topics
    )
    records_path = f"{settings.output}/records"
    parquet_writer = make_parquet_writer(records_path, ["topic", format_record_line()])
    settings.consumer(
        spark, chain_handlers(make_text_writer(settings.lines_dir), parquet_writer)
    ).catch_up()
    return read_output(spark, records_path, "topic STRING, line STRING")


def consume_with_offset_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Consume and report each partition's bounds, start offset, and commits before and after."""
    settings = _build_settings(
        data_dir, resolve_output_dir(spark, out_dir, "offset_report_run"), scope, topics
    )
    consumer = settings.consumer(spark)
    logger.info("offsets before reading are in %s/starts", consumer.run_dir)
    consumer.catch_up()
    return _summarize_run(consumer, settings.open_store(spark), scope).select(
        *PARTITION_COLS,
        "earliest_offset",
        "latest_offset",
        F.col("committed_offset").alias("saved_before"),
        "start_offset",
        "delivered",
        "saved_after",
    )


def consume_printed_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    second_batch_from: datetime = utc_datetime(2025, 3, 12),
) -> DataFrame:
    """Consume in two batches, write the consumer's run report to text files, and parse it back."""
    settings = _build_settings(
        data_dir, resolve_output_dir(spark, out_dir, "printed_report"), scope, topics
    )
    report_dir = f"{settings.output}/report-{time.time_ns()}"
    file_numbers = count()

    def write_report_lines(lines: Iterable[str]) -> None:
        while chunk := "".join(f"{line}\n" for line in islice(lines, _LINES_PER_FILE)):
            Location(spark, f"{report_dir}/{next(file_numbers):06d}.txt").write(
                chunk.encode()
            )

    in_first_batch = F.col("appended_at") < F.lit(second_batch_from)
    settings.consumer(spark, report=RunReport(write_report_lines)).catch_up(
        in_first_batch, ~in_first_batch
    )
    return parse_report(spark.read.text(report_dir))


def consume_from_start_position(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    positions: Sequence[str] = ("smallest", "largest", "given"),
) -> DataFrame:
    """Run the consumer once per start position, using a separate offset store for each run."""
    out = resolve_output_dir(spark, out_dir, "start_positions")

    def consume_from(position: str) -> DataFrame:
        settings = replace(
            _build_settings(data_dir, f"{out}/{position}", scope, topics),
            start_at=position,
            seek_requests=table_path(data_dir, "seek_requests"),
        )
        totals = PartitionTotals(spark, f"{settings.output}/totals")
        consumer = settings.consumer(
            spark, chain_handlers(make_text_writer(settings.lines_dir), totals)
        )
        consumer.catch_up()
        checksums = totals.read().select(*PARTITION_COLS, "checksum")
        summary = _summarize_run(consumer, settings.open_store(spark), scope)
        return summary.join(checksums, PARTITION_COLS, "left").select(
            F.lit(position).alias("start_mode"),
            *PARTITION_COLS,
            "start_offset",
            "delivered",
            or_zero("checksum").alias("checksum"),
            "saved_after",
        )

    return _run_parallel_and_union(
        spark, consume_from, [(position,) for position in positions]
    )


def consume_in_offset_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    batch_limit: int = 1_000_000,
    min_batches: int = 3,
) -> DataFrame:
    """Deliver a backlog in offset order, stop after the first batch, and restart for the rest.

    Returns each record with ``delivery_no``, its 1-based delivery order within its partition.
    """
    start_offsets = get_group_start_offsets(spark, data_dir, scope, topics)
    pending_bitmaps = build_offset_bitmaps(
        read_pending_records(
            read_pruned_log(spark, data_dir, start_offsets), start_offsets
        )
    )
    backlog_count = pending_bitmaps.agg(or_zero(bitmap_record_count())).first()[0]
    settings = replace(
        _build_settings(
            data_dir, resolve_output_dir(spark, out_dir, "offset_order"), scope, topics
        ),
        batch_limit=max(min(batch_limit, -(-backlog_count // min_batches)), 1),
        in_order=True,
    )
    records_path = f"{settings.output}/records-{time.time_ns()}"
    batch_numbers = count()

    def write_with_sequence_id(records: DataFrame, ranges: DataFrame) -> None:
        batch_no = F.lit(next(batch_numbers))
        sequence_id = F.monotonically_increasing_id()
        columns = [
            *RECORD_ID_COLS,
            message_text(),
            batch_no.alias("batch"),
            sequence_id.alias("turn"),
        ]
        make_parquet_writer(records_path, columns)(records, ranges)

    within_bounds = F.col("msg_offset") < F.col("latest_offset")
    first_consumer = settings.consumer(
        spark, chain_handlers(write_with_sequence_id, lambda *_: first_consumer.stop())
    )
    first_consumer.catch_up(within_bounds)
    settings.consumer(spark, write_with_sequence_id).catch_up(within_bounds)
    delivered = read_output(
        spark, records_path, f"{MESSAGES_SCHEMA}, batch INT, turn BIGINT"
    )
    ranked = with_running_aggregates(
        delivered,
        PARTITION_COLS,
        ["turn"],
        [F.col("batch")],
        earlier=running_sum(F.lit(1)),
    )
    return ranked.select(
        *RECORD_ID_COLS, (F.col("earlier") + 1).alias("delivery_no"), "message"
    )


def consume_indexed_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    indexed_until: datetime = utc_datetime(2025, 3, 13),
    batches_per_archive: int = 16,
) -> DataFrame:
    """Resume a group on a partially indexed log archive, without brokers, in size-limited batches.

    The first run stops after one batch. The newer files are then indexed, and a second run resumes
    from the committed offsets. Returns the offset range, record count and checksum per batch and
    partition.
    """
    out = resolve_output_dir(spark, out_dir, "indexed_archive")
    archive = f"{out}/archive-{time.time_ns()}"
    records_path = f"{out}/records-{time.time_ns()}"
    log = read_table(spark, data_dir, "log_records")
    index = SpanIndex(spark, archive)
    is_before_cutoff = F.col("appended_at") < F.lit(indexed_until)
    _append_partitioned_by_day(log.filter(is_before_cutoff), archive)
    index.update()
    _append_partitioned_by_day(log.filter(~is_before_cutoff), archive)
    record_count = (
        build_offset_bitmaps(log).agg(or_zero(bitmap_record_count())).first()[0]
    )
    batch_limit = max(-(-record_count // batches_per_archive), 1)
    settings = _build_settings(data_dir, out, scope, topics)
    settings = replace(settings, log=archive, bounds=None, batch_limit=batch_limit)
    batch_numbers = count(1)

    def write_batch(records: DataFrame, ranges: DataFrame) -> None:
        make_parquet_writer(
            records_path, ["*", F.lit(next(batch_numbers)).alias("batch_no")]
        )(records, ranges)

    def write_and_stop(records: DataFrame, ranges: DataFrame) -> None:
        write_batch(records, ranges)
        first_consumer.stop()

    first_consumer = settings.consumer(spark, write_and_stop)
    first_consumer.catch_up()
    index.update()
    second_consumer = settings.consumer(spark, write_batch)
    second_consumer.catch_up()
    ranges = first_consumer.ranges().union(
        second_consumer.ranges().withColumn("batch_no", F.col("batch_no") + 1)
    )
    key_cols = ["batch_no", *PARTITION_COLS]
    return (
        read_output(spark, records_path, f"{LOG_SCHEMA}, batch_no INT")
        .groupBy(*key_cols)
        .agg(F.count("*").alias("records"), F.sum(payload_checksum()).alias("checksum"))
        .join(ranges.drop("records"), key_cols)
        .select(*key_cols, "from_offset", "until_offset", "records", "checksum")
    )


def consume_late_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    restarts_at: Sequence[datetime] = (
        utc_datetime(2025, 3, 10),
        utc_datetime(2025, 3, 13),
    ),
) -> DataFrame:
    """Consume records by creation time, out of offset order, without data loss across restarts.

    Each run sees the retained records created before its cutoff; the last run sees all of them.
    Returns the delivered and late record counts, committed offset and offset gaps per run and
    partition.
    """
    out = resolve_output_dir(spark, out_dir, "late_records")
    settings = replace(_build_settings(data_dir, out, scope, topics), late_records=True)
    records_path = f"{out}/records-{time.time_ns()}"
    run_offsets = []
    arrival_filters = [
        *(F.col("created_at") < F.lit(cutoff) for cutoff in restarts_at),
        F.lit(True),
    ]
    for run_no, has_arrived in enumerate(arrival_filters, 1):
        run_no_col = F.lit(run_no).alias("run_no")
        consumer = settings.consumer(
            spark,
            make_parquet_writer(
                records_path, [run_no_col, *RECORD_ID_COLS, message_text()]
            ),
        )
        consumer.catch_up(has_arrived & (F.col("msg_offset") < F.col("latest_offset")))
        store = settings.open_store(spark)
        gaps = (
            store.unseen(scope)
            .groupBy(*PARTITION_COLS)
            .agg(
                F.sum(F.col("unseen_until") - F.col("unseen_from")).alias(
                    "unseen_offsets"
                ),
                F.count("*").alias("unseen_ranges"),
            )
        )
        committed = store.saved(scope).withColumnRenamed(
            "committed_offset", "saved_offset"
        )
        start_offsets = consumer.starts.select(
            run_no_col, *PARTITION_COLS, "start_offset"
        )
        run_offsets.append(
            start_offsets.join(committed, PARTITION_COLS).join(
                gaps, PARTITION_COLS, "left"
            )
        )
    key_cols = ["run_no", *PARTITION_COLS]
    run_offsets = materialize(reduce(lambda a, b: a.union(b), run_offsets))
    delivered = join_lookup(
        read_output(spark, records_path, f"run_no INT, {MESSAGES_SCHEMA}"),
        run_offsets,
        key_cols,
    )
    is_late = F.col("msg_offset") < F.col("start_offset")
    totals = delivered.groupBy(*key_cols).agg(
        F.count("*").alias("delivered"), F.count_if(is_late).alias("late")
    )
    return (
        run_offsets.join(totals.select(*PARTITION_COLS), PARTITION_COLS, "left_semi")
        .join(totals, key_cols, "left")
        .select(
            *key_cols,
            "delivered",
            "late",
            "saved_offset",
            "unseen_offsets",
            "unseen_ranges",
        )
        .fillna(0)
    )


def consume_new_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FIRST_LOAD_SCOPE,
) -> DataFrame:
    """Consume all retained records of every topic for a new group with no offset store yet."""
    out = resolve_output_dir(spark, out_dir, "consume_new_group")
    source = ParquetLog.in_folder(spark, data_dir)
    store = OffsetStore(spark, f"{out}/store")
    start_offsets = reset_uncommitted_to_earliest(
        resolve_resume_offsets(source, store, scope, topics=None)
    )
    consumer = Consumer(
        source,
        store,
        scope,
        start_offsets,
        make_text_writer(f"{out}/lines"),
        f"{out}/runs",
    )
    consumer.catch_up()
    return _summarize_run(consumer, store, scope).select(
        *PARTITION_COLS,
        "delivered",
        "payload_bytes",
        F.col("saved_after").alias("saved_offset"),
    )


def consume_from_explicit_offsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
) -> DataFrame:
    """Consume only the partitions named in seek requests, starting at the requested offsets.

    Invalid requests are written to ``rejected`` with the reason.
    """
    out = resolve_output_dir(spark, out_dir, "consume_from_explicit_offsets")
    source = ParquetLog.in_folder(spark, data_dir)
    store = open_store(spark, data_dir, out)
    requests = scope.select(read_table(spark, data_dir, "seek_requests"))
    validated = validate_seek_requests(requests, source.bounds(None))
    is_accepted = F.col("outcome") == "applied"
    write_report(validated.filter(~is_accepted), f"{out}/rejected")
    start_offset_col = F.col("target_offset").alias("start_offset")
    start_offsets = validated.filter(is_accepted).select(
        *PARTITION_COLS, start_offset_col
    )
    handler = make_parquet_writer(f"{out}/records")
    Consumer(
        source, store, scope, start_offsets, handler, f"{out}/runs", addressed_messages
    ).catch_up()
    return read_output(spark, f"{out}/records", MESSAGES_SCHEMA)


def consume_isolated_scopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scopes: Sequence[Scope] = BILLING_SCOPES,
    topics: Sequence[str] = ("meter.readings", "gateway.access"),
) -> DataFrame:
    """Run several applications concurrently on one log and store, each with its own offsets."""
    out = resolve_output_dir(spark, out_dir, "consume_isolated_scopes")
    source = ParquetLog.in_folder(spark, data_dir)

    def consume_scope(app_index: int, scope: Scope) -> DataFrame:
        store = open_store(spark, data_dir, out, shards=DEFAULT_SHARDS)
        app_dir = f"{out}/application-{app_index}"
        start_offsets = resolve_resume_offsets(source, store, scope, topics)
        consumer = Consumer(
            source,
            store,
            scope,
            start_offsets,
            make_text_writer(f"{app_dir}/lines"),
            app_dir,
        )
        consumer.catch_up()
        return scope.label(consumer.summary())

    summaries = _run_parallel_and_union(spark, consume_scope, list(enumerate(scopes)))
    committed = open_store(spark, data_dir, out).current()
    committed = committed.select(
        *ENTRY_COLS, F.col("committed_offset").alias("saved_after")
    )
    return summaries.join(committed, ENTRY_COLS).select(
        "namespace",
        "root_path",
        *PARTITION_COLS,
        "start_offset",
        "delivered",
        "saved_after",
    )


def map_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = READINGS,
    topic: str = "meter.readings",
) -> DataFrame:
    """Parse all archived meter readings into typed rows and quarantine malformed records.

    Committed offsets also advance past quarantined records, so one bad record cannot block a
    partition.
    """
    out = resolve_output_dir(spark, out_dir, "map_messages")
    source = ParquetLog(spark, table_path(data_dir, "log_records"))
    store = OffsetStore(spark, f"{out}/store")
    start_offsets = reset_uncommitted_to_earliest(
        resolve_start_offsets(source.bounds([topic]), store.saved(scope))
    )
    is_valid = F.col("valid")
    handler = chain_handlers(
        make_parquet_writer(
            f"{out}/readings",
            [*RECORD_ID_COLS, "valid", "device", "wh"],
            where=is_valid,
        ),
        make_parquet_writer(f"{out}/quarantine", where=~is_valid),
    )
    Consumer(
        source, store, scope, start_offsets, handler, f"{out}/runs", parse_readings
    ).catch_up()
    schema = f"{PARTITION_SCHEMA}, msg_offset BIGINT, valid BOOLEAN, device STRING, wh BIGINT"
    readings = read_output(spark, f"{out}/readings", schema)
    return readings.unionByName(read_output(spark, f"{out}/quarantine", schema))


def batch_handler(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
) -> DataFrame:
    """Consume with a custom batch handler that tracks totals and a checksum per partition."""
    settings = _build_settings(
        data_dir, resolve_output_dir(spark, out_dir, "batch_handler"), scope, topics
    )
    totals = PartitionTotals(spark, f"{settings.output}/totals")
    settings.consumer(spark, totals).catch_up()
    return totals.read()


def drain_backlog_in_rounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    rounds: int = 4,
) -> DataFrame:
    """Drain a backlog in equal rounds instead of one large batch and return each round's ranges."""
    out = resolve_output_dir(spark, out_dir, "drain_backlog")
    source = ParquetLog.in_folder(spark, data_dir)
    store = open_store(spark, data_dir, out)
    start_offsets = materialize(resolve_resume_offsets(source, store, scope, topics))

    def write_round(round_no: int, records: DataFrame) -> None:
        rows = records.select(
            *RECORD_ID_COLS,
            message_text(),
            "from_offset",
            F.lit(round_no).alias("round_no"),
        )
        create_append_writer(rows).parquet(f"{out}/records")

    drain(source, start_offsets, store, scope, rounds, write_round)
    schema = f"{MESSAGES_SCHEMA}, from_offset BIGINT, round_no INT"
    return (
        read_output(spark, f"{out}/records", schema)
        .groupBy("round_no", *PARTITION_COLS, "from_offset")
        .agg(
            (F.max("msg_offset") + 1).alias("until_offset"),
            F.count("*").alias("records"),
        )
    )


def _run_parallel_and_union(
    spark: SparkSession, run: Callable[..., DataFrame], arguments: Sequence[tuple]
) -> DataFrame:
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), *args)
            for args in arguments
        ]
        return reduce(
            lambda a, b: a.unionByName(b), (future.result() for future in futures)
        )


def _append_partitioned_by_day(log: DataFrame, archive: str) -> None:
    """Append rows to an archive without updating its index, as an external writer would."""
    rebalanced = log.withColumn(APPEND_DAY_COL, utc_date("appended_at")).hint(
        "rebalance", APPEND_DAY_COL
    )
    sorted_log = rebalanced.sortWithinPartitions(APPEND_DAY_COL, *RECORD_ID_COLS)
    create_append_writer(sorted_log).partitionBy(APPEND_DAY_COL).parquet(archive)


def _build_settings(
    data_dir: str, out: str, scope: Scope, topics: Sequence[str]
) -> JobSettings:
    return JobSettings(
        topics=tuple(topics),
        scope=scope,
        store=f"{out}/store",
        output=out,
        log=table_path(data_dir, "log_records"),
        bounds=table_path(data_dir, "partition_bounds"),
        history=table_path(data_dir, "offset_commits"),
    )


def _summarize_run(consumer: Consumer, store: OffsetStore, scope: Scope) -> DataFrame:
    committed = store.saved(scope).withColumnRenamed("committed_offset", "saved_after")
    return consumer.summary().join(committed, PARTITION_COLS, "left")
