"""A resumable consumer: read from the committed offsets, process each batch, then commit.

The offset store is the only source of truth for progress. Every run uses a new Spark checkpoint,
because an old one would override offsets that an operator has changed. Output is written before the
commit, so delivery is at least once: a crash in between replays that batch and loses no data.

Brokers and plain Parquet logs are read as a Spark stream. An archive is polled instead if it has an
index, or if ``batch_limit`` or ``late_records`` is set; each batch then reads only its own files.
"""

import logging
import threading
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from datetime import timedelta
from functools import cached_property, partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logflow.functions.numbers import sums
from logflow.model import RECORD_ID_COLS, PARTITION_COLS, PARTITION_SCHEMA, Scope
from logflow.operators.ranges import (
    build_next_ranges,
    summarize_word_stats,
    summarize_records,
)
from logflow.operators.records import (
    census_with_repeats,
    deduplicate_records,
    word_census,
)
from logflow.operators.seek import filter_records_from
from logflow.operators.starts import resolve_start_offsets
from logflow.plans.workspace import Scratch, cached, materialize, new_scratch_path
from logflow.sources.files import Location
from logflow.sources.logs import LogSource, ParquetLog
from logflow.sources.offset_store import OffsetStore
from logflow.sources.sinks import read_output, write_table
from logflow.sources.tables import LOG_SCHEMA, empty_table
from logflow.streaming.admission import ArchiveFeed, iter_limited_batches
from logflow.streaming.batches import BATCH_INTERVAL, start_micro_batches
from logflow.streaming.memory import RunLedger, PersistedGapLedger

logger = logging.getLogger(__name__)

# Called with a batch's records and its offset ranges.
BatchHandler = Callable[[DataFrame, DataFrame], None]
# Transforms a batch's records, including all metadata columns, into the handler's input.
Mapper = Callable[[DataFrame], DataFrame]

RANGES_SCHEMA = (
    f"{PARTITION_SCHEMA}, from_offset BIGINT, until_offset BIGINT, records BIGINT,"
    " payload_bytes BIGINT, batch_no INT"
)

REPORT_RETENTION = timedelta(days=1)

_RECORDS_PER_TASK = 100_000
_BYTES_PER_TASK = 16 << 20


class UnknownTopicError(LookupError):
    """A subscribed topic has no partitions."""


def resolve_resume_offsets(
    source: LogSource, store: OffsetStore, scope: Scope, topics: Sequence[str] | None
) -> DataFrame:
    """Return the resume offset of ``scope`` for each partition of ``topics``; None means all."""
    starts = resolve_start_offsets(source.bounds(topics), store.saved(scope, topics))
    if topics is None:
        return starts
    observation = Observation()
    starts = materialize(
        starts.observe(observation, F.collect_set("topic").alias("topics"))
    )
    if missing := sorted(set(topics) - set(observation.get["topics"])):
        raise UnknownTopicError(f"no partitions for topics {missing}")
    return starts


class Consumer:
    """A single consumer run over the partitions in ``starts``, each from its ``start_offset``.

    The partition assignment is fixed for the run, and each call to ``catch_up`` or ``follow``
    resumes where the last one ended. The start offsets and each batch's offset ranges are written
    as tables to a new directory under ``runs_dir``. The ranges are also passed to ``announce``
    before the output is written. ``handler`` is not called for an empty batch.

    Incoming data is split into batches of at most ``batch_limit`` records. Batches follow offset
    order, so a commit never skips a pending record. With ``in_order``, the handler receives each
    partition's records in a single task, sorted by offset. A record is out of order only if it
    reaches the log after higher offsets were delivered.

    Such a late record is delivered if it arrives during the run. With ``late_records``, offset gaps
    are committed along with the position, so later runs with this option also deliver it. Gaps are
    tracked indefinitely, or until they fall more than ``late_offsets`` behind the position.
    """

    def __init__(
        self,
        source: LogSource,
        store: OffsetStore,
        scope: Scope,
        starts: DataFrame,
        handler: BatchHandler,
        runs_dir: str | None = None,
        mapper: Mapper = lambda records: records,
        *,
        batch_limit: int | None = None,
        in_order: bool = False,
        late_records: bool = False,
        late_offsets: int | None = None,
        announce: Callable[[int, DataFrame], None] | None = None,
    ):
        if batch_limit is not None and batch_limit < 1:
            raise ValueError("the batch limit must be positive")
        if in_order and batch_limit is None:
            raise ValueError(
                "ordered delivery needs a batch limit, which bounds what a task sorts"
            )
        if late_offsets is not None and (late_offsets < 1 or not late_records):
            raise ValueError("late_offsets must be positive, and needs late_records")
        self._spark = starts.sparkSession
        self._source = source
        self._store = store
        self._scope = scope
        self._handler = handler
        self._mapper = mapper
        self._announce = announce
        self._batch_limit = batch_limit
        self._in_order = in_order
        self.run_dir = (
            f"{runs_dir}/{uuid.uuid4().hex}"
            if runs_dir
            else new_scratch_path(self._spark, "run")
        )
        self.starts = write_table(starts, f"{self.run_dir}/starts")
        self._positions = self.starts.select(
            *PARTITION_COLS, F.col("start_offset").alias("from_offset")
        )
        self._memory = (
            PersistedGapLedger(store, scope, late_offsets)
            if late_records
            else RunLedger(self._spark, f"{self.run_dir}/seen", store.grace)
        )
        self._polls = isinstance(source, ParquetLog) and (
            batch_limit is not None or late_records or source.index.exists()
        )
        self._batches = 0
        self._keep_reports: timedelta | None = None
        self._reports: deque[tuple[float, str]] = deque()
        self._in_batch = threading.Lock()
        self._stopping = threading.Event()
        self._failure: Exception | None = None

    def follow(
        self,
        interval: timedelta = BATCH_INTERVAL,
        keep_reports: timedelta | None = REPORT_RETENTION,
    ) -> None:
        """Run a batch every ``interval`` until ``stop`` is called or a batch fails.

        A batch's ranges are deleted after ``keep_reports`` and no longer count towards ``summary``.
        """
        self._keep_reports = keep_reports
        self._run(None, interval)
        self._run_empty_batch_unless_past(0)

    def catch_up(self, *step_filters: Column) -> None:
        """Deliver all records currently in the log, then return.

        ``step_filters`` are predicates on a record and its partition's row in ``starts``. If any
        are given, only matching records are delivered, in at least one batch per filter. Filters
        must not overlap and should be in ascending offset order, since committing an offset
        acknowledges all lower ones.
        """
        for step_filter in step_filters or [None]:
            prior_batch_count = 0 if step_filter is None else self._batches
            self._run(step_filter, interval=None)
            self._run_empty_batch_unless_past(prior_batch_count)

    def stop(self) -> None:
        """End the run after the batch in progress. Safe to call from a thread or signal handler."""
        self._stopping.set()

    def ranges(self) -> DataFrame:
        """Return the offset ranges of the committed batches, with ``batch_no`` starting at 1."""
        reported_ranges = read_output(
            self._spark, f"{self.run_dir}/ranges", RANGES_SCHEMA
        )
        return reported_ranges.filter(F.col("batch_no") <= self._batches)

    def summary(self) -> DataFrame:
        """Return ``starts`` with the ``delivered`` count and payload bytes of committed batches."""
        batches = self.ranges().withColumnRenamed("records", "delivered")
        totals = batches.groupBy(*PARTITION_COLS).agg(
            *sums("delivered", "payload_bytes")
        )
        return self.starts.join(totals, PARTITION_COLS, "left").fillna(
            0, ["delivered", "payload_bytes"]
        )

    @cached_property
    def _reading_starts(self) -> DataFrame:
        return (
            self.starts
            if self._source.ordered
            else self._memory.reading_starts(self.starts)
        )

    @cached_property
    def _stream(self) -> DataFrame:
        return filter_records_from(
            self._source.stream(self._reading_starts), self._reading_starts
        )

    @cached_property
    def _feed(self) -> ArchiveFeed:
        return self._feed_of(None)

    def _feed_of(self, step_filter: Column | None) -> ArchiveFeed:
        def apply_step_filter(rows: DataFrame) -> DataFrame:
            return (
                filter_records_from(rows, self._reading_starts)
                .filter(step_filter)
                .select(*rows.columns)
            )

        return ArchiveFeed(
            self._source.index,
            self._reading_starts,
            self._batch_limit,
            lambda words: self._memory.awaited(words, self._positions),
            None if step_filter is None else apply_step_filter,
        )

    def _run(self, step_filter: Column | None, interval: timedelta | None) -> None:
        if self._failure is not None:
            raise self._failure
        # Unfiltered calls share a feed or checkpoint, so each reads only new data. A filtered call
        # rereads from the start offsets and relies on the ledger to exclude delivered records.
        remembers = (
            step_filter is not None
            or not self._memory.is_empty
            or not self._source.ordered
        )
        if self._polls:
            self._poll(
                self._feed if step_filter is None else self._feed_of(step_filter),
                remembers,
                interval,
            )
        else:
            self._listen(step_filter, remembers, interval)

    def _poll(
        self, feed: ArchiveFeed, remembers: bool, interval: timedelta | None
    ) -> None:
        while not self._stopping.is_set():
            # A poll's batches are disjoint, so they can only overlap deliveries from before it.
            started_at = time.monotonic()
            may_overlap = not self._memory.is_empty
            with closing(feed.poll()) as batches:
                for rows in batches:
                    self._guarded(partial(self._take_in, rows, remembers, may_overlap))
                    if self._stopping.is_set():
                        return
            if interval is None:
                return
            self._run_empty_batch_unless_past(0)
            self._pause_until(started_at + interval.total_seconds())

    def _pause_until(self, moment: float) -> None:
        # Waiting on the event would hold a lock that a signal handler's ``stop`` needs.
        while (
            not self._stopping.is_set() and (remaining := moment - time.monotonic()) > 0
        ):
            time.sleep(min(remaining, 0.2))

    def _listen(
        self, step_filter: Column | None, remembers: bool, interval: timedelta | None
    ) -> None:
        stream = self._stream
        checkpoint = f"{self.run_dir}/checkpoint"
        if step_filter is not None:
            stream = stream.filter(step_filter)
            checkpoint = f"{checkpoint}-{uuid.uuid4().hex}"
        records = stream.drop(*(set(self.starts.columns) - set(PARTITION_COLS)))

        def process_batch(batch_df: DataFrame) -> None:
            self._guarded(
                partial(self._take_in, batch_df, remembers, not self._memory.is_empty)
            )

        query = start_micro_batches(records, process_batch, checkpoint, interval)
        try:
            while not query.awaitTermination(1) and not self._stopping.is_set():
                if interval is not None and query.lastProgress is not None:
                    self._run_empty_batch_unless_past(0)
            with self._in_batch:
                if self._failure is not None:
                    raise self._failure
        except StreamingQueryException as query_error:
            raise (self._failure or query_error) from None
        finally:
            query.stop()

    def _guarded(self, action: Callable[[], None]) -> None:
        with self._in_batch:
            if self._stopping.is_set():
                return
            try:
                action()
            except Exception as error:
                self._failure = error
                raise

    def _run_empty_batch_unless_past(self, batch_count: int) -> None:
        """Run an empty batch unless more than ``batch_count`` batches have been committed.

        Spark runs no batch on an idle log, but a corrected start offset must still be committed.
        Otherwise an offset beyond the log end would persist until the log has grown past it, and
        the next run would skip the records in between.
        """
        with self._in_batch:
            stopped_after_commit = self._stopping.is_set() and self._batches > 0
            if (
                self._batches == batch_count
                and self._failure is None
                and not stopped_after_commit
            ):
                self._deliver(empty_table(self._spark, LOG_SCHEMA), remembers=False)

    def _take_in(self, rows: DataFrame, remembers: bool, may_overlap: bool) -> None:
        with ExitStack() as stack:
            rows = stack.enter_context(cached(rows))
            if may_overlap:
                scratch = stack.enter_context(
                    Scratch(rows.sparkSession, tidy_shuffles=False)
                )
                rows = self._memory.undelivered(rows, self._positions, scratch)
                rows = stack.enter_context(cached(rows))
            # ArchiveFeed has already applied the batch limit.
            limit = None if self._polls else self._batch_limit
            for batch in stack.enter_context(
                closing(iter_limited_batches(rows, limit))
            ):
                self._deliver(batch, remembers)
                if self._stopping.is_set():
                    break
        self._memory.tidy_up()
        self._expire_reports()

    def _deliver(self, rows: DataFrame, remembers: bool) -> None:
        """Pass a batch to the handler, then commit its offsets.

        ``remembers`` tracks the batch in the ledger. Without it, ``rows`` must have no duplicates.
        """
        with ExitStack() as stack:
            batch_stats = summarize_records(rows)
            if remembers:
                compute_word_stats = (
                    word_census if self._source.ordered else census_with_repeats
                )
                word_stats = self._kept(compute_word_stats(rows), stack)
                batch_stats = summarize_word_stats(word_stats)
            ranges, record_count, total_bytes = self._report(batch_stats)
            if record_count:
                num_tasks = (
                    1
                    + record_count // _RECORDS_PER_TASK
                    + total_bytes // _BYTES_PER_TASK
                )
                if not self._source.ordered:
                    # A single task can deduplicate without a shuffle or a broadcast.
                    rows = (
                        rows.coalesce(1).distinct()
                        if num_tasks == 1
                        else deduplicate_records(rows, word_stats)
                    )
                self._handler(self._mapper(self._arranged(rows, num_tasks)), ranges)
            gaps = self._memory.note(word_stats, self._positions) if remembers else None
            self._store.save(self._scope, ranges, gaps)
        self._batches += 1
        self._positions = ranges.select(
            *PARTITION_COLS, F.col("until_offset").alias("from_offset")
        )

    def _kept(self, word_stats: DataFrame, stack: ExitStack) -> DataFrame:
        """Cache or materialize a batch's bitmap word statistics so they are computed only once.

        Persisting gaps takes many passes over them. With a cache, each pass would carry the batch's
        full query plan and run a task per shuffle partition, so a small table is written instead.
        """
        if self._polls and isinstance(self._memory, PersistedGapLedger):
            return stack.enter_context(Scratch(self._spark, tidy_shuffles=False)).table(
                word_stats
            )
        return stack.enter_context(cached(word_stats))

    def _report(self, batch_stats: DataFrame) -> tuple[DataFrame, int, int]:
        """Write and announce the next batch's ranges; return them with record and byte counts."""
        batch_no = self._batches + 1
        observation = Observation()
        path = f"{self.run_dir}/ranges/batch_no={batch_no}"
        ranges = build_next_ranges(self._positions, batch_stats)
        ranges = write_table(
            ranges.observe(observation, *sums("records", "payload_bytes")), path
        )
        self._reports.append((time.monotonic(), path))
        record_count, total_bytes = (
            observation.get[metric] or 0 for metric in ("records", "payload_bytes")
        )
        logger.info(
            "batch %d: %d records, ranges in %s", batch_no, record_count, self.run_dir
        )
        if self._announce is not None:
            self._announce(batch_no, ranges)
        return ranges, record_count, total_bytes

    def _expire_reports(self) -> None:
        """Delete expired reports, except the latest, which holds the current positions."""
        if self._keep_reports is not None:
            cutoff = time.monotonic() - self._keep_reports.total_seconds()
            while len(self._reports) > 1 and self._reports[0][0] <= cutoff:
                Location(self._spark, self._reports.popleft()[1]).remove()

    def _arranged(self, records: DataFrame, num_tasks: int) -> DataFrame:
        """Use at most ``num_tasks`` Spark partitions, so that a small batch writes a single file."""
        if self._in_order:
            return records.repartition(num_tasks, *PARTITION_COLS).sortWithinPartitions(
                *RECORD_ID_COLS
            )
        return records.coalesce(num_tasks)
