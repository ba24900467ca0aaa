"""Admission control: split an archive's backlog into batches before reading any records.

The index gives an upper bound on the record count of each offset chunk (``stretch``) of each
partition. These counts are used to order the backlog so that all partitions advance together, and
to divide it into waves of a few batches each. Only the current wave's bitmaps are read to compute
exact batch boundaries, and each batch then opens only its own files. The work before the first
commit therefore scales with the batch limit, not with the backlog.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.numbers import floor_divide, or_zero
from logflow.model import PARTITION_COLS
from logflow.operators.records import (
    build_offset_bitmaps,
    bitmap_record_count,
    explode_offset_bitmaps,
)
from logflow.operators.seek import (
    read_ranges,
    filter_records_between,
    build_seek_filter,
)
from logflow.plans.joins import join_aggregate, join_lookup
from logflow.plans.ordered import with_running_aggregates, running_sum
from logflow.plans.workspace import Scratch
from logflow.sources.spans import (
    SpanIndex,
    collect_file_names,
    find_overlapping_spans,
    compute_spans,
)
from logflow.sources.tables import LOG_COLUMNS

# Applies when the caller sets no limit, so that batches from a large backlog are still bounded.
DEFAULT_BATCH_LIMIT = 100_000_000
# Target number of batches per wave, and a minimum wave size to amortize the planning overhead.
WAVE_BATCHES = 8
MIN_WAVE_RECORDS = 1 << 20

# Filters a DataFrame's rows, or the bits of its offset bitmaps.
RecordFilter = Callable[[DataFrame], DataFrame]

_SEGMENT_COLS = [*PARTITION_COLS, "stretch"]
# Number of buckets used to parallelize running totals across all partitions.
_LANES = 1024


class ArchiveFeed:
    """Polls an archive for the partitions in ``starts``, which must be materialized.

    Each batch has at most ``limit`` records. ``pending_filter`` clears already delivered offsets
    from bitmap words. The optional ``record_filter`` filters records by content and must preserve
    their columns.
    """

    def __init__(
        self,
        index: SpanIndex,
        starts: DataFrame,
        limit: int | None,
        pending_filter: RecordFilter,
        record_filter: RecordFilter | None = None,
    ):
        self._index = index
        self._files = index.files
        self._starts = starts
        self._limit = limit or DEFAULT_BATCH_LIMIT
        self._awaited = pending_filter
        self._wanted = record_filter
        self._seen_parts: set[str] = set()
        self._seen_files: set[str] = set()

    def poll(self) -> Iterator[DataFrame]:
        """Yield batches of the rows added since the last poll, in ascending offset order.

        A batch may contain duplicates, as well as already delivered rows within its offset ranges.
        """
        unindexed_files = self._index.unindexed(self._seen_files)
        spans, parts = self._index.read_since(self._seen_parts)
        if unindexed_files or parts - self._seen_parts:
            with Scratch(self._starts.sparkSession, tidy_shuffles=False) as scratch:
                # "sifted" marks spans whose bitmaps include only records that pass the filter.
                spans = spans.withColumn("sifted", F.lit(self._wanted is None))
                if unindexed_files:
                    rows = self._files.read(unindexed_files, with_paths=True)
                    rows = self._sifted(
                        rows.filter(build_seek_filter(self._starts, "start_offset"))
                    )
                    new_spans = scratch.table(compute_spans(rows, self._files))
                    spans = spans.unionByName(
                        new_spans.withColumn("sifted", F.lit(True))
                    )
                yield from self._in_waves(
                    find_overlapping_spans(spans, self._starts, "start_offset"), scratch
                )
        self._seen_parts = parts
        self._seen_files.update(unindexed_files)

    def _in_waves(self, spans: DataFrame, scratch: Scratch) -> Iterator[DataFrame]:
        spans = spans.withColumn("stretch", bitmaps.chunk_index("first_offset"))
        buffered_spans = buffered_words = None
        for wave_spans, is_last in self._waves(spans, scratch):
            wave_spans = scratch.table(wave_spans)
            words = self._awaited(self._offsets(wave_spans, scratch))
            if buffered_words is not None:
                words = words.unionByName(buffered_words)
                wave_spans = wave_spans.union(buffered_spans)
            observation = Observation()
            words = scratch.table(
                words.observe(
                    observation, or_zero(bitmap_record_count()).alias("records")
                )
            )
            record_count = observation.get["records"]
            buffered_spans = None
            buffered_words = None
            if record_count and (is_last or record_count >= self._limit):
                yield from self._batches(wave_spans, words, record_count)
            elif record_count:
                # This wave is too small to fill a batch, so merge it into the next one.
                buffered_spans = scratch.table(wave_spans)
                buffered_words = words

    def _waves(
        self, spans: DataFrame, scratch: Scratch
    ) -> Iterator[tuple[DataFrame, bool]]:
        """Yield each wave's spans and whether it is the last wave."""
        wave_size = max(WAVE_BATCHES * self._limit, MIN_WAVE_RECORDS)
        if spans.agg(or_zero(F.sum("records"))).first()[0] <= wave_size:
            yield spans, True
            return
        segments = _with_cumulative_counts(spans).select(
            *_SEGMENT_COLS, floor_divide(F.col("before"), wave_size).alias("wave")
        )
        segments = scratch.table(segments.orderBy("wave"))
        wave = 0
        while wave is not None:
            wave_segments = segments.filter(F.col("wave") == wave)
            wave = segments.filter(F.col("wave") > wave).agg(F.min("wave")).first()[0]
            offset_bounds = wave_segments.groupBy(*PARTITION_COLS).agg(
                F.shiftleft(F.min("stretch"), bitmaps.CHUNK_BITS).alias("low"),
                F.shiftleft(F.max("stretch") + 1, bitmaps.CHUNK_BITS).alias("high"),
            )
            yield find_overlapping_spans(spans, offset_bounds, "low", "high").select(
                *spans.columns
            ), wave is None

    def _offsets(self, spans: DataFrame, scratch: Scratch) -> DataFrame:
        """Return bitmaps of the matching offsets. Only unfiltered spans' files are read, once."""
        words = spans.filter("sifted").select(
            *PARTITION_COLS, "start_offset", F.inline("words")
        )
        words = words.select(
            *PARTITION_COLS, "word", bitmaps.mask_from("start_offset").alias("mask")
        )
        if self._wanted is not None and (
            file_names := collect_file_names(spans.filter("NOT sifted"))
        ):
            rows = self._wanted(self._files.read(file_names))
            rows = rows.withColumn("stretch", bitmaps.chunk_index("msg_offset"))
            rows = join_lookup(
                rows, spans.select(*_SEGMENT_COLS), _SEGMENT_COLS, "left_semi"
            )
            words = words.unionByName(scratch.table(build_offset_bitmaps(rows)))
        return words.groupBy(*PARTITION_COLS, "word").agg(
            F.bit_or("mask").alias("mask")
        )

    def _sifted(self, rows: DataFrame) -> DataFrame:
        return rows if self._wanted is None else self._wanted(rows)

    def _batches(
        self, spans: DataFrame, words: DataFrame, records: int
    ) -> Iterator[DataFrame]:
        batch_spans = spans.join(
            split_into_batches(words, records, self._limit), _SEGMENT_COLS
        )
        batch_spans = batch_spans.filter(
            "last_offset >= from_offset AND first_offset < until_offset"
        )
        with Scratch(words.sparkSession, tidy_shuffles=False) as scratch:
            batch_plan = scratch.table(
                _build_batch_ranges(batch_spans, F.collect_set("file").alias("files"))
            )
            for batch_index in range(-(-records // self._limit)):
                ranges = batch_plan.filter(F.col("batch") == batch_index)
                rows = self._files.read(
                    collect_file_names(ranges.select(F.explode("files").alias("file")))
                )
                yield self._sifted(
                    read_ranges(rows, ranges.drop("files")).select(*LOG_COLUMNS)
                )


def iter_limited_batches(rows: DataFrame, limit: int | None) -> Iterator[DataFrame]:
    """Split a stream's cached micro-batch into batches of at most ``limit`` records."""
    if limit is None or rows.count() <= limit:
        yield rows
        return
    with Scratch(rows.sparkSession, tidy_shuffles=False) as scratch:
        words = scratch.table(build_offset_bitmaps(rows))
        record_count = words.agg(bitmap_record_count()).first()[0]
        ranges = scratch.table(
            _build_batch_ranges(split_into_batches(words, record_count, limit))
        )
        for batch_index in range(-(-record_count // limit)):
            batch_ranges = ranges.filter(F.col("batch") == batch_index)
            yield filter_records_between(
                rows, batch_ranges, "from_offset", "until_offset"
            ).select(*rows.columns)


def split_into_batches(words: DataFrame, records: int, limit: int) -> DataFrame:
    """Split the offsets in bitmap ``words`` into batches of ``limit``; only the last may be smaller.

    ``records`` is the total number of offsets. Returns one offset range per ``batch``, partition
    and ``stretch``. Within a partition, lower offsets are assigned to earlier batches.
    """
    batch_index = F.lit(0).cast("long")
    if records > limit:
        bucket = (
            F.shiftright("word", bitmaps.CHUNK_BITS - bitmaps.WORD_BITS) * _LANES
            + _lane()
        )
        words = with_running_aggregates(
            words.withColumn("line", F.lit(0)),
            ["line"],
            [*PARTITION_COLS, "word"],
            [bucket],
            before=running_sum(F.bit_count("mask")),
        )
        batch_index = floor_divide(
            F.col("before") + bitmaps.count_offsets_below("msg_offset"), limit
        )
    chunk_index = bitmaps.chunk_index("msg_offset").alias("stretch")
    return (
        explode_offset_bitmaps(words)
        .groupBy(batch_index.alias("batch"), *PARTITION_COLS, chunk_index)
        .agg(
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
        )
    )


def _build_batch_ranges(segment_ranges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the output of ``split_into_batches`` into one range per batch and partition."""
    return segment_ranges.groupBy("batch", *PARTITION_COLS).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        *extra_aggs,
    )


def _with_cumulative_counts(spans: DataFrame) -> DataFrame:
    """Return one row per partition and chunk, with an upper bound on the records ``before`` it."""
    range_size = (
        F.max("last_offset") - F.min(F.greatest("first_offset", "start_offset")) + 1
    )
    segments = spans.groupBy(*_SEGMENT_COLS).agg(
        F.least(F.sum("records"), range_size).alias("records")
    )
    chunk_bounds = segments.groupBy(*PARTITION_COLS).agg(
        F.min("stretch").alias("low"), F.max("stretch").alias("high")
    )
    # Stagger the partitions by hash so that small ones do not all land in the same wave.
    jitter = _lane() / _LANES
    progress = (F.col("stretch") - F.col("low") + jitter) / (
        F.col("high") - F.col("low") + 1
    )
    return with_running_aggregates(
        join_aggregate(segments, chunk_bounds, PARTITION_COLS).withColumns(
            {"line": F.lit(0), "progress": progress}
        ),
        ["line"],
        ["progress", *_SEGMENT_COLS],
        [F.floor(F.col("progress") * _LANES)],
        before=running_sum("records"),
    )


def _lane() -> Column:
    return F.pmod(F.xxhash64(*PARTITION_COLS), F.lit(_LANES))
