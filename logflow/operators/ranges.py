"""Offset range operators: read and count the records in ranges, and build ranges for new batches.

A range covers ``[from_offset, until_offset)`` in one partition. Ranges may overlap, be empty or
inverted, and span gaps of billions of offsets; the cost never depends on the width of a range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.bitmaps import chunk_index
from logflow.functions.numbers import or_zero, sums
from logflow.functions.offsets import offset_in_range, width
from logflow.functions.payloads import payload_bytes
from logflow.functions.times import utc_date
from logflow.model import RECORD_ID_COLS, PARTITION_COLS
from logflow.operators.records import (
    build_offset_bitmaps,
    bitmap_record_count,
    explode_offset_bitmaps,
)
from logflow.operators.reduction import prefilter_by_intervals
from logflow.operators.seek import read_unconsumed_records
from logflow.plans.joins import join_ranges
from logflow.plans.ordered import with_running_aggregates, running_sum
from logflow.plans.workspace import materialize

# Records are joined to ranges on blocks of 2 ** 8 offsets.
_BLOCK_BITS = 8
# Skip the prefilter if the ranges may match this fraction of the log, as it would drop too few rows.
_PREFILTER_THRESHOLD = 0.5


def bitmap_word_blocks() -> list[Column]:
    """Return the key that buckets bitmap words into blocks of 4,096 for per-partition running totals."""
    return [F.shiftright("word", 12)]


def get_records_in_ranges(
    log: DataFrame, ranges: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per range and matching record, with the record ID columns and ``columns``.

    Ranges are clipped to the offset chunks that contain records, then split into blocks. The block
    is part of the join key, so a hot partition is spread across all tasks and each record is only
    compared with nearby ranges. Unless the ranges are wide enough to cover much of the log, a
    prefilter drops nearly all non-matching records before the shuffle.
    """
    first_offset = F.col("from_offset")
    last_offset = F.col("until_offset") - 1
    chunk_stats = log.groupBy(
        *PARTITION_COLS, chunk_index("msg_offset").alias("_stretch")
    ).agg(
        F.min("msg_offset").alias("_lowest"),
        F.max("msg_offset").alias("_highest"),
        F.count("*").alias("_rows"),
    )
    chunk_stats = materialize(chunk_stats)
    non_empty_ranges = ranges.filter(F.col("from_offset") < F.col("until_offset"))
    segments = join_ranges(
        chunk_stats,
        non_empty_ranges,
        PARTITION_COLS,
        F.col("_stretch"),
        chunk_index(first_offset),
        chunk_index(last_offset),
    )
    clipped_bounds = F.greatest(first_offset, "_lowest").alias("_low"), F.least(
        last_offset, "_highest"
    ).alias("_high")
    segments = segments.select(*ranges.columns, *clipped_bounds).filter("_low <= _high")
    if _estimate_max_selectivity(chunk_stats, non_empty_ranges) < _PREFILTER_THRESHOLD:
        segments = materialize(segments)
        log = prefilter_by_intervals(
            log, segments.select(*PARTITION_COLS, "_low", "_high")
        )
    range_blocks = segments.select(
        *ranges.columns,
        F.explode(F.sequence(_offset_block("_low"), _offset_block("_high"))).alias(
            "_block"
        ),
    )
    # Duplicates fall in the same block, so one shuffle serves both the deduplication and the join.
    return (
        log.select(
            *RECORD_ID_COLS, *columns, _offset_block("msg_offset").alias("_block")
        )
        .repartition(*PARTITION_COLS, "_block")
        .distinct()
        .join(range_blocks, [*PARTITION_COLS, "_block"])
        .filter(offset_in_range("from_offset", "until_offset"))
        .drop("_block")
    )


def rank_bitmap_words(words: DataFrame) -> DataFrame:
    """Add ``records_before``, the number of records in the partition's preceding bitmap words."""
    return with_running_aggregates(
        words,
        PARTITION_COLS,
        ["word"],
        bitmap_word_blocks(),
        records_before=running_sum(F.bit_count("mask")),
    )


def rank_offsets(words: DataFrame) -> DataFrame:
    """Explode bitmaps into offsets, each with its zero-based ``rank`` within the partition."""
    rank = F.col("records_before") + bitmaps.count_offsets_below("msg_offset")
    return explode_offset_bitmaps(rank_bitmap_words(words)).withColumn("rank", rank)


def rank_records(rows: DataFrame) -> DataFrame:
    """Deduplicate records and add a zero-based ``rank`` per partition. Payloads are shuffled once."""
    ranked_words = rank_bitmap_words(build_offset_bitmaps(rows))
    rows_by_word = rows.withColumn(
        "word", bitmaps.word_index("msg_offset")
    ).repartition(*PARTITION_COLS, "word")
    rank = F.col("records_before") + bitmaps.count_offsets_below("msg_offset")
    return (
        rows_by_word.distinct()
        .join(ranked_words, [*PARTITION_COLS, "word"])
        .select(*rows.columns, rank.alias("rank"))
    )


def count_records_in_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a ``records`` count to each of the distinct ``ranges`` without enumerating its records.

    Also adds ``from_rank`` and ``until_rank``, the number of records below each endpoint. The count
    is their difference, so a thousand ranges over one partition cost no more than scanning it.
    """
    endpoints = ranges.select(
        "*",
        F.posexplode(F.array("from_offset", "until_offset")).alias("_end", "_offset"),
    ).withColumn("word", bitmaps.word_index("_offset"))
    record_bits = log.select(
        *PARTITION_COLS,
        bitmaps.word_index("msg_offset").alias("word"),
        bitmaps.bit_of("msg_offset").alias("mask"),
    )
    # Each endpoint's word must be ranked even if it contains no records.
    placeholder_words = endpoints.select(
        *PARTITION_COLS, "word", F.lit(0).cast("long").alias("mask")
    )
    words = (
        record_bits.unionByName(placeholder_words)
        .groupBy(*PARTITION_COLS, "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    rank = F.col("records_before") + bitmaps.count_offsets_below("_offset")
    return (
        endpoints.join(rank_bitmap_words(words), [*PARTITION_COLS, "word"])
        .groupBy(*ranges.columns)
        .agg(
            F.max(F.when(F.col("_end") == 0, rank)).alias("from_rank"),
            F.max(F.when(F.col("_end") == 1, rank)).alias("until_rank"),
        )
        .withColumn("records", width("from_rank", "until_rank"))
    )


def compute_batch_sizes(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each past batch's record count and total range width. Offset gaps inflate the width."""
    batch_ranges = ranges.select(
        "job_id", "batch_time", *PARTITION_COLS, "from_offset", "until_offset"
    )
    return (
        count_records_in_ranges(log, batch_ranges.distinct())
        .groupBy("job_id", "batch_time")
        .agg(
            F.count("*").alias("partitions"),
            F.count_if(F.col("records") == 0).alias("idle_partitions"),
            F.sum(width("from_offset", "until_offset")).alias("offset_width"),
            F.sum("records").alias("records"),
        )
        .withColumn("is_empty", F.col("records") == 0)
    )


def build_next_ranges(positions: DataFrame, batch_stats: DataFrame) -> DataFrame:
    """Build a batch's ranges from its statistics, one starting at each partition's ``from_offset``.

    An idle partition gets an empty range. Late records are counted but never move a range back.
    Each task pre-aggregates its rows by partition, and only the partial aggregates are shuffled.
    Because they are shuffle output, task retries do not cause double counting.
    """
    end_offset = F.greatest(F.max("from_offset"), F.max("last_offset") + 1)
    return (
        positions.unionByName(batch_stats, allowMissingColumns=True)
        .groupBy(*PARTITION_COLS)
        .agg(
            F.max("from_offset").alias("from_offset"),
            end_offset.alias("until_offset"),
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("records", "payload_bytes")
            ),
        )
    )


def summarize_records(records: DataFrame) -> DataFrame:
    """Convert deduplicated records to the batch statistics used by ``build_next_ranges``."""
    last_offset = F.col("msg_offset").alias("last_offset")
    return records.select(
        *PARTITION_COLS, last_offset, F.lit(1).alias("records"), payload_bytes()
    )


def summarize_word_stats(word_stats: DataFrame) -> DataFrame:
    """Convert ``word_census`` output to the batch statistics used by ``build_next_ranges``."""
    last_offset = bitmaps.highest_offset(F.col("mask")).alias("last_offset")
    record_count = F.bit_count("mask").alias("records")
    return word_stats.select(
        *PARTITION_COLS, last_offset, record_count, "payload_bytes"
    )


def build_daily_ranges(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Split the unconsumed records into one batch per UTC day, with a range for every partition."""
    batch_day = utc_date("appended_at").alias("batch_day")
    words = build_offset_bitmaps(
        read_unconsumed_records(log, starts),
        batch_day,
        end_offset=F.max("msg_offset") + 1,
    )
    end_offset = F.max("end_offset").alias("end_offset")
    daily_stats = materialize(
        words.groupBy(*PARTITION_COLS, "batch_day").agg(
            end_offset, bitmap_record_count()
        )
    )
    # The collected set and each partition's window grow with the number of days, not the log size.
    days = daily_stats.agg(F.collect_set("batch_day")).scalar()
    day_window = Window.partitionBy(*PARTITION_COLS).orderBy("batch_day")
    preceding_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    from_offset = F.greatest("start_offset", F.max("end_offset").over(preceding_days))
    return (
        starts.withColumn("days", days)
        .select(*PARTITION_COLS, "start_offset", F.explode("days").alias("batch_day"))
        .join(daily_stats, [*PARTITION_COLS, "batch_day"], "left")
        .withColumn("from_offset", from_offset)
        .select(
            "batch_day",
            *PARTITION_COLS,
            "from_offset",
            F.greatest("from_offset", "end_offset").alias("until_offset"),
            or_zero("records").alias("records"),
        )
    )


def _estimate_max_selectivity(chunk_stats: DataFrame, ranges: DataFrame) -> float:
    """Estimate the largest fraction of log rows the ranges can match, from per-partition widths."""
    range_width = F.col("until_offset").cast("double") - F.col("from_offset")
    distinct_ranges = ranges.select(
        *PARTITION_COLS, "from_offset", "until_offset"
    ).distinct()
    combined = distinct_ranges.select(
        *PARTITION_COLS, range_width.alias("room")
    ).unionByName(chunk_stats, True)
    totals = combined.groupBy(*PARTITION_COLS).agg(*sums("room", "_rows"))
    selectivity = F.sum(F.least(or_zero("room"), "_rows")) / F.sum("_rows")
    return totals.agg(selectivity).first()[0] or 0.0


def _offset_block(offset: Column | str) -> Column:
    return F.shiftright(offset, _BLOCK_BITS)
