"""Select, decode and deduplicate log records.

An archive can contain duplicates of a record. These rows are identical and count as one record.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.numbers import explode_numbers, sums
from logflow.functions.payloads import key_text, message_text, payload_bytes
from logflow.functions.times import HOUR, interval_index
from logflow.model import RECORD_ID_COLS, PARTITION_COLS
from logflow.plans.joins import measure_for_broadcast

MAX_LISTED_HOURS = 10_000
# Each interval adds a term to the scan filter.
MAX_TIME_INTERVALS = 16

# The inclusive start and end timestamps of an interval, as literals.
TimeInterval = tuple[Column, Column]


def filter_topics(rows: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Keep the rows whose topic exactly matches one of ``topics``, or all rows if it is None."""
    return rows if topics is None else rows.filter(F.col("topic").isin(list(topics)))


def select_distinct_records(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per record, with the record ID columns and ``columns``.

    The columns are computed before the shuffle, so selecting a payload's length shuffles no payload.
    """
    return log.select(*RECORD_ID_COLS, *columns).distinct()


def decode(log: DataFrame) -> DataFrame:
    """Select the record ID columns, with the key and value decoded as text."""
    return log.select(*RECORD_ID_COLS, key_text(), message_text())


def addressed_messages(records: DataFrame) -> DataFrame:
    """Select the record ID columns and the value decoded as text."""
    return records.select(*RECORD_ID_COLS, message_text())


def topic_and_message(records: DataFrame) -> DataFrame:
    """Select the topic and message text, as a plain consumer sees them. Duplicates are kept."""
    return records.select("topic", message_text())


def build_offset_bitmaps(
    log: DataFrame, *group_cols: Column | str, **aggregates: Column
) -> DataFrame:
    """Encode distinct offsets as bitmaps (``word``, ``mask``) per partition and ``group_cols``.

    Rows are not deduplicated first, so ``aggregates`` should be duplicate-insensitive, like ``min``.
    """
    return log.groupBy(
        *PARTITION_COLS, *group_cols, bitmaps.word_index("msg_offset").alias("word")
    ).agg(
        F.bit_or(bitmaps.bit_of("msg_offset")).alias("mask"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def bitmap_record_count() -> Column:
    """Return an aggregate that counts the records in ``build_offset_bitmaps`` output."""
    return F.sum(F.bit_count("mask")).alias("records")


def explode_offset_bitmaps(words: DataFrame, mask: Column | str = "mask") -> DataFrame:
    """Explode bitmaps into one row per ``msg_offset`` set in ``mask``, keeping all columns."""
    return (
        words.withColumn("_bit", explode_numbers(range(bitmaps.WORD_SIZE)))
        .filter(F.getbit(mask, "_bit") == 1)
        .withColumn("msg_offset", F.col("word") * bitmaps.WORD_SIZE + F.col("_bit"))
        .drop("_bit")
    )


def exclude_by_bitmap(records: DataFrame, words: DataFrame) -> DataFrame:
    """Drop the records whose offsets are set in the ``words`` bitmaps."""
    return _join_bitmaps(records, words, "left_anti")


def filter_by_bitmap(records: DataFrame, words: DataFrame) -> DataFrame:
    """Keep the records whose offsets are set in the ``words`` bitmaps."""
    return _join_bitmaps(records, words, "left_semi")


def word_census(records: DataFrame) -> DataFrame:
    """Build offset bitmaps with payload byte totals per append ``hour``, from deduplicated records."""
    return build_offset_bitmaps(
        records, epoch_hour("appended_at"), payload_bytes=F.sum(payload_bytes())
    )


def census_with_repeats(rows: DataFrame) -> DataFrame:
    """Compute ``word_census`` for rows that may have duplicates, flagged in the ``repeated`` bitmap.

    This shuffles record IDs but no payloads.
    """
    word = bitmaps.word_index("msg_offset").alias("word")
    bit = bitmaps.bit_of("msg_offset")
    return (
        rows.select(*RECORD_ID_COLS, word, epoch_hour("appended_at"), payload_bytes())
        .repartition(*PARTITION_COLS, "word")
        .groupBy(*RECORD_ID_COLS, "word", "hour", "payload_bytes")
        .count()
        .groupBy(*PARTITION_COLS, "word", "hour")
        .agg(
            F.bit_or(bit).alias("mask"),
            F.bit_or(F.when(F.col("count") > 1, bit)).alias("repeated"),
            *sums("payload_bytes"),
        )
    )


def deduplicate_records(rows: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Return one row per record, shuffling only the duplicates flagged by ``census_with_repeats``.

    Falls back to a full shuffle if the duplicate bitmaps are too large to broadcast.
    """
    duplicate_bitmaps = word_stats.filter(F.col("repeated").isNotNull())
    duplicate_bitmaps = duplicate_bitmaps.select(
        *PARTITION_COLS, "word", F.col("repeated").alias("mask")
    )
    size, can_broadcast = measure_for_broadcast(duplicate_bitmaps)
    if size == 0:
        return rows
    if not can_broadcast:
        return rows.distinct()
    duplicate_rows = _join_bitmaps(rows, F.broadcast(duplicate_bitmaps), "left_semi")
    return exclude_by_bitmap(rows, F.broadcast(duplicate_bitmaps)).union(
        duplicate_rows.distinct()
    )


def epoch_hour(time_col: str) -> Column:
    """Convert a timestamp column to ``hour``, the number of hours since the Unix epoch."""
    return interval_index(time_col, HOUR).alias("hour")


def build_hour_filter(rows: DataFrame, time_col: str) -> Column:
    """Build a literal predicate on ``hour`` that matches the hours present in ``time_col``.

    Unlike a min/max range, it stays selective when there are a few outliers. It falls back to that
    range only if there are too many hours to list.
    """
    hours = (
        rows.filter(F.col(time_col).isNotNull()).select(epoch_hour(time_col)).distinct()
    )
    hour_values = [row.hour for row in hours.limit(MAX_LISTED_HOURS + 1).collect()]
    if len(hour_values) > MAX_LISTED_HOURS:
        return F.col("hour").between(*hours.agg(F.min("hour"), F.max("hour")).first())
    return (
        F.expr(f"hour IN ({', '.join(map(str, hour_values))})")
        if hour_values
        else F.lit(False)
    )


def get_time_span(rows: DataFrame, time_col: str) -> TimeInterval:
    """Return the min and max of ``time_col`` as literals, so filters on them can skip whole files."""
    return _stretch(
        *rows.agg(
            F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
        ).first()
    )


def get_time_intervals(rows: DataFrame, time_col: str) -> list[TimeInterval]:
    """Return a few intervals that cover every value of ``time_col``, split at the largest gaps.

    An outlier gets its own interval, whereas it would widen the result of ``get_time_span``.
    """
    micros = F.unix_micros(time_col)
    hours = rows.filter(micros.isNotNull()).groupBy(epoch_hour(time_col))
    hours = hours.agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    hour_bounds = sorted(hours.limit(MAX_LISTED_HOURS + 1).collect())
    if not 0 < len(hour_bounds) <= MAX_LISTED_HOURS:
        return [get_time_span(rows, time_col)]
    indices_by_gap = sorted(
        range(1, len(hour_bounds)),
        key=lambda i: hour_bounds[i - 1].last - hour_bounds[i].first,
    )
    split_points = [
        0,
        *sorted(indices_by_gap[: MAX_TIME_INTERVALS - 1]),
        len(hour_bounds),
    ]
    return [
        _stretch(hour_bounds[start].first, hour_bounds[end - 1].last)
        for start, end in pairwise(split_points)
    ]


def any_interval_matches(
    intervals: Sequence[TimeInterval], predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return a condition that is true if ``predicate(start, end)`` holds for any interval."""
    return reduce(or_, (predicate(start, end) for start, end in intervals))


def _stretch(*bounds_micros: int | None) -> TimeInterval:
    start, end = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds_micros
    )
    return start, end


def _join_bitmaps(records: DataFrame, words: DataFrame, how: str) -> DataFrame:
    prefixed_words = words.select(
        *(F.col(name).alias(f"_{name}") for name in (*PARTITION_COLS, "word", "mask"))
    )
    join_condition = [
        F.col("topic") == F.col("_topic"),
        F.col("partition_id") == F.col("_partition_id"),
        bitmaps.word_index("msg_offset") == F.col("_word"),
        bitmaps.bit_of("msg_offset").bitwiseAND(F.col("_mask")) != 0,
    ]
    return records.join(prefixed_words, join_condition, how)
