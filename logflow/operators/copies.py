"""Operators for copying a log into evenly sized files or with renumbered offsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.numbers import floor_divide, or_zero
from logflow.model import RECORD_ID_COLS, ENTRY_COLS, PARTITION_COLS
from logflow.operators.ranges import count_records_in_ranges, rank_bitmap_words
from logflow.operators.records import build_offset_bitmaps, bitmap_record_count
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import with_running_aggregates, running_sum
from logflow.plans.workspace import materialize

# Each segment covers 2 ** 12 bitmap words.
_SEGMENT_BITS = 12


def assign_balanced_files(log: DataFrame, num_files: int) -> DataFrame:
    """Deduplicate records, add a ``file_no`` below ``num_files`` and sort for writing by file.

    Partitions are ordered by hash and split at bitmap word boundaries using exact record counts, so
    each file exceeds its target size by fewer than 64 records and a partition's offset spans never
    overlap across files. Each file gets its own task, whose only working memory is a single sort
    that can spill to disk.
    """
    if num_files < 1:
        raise ValueError("there must be at least one file")
    words = materialize(build_offset_bitmaps(log))
    total_records = words.agg(or_zero(bitmap_record_count())).first()[0]
    sizes = words.groupBy(*PARTITION_COLS).agg(bitmap_record_count())
    cumulative_sizes = with_running_aggregates(
        sizes.withColumns({"line": F.lit(0), "draw": F.xxhash64(*PARTITION_COLS)}),
        ["line"],
        ["draw", *PARTITION_COLS],
        [F.shiftright("draw", 54)],
        base=running_sum("records"),
    )
    ranked_words = join_lookup(
        rank_bitmap_words(words),
        materialize(cumulative_sizes.select(*PARTITION_COLS, "base")),
        PARTITION_COLS,
    )
    file_no = floor_divide(
        F.col("base") + F.col("records_before"), max(-(-total_records // num_files), 1)
    )
    # Split spans by segment so that each record joins only to nearby spans.
    segment = F.shiftright("word", _SEGMENT_BITS).alias("stretch")
    spans = ranked_words.groupBy(
        *PARTITION_COLS, segment, file_no.cast("int").alias("file_no")
    ).agg(F.min("word").alias("first_word"), F.max("word").alias("last_word"))
    segmented_log = log.withColumn("word", bitmaps.word_index("msg_offset")).select(
        "*", segment
    )
    # Duplicates are adjacent in the file's sort order, so deduplication needs no hash table.
    content_cols = [name for name in log.columns if name not in RECORD_ID_COLS]
    dedup_window = Window.partitionBy(
        "file_no", *RECORD_ID_COLS, *content_cols
    ).orderBy(F.lit(0))
    return (
        join_lookup(segmented_log, materialize(spans), [*PARTITION_COLS, "stretch"])
        .filter(F.col("word").between(F.col("first_word"), F.col("last_word")))
        .select(*log.columns, "file_no")
        .repartitionById(num_files, "file_no")
        .withColumn("_copy", F.row_number().over(dedup_window))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
        .sortWithinPartitions("file_no", *RECORD_ID_COLS)
    )


def compute_copy_bounds(log_copy: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the bounds of a log numbered contiguously from 0, for each partition in ``bounds``."""
    sizes = log_copy.groupBy(*PARTITION_COLS).count()
    return bounds.join(sizes, PARTITION_COLS, "left").select(
        *PARTITION_COLS,
        F.lit(0).cast("long").alias("earliest_offset"),
        or_zero("count").alias("latest_offset"),
    )


def translate_offsets(
    committed_offsets: DataFrame, copied_records: DataFrame
) -> DataFrame:
    """Translate each entry's ``committed_offset`` to the equivalent offset in a copy of the log.

    The new offset is the number of ``copied_records`` below the original offset.
    """
    ranges = committed_offsets.select(
        *ENTRY_COLS,
        F.col("committed_offset").alias("from_offset"),
        F.col("committed_offset").alias("until_offset"),
    )
    return count_records_in_ranges(copied_records, ranges).select(
        *ENTRY_COLS, F.col("until_rank").alias("committed_offset")
    )
