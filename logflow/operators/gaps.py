"""Track the offsets that a consumer has skipped as a set of intervals.

A gap is the half-open interval ``[unseen_from, unseen_until)``. A position and the gaps below it
identify exactly which records have been delivered, and each gap takes one row regardless of its
width. Offsets are passed as bitmap words, and ``positions`` holds each partition's ``from_offset``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.model import PARTITION_COLS
from logflow.operators.ranges import bitmap_word_blocks
from logflow.operators.records import explode_offset_bitmaps
from logflow.plans.joins import join_ranges, join_lookup
from logflow.plans.ordered import running_max, with_running_aggregates

GAP_COLS = [*PARTITION_COLS, "unseen_from", "unseen_until"]


def split_at_positions(
    words: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split offsets into those below their partition's position and those at or above it."""
    with_positions = join_lookup(
        words, positions.select(*PARTITION_COLS, "from_offset"), PARTITION_COLS
    )
    behind, ahead = (
        with_positions.select(
            *PARTITION_COLS, "word", mask_fn("from_offset").alias("mask"), "from_offset"
        )
        for mask_fn in (bitmaps.mask_below, bitmaps.mask_from)
    )
    return behind.filter("mask != 0"), ahead.filter("mask != 0")


def match_offsets_to_gaps(words: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the offsets inside gaps, as one row per word and gap masked to their intersection."""
    first_word = bitmaps.word_index("unseen_from")
    last_word = bitmaps.word_index(F.col("unseen_until") - 1)
    matched = join_ranges(
        words, gaps, PARTITION_COLS, F.col("word"), first_word, last_word
    )
    overlap_mask = bitmaps.mask_from("unseen_from").bitwiseAND(
        bitmaps.mask_below("unseen_until")
    )
    return matched.select(*GAP_COLS, "word", overlap_mask.alias("mask")).filter(
        "mask != 0"
    )


def find_new_gaps(words_ahead: DataFrame) -> DataFrame:
    """Find the gaps left between the position and the highest offset in ``words_ahead``."""
    mask = F.col("mask")
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    return _find_preceding_gaps(words_ahead, run_starts, "from_offset").filter(
        "unseen_from < unseen_until"
    )


def compute_remaining_gaps(matched: DataFrame) -> DataFrame:
    """Return the gaps that remain after delivering the offsets from ``match_offsets_to_gaps``.

    Each gap's first subinterval is returned even if empty, because it replaces the original gap.
    """
    matched = matched.withColumnsRenamed(
        {"unseen_from": "gap_from", "unseen_until": "gap_until"}
    )
    preceding_gaps = _find_preceding_gaps(
        matched, F.col("mask"), "gap_from", "gap_from"
    )
    trailing_gaps = matched.groupBy(
        *PARTITION_COLS, "gap_from", F.col("gap_until").alias("unseen_until")
    ).agg((F.max(bitmaps.highest_offset(F.col("mask"))) + 1).alias("unseen_from"))
    subintervals = preceding_gaps.unionByName(trailing_gaps)
    return subintervals.filter(
        "unseen_from < unseen_until OR unseen_from = gap_from"
    ).select(*GAP_COLS)


def clip_gaps_to_positions(gaps: DataFrame, positions: DataFrame) -> DataFrame:
    """Clip gaps to end at their partition's position, and flag the clipped ones as ``cut``.

    A gap can extend past the position only after a rewind, which redelivers everything from that
    position anyway.
    """
    with_positions = join_lookup(
        gaps, positions.select(*PARTITION_COLS, "from_offset"), PARTITION_COLS
    )
    gap_end = F.col("unseen_until")
    position = F.col("from_offset")
    clipped_cols = {
        "unseen_until": F.least(gap_end, position),
        "cut": gap_end > position,
    }
    return with_positions.withColumns(clipped_cols).drop("from_offset")


def is_beyond_horizon(horizon: int, position_col: str) -> Column:
    """Return whether an entire gap lies more than ``horizon`` offsets below the position."""
    cutoff_offset = F.try_subtract(position_col, F.lit(horizon))
    return F.coalesce(F.col("unseen_until") <= cutoff_offset, F.lit(False))


def find_abandoned_gaps(
    gaps: DataFrame, positions: DataFrame, horizon: int
) -> DataFrame:
    """Find the gaps beyond the horizon and return an empty gap to replace each one."""
    with_positions = join_lookup(
        gaps, positions.select(*PARTITION_COLS, "from_offset"), PARTITION_COLS
    )
    abandoned = with_positions.filter(is_beyond_horizon(horizon, "from_offset"))
    return abandoned.withColumn("unseen_until", F.col("unseen_from")).select(*GAP_COLS)


def merge_gap_changes(*changes: DataFrame) -> DataFrame:
    """Merge changes into one row per partition and gap start. Later arguments take precedence."""
    prioritized = [
        change.select(*GAP_COLS, F.lit(priority).alias("turn"))
        for priority, change in enumerate(changes)
    ]
    gap_end = F.max_by("unseen_until", "turn").alias("unseen_until")
    return (
        reduce(lambda a, b: a.union(b), prioritized)
        .groupBy(*PARTITION_COLS, "unseen_from")
        .agg(gap_end)
    )


def _find_preceding_gaps(
    words: DataFrame, mask: Column, lower_bound_col: str, *extra_cols: str
) -> DataFrame:
    """Return the gap that precedes each offset set in ``mask``.

    The gap starts just after the previous delivered offset or at ``lower_bound_col``, whichever is
    higher.
    """
    max_offset = running_max(bitmaps.highest_offset(F.col("mask")))
    offsets = explode_offset_bitmaps(
        with_running_aggregates(
            words,
            PARTITION_COLS,
            ["word", lower_bound_col],
            bitmap_word_blocks(),
            earlier=max_offset,
        ),
        mask,
    )
    previous_offset = F.coalesce(
        bitmaps.highest_offset(bitmaps.mask_below("msg_offset")), "earlier"
    )
    return offsets.select(
        *PARTITION_COLS,
        *extra_cols,
        F.greatest(lower_bound_col, previous_offset + 1).alias("unseen_from"),
        F.col("msg_offset").alias("unseen_until"),
    )
