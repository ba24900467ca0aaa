"""Prefilter records that cannot match an offset range join, before they are shuffled.

The ranges are merged into disjoint intervals, and the offset blocks they overlap are added to a
Bloom filter. The filter is a table of 64-bit cells that is broadcast and probed in the scan stage.
Blocks are made as small as the filter's capacity allows, so its size is bounded for any ranges.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.numbers import or_zero
from logflow.model import PARTITION_COLS
from logflow.plans.workspace import materialize

# Maximum number of filter cells, which take 32 MiB including their indexes.
MAX_CELLS = 1 << 21
# With up to this many blocks per cell, the false positive rate is about 1 in 200.
_BLOCKS_PER_CELL = 4
_BITS_PER_BLOCK = 4
# Sets the minimum block size: an average interval is split into at most this many blocks.
_BLOCKS_PER_INTERVAL = 16


def prefilter_by_intervals(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the rows that fall in any of the ``intervals``, plus a few false positives.

    Each interval is a partition with a first and last offset, which must be in the same chunk.
    """
    observation = Observation()
    merged = merge_intervals(intervals.toDF(*PARTITION_COLS, "first", "last"))
    offset_count = or_zero(F.sum(F.col("last") - F.col("first") + 1)).alias("offsets")
    merged = materialize(
        merged.observe(observation, F.count("*").alias("intervals"), offset_count)
    )
    interval_count = observation.get["intervals"]
    offset_count = observation.get["offsets"]
    max_blocks = max(
        min(_BLOCKS_PER_INTERVAL * interval_count, _BLOCKS_PER_CELL * MAX_CELLS), 1
    )
    block_shift = (offset_count // max_blocks).bit_length()
    cell_count = min((offset_count >> block_shift) // 2 + interval_count + 1, MAX_CELLS)

    def hash_block(block: Column) -> Column:
        return F.xxhash64(*PARTITION_COLS, block).alias("_key")

    blocks = F.explode(
        F.sequence(
            F.shiftright("first", block_shift), F.shiftright("last", block_shift)
        )
    )
    cell_index = F.pmod(F.shiftright("_key", 32), F.lit(cell_count)).alias("_cell")
    bloom_filter = (
        merged.select(*PARTITION_COLS, blocks.alias("block"))
        .select(hash_block(F.col("block")))
        .groupBy(cell_index)
        .agg(F.bit_or(_bloom_mask()).alias("_marks"))
    )
    probes = log.select(
        "*", hash_block(F.shiftright("msg_offset", block_shift))
    ).select("*", cell_index)
    might_contain = F.col("_marks").bitwiseAND(_bloom_mask()) == _bloom_mask()
    return (
        probes.join(F.broadcast(bloom_filter), "_cell")
        .filter(might_contain)
        .select(*log.columns)
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[first, last]`` intervals within each offset chunk."""
    chunk = bitmaps.chunk_index("first").alias("stretch")
    longest_per_start = intervals.groupBy(*PARTITION_COLS, "first").agg(
        F.max("last").alias("last")
    )
    chunk_window = Window.partitionBy(*PARTITION_COLS, "stretch").orderBy("first")
    previous_max_end = F.max("last").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.coalesce(F.col("first") - 1 > previous_max_end, F.lit(True))
    return (
        longest_per_start.select("*", chunk)
        .withColumn("opening", F.when(is_new_interval, F.col("first")))
        .withColumn("opening", F.max("opening").over(chunk_window))
        .groupBy(*PARTITION_COLS, "stretch", "opening")
        .agg(F.max("last").alias("last"))
        .select(*PARTITION_COLS, F.col("opening").alias("first"), "last")
    )


def _bloom_mask() -> Column:
    bit_positions = (
        F.shiftright("_key", i * bitmaps.WORD_BITS) for i in range(_BITS_PER_BLOCK)
    )
    return reduce(lambda a, b: a.bitwiseOR(b), map(bitmaps.bit_of, bit_positions))
