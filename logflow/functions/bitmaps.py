"""Bitmap encoding of offset sets, with 64 offsets per row.

A row ``(word, mask)`` represents the offsets ``64 * word + i`` for each bit ``i`` set in ``mask``.
Offsets are mostly consecutive and ``bit_or`` is partially aggregated before the shuffle, so an
exact distinct count shuffles up to 64 times fewer rows than ``distinct`` would.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 6
WORD_SIZE = 1 << WORD_BITS
# Coarser partition summaries use chunks of 2 ** 16 offsets.
CHUNK_BITS = 16


def word_index(offset: Column | str) -> Column:
    """Return the index of the bitmap word that contains ``offset``."""
    return F.shiftright(offset, WORD_BITS)


def chunk_index(offset: Column | str) -> Column:
    """Return the index of the chunk that contains ``offset``."""
    return F.shiftright(offset, CHUNK_BITS)


def bit_of(offset: Column | str) -> Column:
    """Return a mask with only the bit for ``offset`` set."""
    return _shift_by_offset(1, offset)


def mask_below(offset: Column | str) -> Column:
    """Return the row's mask with the bits at or above ``offset`` cleared."""
    word, mask = F.col("word"), F.col("mask")
    lower_bits = F.bitwise_not(_shift_by_offset(-1, offset))
    return (
        F.when(word < word_index(offset), mask)
        .when(word == word_index(offset), mask.bitwiseAND(lower_bits))
        .otherwise(F.lit(0).cast("long"))
    )


def mask_from(offset: Column | str) -> Column:
    """Return the row's mask with the bits below ``offset`` cleared."""
    return F.col("mask").bitwiseXOR(mask_below(offset))


def count_offsets_below(offset: Column | str) -> Column:
    """Count the offsets in the row's mask that are less than ``offset``."""
    return F.bit_count(mask_below(offset))


def highest_offset(mask: Column) -> Column:
    """Return the highest offset set in ``mask`` for the row's word, or null if no bit is set."""
    return F.when(mask != 0, F.col("word") * WORD_SIZE + F.length(F.bin(mask)) - 1)


def _shift_by_offset(bits: int, offset: Column | str) -> Column:
    position = F.pmod(offset, F.lit(WORD_SIZE)).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("long"), position)
