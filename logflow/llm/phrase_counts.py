"""Exact counts of all frequent phrases (n-grams), with one pass per phrase length.

A phrase cannot be more frequent than its subphrases (the Apriori property). Each pass therefore
counts only the n-grams whose (n-1)-word prefix and suffix both match a Bloom filter built from the
previous pass. The filter size is bounded; as it saturates, more infrequent phrases are shuffled and
then dropped, but no frequent phrase is ever missed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import sums
from logflow.llm.batches import (
    WHITESPACE,
    to_byte_buffers,
    from_byte_buffers,
    extend_hashes,
    hash_words,
    map_batches,
    slice_by_bytes,
    split_words,
    sanitize_text,
)
from logflow.plans.workspace import Scratch

UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
# The Bloom filter has one 64-bit cell for every few phrases, capped at 32 MiB.
MAX_FILTER_CELLS = 1 << 22
_PHRASES_PER_BLOOM_CELL = 4
# Counting uses about 30 bytes of memory per byte of text.
_SLICE_BYTES = 2 << 20

_SEPARATORS = bytes({*WHITESPACE, *SEGMENT_DELIMITERS})
_SEPARATOR_PATTERN = re.compile(b"[%s]" % _SEPARATORS)
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))


def count_frequent_phrases(
    docs: DataFrame,
    text_col: str,
    lang_col: str,
    min_count: int,
    max_words: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``lang``, ``phrase``, ``size`` and ``count`` for each phrase length.

    Stops early once a length has no frequent phrases. The first DataFrame also contains the empty
    phrase, whose count is the language's total word count.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        sanitize_text(lang).alias("lang"), sanitize_text(text_col).alias("text")
    )
    bloom_filter = None
    for size in range(1, max_words + 1):
        counts = (
            _partial_counts(texts, size, bloom_filter)
            .groupBy("lang", "phrase")
            .agg(*sums("count"))
        )
        phrase_size = F.when(F.col("phrase") == "", 0).otherwise(size).alias("size")
        frequent = counts.filter(F.col("count") >= min_count)
        yield (
            frequent := scratch.table(
                frequent.select("lang", "phrase", phrase_size, "count")
            )
        )
        if (
            size == max_words
            or (bloom_filter := _build_bloom_filter(frequent, size)) is None
        ):
            return


@dataclass(frozen=True)
class _Words:
    """Tokenized text segments, with each word's segment index and dictionary code."""

    words: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array) -> "_Words":
        words, starts = split_words(segments, _SEPARATORS)
        hashes, codes = hash_words(words)
        segment_ids = np.repeat(
            np.arange(len(segments), dtype=np.int32), np.diff(starts)
        )
        return cls(words, codes, hashes, segment_ids)

    def starts(self, size: int) -> np.ndarray:
        """Return the start positions of all ``size``-word phrases that fit within one segment."""
        end_segment_ids = self.pieces[size - 1 :]
        return np.flatnonzero(self.pieces[: len(end_segment_ids)] == end_segment_ids)

    def phrase_hashes(self, seeds: np.ndarray, size: int) -> np.ndarray:
        """Hash the ``size``-word phrase at every position, given one seed per segment."""
        hashes = seeds[self.pieces[: max(len(self.pieces) - size + 1, 0)]]
        for offset in range(size):
            hashes = extend_hashes(
                hashes, self.hashes[self.codes[offset : offset + len(hashes)]]
            )
        return hashes


def _partial_counts(
    texts: DataFrame, size: int, bloom_filter: np.ndarray | None
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, segments in _iter_segments(batch, size):
                yield from _count_segment_phrases(
                    langs, segments, size, broadcast_filter.value
                )

    return map_batches(texts, count_partition, "lang string, phrase string, count long")


def _iter_segments(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield segment languages and texts a few megabytes at a time, regardless of text length."""
    # Texts in the same language share the most phrases, so sort to count them together.
    batch = batch.sort_by("lang")
    for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
        data, starts = to_byte_buffers(batch["text"][row_slice])
        for begin, end in (
            _overlapping_windows(data, starts[-2], size - 1) if len(data) else ()
        ):
            window = data[begin:end]
            delimiter_offsets = np.flatnonzero(_IS_SEGMENT_DELIMITER[window])
            boundaries = np.sort(
                np.concatenate([np.clip(starts, begin, end) - begin, delimiter_offsets])
            )
            row_indices = np.searchsorted(
                starts[1:-1], boundaries[:-1] + begin, "right"
            )
            yield batch["lang"][row_slice].take(row_indices), from_byte_buffers(
                window, boundaries
            )


def _overlapping_windows(
    data: np.ndarray, last_text_start: int, overlap: int
) -> Iterator[tuple[int, int]]:
    """Split an oversized last text at word boundaries into windows that share ``overlap`` words.

    A phrase of ``overlap + 1`` words is therefore counted only in the window where it starts.
    """
    overlap_pattern = re.compile(
        rb"(?:[%s]++[^%s]++){0,%d}" % (_SEPARATORS, _SEPARATORS, overlap)
    )
    begin = 0
    while separator := _SEPARATOR_PATTERN.search(
        data, max(begin, last_text_start) + _SLICE_BYTES
    ):
        yield begin, overlap_pattern.match(data, separator.start()).end()
        begin = separator.start()
    yield begin, len(data)


def _count_segment_phrases(
    langs: pa.Array, segments: pa.Array, size: int, bloom_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    tokens = _Words.of(segments)
    lang_hashes, lang_codes = hash_words(langs)
    starts = tokens.starts(size)
    if bloom_filter is not None:
        may_be_frequent = _bloom_might_contain(
            bloom_filter, tokens.phrase_hashes(lang_hashes[lang_codes], size - 1)
        )
        starts = starts[may_be_frequent[starts] & may_be_frequent[starts + 1]]
    keys = lang_codes[tokens.pieces[starts]].astype(np.int64)
    if size == 1:
        yield _count_by_key(tokens, langs, starts, keys, 0)
    for offset in range(size):
        if (int(keys.max(initial=0)) + 1) * len(tokens.hashes) >> 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(tokens.hashes) + tokens.codes[starts + offset]
    yield _count_by_key(tokens, langs, starts, keys, size)


def _count_by_key(
    tokens: _Words, langs: pa.Array, starts: np.ndarray, keys: np.ndarray, size: int
) -> pa.RecordBatch:
    """Count the phrases at ``starts``, grouped by ``keys``. Equal keys identify equal phrases."""
    order = np.argsort(keys)
    group_offsets = np.flatnonzero(np.diff(keys[order], prepend=-1))
    phrase_starts = starts[order[group_offsets]]
    words = [
        tokens.words.take(phrase_starts + offset).cast(pa.string())
        for offset in range(size)
    ]
    phrases = (
        pc.binary_join_element_wise(*words, " ")
        if words
        else pa.repeat("", len(group_offsets))
    )
    counts = np.diff(group_offsets, append=len(keys))
    return pa.record_batch(
        {
            "lang": langs.take(tokens.pieces[phrase_starts]),
            "phrase": phrases,
            "count": counts,
        }
    )


def _build_bloom_filter(frequent: DataFrame, size: int) -> np.ndarray | None:
    """Build a Bloom filter of the ``size``-word phrases, or return None if there are no phrases."""
    num_cells = min(-(-frequent.count() // _PHRASES_PER_BLOOM_CELL), MAX_FILTER_CELLS)
    if not num_cells:
        return None

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_hashes, lang_codes = hash_words(batch["lang"])
            tokens = _Words.of(batch["phrase"])
            hashes = tokens.phrase_hashes(lang_hashes[lang_codes], size)[
                tokens.starts(size)
            ]
            cell_index, mask = _bloom_cell_and_mask(hashes, num_cells)
            yield pa.record_batch({"cell": cell_index, "bits": mask.view(np.int64)})

    cell_masks = map_batches(
        frequent.select("lang", "phrase"), compute_bit_masks, "cell long, bits long"
    )
    cell_masks = (
        cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.uint64)
    bloom_filter[cell_masks["cell"].to_numpy()] = (
        cell_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _bloom_might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell_index, mask = _bloom_cell_and_mask(hashes, len(bloom_filter))
    return bloom_filter[cell_index] & mask == mask


def _bloom_cell_and_mask(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    one = np.uint64(1)
    mask = one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    return ((hashes >> 32) * np.uint64(num_cells) >> 32).view(np.int64), mask
