"""Group spelling variants using a bit-sliced position index.

Two words are neighbors if their edit distance is 1: one code point is inserted, deleted or
substituted. For each position and letter, the index holds a bitset of the words with that letter at
that position. A query scans its letters and tracks two sets: the words that match exactly so far,
and those with exactly one edit. After a deletion, the second set reads the index shifted by one
position. Each step takes a few bitwise operations and processes 64 words at once.

A lossless blocking step first partitions the vocabulary. If the first difference between two
neighbors falls in a window of positions, they are identical outside that window. Each word is
therefore assigned to one block per half of its positions, and oversized blocks are split again.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero, sums
from logflow.llm.batches import (
    to_byte_buffers,
    ranges,
    ship_library,
    sizes_to_offsets,
    sanitize_text,
)
from logflow.llm.words import ascii_lower
from logflow.plans.joins import join_aggregate, join_lookup
from logflow.plans.workspace import Scratch, materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# Larger blocks are split. The size of a single-position block is roughly bounded by the alphabet.
BLOCK_WORDS = 20_000
# Approximate number of words per task (in whole blocks), and of 64-bit lanes per step.
_TILE_WORDS = 100_000
_LANES_PER_STEP = 1 << 19

_LANE_BITS = 64
_ALL_BITS_MASK = np.uint64(2**_LANE_BITS - 1)
_NEIGHBORS_SCHEMA = "word string, n_near long, near_n long, near string"


def extract_letter_runs(
    docs: DataFrame, text_col: str = "text", output_col: str = "word"
) -> DataFrame:
    """Return one row per maximal run of Latin-1 letters in each text, with A-Z lowercased.

    Null or empty texts produce no rows, and long texts are not truncated. Other columns are
    preserved, but an existing column named ``output_col`` is replaced.
    """
    runs = F.regexp_extract_all(
        ascii_lower(sanitize_text(text_col)), F.lit(f"{LETTER_PATTERN}+"), 0
    )
    return docs.withColumn(output_col, F.explode(runs))


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    word_col: str = "word",
) -> DataFrame:
    """Map each word to its more frequent spelling, given one input row per occurrence.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    The result has one row per word: ``word``, its count ``n``, and its number of neighbors
    ``n_near``. ``form`` is the most frequent neighbor, with ties going to the first in code-point
    order, provided its count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null.
    ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are dropped, long words are compared in full, and duplicate rows count as
    separate occurrences. Other columns are ignored. Empty input produces an empty result.
    """
    if min_length < 1 or ratio < 2:
        raise ValueError("min_length must be at least 1, and ratio at least 2")
    ship_library(occurrences.sparkSession)
    words = occurrences.select(F.col(word_col).alias("word")).filter(
        F.length("word") >= min_length
    )
    with Scratch(occurrences.sparkSession) as scratch:
        counts = words.groupBy(sanitize_text("word").alias("word")).agg(
            F.count("*").alias("n")
        )
        vocabulary = scratch.table(counts.filter(F.col("n") >= min_count))
        meets_ratio = F.col("near_n") >= ratio * F.col("n")
        forms = vocabulary.join(
            _find_similar_words(vocabulary, min_length, scratch), "word", "left"
        )
        forms = scratch.table(
            forms.select(
                "word",
                F.when(meets_ratio, F.col("near")).alias("form"),
                "n",
                or_zero("n_near").alias("n_near"),
                F.when(meets_ratio, F.col("near_n")).alias("form_n"),
            )
        )
        root = F.coalesce("root", "word").alias("root")
        with_roots = forms.join(_resolve_roots(forms, scratch), "word", "left")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _find_similar_words(
    vocabulary: DataFrame, min_length: int, scratch: Scratch
) -> DataFrame:
    """For each word with neighbors, return their number and the most frequent with its count."""
    # Pairs are matched at the length of the shorter word, so each word is entered at two lengths.
    match_length = F.length("word") - F.col("longer")
    entries = (
        vocabulary.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(match_length >= min_length)
        .withColumns({"first": F.lit(0), "width": match_length})
    )
    results, num_pending = [], 2 * vocabulary.count()
    while num_pending or not results:
        entries = _split_windows(entries)
        num_tiles = 1 + 2 * num_pending // _TILE_WORDS
        block_sizes = entries.filter(F.col("width") > 1).groupBy("block").count()
        oversized = scratch.table(block_sizes.filter(F.col("count") > BLOCK_WORDS))
        searchable = entries
        if num_pending := oversized.agg(F.sum("count")).first()[0]:
            searchable = join_lookup(
                entries, oversized.select("block"), ["block"], "left_anti"
            )
            entries = scratch.table(
                join_lookup(entries, oversized.select("block"), ["block"], "left_semi")
            )
        results.append(_search_neighbors(searchable, num_tiles))
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    neighbors = (
        reduce(lambda a, b: a.union(b), results)
        .groupBy("word")
        .agg(*sums("n_near"), best)
    )
    return neighbors.select(
        "word", "n_near", (-F.col("best.rarity")).alias("near_n"), "best.near"
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Split each entry's window of positions in two and compute the blocking key of each half."""
    first, width = F.col("first"), F.col("width")
    half = F.shiftright(width, 1)
    halves = F.array(
        F.struct(first.alias("first"), half.alias("width")),
        F.struct((first + half).alias("first"), (width - half).alias("width")),
    )
    outside_window = F.concat(
        F.left("word", first), F.substr("word", _window_end() + 1)
    )
    return (
        entries.select("word", "n", "longer", F.inline(halves))
        .filter(width > 0)
        .withColumn("block", F.concat_ws(" ", first, width, outside_window))
    )


def _window_end() -> Column:
    return F.col("first") + F.col("width") + F.col("longer")


def _search_neighbors(entries: DataFrame, num_tiles: int) -> DataFrame:
    # Set the partition count from the workload, since AQE would size partitions by bytes alone.
    tiled = entries.withColumn("tile", F.pmod(F.xxhash64("block"), F.lit(num_tiles)))
    return (
        tiled.repartition(num_tiles, "tile")
        .groupBy("tile")
        .applyInArrow(_search_tile, _NEIGHBORS_SCHEMA)
    )


def _search_tile(entries: pa.Table) -> pa.Table:
    """Count each entry's neighbors within its block and find the most frequent one."""
    entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
    words = entries["word"].combine_chunks()
    blocks = entries["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    longer, window_offsets, widths = (
        entries[name].to_numpy() for name in ("longer", "first", "width")
    )
    word_starts = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    code_points = np.frombuffer(
        to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    letters = (np.cumsum(np.bincount(code_points) > 0, dtype=np.int32) - 1)[code_points]
    window_starts = word_starts[:-1] + window_offsets
    at_end = window_starts + widths + longer == word_starts[1:]

    n_near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    has_candidates = np.bincount(blocks)[blocks] > 1
    for width in np.unique(widths[has_candidates]).tolist():
        members = np.flatnonzero(has_candidates & (widths == width))
        members = members[np.argsort(blocks[members])]
        targets = members[longer[members] == 0]
        index = PositionIndex(letters, window_starts[targets], width)
        for shift in (0, 1):
            queries = members[longer[members] == shift]
            low, high = (
                np.searchsorted(blocks[targets], blocks[queries], side)
                for side in ("left", "right")
            )
            steps = np.cumsum((high - low) // _LANE_BITS + 2) // _LANES_PER_STEP
            for chunk in np.split(
                np.arange(len(queries)), np.flatnonzero(np.diff(steps)) + 1
            ):
                batch = queries[chunk]
                i, j = index.one_error(
                    window_starts[batch], low[chunk], high[chunk], shift, at_end[batch]
                )
                pair = batch[i], targets[j]
                # A substitution is found from both words, but a deletion only from the longer one.
                for word, neighbor in (pair, pair[::-1])[: 1 + shift]:
                    np.add.at(n_near, word, 1)
                    np.minimum.at(best, word, neighbor)
    matched = np.flatnonzero(n_near)
    best_neighbors = entries.select(["n", "word"]).take(best[matched])
    return pa.table(
        [words.take(matched), n_near[matched], *best_neighbors.columns],
        ["word", "n_near", "near_n", "near"],
    )


class PositionIndex:
    """Bitset index of the substrings of ``letters`` with length ``width`` at offsets ``starts``.

    Each position's bitsets are built on demand during a search, so memory use does not grow with
    word length.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray, width: int):
        self._letters = letters
        self._places = starts
        self._width = width
        self._alphabet = int(letters.max()) + 1
        self._lanes = len(starts) // _LANE_BITS + 1
        self._lane, bit = np.divmod(np.arange(len(starts)), _LANE_BITS)
        self._bit = np.uint64(1) << bit.astype(np.uint64)

    def one_error(
        self,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        shift: int,
        at_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the indexed strings in ``[low, high)`` at edit distance 1.

        A ``shift`` of 0 finds substitutions. With a ``shift`` of 1, queries have one extra letter,
        which may be their last only if ``at_end`` is set; otherwise the first difference belongs to
        a later window.
        """
        lane_counts = np.where(
            low < high, (high - 1) // _LANE_BITS - low // _LANE_BITS + 1, 0
        )
        query, lane = np.repeat(np.arange(len(queries)), lane_counts), ranges(
            low // _LANE_BITS, lane_counts
        )
        bits_below, bits_above = (
            np.maximum(excess, 0).astype(np.uint64)
            for excess in (
                low[query] - lane * _LANE_BITS,
                (lane + 1) * _LANE_BITS - high[query],
            )
        )
        exact = (_ALL_BITS_MASK << bits_below) & (_ALL_BITS_MASK >> bits_above)
        one_error, prev_bitsets = np.zeros_like(exact), None
        for position in range(self._width + shift):
            cell = (
                self._letters[queries[query] + position] * np.int64(self._lanes) + lane
            )
            if position == self._width:
                one_error = one_error & prev_bitsets[cell] | exact * at_end[query]
                break
            bitsets = self._bitsets(position)
            matches = bitsets[cell]
            one_error &= prev_bitsets[cell] if shift and position else matches
            one_error |= exact & ~matches
            exact &= matches
            prev_bitsets, active = bitsets, np.flatnonzero(exact | one_error)
            query, lane, exact, one_error = (
                v[active] for v in (query, lane, exact, one_error)
            )
        hits = np.flatnonzero(one_error)
        bits = np.unpackbits(one_error[hits].view(np.uint8), bitorder="little")
        hit, bit = np.divmod(np.flatnonzero(bits), _LANE_BITS)
        return query[hits[hit]], lane[hits[hit]] * _LANE_BITS + bit

    def _bitsets(self, position: int) -> np.ndarray:
        bitsets = np.zeros(self._alphabet * self._lanes, np.uint64)
        cells = (
            self._letters[self._places + position] * np.int64(self._lanes) + self._lane
        )
        np.add.at(bitsets, cells, self._bit)
        return bitsets


def _resolve_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve the ``root`` of each word with a non-null ``form`` by pointer jumping.

    Counts at least double with each link in a chain, so six iterations are enough for any corpus.
    """
    pointers = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_pointers = pointers.select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        joined = scratch.table(
            join_aggregate(pointers, next_pointers, ["root"], "left")
        )
        pointers = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter(F.col("next").isNotNull()).isEmpty():
            return pointers
