"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and that ordering is partitioned into fragments. Each
document is stored as one segment per fragment. The overlap of two documents is computed per
fragment and summed per pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for
Big Data Analytics", 2017).

Three lossless steps reduce the number of candidate pairs. Identical shingle sets are deduplicated.
Sets with too many unshared shingles are filtered out before they are stored. Finally, a positional
filter requires both sets to have enough shingles left, from their first shared one, to reach the
threshold.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.numbers import floor_divide, or_zero
from logflow.llm.batches import (
    apply_text_udf,
    extend_hashes,
    hash_words,
    split_words,
    sizes_to_offsets,
)
from logflow.plans.components import find_connected_components
from logflow.plans.joins import join_aggregate, join_lookup
from logflow.plans.workspace import Scratch, materialize

_SHINGLE_SET_TYPE = "struct<size: bigint, digest: binary, shingles: array<bigint>>"
# Shingles are ordered by log frequency, then by hash. Each frequency bucket is partitioned
# into 2 ** _FRAGMENT_BITS fragments.
_FRAGMENT_BITS = 2
# Beyond the shingles a match may lack, the prefilter reads one extra per this many in the set.
_PREFILTER_STEP = 10
# Composite key that distinguishes rows with duplicate ids.
_ROW_KEY = ("doc_id", "text_hash")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into components connected by a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set holds its
    distinct sequences of ``width`` words, or a single shingle of all its words if it has fewer. The
    result has ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component.

    Each input row produces one output row based on its own text, even if its id is duplicated. Rows
    with null text or no words match nothing. Rows with a null id also match nothing and get a null
    component. The threshold is inclusive. Very long texts are shingled in full by a single task.
    Other columns are ignored, and empty input produces empty output.

    Sets are first compared with one pivot set per shingle. After that, only pairs that are not yet
    connected are compared, which avoids quadratic cost on large clusters of near-duplicates.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = _Index.build(
            _select_texts(docs, id_col, text_col), width, percent, scratch
        )
        sets = index.rooted_sets(scratch)
        labels = sets.groupBy("root").agg(F.min("doc_id").alias("label"))
        return materialize(
            index.members(join_aggregate(sets, labels, ["root"]), "component_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have ``left_id``, ``right_id``, ``overlap`` and ``similarity``. The mapping has
    ``doc_id``, ``n_shingles`` and ``class_id``: the minimum id with the same set, which represents
    that set in the pairs. Edge cases are handled as in ``find_near_duplicate_groups``.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = _Index.build(
            _select_texts(docs, id_col, text_col), width, percent, scratch
        )
        edges = index.links(
            scratch.table(index.pairs_between(index.entries, index.entries))
        )
        for side in ("left", "right"):
            doc_ids = index.sets.select(
                F.col("set_id").alias(side), F.col("doc_id").alias(f"{side}_doc")
            )
            edges = edges.join(doc_ids, side)
        pairs = edges.select(
            F.least("left_doc", "right_doc").alias("left_id"),
            F.greatest("left_doc", "right_doc").alias("right_id"),
            "overlap",
            (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
                "similarity"
            ),
        )
        members = index.members(
            index.sets.withColumnRenamed("doc_id", "label"), "class_id"
        )
        return materialize(pairs), materialize(members)


def remove_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the minimum-id row of each ``find_near_duplicate_groups`` group, with all its columns.

    Different texts with the same id are evaluated independently. Among rows with the same id and
    text, the one with the smallest string representation is kept. All rows with a null id are kept,
    as is one copy of every row without words. Other columns may have any name and type.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = _Index.build(
            _select_texts(docs, id_col, text_col), width, percent, scratch
        )
        duplicate_keys = materialize(index.surplus(index.rooted_sets(scratch)))
    rows = docs.select(id_col, F.xxhash64(text_col), F.struct("*")).toDF(
        *_ROW_KEY, "row"
    )
    deduplicated = join_lookup(
        rows, duplicate_keys.select(*_ROW_KEY), _ROW_KEY, "left_anti"
    )
    retained_keys = duplicate_keys.filter("stays").select(*_ROW_KEY)
    if not retained_keys.isEmpty():
        duplicates = join_lookup(rows, retained_keys, _ROW_KEY, "left_semi")
        # Compare as strings because rows containing a map are not orderable.
        min_row = F.min_by("row", F.col("row").cast("string"))
        deduplicated = deduplicated.union(duplicates.groupBy(*_ROW_KEY).agg(min_row))
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _Index:
    """Intermediate tables for the similarity join.

    ``rows`` has each document's key, size and digest. ``sets`` has each distinct shingle set with
    its minimum document id. ``segments`` holds the shared shingles of candidate sets, by fragment.
    ``entries`` is the prefix index: the shingles that can be a matching pair's first shared one,
    with ``rest`` counting the shingles from that position onward.
    """

    percent: int
    rows: DataFrame
    sets: DataFrame
    segments: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls, texts: DataFrame, width: int, percent: int, scratch: Scratch
    ) -> "_Index":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        rows = _shingle_documents(texts, width, percent).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
        rows = scratch.table(rows)
        sets = scratch.table(
            rows.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
            .groupBy("digest")
            .agg(*(F.min(name).alias(name) for name in ("set_id", "doc_id", "size")))
        )
        candidates = scratch.table(_prefilter_sets(rows, sets, percent))
        candidate_texts = join_lookup(
            texts, candidates.select("doc_id"), ["doc_id"], "left_semi"
        )
        full_sets = scratch.table(
            _shingle_documents(candidate_texts, width)
            .select("digest", "shingles")
            .dropDuplicates(["digest"])
            .join(candidates, "digest")
            .select("set_id", "size", "shingles")
        )
        segments = scratch.table(_split_into_segments(full_sets))
        return cls(
            percent,
            rows,
            sets,
            segments,
            scratch.table(_build_index_entries(segments, percent)),
        )

    def rooted_sets(self, scratch: Scratch) -> DataFrame:
        """Return ``sets`` with the ``root`` of each set's connected component."""
        pivot_pairs = scratch.table(self.central_pairs())
        edges = scratch.table(self.links(pivot_pairs).select("left", "right"))
        roots = find_connected_components(edges, scratch.table)
        remaining_pairs = self.unconnected_pairs(roots, scratch).join(
            pivot_pairs, ["left", "right"], "left_anti"
        )
        remaining_pairs = scratch.table(remaining_pairs)
        if not remaining_pairs.isEmpty():
            new_edges = scratch.table(
                self.links(remaining_pairs).select("left", "right")
            )
            roots = find_connected_components(roots.union(new_edges), scratch.table)
        return scratch.table(_with_component_root(self.sets, roots))

    def central_pairs(self) -> DataFrame:
        """Pair each entry with the pivot (highest ``rest / size``) of its shingle and size band."""
        entries = self.entries.withColumn("band", F.floor(F.log2("size")))
        priority = F.struct(F.col("rest") / F.col("size"), -F.col("set_id"))
        pivots = entries.groupBy("shingle", "band").agg(
            F.max_by(F.struct("set_id", "size", "rest"), priority).alias("b")
        )
        probes = entries.select(
            "shingle", "band", F.struct("set_id", "size", "rest").alias("a")
        )
        return self._pairs(join_aggregate(probes, pivots, ["shingle", "band"]))

    def unconnected_pairs(self, roots: DataFrame, scratch: Scratch) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        At least one set of such a pair is outside the largest component containing their shingle.
        """
        entries = scratch.table(_with_component_root(self.entries, roots))
        cross_component_shingles = (
            entries.groupBy("shingle", "root")
            .agg(
                F.count("*").alias("sets"),
                F.min("size").alias("size"),
                F.max("rest").alias("rest"),
            )
            .groupBy("shingle")
            .agg(
                F.max_by("root", F.struct("sets", "root")).alias("largest"),
                F.count("*").alias("roots"),
                F.struct(
                    F.min("size").alias("size"), F.max("rest").alias("rest")
                ).alias("best"),
            )
            .filter(F.col("roots") > 1)
        )
        entries = join_aggregate(entries, cross_component_shingles, ["shingle"])
        entries = scratch.table(
            entries.filter(self._may_link(F.struct("size", "rest"), F.col("best")))
        )
        return self.pairs_between(
            entries.filter(F.col("root") != F.col("largest")), entries, "root"
        )

    def pairs_between(
        self, left: DataFrame, right: DataFrame, group_col: str = "set_id"
    ) -> DataFrame:
        """Join entries on shingle and return the candidate pairs that differ in ``group_col``."""
        entry = F.struct("set_id", "size", "rest", F.col(group_col).alias("apart"))
        joined = left.select("shingle", entry.alias("a")).join(
            right.select("shingle", entry.alias("b")), "shingle"
        )
        return self._pairs(joined.filter(F.col("a.apart") != F.col("b.apart")))

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose overlap, summed across fragments, meets the threshold."""
        left, right = (
            self.segments.select(
                F.col("set_id").alias(side),
                "fragment",
                F.col("shingles").alias(f"{side}_shingles"),
            )
            for side in ("left", "right")
        )
        partial_overlap = F.size(F.array_intersect("left_shingles", "right_shingles"))
        return (
            pairs.join(left, "left")
            .join(right, ["right", "fragment"])
            .groupBy("left", "right", "sizes")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._reaches(F.col("overlap"), F.col("sizes")))
        )

    def members(self, labeled_sets: DataFrame, output_col: str) -> DataFrame:
        """Return each document with its set's ``label``, falling back to its own id."""
        rows = self.rows.select("doc_id", "size", "digest")
        label = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
        labeled = join_aggregate(
            rows, labeled_sets.select("digest", "label"), ["digest"], "left"
        )
        return labeled.select(
            "doc_id", F.col("size").alias("n_shingles"), label.alias(output_col)
        )

    def surplus(self, rooted_sets: DataFrame) -> DataFrame:
        """Return the keys that have rows to drop, with ``stays`` set if one row should be kept."""
        rows = self.rows.filter(F.col("doc_id").isNotNull())
        canonical_keys = (
            rows.groupBy("digest")
            .agg(F.min(F.struct(*_ROW_KEY)).alias("key"))
            .join(rooted_sets.select("digest", "root"), "digest")
            .groupBy("root")
            .agg(F.min("key").alias("key"))
            .select("key.*", "root")
        )
        keys = (
            rows.groupBy(*_ROW_KEY, "size")
            .count()
            .join(canonical_keys, list(_ROW_KEY), "left")
        )
        keep_one = F.col("root").isNotNull() | (F.col("size") == 0)
        return keys.filter(~keep_one | (F.col("count") > 1)).select(
            *_ROW_KEY, keep_one.alias("stays")
        )

    def _pairs(self, joined: DataFrame) -> DataFrame:
        a, b = F.col("a"), F.col("b")
        return (
            joined.filter((a.set_id != b.set_id) & self._may_link(a, b))
            .select(
                F.least(a.set_id, b.set_id).alias("left"),
                F.greatest(a.set_id, b.set_id).alias("right"),
                (a.size + b.size).alias("sizes"),
            )
            .distinct()
        )

    def _may_link(self, a: Column, b: Column) -> Column:
        return self._reaches(F.least(a.rest, b.rest), a.size + b.size)

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.percent * (total_size - overlap)


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def _shingle_documents(
    texts: DataFrame, width: int, screen_percent: int | None = None
) -> DataFrame:
    shingle_fn = partial(
        _compute_shingle_sets, width=width, screen_percent=screen_percent
    )
    shingle_set = apply_text_udf(
        texts.sparkSession, shingle_fn, _SHINGLE_SET_TYPE, "text"
    )
    keyed = texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), shingle_set.alias("set")
    )
    return keyed.select(*_ROW_KEY, "set.*")


def _compute_shingle_sets(
    texts: pa.Array, width: int, screen_percent: int | None
) -> pa.Array:
    """Compute each text's sorted shingle hashes, keeping only a prefix if ``screen_percent`` is set."""
    words, offsets = split_words(texts)
    word_hashes, word_indices = hash_words(words)
    # Zero-pad each text so that one shorter than ``width`` still forms a full shingle.
    padded = np.insert(word_hashes[word_indices], np.repeat(offsets[1:], width), 0)
    shingle_hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        shingle_hashes = extend_hashes(
            shingle_hashes, padded[shift : shift + len(shingle_hashes)]
        )
    shingle_hashes = shingle_hashes.view(np.int64)
    sizes, digests, shingle_sets = [], [], []
    for i, (offset, num_words) in enumerate(
        zip(offsets.tolist(), np.diff(offsets).tolist())
    ):
        start = offset + i * width
        shingles = np.sort(
            shingle_hashes[
                start : start + max(num_words - width + 1, min(num_words, 1))
            ]
        )
        if len(shingles) > 1:
            shingles = shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        size = len(shingles)
        sizes.append(size)
        digests.append(xxhash.xxh3_128_digest(shingles))
        if screen_percent:
            shingles = shingles[
                : size * (100 - screen_percent) // 100 + size // _PREFILTER_STEP + 1
            ]
        shingle_sets.append(shingles)
    list_offsets = pa.array(
        sizes_to_offsets([len(shingles) for shingles in shingle_sets]), pa.int32()
    )
    list_array = pa.ListArray.from_arrays(
        list_offsets, np.concatenate([shingle_hashes[:0], *shingle_sets])
    )
    columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), list_array]
    return pa.StructArray.from_arrays(columns, ["size", "digest", "shingles"])


def _prefilter_sets(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets that share enough prefix shingles with other sets to possibly have a match.

    The prefix of a set of ``n`` shingles holds its smallest hashes: as many as a match may lack,
    plus ``n // _PREFILTER_STEP + 1`` extra. The smallest shingles that two matching sets share thus
    appear in both prefixes, at least as many as the smaller set's extra count.
    """
    prefixes = join_lookup(rows, sets.select("set_id"), ["set_id"], "left_semi")
    unshared_counts = (
        prefixes.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("sets"))
        .filter(F.col("sets") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    max_missing = floor_divide(size * (100 - percent), 100)
    prefix_length = F.least(size, max_missing + floor_divide(size, _PREFILTER_STEP) + 1)
    min_shared = floor_divide(size - max_missing, _PREFILTER_STEP) + 1
    return sets.join(unshared_counts, "set_id", "left").filter(
        prefix_length - or_zero("unshared") >= min_shared
    )


def _split_into_segments(full_sets: DataFrame) -> DataFrame:
    """Partition each set by fragment, dropping unshared shingles since they add no overlap."""
    shingles = full_sets.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    frequency_bucket = F.floor(F.log2("count")).cast("int")
    leading_bits = F.shiftright("shingle", 64 - _FRAGMENT_BITS).cast("int")
    fragment = F.shiftleft(frequency_bucket, _FRAGMENT_BITS) + leading_bits
    fragments = (
        shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") > 1)
        .select("shingle", fragment.alias("fragment"))
    )
    return (
        join_aggregate(shingles, fragments, ["shingle"])
        .groupBy("set_id", "size", "fragment")
        .agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    )


def _build_index_entries(segments: DataFrame, percent: int) -> DataFrame:
    suffix_window = Window.partitionBy("set_id").orderBy(F.desc("fragment"))
    can_reach_threshold = 100 * F.col("rest") >= percent * F.col("size")
    return (
        segments.withColumn("rest", F.sum(F.size("shingles")).over(suffix_window))
        .filter(can_reach_threshold)
        .select(
            "set_id", "size", "rest", F.posexplode("shingles").alias("place", "shingle")
        )
        .select(
            "shingle", "set_id", "size", (F.col("rest") - F.col("place")).alias("rest")
        )
        .filter(can_reach_threshold)
    )


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))
