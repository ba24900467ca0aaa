"""Collocation mining over sorted streams of n-gram counts.

The counts of all frequent phrases are sorted twice, as in external-memory language model estimation
(Heafield et al., "Scalable Modified Kneser-Ney Language Model Estimation", 2013). In prefix order,
the streams for all n-gram lengths interleave so that a phrase follows its prefixes and precedes its
extensions. A single merge pass therefore gives every phrase its prefix counts and its most frequent
right extension without any lookup. Suffix order does the same for suffix counts and left
extensions.

The streams are range-partitioned into evenly sized slices, which avoids skew when many phrases
start with the same word.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.batches import ship_library, sizes_to_offsets
from logflow.llm.phrase_counts import count_frequent_phrases
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import with_row_number
from logflow.plans.workspace import Scratch, materialize

# Approximate number of stream rows that a task holds in memory at once.
SLICE_ROWS = 200_000

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_MERGED_SCHEMA = (
    "lang string, phrase string, count long, parts array<long>, extension long"
)


def find_collocations(
    docs_df: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per language.

    Texts are split into segments at ``.,;:!?`` and line breaks, then tokenized on spaces and tabs
    and ASCII-lowercased. ``a`` is the phrase's count within segments, including overlaps. Each
    split of the phrase into two parts gives their counts ``l`` and ``r`` and a Dice coefficient in
    parts per million, ``floor(2000000 * a / (l + r))``. ``score`` is the minimum over all splits,
    with ties broken by the earliest split. A phrase is dropped if a longer frequent phrase contains
    it and accounts for at least ``absorbed_percent`` percent of its occurrences.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score`` and ``n``, the language's total
    word count. A null language becomes ``und``. Null or empty texts have no words, long texts are
    not truncated, and duplicate rows are each counted. Other columns are ignored, and empty input
    gives an empty result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    ship_library(docs_df.sparkSession)
    with Scratch(docs_df.sparkSession) as scratch:
        count_dfs = count_frequent_phrases(
            docs_df, text_col, lang_col, min_count, max_words, scratch
        )
        counts_df = reduce(lambda acc, df: acc.union(df), count_dfs)
        num_slices = 1 + counts_df.count() // SLICE_ROWS
        prefix_df = _merge_sorted_counts(
            counts_df, F.col("phrase"), num_slices, max_words, scratch
        )
        suffix_df = _merge_sorted_counts(
            counts_df, _reverse_words("phrase"), num_slices, max_words, scratch
        )
        combined_df = prefix_df.withColumnRenamed("parts", "left").unionByName(
            suffix_df.withColumnRenamed("parts", "right"), allowMissingColumns=True
        )
        phrases_df = combined_df.groupBy(
            "lang", "phrase", F.col("count").alias("a")
        ).agg(*(F.max(name).alias(name) for name in ("left", "right", "extension")))
        extension_count, phrase_count = (
            F.col(name).cast(_EXACT_DECIMAL_TYPE) for name in ("extension", "a")
        )
        is_absorbed = (extension_count > 0) & (
            100 * extension_count >= absorbed_percent * phrase_count
        )
        scored_df = phrases_df.filter(~is_absorbed).withColumn(
            "cut", _min_split_score()
        )
        total_words = F.col("left")[0].alias("n")
        return materialize(
            scored_df.select(
                "lang", "phrase", "a", "cut.l", "cut.r", total_words, "cut.score"
            )
        )


def top_collocations(scored_df: DataFrame, limit: int = 2000) -> DataFrame:
    """Return the top ``limit`` rows of ``find_collocations`` per language, with a 1-based ``rank``.

    Rows are ranked by score descending, then count descending, then phrase in byte order.
    """
    # Range-partitioned ranking avoids sending a skewed language to a single task.
    negated_df = scored_df.withColumns({"_score": -F.col("score"), "_a": -F.col("a")})
    ranked_df = with_row_number(
        negated_df, ["lang"], ["_score", "_a", "phrase"], "_before"
    )
    rank = (F.col("_before") + 1).alias("rank")
    top_df = ranked_df.filter(F.col("_before") < limit)
    return top_df.select("lang", rank, "phrase", "a", "l", "r", "n", "score")


def _merge_sorted_counts(
    counts_df: DataFrame,
    words: Column,
    num_slices: int,
    max_words: int,
    scratch: Scratch,
) -> DataFrame:
    """Merge the count streams sorted by ``words``. Phrases near slice boundaries may be duplicated."""
    # A trailing space after every word makes a phrase's key start with the keys of all its prefixes.
    sort_key = F.when(F.col("size") == 0, "").otherwise(F.concat(words, F.lit(" ")))
    sorted_df = scratch.table(
        counts_df.withColumn("key", sort_key)
        .repartitionByRange(num_slices, "lang", "key")
        .sortWithinPartitions("lang", "key")
        .withColumn("slice", F.spark_partition_id())
    )
    # Copy the prefixes of each slice's first row into that slice to seed the shorter streams' cursors.
    first_rows_df = sorted_df.groupBy("slice").agg(
        F.min(F.struct("lang", "key", "size")).alias("head")
    )
    prefix_keys = F.transform(
        F.sequence(F.lit(0), F.col("head.size") - 1),
        lambda size: F.ltrim(
            F.concat(
                F.call_function("substring_index", "head.key", F.lit(" "), size),
                F.lit(" "),
            )
        ),
    )
    carryover_df = first_rows_df.filter(F.col("head.size") > 0).select(
        "slice", "head.lang", F.explode(prefix_keys).alias("key")
    )
    carryover_df = join_lookup(
        sorted_df.drop("slice"), scratch.table(carryover_df), ["lang", "key"]
    )
    by_slice = sorted_df.unionByName(carryover_df).groupBy("slice")
    return by_slice.applyInArrow(
        lambda rows: _merge_slice(rows, max_words), _MERGED_SCHEMA
    )


def _merge_slice(rows: pa.Table, max_words: int) -> pa.Table:
    """Add each phrase's prefix counts (0, 1, ... words) and its most frequent extension's count."""
    rows = rows.sort_by([("lang", "ascending"), ("key", "ascending")])
    sizes = rows["size"].to_numpy()
    counts = rows["count"].to_numpy()
    prefix_counts = np.zeros((len(rows), max_words), np.int64)
    extension_counts = np.zeros(len(rows), np.int64)
    for size, cursor in enumerate(_merge_cursors(sizes, max_words)):
        prefix_counts[:, size] = counts[cursor]
        is_extension = sizes == size + 1
        np.maximum.at(extension_counts, cursor[is_extension], counts[is_extension])
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
    prefix_count_lists = pa.ListArray.from_arrays(
        offsets, prefix_counts[np.arange(max_words) < sizes[:, None]]
    )
    merged = rows.select(["lang", "phrase", "count"]).append_column(
        "parts", prefix_count_lists
    )
    return merged.append_column("extension", pa.array(extension_counts)).filter(
        sizes > 1
    )


def _merge_cursors(sizes: np.ndarray, num_streams: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the index of its most recent row at every step of the merge."""
    row_indices = np.arange(len(sizes))
    return (
        np.maximum.accumulate(np.where(sizes == size, row_indices, 0))
        for size in range(num_streams)
    )


def _reverse_words(phrase: str) -> Column:
    return F.array_join(F.reverse(F.split(phrase, " ")), " ")


def _min_split_score() -> Column:
    num_words = F.size("left")

    def score_split(split_index: Column) -> Column:
        left_count = F.col("left")[split_index]
        right_count = F.col("right")[num_words - split_index]
        score = F.call_function(
            "div",
            F.col("a").cast(_EXACT_DECIMAL_TYPE) * 2_000_000,
            left_count.cast(_EXACT_DECIMAL_TYPE)
            + right_count.cast(_EXACT_DECIMAL_TYPE),
        )
        return F.struct(
            score.alias("score"),
            split_index.alias("k"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return F.array_min(F.transform(F.sequence(F.lit(1), num_words - 1), score_split))
