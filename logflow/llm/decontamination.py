"""Benchmark contamination detection in a training corpus, using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import bitmaps
from logflow.functions.numbers import or_zero
from logflow.llm.positional_index import PositionalIndex, build_postings
from logflow.llm.words import extract_terms
from logflow.plans.joins import join_lookup
from logflow.plans.workspace import Scratch, materialize


def build_benchmark_windows(
    benchmark_df: DataFrame,
    width: int = 10,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Split each benchmark item into sliding windows of ``width`` words.

    Returns ``item_id`` (string), ``words`` and ``phrase_id``, the SHA-256 of the words, which
    identical windows share. A shorter item yields one window, and an item with no words yields none.
    """
    if width < 1:
        raise ValueError("width must be positive")
    items_df = benchmark_df.select(
        F.col(id_col).cast("string").alias("item_id"),
        F.explode(F.array(extract_terms(text_col))).alias("terms"),
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - width + 1, F.lit(1))
    )
    windows = F.transform(start_positions, lambda start: F.slice("terms", start, width))
    return (
        items_df.filter(F.size("terms") > 0)
        .select("item_id", F.explode(windows).alias("words"))
        .withColumn("phrase_id", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    )


def measure_contamination(
    index: PositionalIndex, windows_df: DataFrame, slack: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with the windows from ``build_benchmark_windows``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match) and
    ``item_ids`` (the sorted, distinct ids of matching items). A match may contain up to ``slack``
    intervening words, which also count towards ``n_hit``.

    Duplicate items count once. Items with a null id are searched for but omitted from ``item_ids``.
    """
    with Scratch(windows_df.sparkSession) as scratch:
        windows_df = scratch.table(windows_df.distinct())
        phrases_df = scratch.table(windows_df.select("phrase_id", "words").distinct())
        matches_df = index.search(phrases_df, slack)
        hit_counts_df = (
            matches_df.select(
                "row", F.explode(F.sequence("first_word", "last_word")).alias("place")
            )
            .groupBy("row", bitmaps.word_index("place"))
            .agg(F.bit_or(bitmaps.bit_of("place")).alias("mask"))
            .groupBy("row")
            .agg(F.sum(F.bit_count("mask")).alias("n_hit"))
        )
        matched_phrases_df = matches_df.select("row", "phrase_id").distinct()
        matched_items_df = (
            join_lookup(
                matched_phrases_df,
                windows_df.select("phrase_id", "item_id"),
                ["phrase_id"],
            )
            .groupBy("row")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        contaminated_df = hit_counts_df.join(matched_items_df, "row")
        return materialize(
            join_lookup(
                index.documents(), scratch.table(contaminated_df), ["row"], "left"
            ).select(
                "doc_id",
                "n_words",
                or_zero("n_hit").alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    width: int = 10,
    slack: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Index ``docs_df`` and run ``measure_contamination`` on a benchmark of ``item_id`` and ``text``.

    Words are ASCII-lowercased runs of digits, letters and non-ASCII characters. Each row of
    ``docs_df`` yields one output row based on its own text, even if its id is null or duplicated.
    Null or empty texts have no words, and long texts are not truncated. Other columns are ignored.
    An empty corpus gives an empty result, and an empty benchmark gives no hits.
    """
    windows_df = build_benchmark_windows(benchmark_df, width)
    with Scratch(docs_df.sparkSession) as scratch:
        index = PositionalIndex(
            scratch.table(build_postings(docs_df, id_col, text_col))
        )
        return measure_contamination(index, windows_df, slack)
