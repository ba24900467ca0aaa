"""Locate and redact benchmark passages that have leaked into a corpus.

``decontamination`` measures how much of a document is contaminated. This module finds the exact
spans, so a long document need not be dropped for one quoted question. It uses only built-in Spark
functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.decontamination import build_benchmark_windows
from logflow.llm.positional_index import PositionalIndex, build_postings
from logflow.plans.joins import join_lookup
from logflow.plans.workspace import Scratch, materialize

# Word separators used by the index: all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_leaked_spans(
    index: PositionalIndex, windows: DataFrame, slack: int = 0
) -> DataFrame:
    """Return the maximal word spans that match windows from ``build_benchmark_windows``.

    The result has the index's ``row`` and ``doc_id``, and each span's zero-based ``first_word`` and
    ``last_word``. Overlapping or adjacent matches are merged. Uncontaminated texts have no spans.
    """
    matches = index.search(windows.select("phrase_id", "words").distinct(), slack)
    # Keep at most one row per word position, regardless of how many windows start there.
    longest_matches = matches.groupBy("row", "first_word").agg(
        F.max("last_word").alias("last_word")
    )
    window_spec = Window.partitionBy("row").orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("first_word") > prev_max_end + 1, F.lit(True))
    spans = (
        longest_matches.withColumn(
            "opening", F.when(is_span_start, F.col("first_word"))
        )
        .withColumn("first_word", F.max("opening").over(window_spec))
        .groupBy("row", "first_word")
        .agg(F.max("last_word").alias("last_word"))
    )
    return index.documents().select("row", "doc_id").join(spans, "row")


def redact_leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 10,
    slack: int = 0,
    marker: str = "\n",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span from ``find_leaked_spans`` with ``marker``, keeping all rows and columns.

    Punctuation and whitespace following a span are removed with it; the remaining text keeps its
    case and spacing. Texts are searched only once, so matches created by a redaction are not found.

    Null, empty and uncontaminated texts are unchanged, and long texts are searched in full. Rows
    are keyed by a hash of their text, so ids may be null or duplicated, and other columns may have
    any name. Empty input produces an empty result, and an empty benchmark changes nothing.
    """
    windows = build_benchmark_windows(benchmark, width)
    digest = F.unhex(F.sha2(text_col, 256)).alias("digest")
    keyed_docs = docs.select(
        digest, F.col(text_col).alias("text"), F.struct("*").alias("whole")
    )
    with Scratch(docs.sparkSession) as scratch:
        index = PositionalIndex(
            scratch.table(build_postings(keyed_docs, id_col="digest"))
        )
        spans = F.sort_array(F.collect_set(F.struct("first_word", "last_word"))).alias(
            "spans"
        )
        by_digest = find_leaked_spans(index, windows, slack).groupBy(
            F.col("doc_id").alias("digest")
        )
        leaked_spans = materialize(by_digest.agg(spans))
    contaminated_text = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("text"))
    pieces = F.concat(
        F.array(F.regexp_extract(contaminated_text, f"^[{_SEPARATORS}]*", 0)),
        F.regexp_extract_all(
            contaminated_text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
        ),
    )
    # Wrap the pieces in a generator (explode) so Spark evaluates them once rather than per span.
    keyed_docs = join_lookup(keyed_docs, leaked_spans, ["digest"], "left").withColumn(
        "pieces", F.explode(F.array(pieces))
    )
    redacted_text = F.coalesce(
        _redact_spans(F.col("pieces"), F.col("spans"), marker), "text"
    )
    return keyed_docs.select(
        F.col("whole").withField(text_col, redacted_text).alias("whole")
    ).select("whole.*")


def _redact_spans(pieces: Column, spans: Column, marker: str) -> Column:
    """Concatenate the pieces with ``marker`` replacing each span. Piece 0 precedes the first word."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform(spans, lambda span: span.last_word + 2)
    )
    ends = F.concat(
        F.transform(spans, lambda span: span.first_word + 1), F.array(F.size(pieces))
    )

    def concat_pieces(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(pieces, start + 1, end - start), "")

    return F.array_join(F.zip_with(starts, ends, concat_pieces), marker)
