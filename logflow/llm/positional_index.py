"""Positional inverted index for phrase search, implemented with built-in Spark functions.

The index is partitioned by document. Each task inverts its own texts and writes the postings sorted
by term bucket, so the build needs no shuffle and never collects a term's posting list in one place.

A search subtracts each term's offset in the phrase from its positions to get candidate phrase
starts, then intersects the posting lists starting with the rarest term. The long posting lists of
common words are therefore read only for the few remaining candidate documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import explode_numbers
from logflow.llm.words import extract_terms
from logflow.plans.joins import join_aggregate, join_lookup
from logflow.plans.workspace import Scratch, materialize

NUM_BUCKETS = 1 << 14
# Bucket reserved for document metadata rows.
_DOCUMENTS_BUCKET = -1
_CANDIDATE_COLUMNS = ["row", "phrase_id", "length", "first_word"]


def build_postings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build the index rows for ``docs``. The result must be written before it is searched.

    Every row of ``docs`` gets a unique row number, even if its id is null or duplicated. Null or
    empty texts have no postings. Long texts are not truncated: every word gets a posting.
    """
    tokenized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.concat(F.array(F.lit("")), extract_terms(text_col)).alias("terms"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("n_words", F.size("terms") - 1)
    # Emit document metadata in the same pass as the postings, so task retries keep them consistent.
    is_metadata = F.col("place") == 0
    return (
        tokenized.select(
            "row", "doc_id", "n_words", F.posexplode("terms").alias("place", "term")
        )
        .select(
            F.when(is_metadata, _DOCUMENTS_BUCKET)
            .otherwise(_term_bucket("term"))
            .alias("bucket"),
            "term",
            "row",
            F.when(is_metadata, F.col("n_words"))
            .otherwise(F.col("place") - 1)
            .alias("position"),
            F.when(is_metadata, F.col("doc_id")).alias("doc_id"),
        )
        .sortWithinPartitions("bucket")
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index backed by the persisted output of ``build_postings``."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
    ) -> "PositionalIndex":
        """Index every word of ``docs`` and write the reusable index to a new directory."""
        build_postings(docs, id_col, text_col).write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written by ``build``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``row``, ``doc_id`` and ``n_words`` of each indexed document."""
        n_words = F.col("position").cast("long").alias("n_words")
        return self.table.filter(F.col("bucket") == _DOCUMENTS_BUCKET).select(
            "row", "doc_id", n_words
        )

    def lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings (``term``, ``row``, ``position``) of the given terms."""
        terms = terms.select("term").distinct()
        buckets = terms.agg(F.collect_set(_term_bucket("term"))).first()[0]
        bucket_filter = (
            f"bucket IN ({', '.join(map(str, sorted(buckets)))})"
            if buckets
            else "false"
        )
        postings = self.table.filter(bucket_filter).select("term", "row", "position")
        return join_lookup(postings, terms, ["term"], "left_semi")

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all in-order matches of each phrase's ``words``. ``phrase_id`` must be unique.

        With a ``slack`` of 0 the words must be consecutive; otherwise up to ``slack`` other words
        in total may occur between them. The result has ``phrase_id``, ``row`` and the zero-based
        ``first_word`` and ``last_word``. Matches may overlap, but only the shortest is returned for
        each start position. An empty phrase has no matches.
        """
        if slack < 0:
            raise ValueError("slack must not be negative")
        shift = explode_numbers(range(slack + 1)).alias("shift")
        with Scratch(self.table.sparkSession) as scratch:
            plan = scratch.table(self._rarest_first(phrases, scratch))
            anchors = plan.filter(F.col("turn") == 0)
            first_word = F.col("position") - F.col("offset") - F.col("shift")
            candidates = (
                join_lookup(self.lists(anchors), anchors, ["term"])
                .select("*", shift)
                .withColumn("first_word", first_word)
                .filter(F.col("first_word") >= 0)
                .select(*_CANDIDATE_COLUMNS)
            )
            second_terms = plan.filter(
                F.col("turn") == F.least(F.lit(1), F.col("length") - 1)
            )
            hits = _intersect_postings(
                candidates, second_terms, self.lists(second_terms), shift
            )
            candidates = scratch.table(hits.select(*_CANDIDATE_COLUMNS).distinct())
            candidate_rows = scratch.table(candidates.select("row").distinct())
            postings = join_lookup(
                self.lists(plan), candidate_rows, ["row"], "left_semi"
            )
            return materialize(
                _in_order(_intersect_postings(candidates, plan, postings, shift))
            )

    def _rarest_first(self, phrases: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and rank (``turn``), rarest first.

        Phrases containing a term that is not in the corpus are dropped.
        """
        phrase_terms = phrases.select(
            "phrase_id",
            F.size("words").alias("length"),
            F.posexplode("words").alias("offset", "term"),
        )
        frequencies = scratch.table(self.lists(phrase_terms).groupBy("term").count())
        terms_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "offset", "term"))
        )
        return (
            join_aggregate(phrase_terms, frequencies, ["term"])
            .groupBy("phrase_id", "length")
            .agg(terms_by_frequency.alias("terms"))
            .filter(F.size("terms") == F.col("length"))
            .select("phrase_id", "length", F.posexplode("terms").alias("turn", "own"))
            .select("phrase_id", "length", "turn", "own.offset", "own.term")
        )


def _intersect_postings(
    candidates: DataFrame, plan: DataFrame, postings: DataFrame, shift: Column
) -> DataFrame:
    """Return each candidate's ``offset`` and ``shift`` for the plan terms that match a posting."""
    position = F.col("first_word") + F.col("offset") + F.col("shift")
    expected = join_lookup(
        candidates, plan.select("phrase_id", "offset", "term"), ["phrase_id"]
    )
    expected = expected.select("*", shift).withColumn("position", position)
    # Sort-merge join: both sides grow with the corpus, and one posting per position means no skew.
    return expected.join(
        postings.hint("merge"), ["row", "position", "term"], "left_semi"
    )


def _in_order(hits: DataFrame) -> DataFrame:
    """Keep candidates whose terms all occur in order, matching each term as early as possible."""

    def advance(state: Column, hit: Column) -> Column:
        is_valid = F.when(hit.offset == 0, hit.shift == 0).otherwise(
            hit.shift >= state.shift
        )
        return F.when((hit.offset == state.offset + 1) & is_valid, hit).otherwise(state)

    initial_state = F.struct(F.lit(-1), F.lit(0)).cast(
        "struct<offset: int, shift: int>"
    )
    sorted_hits = F.sort_array(F.collect_list(F.struct("offset", "shift")))
    last_word = F.col("first_word") + F.col("end.offset") + F.col("end.shift")
    return (
        hits.groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.aggregate(sorted_hits, initial_state, advance).alias("end"))
        .filter(F.col("end.offset") == F.col("length") - 1)
        .select("phrase_id", "row", "first_word", last_word.alias("last_word"))
    )


def _term_bucket(term_col: str) -> Column:
    return F.hash(term_col).bitwiseAND(NUM_BUCKETS - 1)
