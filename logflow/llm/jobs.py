"""Job entry points that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.collocations import find_collocations, top_collocations
from logflow.llm.decontamination import find_contamination
from logflow.llm.encoding import token_count
from logflow.llm.jaccard import find_near_duplicate_groups
from logflow.llm.katz import score_corpus, tokenize_corpus, train_katz
from logflow.llm.language import LanguageModel, identify_language, train_language_model
from logflow.llm.license_texts import KEY_PHRASES
from logflow.llm.licenses import distinct_labels, scan_licenses
from logflow.llm.mixing import mix_with_temperature
from logflow.llm.neighbours import nearest_neighbours
from logflow.llm.packing import pack_documents
from logflow.llm.spelling import group_spelling_variants, extract_letter_runs
from logflow.llm.token_counts import count_tokens
from logflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from logflow.plans.joins import join_lookup
from logflow.sources.tables import table_path

# Fold counts for the classifiers and the language model. One fold is held out from training.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
MIXING_BLOCK_TOKENS = 2048
QUERY_SAMPLE_INTERVAL = 20
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``num_folds`` folds (false for null ids)."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the training split."""
    docs = read_corpus_table(spark, data_dir)
    return train_language_model(docs.filter(~is_held_out(CLASSIFIER_FOLDS)))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the training split. Conflicting labels resolve to toxic."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return train_toxicity_model(join_lookup(docs, labels, ["doc_id"]))


def mix_sources_with_temperature(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Mix sources by token count, with square-root weighting for sources above the median size.

    Token counts include end tokens. The result has ``doc_id``, ``source``, ``tokens``, the
    ``extra_cols`` and ``mix``.
    """
    tokens = (token_count(docs.sparkSession, "text") + 1).alias("tokens")
    sized_docs = docs.select("doc_id", "source", tokens, *extra_cols)
    return mix_with_temperature(
        sized_docs, size="tokens", block_size=MIXING_BLOCK_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    pieces = pack_documents(read_corpus_table(spark, data_dir))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's licenses using all templates, with a key-phrase-only baseline.

    The score is the completeness of the best match, or 0 if nothing matches.
    """
    matches = F.col("matches")
    baseline = F.filter(
        matches, lambda match: match.template.isin([t.name for t in KEY_PHRASES])
    )
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(baseline).cast("long").alias("n_base"),
        F.array_min(baseline.first_word).alias("first_word"),
        F.array_max(baseline.first_word).alias("last_word"),
        F.array_join(distinct_labels(baseline), ",").alias("base_labels"),
        F.array_join(distinct_labels(matches), ",").alias("labels"),
        F.coalesce(F.array_max(matches.completeness), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model and a unigram baseline."""
    corpus = tokenize_corpus(
        read_corpus_table(spark, data_dir), ~is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    model = train_katz(corpus)
    return score_corpus(model, corpus).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.discounts.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line. A document's line counts sum to the count for its full text."""
    return count_tokens(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = identify_language(
        read_corpus_table(spark, data_dir), fit_language_model(spark, data_dir)
    )
    return docs.select(
        "doc_id",
        is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the cues that contributed to it."""
    docs = score_toxicity(
        read_corpus_table(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return docs.select(
        "doc_id",
        is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("toxicity.cues", ",").alias("cues"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token offset in a mixed stream that downweights large sources."""
    return mix_sources_with_temperature(read_corpus_table(spark, data_dir)).select(
        "doc_id", "source", "mix.*"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return top_collocations(find_collocations(read_corpus_table(spark, data_dir)))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a more frequent spelling at edit distance 1, if one exists."""
    return group_spelling_variants(
        extract_letter_runs(read_corpus_table(spark, data_dir).select("text"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word benchmark windows.

    The matching benchmark items are reported as a count and a digest of their sorted ids.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
