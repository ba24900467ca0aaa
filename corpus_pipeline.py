"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the schema of ``docs``. The classifiers are trained on the
labelled documents in ``data_dir``. All stages accept an empty DataFrame, and none of them truncates
long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import jobs
from logflow.llm.jaccard import remove_near_duplicates
from logflow.llm.language import identify_language
from logflow.llm.packing import pack_in_order
from logflow.llm.toxicity import score_toxicity
from logflow.plans.workspace import Scratch, working_tables

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a known language.

    The score threshold is inclusive. Duplicate rows are either all kept or all dropped.
    """
    scored_df = identify_language(
        _select_with_row_struct(docs, "text"), jobs.fit_language_model(spark, data_dir)
    )
    return scored_df.filter(F.col("language.score") >= MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts with a toxicity probability of 0.5 or higher.

    Null and empty texts have no features. Duplicate rows are either all kept or all dropped.
    """
    scored_df = score_toxicity(
        _select_with_row_struct(docs, "text"), jobs.fit_toxicity_model(spark, data_dir)
    )
    return scored_df.filter(F.col("toxicity.score") < jobs.TOXICITY_THRESHOLD).select(
        "row.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicates.

    Rows with no id or no words are never clustered. Different texts that share an id are evaluated
    independently.
    """
    return remove_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample overrepresented sources and sort the remaining rows by mix position.

    Sources are weighted by token count; a null or empty text counts as one token. Null sources are
    treated as a single source. Duplicate rows each get their own position, and ties between equal
    or null ids are broken by row content.
    """
    mixed_df = jobs.mix_sources_with_temperature(
        _select_with_row_struct(docs, "doc_id", "source", "text"), "row"
    )
    return mixed_df.filter("mix.selected").orderBy("mix.position").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences: one row per chunk, with its tokens and checksum.

    Sequences are numbered from 0 in mix order, so training on them in that order preserves the
    source proportions. A null or empty text yields only the end token. Duplicate rows are packed
    separately. When sequences are equally full, a chunk goes to the most recently extended one.
    """
    return pack_in_order(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = jobs.read_corpus_table(spark, data_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            with working_tables(spark):
                docs = scratch.table(stage(spark, docs, data_dir))
        return final_stage(spark, docs, data_dir)


def _select_with_row_struct(docs: DataFrame, *col_names: str) -> DataFrame:
    """Select the given columns plus the full row as a ``row`` struct, to avoid name collisions."""
    return docs.select(*col_names, F.struct("*").alias("row"))
