"""Tests for the corpus pipeline. The documents, their language and their insults are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from logflow.llm.jobs import MIXING_BLOCK_TOKENS
from logflow.plans.workspace import materialize
from tests.llm.corpora import (
    load_default_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import session_settings

SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = ("row", "language", "toxicity", "mix", "component_id", "length")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    records = [
        (n, generate_text(rng, 80), "ka", "large" if n < 80 else f"small{n % 2}")
        for n in range(100)
    ]
    records += [
        (n, f"{generate_text(rng, 40)} idiot", "ka", "large") for n in range(100, 120)
    ]
    records += [
        (200, None, None, None),
        (201, "123 ...", "ka", "large"),
        (202, f"{generate_text(rng, 9_000)} 1d10t", "ka", "large"),
        (203, records[1][1], "ka", "large"),
        (204, records[2][1] + " kalo", "ka", "large"),
        records[3],
        (205, generate_text(rng, 9_000), None, None),
        (206, generate_text(rng, 80), "ka", "tiny"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = add_conflicting_columns(
        spark.createDataFrame(records, SCHEMA), *CONFLICTING_COLUMNS
    )
    docs_df.selectExpr("*", "map('a', 1) AS `meta.data`").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n >= 100)) for n in range(120)] + [(5, 0), (6, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    columns = docs_df.columns
    input_ids = Counter(row.doc_id for row in docs_df.collect())
    tokenizer = load_default_tokenizer()
    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns and {
            docs_df.first()[c] for c in CONFLICTING_COLUMNS
        } == {"clutter"}
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    assert sorted(input_ids - ids_by_stage["language"]) == [200, 201]
    assert sorted(ids_by_stage["language"] - ids_by_stage["toxicity"]) == [
        *range(100, 120),
        202,
    ]
    assert sorted(ids_by_stage["toxicity"] - ids_by_stage["near_duplicates"]) == [
        3,
        203,
        204,
    ]
    dropped_by_mixing = ids_by_stage["near_duplicates"] - ids_by_stage["mixing"]
    assert max(dropped_by_mixing) < 80

    def count_source_tokens(stage_name, source):
        source_docs = (
            docs_by_id[doc_id]
            for doc_id in ids_by_stage[stage_name]
            if docs_by_id[doc_id].source == source
        )
        return sum(
            len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
            for row in source_docs
        )

    sources = {row.source for row in docs_by_id.values()}
    token_counts = sorted(
        count_source_tokens("near_duplicates", source) for source in sources
    )
    quota = (
        token_counts[len(token_counts) // 2]
        * count_source_tokens("near_duplicates", "large")
    ) ** 0.5
    assert (
        0 <= count_source_tokens("mixing", "large") - quota < MIXING_BLOCK_TOKENS + 300
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(ids_by_stage["mixing"])


def test_every_sequence_prefix_preserves_skewed_source_proportions(spark, data_dir):
    rng = random.Random(2)
    sources = rng.choices("abc", [30, 4, 1], k=12_000)
    records = [
        (n, "kalo " * rng.randint(1, 300), "ka", source)
        for n, source in enumerate(sources)
    ]
    stages = dict(corpus_pipeline.STAGES)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = materialize(
            stages["mixing"](spark, spark.createDataFrame(records, SCHEMA), data_dir)
        )
    pieces = stages["packing"](spark, mixed_df, data_dir).select(
        "sequence_id", "doc_id", "length"
    )
    pieces = sorted(pieces.collect())
    running_totals = Counter()
    totals = Counter()
    for _, doc_id, length in pieces:
        totals[sources[doc_id]] += length
    assert (
        len(mixed_df.inputFiles()) > 4
        and totals["a"] > 2 * totals["b"] > 6 * totals["c"]
    )
    for _, doc_id, length in pieces:
        running_totals[sources[doc_id]] += length
        for source, total in totals.items():
            assert (
                abs(
                    running_totals[source]
                    - total * running_totals.total() / totals.total()
                )
                < 3 * MIXING_BLOCK_TOKENS
            )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).count() == 0


@pytest.mark.parametrize(
    ("name", "size"),
    [
        ("language", 0),
        ("toxicity", 2),
        ("near_duplicates", 2),
        ("mixing", 2),
        ("packing", 2),
    ],
)
def test_every_stage_handles_all_null_rows(spark, data_dir, name, size):
    nulls_df = spark.createDataFrame([(None,) * 4] * 2, SCHEMA)
    assert dict(corpus_pipeline.STAGES)[name](spark, nulls_df, data_dir).count() == size
