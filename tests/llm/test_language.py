import random

import numpy as np
import pyarrow as pa
import pytest

from logflow.llm import jobs
from logflow.llm.language import (
    LanguageModel,
    identify_language,
    iter_feature_tiles,
    train_language_model,
)
from logflow.llm.samples import sample_by_label
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    count_shuffles,
    add_conflicting_columns,
)

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": ("ka", "lo", "mi", "tu"),
    "ör": ("ör", "sch", "ek", "wy"),
    "жи": ("жи", "до", "ва"),
}


def make_labelled_docs(spark, docs_per_lang, seed=1):
    rng = random.Random(seed)
    records = [
        (lang, generate_text(rng, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(docs_per_lang)
    ]
    return spark.createDataFrame(records, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = spark.createDataFrame(
        [(None, "xx"), ("", "xx"), ("zz", None), ("zz", "")], "lang string, text string"
    )
    return train_language_model(
        add_conflicting_columns(
            make_labelled_docs(spark, 30).union(edge_cases_df), "label", "draw"
        ),
        landmarks=30,
    )


def test_kernel_equals_ngram_cosine_similarity():
    def byte_ngrams(text):
        padded = f" {text.lower()} ".encode()
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana bread", "bandana", "Äpfel", ""]
    [tile] = iter_feature_tiles(pa.array(texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(byte_ngrams, texts)]
        for a in map(byte_ngrams, texts)
    ]
    assert tile @ tile.T == pytest.approx(np.array(expected), abs=1e-5)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_df = make_labelled_docs(spark, 8)
    model = train_language_model(train_df, ridge=0.1)
    labels, texts = zip(*train_df.collect())
    [x_train], [x_test] = iter_feature_tiles(pa.array(texts)), iter_feature_tiles(
        pa.array(["kalo ekwy", "дова"])
    )
    targets = np.where(
        np.array(labels)[:, None] == np.array(model.languages), 1.0, -1.0
    )
    coefficients = np.linalg.solve(
        x_train @ x_train.T + 0.1 * np.eye(len(texts)), targets
    )
    assert x_test @ model.weights == pytest.approx(
        x_test @ x_train.T @ coefficients, abs=1e-3
    )


def test_identifies_language_of_unseen_texts(spark, model):
    predictions = identify_language(make_labelled_docs(spark, 20, seed=2), model)
    assert model.languages == ("ka", "ör", "жи") and count_shuffles(predictions) == 0
    assert all(
        row.language.lang == row.lang and row.language.score > 0.9
        for row in predictions.collect()
    )


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 🙂", "1 " * 100_000 + "жидова дожи", "12 + 3 🙂"]
    docs = add_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "language"
    )
    predictions = [row.language for row in identify_language(docs, model).collect()]
    assert [n for n, result in enumerate(predictions) if result == ("und", 0)] == [
        0,
        1,
        2,
        8,
        10,
    ]
    assert predictions[9].lang == "жи" and all(
        0 <= result.score <= 1 for result in predictions
    )
    assert identify_language(documents(spark, []), model).count() == 0


def test_model_without_labels_predicts_undetermined(spark):
    model = train_language_model(make_labelled_docs(spark, 0))
    assert identify_language(documents(spark, ["text"]), model).first().language == (
        "und",
        0,
    )


def test_sample_size_is_bounded_with_duplicate_texts(spark):
    df = spark.range(30_000).selectExpr(
        "id % 2 AS label", "IF(id % 3 = 0, 'same', string(id)) AS text"
    )
    sample, _ = sample_by_label(df, "label", "text", 200)
    assert all(
        150 < size < 250 for _, size in sample.groupBy("label").count().collect()
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    predictions = jobs.document_languages(spark, larger_sample_dir).filter("held_out")
    joined = predictions.join(
        jobs.read_corpus_table(spark, larger_sample_dir), "doc_id"
    )
    assert joined.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97


def test_breaks_ties_by_language_sort_order():
    texts = pa.array(["either"])
    [tile] = iter_feature_tiles(texts)
    zero_weight_model = LanguageModel(
        ("de", "en"), np.zeros((tile.shape[1], 2), np.float32)
    )
    assert zero_weight_model.predict(texts).to_pylist() == [
        {"lang": "de", "score": 0.5}
    ]
