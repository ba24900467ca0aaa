import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import jobs, katz
from logflow.llm.katz import (
    RESERVED_MASS,
    KatzModel,
    good_turing_discounts,
    score_corpus,
    tokenize_corpus,
    train_katz,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    generate_text,
    add_conflicting_columns,
)

START, END = "<start of text>", "<end of text>"


class ReferenceKatzModel:
    """In-memory Katz backoff model keyed by word tuples, with lazily computed backoff weights."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.predictions(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        counts_of_counts = np.zeros((order, 8))
        for context, word_counts in self.after.items():
            for count in word_counts.values():
                counts_of_counts[len(context), min(count, 7)] += 1
        self.taken = [
            good_turing_discounts(histogram) for histogram in counts_of_counts
        ]
        self.probability = cache(self.probability)
        self.weight = cache(self.weight)

    def predictions(self, text):
        tokens = (START, *split_ascii_words(text), END)
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, word):
        counts = self.after.get(context, Counter())
        if counts[word]:
            return (
                counts[word] - self.taken[len(context)][min(counts[word], 6)]
            ) / counts.total()
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context):
        seen_words = self.after.get(context, ())
        remaining_mass = 1 - sum(self.probability(context, word) for word in seen_words)
        if not context:
            return remaining_mass / (len(seen_words) + 1)
        return remaining_mass / (
            1 - sum(self.probability(context[1:], word) for word in seen_words)
        )

    def log10(self, text):
        return sum(
            math.log10(self.probability(*prediction))
            for prediction in self.predictions(text)
        )


def generate_texts(seed, count):
    rng = random.Random(seed)
    return [
        generate_text(rng, rng.randint(0, 40), ("ka", "lo", "MI", "tu"))
        for _ in range(count)
    ]


def test_good_turing_discounts_match_hand_computed_values():
    discounts = good_turing_discounts(np.array([0, 100, 30, 14, 8, 5, 3, 9]))
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.18) / 0.82)
    assert discounts[6] == RESERVED_MASS
    assert discounts[1:6] @ [100, 30, 14, 8, 5] == pytest.approx(100)
    assert good_turing_discounts(np.zeros(8)).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        0.5,
        RESERVED_MASS,
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, order):
    texts = generate_texts(1, 150) + EDGE_CASE_TEXTS
    docs = add_conflicting_columns(
        documents(spark, texts), "training", "block", "tokens"
    )
    corpus = tokenize_corpus(docs, F.col("doc_id") % 4 != 0)
    scores = sorted(score_corpus(train_katz(corpus, order), corpus).collect())
    reference = ReferenceKatzModel(
        [text for n, text in enumerate(texts) if n % 4], order
    )
    counts = reference.after[()]
    assert len(scores) == len(texts)
    for row, text in zip(scores, texts):
        tokens = [*split_ascii_words(text), END]
        total = counts.total() + 0.1 * (len(counts) + 1)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.log10_probability == pytest.approx(reference.log10(text), rel=1e-6)
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / total) for token in tokens
        )
        assert row.unigram_log10_probability == pytest.approx(unigram_score)


def test_scores_match_reference_with_small_fan_out_and_larger_corpus(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "_TOKENS_PER_SHARD", 100)
    train_texts = generate_texts(4, 60)
    eval_texts = generate_texts(5, 200)
    model = train_katz(
        tokenize_corpus(documents(spark, train_texts, partitions=6)), 3, fan_out=4
    )
    corpus = tokenize_corpus(documents(spark, eval_texts, partitions=8))
    scores = sorted(score_corpus(model, corpus, fan_out=4).collect())
    expected = list(map(ReferenceKatzModel(train_texts, 3).log10, eval_texts))
    assert [row.log10_probability for row in scores] == pytest.approx(expected)


def test_reference_model_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(generate_texts(2, 60), 3)
    vocabulary = list(reference.after[()])
    for context in [*list(reference.after)[:40], ("never", "seen")]:
        unseen_mass = (len(vocabulary) + 1) * reference.probability(
            context, "no such word"
        )
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) + unseen_mass == pytest.approx(1)


def test_saved_model_scores_new_corpus_with_duplicate_rows_and_null_ids(
    spark, tmp_path
):
    train_texts = generate_texts(3, 50) * 2
    eval_texts = ["ka lo new", "ka lo new", None]
    train_katz(tokenize_corpus(documents(spark, train_texts, ids=[7] * 100)), 3).save(
        f"{tmp_path}/katz"
    )
    model = KatzModel.load(spark, f"{tmp_path}/katz")
    scores = score_corpus(
        model, tokenize_corpus(documents(spark, eval_texts, ids=[1, 1, None]))
    )
    expected = sorted(map(ReferenceKatzModel(train_texts, 3).log10, eval_texts))
    assert sorted(row.log10_probability for row in scores.collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("texts", [[], ["nothing is learnt"]])
def test_empty_model_assigns_probability_one(spark, texts):
    corpus = tokenize_corpus(documents(spark, texts), F.lit(None).cast("boolean"))
    scores = score_corpus(train_katz(corpus), corpus).collect()
    assert [(row.n_known, row.log10_probability) for row in scores] == [(0, 0)] * len(
        texts
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    held_out = jobs.language_model_scores(spark, larger_sample_dir).filter("held_out")
    score, baseline = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert baseline < score < 0
