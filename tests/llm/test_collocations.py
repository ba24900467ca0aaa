"""Tests for collocation extraction. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from logflow.llm import collocations, jobs, phrase_counts
from logflow.llm.collocations import find_collocations, top_collocations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    add_conflicting_columns,
)

SCHEMA = "lang string, text string"


def brute_force_collocations(
    records, min_count=30, max_words=4, percent=80, limit=2000
):
    """Rank collocations by counting all n-grams and comparing each candidate with its supersets."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in records:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = tuple(split_ascii_words(segment, r"[^\x20\x09]+"))
            for size in range(1, max_words + 1):
                ngrams = (
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start in range(len(longer))
            for end in range(start + 2, len(longer) + 1)
            if end - start < len(longer)
            and 100 * freq[longer] >= percent * freq[longer[start:end]]
        }
        scored = []
        for words in candidates - subsumed:
            splits = [(freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))]
            left, right = min(
                splits, key=lambda split: 2_000_000 * freq[words] // sum(split)
            )
            score = 2_000_000 * freq[words] // (left + right)
            scored.append(
                (" ".join(words), freq[words], left, right, total_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return sorted(result)


def collect_top_collocations(docs, limit=2000, **options):
    return sorted(
        map(
            tuple, top_collocations(find_collocations(docs, **options), limit).collect()
        )
    )


def test_scores_phrase_by_min_split_and_drops_subsumed_phrases(spark):
    records = [("en", "New York City, new shoes. In New\tYork City")] * 2 + [
        ("en", "city")
    ]
    assert collect_top_collocations(
        spark.createDataFrame(records, SCHEMA), min_count=3
    ) == [("en", 1, "new york city", 4, 6, 4, 19, 800_000)]


@pytest.mark.parametrize(("slice_rows", "filter_cells"), [(200_000, 1 << 22), (70, 1)])
def test_matches_brute_force_across_slice_sizes_and_with_saturated_filter(
    spark, monkeypatch, slice_rows, filter_cells
):
    monkeypatch.setattr(collocations, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(1)
    # Words that are prefixes of each other or contain bytes below 0x20 exercise key ordering.
    words = [
        "a",
        "A",
        "a\x01",
        "ab",
        "b",
        "É",
        "é",
        "🙂",
        "￮",
        "x y z",
        "b.",
        "a,b",
        "\n",
    ]
    records = [
        (rng.choice(["en", "en", "", None, "und"]), " ".join(rng.choices(words, k=60)))
        for _ in range(150)
    ]
    records += [(lang, text) for text in EDGE_CASE_TEXTS for lang in ("en", None)] + [
        records[0]
    ] * 3
    docs = add_conflicting_columns(
        spark.createDataFrame(records, SCHEMA), "phrase", "count", "size", "key"
    )
    expected = brute_force_collocations(records, min_count=4, limit=150)
    assert collect_top_collocations(docs, limit=150, min_count=4) == expected
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4}


def test_counts_texts_and_segments_larger_than_one_batch(spark):
    records = [
        ("en", "one two three four five. " * 200_000),
        ("de", "x"),
        ("en", "la " * 1_500_000),
    ]
    assert collect_top_collocations(
        spark.createDataFrame(records, SCHEMA).coalesce(1)
    ) == [
        (
            "en",
            1,
            "one two three four",
            200_000,
            200_000,
            200_000,
            2_500_000,
            1_000_000,
        ),
        (
            "en",
            2,
            "two three four five",
            200_000,
            200_000,
            200_000,
            2_500_000,
            1_000_000,
        ),
        ("en", 3, "la la la la", 1_499_997, 1_500_000, 1_499_998, 2_500_000, 999_998),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left = 2**63 - 1
    right = 2**63 - 3
    counts_df = spark.createDataFrame(
        [(phrase_count, [0, left], [0, right])], ["a", "left", "right"]
    )
    [(min_split,)] = counts_df.select(collocations._min_split_score()).collect()
    assert min_split.score == 2_000_000 * phrase_count // (left + right)


@pytest.mark.parametrize("table", [[], [(None, None)], [("en", "too rare")]])
def test_returns_no_rows_without_frequent_words(spark, table):
    assert collect_top_collocations(spark.createDataFrame(table, SCHEMA)) == []


def test_job_matches_brute_force(spark, larger_sample_dir):
    records = (
        jobs.read_corpus_table(spark, larger_sample_dir)
        .select("lang", "text")
        .collect()
    )
    actual = sorted(
        map(tuple, jobs.phrase_collocations(spark, larger_sample_dir).collect())
    )
    assert actual and actual == brute_force_collocations(records)
