"""Tests for spelling variant grouping. The words and their misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logflow.llm import jobs, spelling
from logflow.llm.spelling import (
    PositionIndex,
    group_spelling_variants,
    extract_letter_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    add_conflicting_columns,
)

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_variant_groups(occurrences, min_length=5, min_count=3):
    """Compute the expected variant groups by comparing every pair of words."""
    counts = Counter(word for word in occurrences if len(word or "") >= min_length)
    vocab = {word: count for word, count in counts.items() if count >= min_count}
    neighbours = {word: [] for word in vocab}
    for a, b in combinations(vocab, 2):
        if abs(len(a) - len(b)) < 2 and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-vocab[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and vocab[best] >= 2 * vocab[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            w,
            parents[w],
            find_root(w),
            vocab[w],
            len(neighbours[w]),
            vocab.get(parents[w]),
        )
        for w in vocab
    )


def collect_variant_groups(spark, occurrences, **options):
    words_df = spark.createDataFrame([(word,) for word in occurrences], "word string")
    words_df = add_conflicting_columns(words_df, "n", "block", "root", "first")
    return sorted(map(tuple, group_spelling_variants(words_df, **options).collect()))


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.data(), st.integers(1, 4), st.integers(0, 1))
def test_position_index_finds_strings_at_edit_distance_one(data, width, length_diff):
    targets, queries = (
        data.draw(
            st.lists(
                st.text("abc", min_size=size, max_size=size),
                min_size=1,
                max_size=max_count,
            )
        )
        for size, max_count in ((width, 150), (width + length_diff, 5))
    )
    targets *= data.draw(st.sampled_from([1, 30]))
    low = data.draw(st.integers(0, len(targets)))
    high = data.draw(st.integers(low, len(targets)))
    letters = np.array(["abc".index(letter) for letter in "".join(targets + queries)])
    index = PositionIndex(letters, np.arange(len(targets)) * width, width)
    query_offsets = len(targets) * width + np.arange(len(queries)) * (
        width + length_diff
    )
    bounds = (np.full(len(queries), bound) for bound in (low, high))
    matches = index.one_error(
        query_offsets, *bounds, length_diff, np.ones(len(queries), bool)
    )
    assert sorted(zip(*matches)) == [
        (i, j)
        for i, query in enumerate(queries)
        for j in range(low, high)
        if is_one_edit_apart(query, targets[j])
    ]


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "colour": 12,
        "color": 24,
        "colours": 6,
        "collours": 3,
        "colouz": 12,
        "dolor": 23,
    }
    assert collect_variant_groups(
        spark, Counter(counts | {"colon": 2, "colo": 99}).elements()
    ) == [
        ("collours", "colours", "color", 3, 1, 6),
        ("color", None, "color", 24, 2, None),
        ("colour", "color", "color", 12, 3, 24),
        ("colours", "colour", "color", 6, 2, 12),
        ("colouz", None, "colouz", 12, 1, None),
        ("dolor", None, "dolor", 23, 1, None),
    ]
    tied_counts = Counter({"aaaab": 3, "aaaaé": 6, "aaaaz": 6, "aaaa🙂": 6, "aaaa￮": 6})
    assert collect_variant_groups(spark, tied_counts.elements())[0] == (
        "aaaab",
        "aaaaz",
        "aaaaz",
        3,
        4,
        6,
    )


@pytest.mark.parametrize("block_words", [20_000, 6])
def test_matches_brute_force_regardless_of_block_splitting(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "_TILE_WORDS", 1_000)
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(900)]
    # Add skew: a third of the vocabulary shares a prefix that covers the first half of each word.
    words += ["samesame" + word for word in words[:400]]
    long_word = "".join(rng.choices("abc", k=3_000))
    words += [
        long_word,
        long_word[:700] + long_word[701:],
        long_word + "a",
        "x" + long_word[1:],
        None,
        "",
    ]
    occurrences = [word for word in words for _ in range(2 ** rng.randint(0, 4))]
    options = {"min_length": 1, "min_count": 1}
    assert collect_variant_groups(
        spark, occurrences, **options
    ) == brute_force_variant_groups(occurrences, **options)


def test_long_variant_chain_resolves_to_root(spark):
    occurrences = ["a" * (5 + step) for step in range(12) for _ in range(2**step)]
    assert {
        row[2] for row in collect_variant_groups(spark, occurrences, min_count=1)
    } == {"a" * 16}


def test_extracts_latin_1_letter_runs_and_lowercases_only_ascii(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉTÉ a×b ÿĀz 3d", "ÉTÉ a×b ÿĀz 3d"]
    runs_df = extract_letter_runs(
        add_conflicting_columns(
            documents(spark, texts, ids=[None] * len(texts)), "word"
        )
    )
    expected = Counter(
        word for text in texts for word in split_ascii_words(text, WORD_PATTERN)
    )
    assert dict(runs_df.groupBy("word").count().collect()) == expected


def test_returns_no_rows_without_eligible_words(spark):
    assert (
        collect_variant_groups(spark, [])
        == collect_variant_groups(spark, [None, "", "rarely"])
        == []
    )


def test_spelling_variants_job_matches_brute_force(spark, sample_dir):
    texts = jobs.read_corpus_table(spark, sample_dir).select("text").collect()
    expected = brute_force_variant_groups(
        word for (text,) in texts for word in split_ascii_words(text, WORD_PATTERN)
    )
    assert (
        sorted(map(tuple, jobs.spelling_variants(spark, sample_dir).collect()))
        == expected
    )
