import itertools
import random

import pytest

from logflow.llm.jaccard import (
    find_near_duplicate_groups,
    find_similar_pairs,
    remove_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows


def shingles(text, width=5):
    words = split_ascii_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, width=5, percent=80):
    sets = [shingles(text, width) for text in texts]
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in itertools.combinations(range(len(texts)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def brute_force_components(texts, width=5, percent=80):
    component_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, width, percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingles(text, width)), component_ids[n])
        for n, text in enumerate(texts)
    ]


def generate_near_duplicates(seed):
    """Generate exact copies and edit chains near the similarity threshold, many sharing a passage."""
    rng = random.Random(seed)
    shared_passage, texts = generate_text(rng, 60), []
    for _ in range(12):
        variants = [
            f"{generate_text(rng, rng.randint(3, 90))} {shared_passage * rng.randint(0, 1)}"
        ]
        for _ in range(rng.randint(0, 20)):
            words = rng.choice(variants).split()
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 4)] = [generate_text(rng, 1)]
            variants.append(" ".join(words))
        texts += variants
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force(spark):
    texts = (
        generate_near_duplicates(1)
        + EDGE_CASE_TEXTS
        + ["ONE", "été", "ÉTÉ", "one two", "two one", "", None]
    )
    docs = add_conflicting_columns(
        documents(spark, texts), "size", "digest", "set_id", "component_id"
    )
    assert rows(find_near_duplicate_groups(docs)) == brute_force_components(texts)


def test_groups_match_brute_force_without_broadcasts_at_custom_threshold(
    spark, without_broadcasts
):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(90)
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), width=1, percent=60)
    assert rows(groups) == brute_force_components(texts, width=1, percent=60)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(3)
    pairs, members = find_similar_pairs(documents(spark, texts))
    sets = [shingles(text) for text in texts]
    set_ids = [sets.index(shingle_set) for shingle_set in sets]
    assert rows(members) == [
        (n, len(shingle_set), set_ids[n]) for n, shingle_set in enumerate(sets)
    ]
    expected = [
        (a, b, overlap, pytest.approx(overlap / len(sets[a] | sets[b])))
        for (a, b), overlap in sorted(brute_force_similar_pairs(texts).items())
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert rows(pairs) == expected and len(expected) > 20


def test_inclusive_threshold_with_null_negative_and_duplicate_ids(spark):
    words = [f"w{n}" for n in range(14)]
    ten, eight, six = (" ".join(words[: size + 4]) for size in (10, 8, 6))
    docs = documents(
        spark, [ten, eight, six, ten, ten, "other"], ids=[-3, 5, 6, -3, None, 5]
    )
    docs = add_conflicting_columns(docs, "row", "stays", "text_hash")
    groups = find_near_duplicate_groups(docs)
    assert rows(groups) == [
        (None, 10, None),
        (-3, 10, -3),
        (-3, 10, -3),
        (5, 1, 5),
        (5, 8, -3),
        (6, 6, 6),
    ]
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id", "text")) == [
        (None, ten),
        (-3, ten),
        (5, "other"),
        (6, six),
    ]


def test_deduplication_keeps_distinct_texts_with_same_id(spark, without_broadcasts):
    records = [
        (1, "a copy"),
        (2, "A copy"),
        (2, "the only one"),
        (3, "first"),
        (3, "second"),
        (3, "second"),
        (3, "SECOND"),
        (4, ""),
        (4, ""),
        (5, None),
        (6, None),
    ]
    docs = spark.createDataFrame(records, "key long, body string")
    docs = docs.selectExpr(
        "*", "map('a', key) AS `meta.data`", "0 AS doc_id", "0 AS text"
    )
    deduped_df = remove_near_duplicates(docs, id_col="key", text_col="body")
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df.selectExpr("key", "lower(body)")) == [
        (1, "a copy"),
        (2, "the only one"),
        (3, "first"),
        (3, "second"),
        (4, ""),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
