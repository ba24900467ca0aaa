"""Tests for benchmark contamination detection. All documents and benchmark items are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from logflow.llm import jobs
from logflow.llm.decontamination import (
    build_benchmark_windows,
    measure_contamination,
    find_contamination,
)
from logflow.llm.positional_index import PositionalIndex, build_postings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    count_shuffles,
    add_conflicting_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items, width=10):
    """Compute contamination by checking every document position against the benchmark windows."""
    item_ids_by_window = {}
    for item_id, text in items:
        words = tuple(split_ascii_words(text, WORD_PATTERN))
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_window.setdefault(words[start : start + width], set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_window))
    result = Counter()
    for doc_id, text in docs:
        words = tuple(split_ascii_words(text, WORD_PATTERN))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if window_item_ids := item_ids_by_window.get(
                    words[start : start + length]
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= window_item_ids
        result[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return result


def to_multiset(df):
    return Counter((*row[:3], tuple(row.item_ids)) for row in df.collect())


def test_matching_ignores_case_and_punctuation(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"So: {item.upper().replace(' ', ', ')}!", item[4:], item[8:], "a 42 b 42"]
    items = spark.createDataFrame([(9, item), (10, item[4:]), (3, "42.")], ITEMS_SCHEMA)
    assert to_multiset(find_contamination(documents(spark, texts), items)) == Counter(
        [
            (0, 12, 11, ("10", "9")),
            (1, 10, 10, ("10", "9")),
            (2, 9, 0, ()),
            (3, 4, 2, ("3",)),
        ]
    )


@pytest.mark.parametrize("joins", [None, "without_broadcasts"])
def test_matches_brute_force_on_edge_cases(spark, request, joins):
    if joins:
        request.getfixturevalue(joins)
    rng = random.Random(1)

    def random_text(num_words):
        return " ".join(rng.choices(["a", "a", "B", "b,", "é", "É", "7"], k=num_words))

    items = [(n, random_text(rng.randint(2, 9))) for n in range(25)]
    items += [
        (None, "日本語"),
        (30, None),
        (31, "..."),
        items[0],
        (1, "before"),
        (32, "zz " * 9),
    ]
    items += [(33, "long text " * 4)]
    docs = [(n, random_text(40)) for n in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    docs += [docs[0], (1, random_text(30)), (None, random_text(30)), (None, None)]
    docs_df = documents(
        spark, [text for _, text in docs], [doc_id for doc_id, _ in docs]
    )
    result_df = find_contamination(
        add_conflicting_columns(docs_df, "row", "term", "terms", "position", "n_words"),
        add_conflicting_columns(
            spark.createDataFrame(items, ITEMS_SCHEMA), "words", "phrase_id"
        ),
        width=5,
    )
    assert to_multiset(result_df) == brute_force_contamination(docs, items, width=5)


@pytest.mark.parametrize("slack", [0, 1, 3])
def test_proximity_search_matches_brute_force(spark, tmp_path, slack):
    rng = random.Random(slack)
    texts = [rng.choices("aaabbcd", k=25) for _ in range(12)]
    phrases = [rng.choices("abcd", k=length) for length in (0, 1, 2, 3, 3, 4, 4)] + [
        ["z"]
    ]
    expected = {}
    for doc_id, words in enumerate(texts):
        for phrase_id, phrase in enumerate(phrases):
            for start in range(len(words) if phrase else 0):
                candidate_positions = range(
                    start + 1, min(start + len(phrase) + slack, len(words))
                )
                ends = [
                    max((start, *rest))
                    for rest in combinations(candidate_positions, len(phrase) - 1)
                    if [words[position] for position in (start, *rest)] == phrase
                ]
                if ends:
                    expected[phrase_id, doc_id, start] = min(ends)
    PositionalIndex.build(
        documents(spark, list(map(" ".join, texts))), f"{tmp_path}/index"
    )
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id int, words array<string>"
    )
    matches = index.search(phrases_df, slack).join(index.documents(), "row")
    matches = matches.select("phrase_id", "doc_id", "first_word", "last_word").collect()
    assert sorted(map(tuple, matches)) == sorted(
        (*key, end) for key, end in expected.items()
    )


def test_slack_matches_passage_with_inserted_words(spark, tmp_path):
    index = PositionalIndex.build(
        documents(spark, ["x a b well c d x"]), f"{tmp_path}/index"
    )
    windows = build_benchmark_windows(
        spark.createDataFrame([(1, "a b c d")], ITEMS_SCHEMA)
    )
    assert [
        measure_contamination(index, windows, slack).first().n_hit for slack in (0, 1)
    ] == [0, 5]


def test_handles_empty_inputs(spark):
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), items).count() == 0
    result_df = find_contamination(documents(spark, ["a b"]), items.limit(0))
    assert to_multiset(result_df) == Counter([(0, 2, 0, ())])


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs = jobs.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    items = jobs.read_corpus_table(spark, sample_dir, "benchmark").select(
        "item_id", "text"
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            docs.collect(), items.collect()
        )
    ]
    actual = sorted(
        map(tuple, jobs.benchmark_contamination(spark, sample_dir).collect())
    )
    assert actual == sorted(expected) and any(row[-1] for row in actual)
    assert plans and not re.search("Python|Pandas|InArrow", "".join(plans))
    assert count_shuffles(build_postings(docs)) == 0
