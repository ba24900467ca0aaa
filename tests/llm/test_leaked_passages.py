"""Tests for leaked passage redaction. All documents and benchmark items are synthetic."""

import random
import re
from collections import Counter

from logflow.llm.decontamination import build_benchmark_windows
from logflow.llm.leaked_passages import find_leaked_spans, redact_leaked_passages
from logflow.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    add_conflicting_columns,
)
from tests.llm.test_decontamination import ITEMS_SCHEMA, WORD_PATTERN
from tests.support import to_multiset, rows


def brute_force_remove_passages(text, items, width):
    """Check every window at every word position and replace each matched span with "|"."""
    words = split_ascii_words(text, WORD_PATTERN)
    hit_positions = set()
    for item_words in filter(
        None, (split_ascii_words(item, WORD_PATTERN) for item in items)
    ):
        for window in (
            item_words[n : n + width]
            for n in range(max(len(item_words) - width + 1, 1))
        ):
            for offset in range(len(words)):
                if words[offset : offset + len(window)] == window:
                    hit_positions.update(range(offset, offset + len(window)))
    if not hit_positions:
        return text
    starts = [
        word.start() for word in re.finditer(r"(?:[A-Za-z0-9]|[^\x00-\x7F])+", text)
    ]
    parts = [text[: starts[0]]]
    for position, (start, end) in enumerate(zip(starts, [*starts[1:], len(text)])):
        parts.append(
            text[start:end]
            if position not in hit_positions
            else "|" * (position - 1 not in hit_positions)
        )
    return "".join(parts)


def test_merges_overlapping_and_adjacent_matches_into_one_span(spark, tmp_path):
    texts = ["a b c d e x a b c", "clean", "x a b well c"]
    index = PositionalIndex.build(documents(spark, texts), f"{tmp_path}/index")
    items = spark.createDataFrame([(1, "a b c d"), (2, "e"), (3, "b")], ITEMS_SCHEMA)
    spans = find_leaked_spans(index, build_benchmark_windows(items, 3), slack=1)
    assert rows(spans.drop("row")) == [(0, 0, 4), (0, 6, 8), (2, 1, 4)]


def test_redaction_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(2)

    def random_text(num_words):
        return " ".join(
            rng.choices(["a", "A", "(B)", "b,", "é", "7.\n", "c"], k=num_words)
        )

    items = [
        *(random_text(rng.randint(3, 6)) for _ in range(6)),
        None,
        "...",
        "日本語",
        "one",
    ]
    items.append("long text long text")
    docs = [(n, random_text(40)) for n in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    docs += [
        docs[0],
        (1, random_text(30)),
        (None, random_text(30)),
        (None, None),
        (7, "-- One, Two; ONE!"),
    ]
    docs_df = documents(
        spark, [text for _, text in docs], [doc_id for doc_id, _ in docs]
    )
    docs_df = add_conflicting_columns(
        docs_df, "digest", "whole", "spans", "pieces", "row"
    )
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    redacted_df = redact_leaked_passages(docs_df, benchmark_df, width=4, marker="|")
    assert redacted_df.columns == docs_df.columns
    actual = to_multiset(redacted_df.select("doc_id", "text"))
    assert actual == Counter(
        (doc_id, brute_force_remove_passages(text, items, 4)) for doc_id, text in docs
    )
    assert actual[7, "-- |Two; |"] == 1


def test_handles_empty_inputs(spark):
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert rows(redact_leaked_passages(documents(spark, []), items)) == []
    assert rows(redact_leaked_passages(documents(spark, ["a b"]), items.limit(0))) == [
        (0, "a b")
    ]
