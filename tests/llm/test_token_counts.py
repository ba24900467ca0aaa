import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logflow.llm.encoding import Encoder
from logflow.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_default_tokenizer,
    generate_text,
    count_shuffles,
    add_conflicting_columns,
)

TOKENIZER = load_default_tokenizer()
SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, start long, end long>>"
)


def get_token_spans(text):
    tokenizer = load_default_tokenizer() if TOKENIZER.post_processor else TOKENIZER
    tokenizer.post_processor = None
    return tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_counts(text, sections, rule):
    """Count tokens per section number using tokenizer offsets and a character-to-section map."""
    section_by_pos = {
        pos: n
        for n, (_, start, end) in enumerate(sections)
        for pos in range(start, end)
    }
    counts = Counter()
    for start, end in get_token_spans(text):
        overlaps = Counter(section_by_pos.get(pos) for pos in range(start, end))
        if rule == "proportional":
            counts.update(
                {n: overlap / (end - start) for n, overlap in overlaps.items()}
            )
        else:
            counts[
                (
                    section_by_pos.get(start)
                    if rule == "first_character"
                    else max(overlaps, key=overlaps.get)
                )
            ] += 1
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_match_tokenizer_offsets(spark, rule):
    rng = random.Random(2)
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [
        generate_text(rng, 30) for _ in range(8)
    ]
    records = []
    for doc_id, text in enumerate(texts):
        boundaries = sorted(rng.randint(0, len(text)) for _ in range(7))
        spans = [
            ("part", *span)
            for span in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        records.append((doc_id, text, rng.sample(spans, len(spans))))
    count_rows = count_tokens(
        spark.createDataFrame(records, SECTIONED_DOC_SCHEMA), F.col("parts"), rule=rule
    ).collect()
    for doc_id, text, sections in records:
        doc_rows = [row for row in count_rows if row.doc_id == doc_id]
        actual = {row.section_no: row.tokens for row in doc_rows if row.tokens}
        assert actual == pytest.approx(reference_token_counts(text, sections, rule))
        assert sum(row.tokens for row in doc_rows) == pytest.approx(
            doc_rows[0].doc_tokens
        )


def test_line_counts_sum_to_document_total(spark):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + ["a\nb c\n"]), "sections", "tokens", "start"
    )
    counts_df = count_tokens(docs_df)
    assert count_shuffles(counts_df) == 0
    totals = dict(counts_df.groupBy("doc_id").sum("tokens").collect())
    assert totals == {
        n: len(get_token_spans(text))
        for n, text in enumerate(EDGE_CASE_TEXTS + ["a\nb c\n"])
    }
    lines_df = counts_df.filter(F.col("doc_id") == len(EDGE_CASE_TEXTS)).select(
        "section_no", "start", "end", "tokens"
    )
    assert sorted(lines_df.collect()) == [(0, 0, 2, 2), (1, 2, 6, 3)]


def test_token_spanning_two_fields_is_attributed_to_first_on_tie(spark):
    text, sections = concat_fields(["title", "missing", "body"], separator="")
    docs_df = spark.createDataFrame(
        [(1, "wo", None, "rd")],
        "doc_id long, title string, missing string, body string",
    )
    counts_df = count_tokens(docs_df.withColumn("text", text), sections)
    assert sorted(
        counts_df.select("section", "tokens", "crossing_tokens").collect()
    ) == [
        ("body", 0, 1),
        ("missing", 0, 0),
        ("title", 1, 1),
    ]


def test_clips_invalid_and_overlapping_spans(spark):
    spans = [("a", -5, 5), ("b", 3, 99), ("c", 1, 2), ("d", None, 4), None, ("f", 6, 2)]
    records = [(1, "one two six", spans), (None, "one", None), (None, "one", None)]
    count_rows = count_tokens(
        spark.createDataFrame(records, SECTIONED_DOC_SCHEMA), F.col("parts")
    ).collect()
    assert {
        row.section: (row.start, row.end, row.tokens)
        for row in count_rows
        if row.tokens
    } == {
        "a": (0, 5, 2),
        "b": (5, 11, 1),
        None: (None, None, 1),
    }
    assert len(count_rows) == len(spans) + 2


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).count() == 0


def test_count_peak_memory_is_under_twice_batch_size():
    tokenizer = load_default_tokenizer()
    encoder = Encoder(tokenizer.to_str())
    texts = ["", "one of many words " * 500, "é"]
    expected = [
        len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.count(pa.array(texts)).tolist() == expected
    batch = pa.array(texts * 900)
    tracemalloc.start()
    try:
        counts = encoder.count(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.tolist() == expected * 900 and peak_bytes < 2 * batch.nbytes
