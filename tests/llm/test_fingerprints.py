import hashlib
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from logflow.llm import fingerprints as fp
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    count_shuffles,
    add_conflicting_columns,
)


def value(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def of(text):
    return fp.fingerprint(F.lit(text).cast("string"))


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    texts = ["a\nb c\nd", "d\r\n\r\nb c\na\n", "a\nb c\nd\nd", "a\nc b\nd", "a b c d"]
    original, reordered, *others = value(
        spark, *(fp.to_hex(of(text)) for text in texts)
    )
    assert (
        original == reordered and len({original, *others}) == 4 and len(original) == 512
    )


def test_incremental_insert_and_delete_match_full_recompute(spark):
    edited = fp.delete_paragraphs(
        fp.insert_paragraphs(of("a\nb\nc"), F.lit("x\ny")), F.lit("b")
    )
    assert value(spark, edited) == value(spark, of("a\nx\ny\nc"))


def test_lanes_wrap_on_overflow_and_round_trip_through_hex(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1).cast("long"), fp.NUM_LANES)
    wrapped = fp.insert_paragraphs(max_lanes, F.lit("a"))
    lanes, decoded, restored = value(
        spark,
        wrapped,
        fp.from_hex(fp.to_hex(wrapped)),
        fp.delete_paragraphs(wrapped, F.lit("a")),
    )
    assert (
        lanes == decoded and min(lanes) < 0 and restored == [2**31 - 1] * fp.NUM_LANES
    )


def test_aggregate_equals_fingerprint_of_all_paragraphs(spark):
    docs = fp.with_fingerprint(documents(spark, ["a\nb", None, "c", "c"]))
    assert tuple(docs.agg(fp.aggregate_fingerprints("fingerprint")).first()) == value(
        spark, of("c\nb\na\nc")
    )
    assert (
        docs.limit(0).agg(fp.aggregate_fingerprints("fingerprint")).first()[0]
        == [0] * fp.NUM_LANES
    )


def test_similarity_estimate_tracks_paragraph_overlap(spark):
    def fingerprint_lines(start):
        return of("\n".join(f"line {n}" for n in range(start, start + 100)))

    estimates = value(
        spark,
        *(
            fp.estimate_similarity(fingerprint_lines(0), fingerprint_lines(start))
            for start in (0, 25, 50, 100)
        ),
    )
    assert estimates == pytest.approx((1, 0.75, 0.5, 0), abs=0.25) and estimates[0] == 1
    null_array = F.lit(None).cast("array<long>")
    pairs = [
        (of(None), of("\n")),
        (of(""), of("a")),
        (null_array, of("a")),
        (null_array, null_array),
    ]
    assert value(spark, *(fp.estimate_similarity(*pair) for pair in pairs)) == (
        1,
        0,
        None,
        None,
    )


def test_fingerprints_edge_cases_without_python_udfs_or_shuffle(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 16), "fingerprint"
    )
    result = fp.with_fingerprint(docs)
    assert (
        count_shuffles(result) == 0
        and "Python" not in result._jdf.queryExecution().simpleString()
    )
    lanes = [tuple(row.fingerprint) for row in result.collect()]
    assert lanes[:8] == lanes[8:] and lanes[0] == lanes[1] == (0,) * fp.NUM_LANES
    assert len(set(lanes)) == 7
    assert fp.with_fingerprint(documents(spark, [])).count() == 0


def reference_fingerprint(text):
    """Compute the hex fingerprint in Python, matching Spark's xxhash64 (seed 42, chained per value)."""
    digests = [
        hashlib.sha256(p.encode()).digest() for p in re.findall(r"[^\r\n]+", text or "")
    ]
    lanes = []
    for lane in range(fp.NUM_LANES):
        seed = xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        terms = (
            int.from_bytes(xxhash.xxh64_digest(d, seed)[:2], signed=True)
            for d in digests
        )
        lanes.append(f"{sum(terms) % 2**32:08x}")
    return "".join(lanes)


def test_fingerprints_match_reference_on_edge_cases_and_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(f"line {n % 1500}" for n in range(2_000)),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, ids=[1, None] * len(texts)), "fingerprint"
    )
    actual = (
        fp.with_fingerprint(docs).select("text", fp.to_hex("fingerprint")).collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (t, reference_fingerprint(t)) for t in texts
    )
