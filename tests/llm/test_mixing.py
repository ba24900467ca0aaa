import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logflow.llm import jobs, pfair
from logflow.llm.mixing import (
    mix_sources,
    mix_with_temperature,
    mix_to_quotas,
    compute_temperature_quotas,
    to_integer_weights,
)
from logflow.llm.pfair import (
    find_carryover_blocks,
    pfair_schedule,
    schedule_earliest_deadline_first,
    advance_queue,
)
from tests.llm.corpora import load_default_tokenizer, add_conflicting_columns


def corpus(spark, **sizes):
    sources = [
        None if name == "unnamed" else name
        for name, size in sizes.items()
        for _ in range(size)
    ]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def assert_fair(schedule, weights):
    """Assert that after each slot, every source is less than one block from its weighted share."""
    block_counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(
                    block_counts[name]
                    - Fraction(weight * num_slots, sum(weights.values()))
                )
                < 1
            )


def reference_schedule(weights):
    """Build one period of the earliest-deadline-first schedule by scanning all sources per slot."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    block_counts, schedule = [0] * len(weights), []
    for slot in range(sum(weights)):
        released = (
            n for n, share in enumerate(shares) if block_counts[n] // share <= slot
        )
        schedule.append(
            min(released, key=lambda n: math.ceil((block_counts[n] + 1) / shares[n]))
        )
        block_counts[schedule[-1]] += 1
    return schedule


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40) | st.just(1), min_size=1, max_size=8),
    st.integers(1, 30),
)
def test_chunked_schedule_matches_reference(weights, chunk_size):
    queue, schedule = [], []
    for start in range(0, sum(weights), chunk_size):
        slots = range(start, min(start + chunk_size, sum(weights)))
        schedule += [
            source
            for _, source, _ in schedule_earliest_deadline_first(weights, slots, queue)
        ]
        queue = advance_queue(queue, find_carryover_blocks(weights, slots), slots.stop)
    assert schedule == reference_schedule(weights)


def test_distributed_schedule_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 1)
    weights = [611, 1, 97, 250, 2, 250, 13]
    weights_df = spark.createDataFrame(
        list(zip("abcdefg", weights)), "source string, weight long"
    )
    actual = sorted(pfair_schedule(weights_df, 1200).select("slot", "source").collect())
    assert actual == [
        (slot, "abcdefg"[n])
        for slot, n in enumerate(reference_schedule(weights)[:1200])
    ]


def test_slot_counts_are_exact_with_skewed_weights(spark):
    weights_df = spark.createDataFrame(
        [("huge", 1_000_003), ("tiny", 3)], "source string, weight long"
    )
    on_time = (F.col("release") <= F.col("slot")) & (F.col("slot") < F.col("deadline"))
    totals = pfair_schedule(weights_df, 1_000_006).groupBy("source", on_time).count()
    assert sorted(totals.collect()) == [("huge", True, 1_000_003), ("tiny", True, 3)]


def test_mixes_twenty_thousand_sources(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "CAST(id % 20000 AS STRING) AS source"
    )
    actual = mix_with_temperature(docs, block_size=1).select("mix.*").collect()
    assert sorted(row.position for row in actual) == list(range(30_000))
    assert all(
        row.selected and row.release <= row.slot < row.deadline for row in actual
    )


def test_job_sizes_documents_by_token_count(spark, sample_dir):
    tokenizer = load_default_tokenizer()
    actual = jobs.source_schedule(spark, sample_dir).collect()
    assert {row.doc_id: row["size"] for row in actual} == {
        doc.doc_id: len(tokenizer.encode(doc.text, add_special_tokens=False)) + 1
        for doc in jobs.read_corpus_table(spark, sample_dir).collect()
    }
    token_offsets = Counter()
    for row in sorted(actual, key=lambda row: row.position):
        assert row.block == token_offsets[row.source] // jobs.MIXING_BLOCK_TOKENS
        token_offsets[row.source] += row["size"]


def test_positions_of_duplicate_ids_are_independent_of_input_order(spark):
    records = [(doc_id, "a", note) for doc_id in (1, None) for note in range(20)]
    forward_df, reversed_df = (
        mix_sources(
            spark.createDataFrame(rows, "doc_id long, source string, note int"),
            {"a": 1},
        )
        for rows in (records, records[::-1])
    )
    assert set(forward_df.collect()) == set(reversed_df.collect())


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_is_fair_across_repeated_periods(weights):
    schedule = [
        source
        for _, source, _ in schedule_earliest_deadline_first(
            weights, range(sum(weights))
        )
    ]
    assert Counter(schedule) == dict(enumerate(weights))
    assert_fair(schedule * 2, dict(enumerate(weights)))


def test_converts_weights_to_integers():
    assert to_integer_weights({"b": 0.25, "a": 0.5, None: 0.25, "c": 0}) == {
        None: 1,
        "a": 2,
        "b": 1,
    }
    assert to_integer_weights({"huge": 1e12, "tiny": 1}) == {"huge": 10**12, "tiny": 1}
    assert to_integer_weights({"large": 10_000_000, "small": 125}) == {
        "large": 80_000,
        "small": 1,
    }
    assert sum(to_integer_weights({"a": 1 / 3, "b": 1 / 7e9}).values()) < 2**61
    with pytest.raises(ValueError):
        to_integer_weights({"a": -1})


def test_mix_respects_weights_release_times_and_deadlines(spark):
    weights = {"web": 5, "books": 3, None: 1}
    docs = add_conflicting_columns(
        corpus(spark, web=900, books=200, unnamed=80), "row", "rank", "mix", "weight"
    )
    mixed_df = mix_sources(docs, weights, block_size=4, total=540)
    assert mixed_df.columns == ["doc_id", "source", "row", "rank", "weight", "mix"]
    actual = sorted(mixed_df.collect(), key=lambda row: row.mix.position)
    assert sorted(row.doc_id for row in actual) == list(range(1180))
    assert all(row.mix.release <= row.mix.slot < row.mix.deadline for row in actual)
    selected = [row for row in actual if row.mix.selected]
    assert [row.mix.position for row in selected] == list(range(540))
    assert Counter(row.source for row in selected) == {
        "web": 300,
        "books": 180,
        None: 60,
    }
    assert_fair([row.source for row in selected[::4]], weights)
    repartitioned_df = mix_sources(
        docs.repartition(5), weights, block_size=4, total=540
    )
    assert sorted(repartitioned_df.collect()) == sorted(actual)


def test_preserves_duplicate_null_and_unweighted_rows(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "a"),
        (2, "b"),
        (3, "unweighted"),
        (4, None),
    ]
    docs = spark.createDataFrame(records, "doc_id long, source string")
    actual = mix_sources(docs, {"a": 1, "b": 1, "absent": 2}, block_size=1).collect()
    assert Counter(row[:2] for row in actual) == Counter(records)
    assert len({row.mix.position for row in actual if row.mix.selected}) == 5
    assert {
        row.doc_id for row in actual if row.mix.slot is None and not row.mix.selected
    } == {3, 4}


def test_temperature_quotas_downsample_only_large_sources(spark):
    docs = corpus(spark, huge=1000, usual=10, unnamed=1)
    quotas = compute_temperature_quotas(docs)
    assert dict(quotas.collect()) == {"huge": 100, "usual": 10, None: 1}
    selected = mix_to_quotas(docs, quotas).filter("mix.selected")
    assert dict(selected.groupBy("source").count().collect()) == {
        "huge": 104,
        "usual": 10,
        None: 1,
    }


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark)
    assert mix_to_quotas(docs, compute_temperature_quotas(docs)).count() == 0
