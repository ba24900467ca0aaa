"""Tests for subscriptions, offset reset policies and start offset resolution."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logflow.functions.offsets import start_offset
from logflow.jobs import offsets
from logflow.model import Scope
from logflow.streaming.settings import JobSettings, parse_topics
from tests.support import START_TIME, add_tables, rows

SCOPE = ("app", "/root", "g")

# (earliest offset, latest offset, committed offset, expected start offset, expected status)
CASES = [
    (0, 10, None, 0, "no_commit"),
    (5, 10, None, 5, "no_commit"),
    (5, 10, 2, 5, "below_earliest"),
    (5, 10, 5, 5, "in_range"),
    (5, 10, 7, 7, "in_range"),
    (5, 10, 10, 10, "in_range"),
    (5, 10, 11, 10, "above_latest"),
    (0, 0, None, 0, "no_commit"),
    (8, 8, 3, 8, "below_earliest"),
    (0, 10, -1, 0, "below_earliest"),
    (3_000_000_000, 5_000_000_000, 4_000_000_000, 4_000_000_000, "in_range"),
    (12, 10, 11, 12, "below_earliest"),
    (12, 10, 13, 10, "above_latest"),
    (None, None, 7, None, "orphaned"),
]


def job(job_id, topic_list="a", policy=None, group="g", brokers="b", store="s"):
    return (job_id, "app", "/root", group, topic_list, policy, brokers, store)


def test_resolves_committed_offsets_against_partition_bounds(spark, tmp_path):
    cases = list(enumerate(CASES))
    data_dir = add_tables(
        tmp_path,
        consumer_jobs=[job(1, policy="largest")],
        partition_bounds=[
            ("a", p, *case[:2]) for p, case in cases if case[0] is not None
        ],
        offset_commits=[
            (p, *SCOPE, "a", p, c[2], START_TIME) for p, c in cases if c[2] is not None
        ],
    )
    report_df = offsets.offset_report(spark, data_dir).select(
        "partition_id", "start_offset", "status"
    )
    assert rows(report_df) == [(p, *case[3:]) for p, case in cases]
    resume_offsets_df = offsets.resume_offsets(spark, data_dir).select(
        "partition_id", "start_offset"
    )
    assert rows(resume_offsets_df) == [
        (p, case[3]) for p, case in cases if case[4] != "orphaned"
    ]


_OFFSET = st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(_OFFSET, _OFFSET, st.none() | _OFFSET), min_size=20))
def test_start_offset_is_within_bounds_and_idempotent(spark, cases):
    normalized_cases = [(min(a, b), max(a, b), committed) for a, b, committed in cases]
    schema = "earliest_offset LONG, latest_offset LONG, committed_offset LONG"
    resolved_df = spark.createDataFrame(normalized_cases, schema).withColumn(
        "committed_offset", start_offset()
    )
    for earliest, latest, start, recomputed in resolved_df.withColumn(
        "again", start_offset()
    ).collect():
        assert earliest <= start == recomputed <= latest


def test_only_smallest_and_largest_policies_reset_offsets(spark, tmp_path):
    policies = [
        "smallest",
        "SMALLEST",
        "Largest",
        "earliest",
        "latest",
        " smallest",
        "",
        None,
    ]
    data_dir = add_tables(
        tmp_path,
        consumer_jobs=[job(n, policy=policy) for n, policy in enumerate(policies)],
        partition_bounds=[("a", 0, 5, 10)],
    )
    reset_offsets_df = offsets.reset_offsets(spark, data_dir)
    assert rows(reset_offsets_df) == [(0, "a", 0, 5), (1, "a", 0, 5), (2, "a", 0, 10)]


def test_topic_lists_are_split_but_not_trimmed(spark, tmp_path):
    topic_lists = ["a,b,a", "a,b,,", "a, b", "a,,B", ",", None]
    data_dir = add_tables(
        tmp_path,
        consumer_jobs=[job(n, topic_list) for n, topic_list in enumerate(topic_lists)],
        partition_bounds=[("a", 0, 0, 0), ("b", 0, 0, 0)],
    )
    subscriptions_df = offsets.subscribed_partitions(spark, data_dir).drop(
        "partition_id"
    )
    assert rows(subscriptions_df) == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "a"),
    ]
    assert rows(offsets.validate_job_settings(spark, data_dir)) == [
        (2, "unknown_topic", " b"),
        (3, "unknown_topic", ""),
        (3, "unknown_topic", "B"),
        (4, "no_topics", ""),
        (5, "no_topics", ""),
    ]


def test_missing_offset_store_reads_as_empty(spark, tmp_path):
    assert offsets.committed_offsets(spark, str(tmp_path)).isEmpty()


def test_transitively_connected_topics_form_one_migration_unit(spark, tmp_path):
    topics = [f"t{n * 37 % 101:03d}" for n in range(101)]
    chained_jobs = [
        job(n, f"{a},{b}", group=f"g{n}")
        for n, (a, b) in enumerate(zip(topics, topics[1:]))
    ]
    unknown_topic_jobs = [
        job(200, "t000,unknown", group="x"),
        job(201, "unknown,z", group="y"),
    ]
    data_dir = add_tables(
        tmp_path,
        consumer_jobs=chained_jobs + unknown_topic_jobs,
        partition_bounds=[(topic, 0, 0, 0) for topic in [*topics, "z"]],
    )
    grouped_units = offsets.migration_units(spark, data_dir).groupBy(
        "unit", "unit_topics", "unit_scopes"
    )
    assert rows(grouped_units.agg(F.count("*"))) == [
        ("t000", 101, 101, 101),
        ("z", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("text", "topics"),
    [
        ("a,b,a", ("a", "b")),
        ("a,b,,", ("a", "b")),
        ("a, b", ("a", " b")),
        (",a", ("", "a")),
    ],
)
def test_parse_topics(text, topics):
    assert parse_topics(text) == topics


_CONF = {
    "spark.app.topic": "a,b",
    "spark.app.groupId": "g",
    "spark.app.offsetStore": "store",
    "spark.app.output": "out",
    "spark.app.brokers": "broker.invalid:9092",
}


def test_settings_have_defaults():
    job_settings = JobSettings.from_conf(
        {**_CONF, "spark.app.kafka.security.protocol": "SSL"}
    )
    assert job_settings.scope == Scope("g", "default", "/consumers/offsets")
    assert job_settings.interval.total_seconds() == 5
    assert job_settings.kafka_options == {"security.protocol": "SSL"}


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"spark.app.groupId": ""}, "spark.app.groupId"),
        ({"spark.app.topic": ",,"}, "topic list is empty"),
        ({"spark.app.brokers": ""}, "exactly one"),
        ({"spark.app.log": "archive"}, "exactly one"),
    ],
)
def test_invalid_settings_are_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        JobSettings.from_conf({**_CONF, **change})
