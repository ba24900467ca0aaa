"""Tests for skew-safe query patterns (checked against brute force) and job query plans."""

import random
import re
from datetime import timedelta
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logflow.jobs.catalog import discover_jobs
from logflow.model import RECORD_ID_COLS
from logflow.operators import lag, profiles
from logflow.operators.seek import MAX_SEEK_TERMS, read_unconsumed_records
from logflow.plans import ordered
from logflow.plans.components import find_connected_components
from logflow.plans.joins import (
    BROADCAST_ROWS_CONF,
    MAX_SALTS,
    join_ranges,
    join_aggregate,
    join_lookup,
)
from logflow.plans.workspace import (
    CHECKPOINT_DIR_CONF,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from logflow.sources.data_folder import read_table
from tests.support import add_tables, record, rows, session_settings


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_max_join_output_rows(df):
    """Return the largest output row count of any join. The plan must have run with AQE off."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if "Join" in node.nodeName():
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return max_rows


def make_hot_partition_log(spark, num_records):
    """Build a single-partition log with one record per second.

    The log is materialized so that the optimizer cannot treat its keys as constants.
    """
    log_df = spark.range(num_records).selectExpr(
        "'a' AS topic",
        "0L AS partition_id",
        "id AS msg_offset",
        "timestamp_seconds(id) AS appended_at",
    )
    return materialize(log_df)


def generate_mixed_width_ints(rng, count):
    widths = rng.choices([3, 9, 19, 41, 63], k=count)
    return [rng.randrange(-(2**bits), 2**bits) for bits in widths]


@pytest.mark.parametrize("blocks", [ordered.counter_blocks, ordered.sequence_blocks])
def test_running_aggregates_span_blocks_in_both_directions(spark, blocks):
    rng = random.Random(0)
    data = [
        (key, n, rng.choice([None, *range(-9, 9)]))
        for key in "ab"
        for n in sorted(set(generate_mixed_width_ints(rng, 200)))
    ]
    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(data, "key STRING, n LONG, v LONG"),
        ["key"],
        ["n"],
        blocks("n"),
        sum_before=ordered.running_sum("v"),
        max_before=ordered.running_max("v"),
        min_after=ordered.running_min("v", after=True),
    ).select("key", "n", "sum_before", "max_before", "min_after")

    def compute_expected_row(key, n):
        before = [v for k, m, v in data if k == key and m < n and v is not None]
        after = [v for k, m, v in data if k == key and m > n and v is not None]
        return key, n, sum(before), max(before, default=None), min(after, default=None)

    assert rows(result_df) == [compute_expected_row(key, n) for key, n, _ in data]


def test_row_numbers_are_consecutive_across_partitions_of_hot_key(spark):
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(1).alias("key"), "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = ordered.with_row_number(df, ["key"], ["id"], "n").select(
            "key", "id", "n"
        )
    expected = [(0, i, n) for n, i in enumerate(i for i in range(3000) if i % 3)]
    assert rows(result_df) == expected + [(1, 3 * n, n) for n in range(1000)]


def test_range_join_handles_any_range_width(spark):
    rng = random.Random(0)
    points = set(generate_mixed_width_ints(rng, 150))
    ranges = {
        *zip(generate_mixed_width_ints(rng, 150), generate_mixed_width_ints(rng, 150)),
        (-(2**63), 2**63 - 1),
        (1, 1),
    }
    result_df = join_ranges(
        spark.createDataFrame(
            [(key, p) for key in "ab" for p in points], "key STRING, p LONG"
        ),
        spark.createDataFrame(
            [("a", *bounds) for bounds in ranges], "key STRING, low LONG, high LONG"
        ),
        ["key"],
        F.col("p"),
        F.col("low"),
        F.col("high"),
    )
    expected = [("a", p, a, b) for p, (a, b) in product(points, ranges) if a <= p <= b]
    assert rows(result_df) == sorted(expected)


def test_finds_connected_components_of_random_graph(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    labels = list(range(400))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    result_df = find_connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    assert rows(result_df) == [
        (node, label) for node, label in enumerate(labels) if node != label
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_only_within_row_limit(spark, how):
    fact_df = spark.range(40).select((F.col("id") % 5).alias("id"))
    lookup_df = spark.range(3)
    expected = rows(fact_df.join(lookup_df, "id", how))
    for limit, expect_broadcast in (("3", True), ("2", False)):
        with session_settings(spark, {BROADCAST_ROWS_CONF: limit}):
            result_df = join_lookup(fact_df, lookup_df, ["id"], how)
            assert (
                "BroadcastExchange" in get_executed_plan(result_df)
            ) == expect_broadcast
            assert rows(result_df) == expected


def test_salting_distributes_identical_rows(spark, without_broadcasts):
    skewed_df = spark.range(0, 6400, numPartitions=MAX_SALTS).select(
        F.lit(0).cast("long").alias("id")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(skewed_df, spark.range(2), ["id"])
        partition_counts = rows(joined_df.groupBy(F.spark_partition_id()).count())
    assert max(count for _, count in partition_counts) < 6400 / 3


def test_aggregate_join_splits_skewed_key(spark, without_broadcasts):
    key = F.greatest("id", F.lit(20_000))
    skewed_df = spark.range(0, 30_000, numPartitions=8).withColumn("key", key)
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_threshold_conf):
        assert joined_df.toArrow().num_rows == 30_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("topics", "partitions", "pushed"),
    [
        (1, 2, "EqualTo(partition_id,1)"),
        (2, MAX_SEEK_TERMS, "GreaterThanOrEqual(msg_offset,5)"),
        (MAX_SEEK_TERMS + 1, 2, "In(topic, [t0,"),
    ],
)
def test_start_offsets_are_pushed_down_without_shuffle(
    spark, tmp_path, topics, partitions, pushed
):
    start_offsets = [
        (f"t{t}", p, 5 + p) for t in range(topics) for p in range(partitions)
    ]
    log = [
        record(start + delta, topic, p)
        for topic, p, start in start_offsets
        for delta in (-1, 0)
    ]
    unconsumed_df = read_unconsumed_records(
        read_table(spark, add_tables(tmp_path, log_records=log), "log_records"),
        spark.createDataFrame(
            start_offsets, "topic STRING, partition_id LONG, start_offset LONG"
        ),
    )
    assert pushed in get_executed_plan(unconsumed_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(unconsumed_df)
    assert rows(unconsumed_df.select(*RECORD_ID_COLS)) == sorted(start_offsets)


@pytest.mark.parametrize(
    "name",
    [
        "archive_offset_bounds",
        "batch_counts",
        "delivery_audit",
        "offset_gaps",
        "split_backlog",
    ],
)
def test_offset_jobs_scan_log_once_and_prune_payload_columns(
    spark, larger_sample_dir, name
):
    result_df = discover_jobs()[name](spark, larger_sample_dir)
    result_df.collect()
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    read_schemas = re.findall(r"ReadSchema: struct<(.*msg_offset.*)>", final_plan)
    assert read_schemas == ["topic:string,partition_id:bigint,msg_offset:bigint"]


@pytest.mark.parametrize(
    "name",
    ["offset_range_scan", "lag_history", "concurrent_writers", "batch_offset_ranges"],
)
def test_range_and_time_joins_are_equi_joins_without_python_udfs(
    spark, sample_dir, name
):
    plan = get_executed_plan(discover_jobs()[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_groups_stalled_on_one_partition_do_not_cause_join_explosion(
    spark, monkeypatch
):
    monkeypatch.setattr(lag, "materialize", lambda df: df)
    num_records, num_groups = 25_600, 1_000
    stalled_df = spark.range(num_groups).selectExpr(
        "string(id) AS group_id",
        "'a' AS topic",
        "0L AS partition_id",
        "id AS stuck_offset",
        "timestamp_seconds(20479) AS last_at",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = lag.with_overdue_records(
            stalled_df, make_hot_partition_log(spark, num_records), timedelta(0)
        )
        waiting_counts = sorted(
            (row.stuck_offset, row.waiting_records) for row in result_df.collect()
        )
    assert waiting_counts == [(n, 20_480 - n) for n in range(num_groups)]
    assert 0 < get_max_join_output_rows(result_df) <= num_records


def test_sampling_ranks_hot_topic_in_buckets_before_final_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        profiles, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    assert (
        profiles.sample_by_topic(make_hot_partition_log(spark, 5_000), 2_000).count()
        == 2_000
    )
    final_keys, partial_keys, *_ = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", plans[0]
    )
    assert (
        re.fullmatch(r"topic#\d+, _w\d+#\d+L", partial_keys) and "pmod(draw" in plans[0]
    )
    assert re.fullmatch(r"topic#\d+", final_keys)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get(CHECKPOINT_DIR_CONF) + "/x-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_temp_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
