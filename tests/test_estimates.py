"""Tests that approximate, heuristic and model-based jobs stay within their stated bounds."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest

from logflow.functions.times import utc_datetime
from logflow.jobs import monitoring, planning, profiling
from logflow.operators.capacity import (
    assign_consumers,
    fit_task_time,
    predict_task_time,
)
from logflow.sources.data_folder import read_table
from tests.support import START_TIME, add_tables, at_minute, query_duckdb, record, rows


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_distinct_records(spark, data_dir):
    return rows(read_table(spark, data_dir, "log_records").distinct())


def assert_quantiles(values, estimates, probabilities):
    for estimate, q in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(v < estimate for v in values) <= (q + 0.01) * len(values)
        assert sum(v <= estimate for v in values) >= (q - 0.01) * len(values)


def test_payload_size_quantiles(spark, data_dir):
    sizes = defaultdict(list)
    for topic, _, _, _, value, _, _ in collect_distinct_records(spark, data_dir):
        if value is not None:
            sizes[topic].append(len(value))
    result = rows(profiling.approx_payload_sizes(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (t, len(s), max(s)) for t, s in sizes.items()
    )
    for topic, _, _, *estimates in result:
        assert_quantiles(sizes[topic], estimates, (0.5, 0.9, 0.99))


def test_commit_latency_quantiles(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT namespace, root_path, group_id, topic, list(latency) FROM (
            SELECT namespace, root_path, group_id, topic, partition_id, msg_offset,
                floor(arg_min(epoch_us(committed_at) - epoch_us(appended_at), commit_seq) / 1000)
                    AS latency
            FROM log_records JOIN offset_commits USING (topic, partition_id)
            WHERE committed_offset > msg_offset GROUP BY ALL)
        GROUP BY ALL""",
    )
    latencies = {
        tuple(row.values())[:4]: tuple(row.values())[4] for row in exact.to_pylist()
    }
    result = rows(monitoring.approx_commit_latency(spark, data_dir))
    assert {row[:4]: row[4] for row in result} == {
        key: len(v) for key, v in latencies.items()
    }
    for row in result:
        assert_quantiles(latencies[row[:4]], row[5:], (0.5, 0.95, 0.99))


def test_distinct_keys_per_day_and_week(spark, data_dir):
    daily_keys = defaultdict(set)
    for topic, _, _, key, _, _, appended_at in collect_distinct_records(
        spark, data_dir
    ):
        if key is not None:
            daily_keys[topic, appended_at.date()].add(key)
    result = rows(profiling.approx_distinct_keys(spark, data_dir))
    assert [row[:2] for row in result] == sorted(daily_keys)
    for topic, day, *estimates in result:
        weekly_keys = set().union(
            *(daily_keys.get((topic, day - timedelta(days=n)), ()) for n in range(7))
        )
        for estimate, exact in zip(estimates, (daily_keys[topic, day], weekly_keys)):
            assert estimate >= 1
            assert abs(estimate - len(exact)) <= max(0.05 * len(exact), 2)


def test_sample_is_unbiased_and_independent_of_row_order(spark, data_dir, tmp_path):
    log = collect_distinct_records(spark, data_dir)
    sample = rows(profiling.sample_records(spark, data_dir))
    sampled_ids = {row[:3] for row in sample}
    assert len(sampled_ids) == len(sample)
    for sort_key in (lambda r: r[1:3], lambda r: (r[6], *r[1:3])):
        percentile_ranks = []
        for topic in {r[0] for r in log}:
            ranked = sorted((r for r in log if r[0] == topic), key=sort_key)
            topic_ranks = [
                (n + 0.5) / len(ranked)
                for n, r in enumerate(ranked)
                if r[:3] in sampled_ids
            ]
            assert len(topic_ranks) == min(20, len(ranked))
            percentile_ranks += topic_ranks
        assert abs(mean(percentile_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(percentile_ranks)
        )
    reordered_dir = add_tables(tmp_path, log_records=log[::-1] + log[:500])
    assert rows(profiling.sample_records(spark, reordered_dir)) == sample


def assert_balanced(assignments, num_consumers):
    loads = defaultdict(list)
    for *_, size, consumer_no in assignments:
        loads[consumer_no].append(size)
    assert set(loads) <= set(range(num_consumers))
    total = sum(map(sum, loads.values()))
    assert all(
        (sum(load) - max(load)) * num_consumers <= total for load in loads.values()
    )
    return sorted(map(sum, loads.values()))


def test_partition_sizes_are_exact_and_assignments_are_balanced(spark, data_dir):
    sizes = query_duckdb(
        data_dir,
        """SELECT topic, partition_id, coalesce(sum(octet_length(msg_value)) FILTER (
            msg_offset >= earliest_offset AND msg_offset < latest_offset), 0)::BIGINT
        FROM partition_bounds LEFT JOIN (SELECT DISTINCT * FROM log_records)
            USING (topic, partition_id)
        GROUP BY 1, 2""",
    )
    assignments = rows(planning.balance_partitions(spark, data_dir))
    assert [row[:3] for row in assignments] == rows(sizes)
    assert_balanced(assignments, 16)


def test_hot_partition_gets_dedicated_consumer(spark):
    rng = random.Random(0)
    sizes = [("a", p, rng.choice([0, 1, 50, 900])) for p in range(3000)] + [
        ("hot", 0, 400_000)
    ]
    schema = "topic STRING, partition_id LONG, payload_bytes LONG"
    assignments = rows(assign_consumers(spark.createDataFrame(sizes, schema), 8))
    *other_loads, max_load = assert_balanced(assignments, 8)
    assert max_load == 400_000
    assert max(other_loads) - min(other_loads) <= 2 * 900
    assert (
        rows(assign_consumers(spark.createDataFrame(sizes[::-1], schema), 8))
        == assignments
    )


_RANGE_SIZES_SQL = """
    SELECT job_id, batch_time, topic, partition_id, task_ms,
        count(DISTINCT msg_offset) FILTER (msg_offset >= from_offset AND msg_offset < until_offset)
    FROM batch_ranges LEFT JOIN log_records USING (topic, partition_id) GROUP BY ALL"""
_CUTOFF = utc_datetime(2025, 3, 11)


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir"])
def test_task_time_model_beats_linear_baseline_on_held_out_ranges(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    ranges = rows(query_duckdb(data_dir, _RANGE_SIZES_SQL))
    train_rows = [
        (n, ms)
        for _, batch_time, _, _, ms, n in ranges
        if batch_time < _CUTOFF and ms is not None
    ]
    held_out_rows = [row for row in ranges if row[1] >= _CUTOFF]
    baseline = np.polynomial.Polynomial.fit(*zip(*train_rows), deg=1)

    result = rows(planning.task_time_model(spark, data_dir, str(tmp_path)))
    assert [row[:5] for row in result] == [(*row[:4], row[5]) for row in held_out_rows]
    labeled_rows = [
        (ms, n, row[5])
        for (*_, ms, n), row in zip(held_out_rows, result)
        if ms is not None
    ]
    mae = mean(abs(predicted - ms) for ms, _, predicted in labeled_rows)
    assert mae < mean(abs(baseline(n) - ms) for ms, n, _ in labeled_rows)
    metrics = spark.read.parquet(str(tmp_path / "error")).first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert not spark.read.parquet(str(tmp_path / "model")).isEmpty()


@pytest.mark.parametrize(
    "sizes", [(0, 1, 2, 3), (1, 2, 3, 4)], ids=["some idle", "none idle"]
)
def test_task_time_model_ignores_held_out_labels_and_handles_unseen_jobs(
    spark, tmp_path, sizes
):
    def get_predictions(directory, held_out_ms):
        train_rows = [
            (1, 1, at_minute(i), "a", 0, 0, n, 10 + 2 * n)
            for i, n in enumerate(sizes * 3)
        ]
        held_out_rows = [
            (job_id, 1, _CUTOFF, "a", 0, 0, 5, held_out_ms) for job_id in (1, 2)
        ]
        data_dir = add_tables(
            directory,
            batch_ranges=train_rows + held_out_rows,
            log_records=map(record, range(9)),
        )
        return rows(
            planning.task_time_model(spark, data_dir).select("job_id", "predicted_ms")
        )

    assert get_predictions(tmp_path / "unfinished", None) == [(1, 20), (2, 20)]
    assert get_predictions(tmp_path / "slow", 9999) == [(1, 20), (2, 20)]


def test_task_time_model_fits_sub_millisecond_per_record_cost(spark):
    train_rows = [(1, "a", n * 10**7, 5 + n * 2000) for n in (0, 1, 2)]
    ranges_df = spark.createDataFrame(
        train_rows, "job_id LONG, topic STRING, records LONG, task_ms LONG"
    )
    predictions_df = predict_task_time(ranges_df, fit_task_time(ranges_df)).select(
        "task_ms", "predicted_ms"
    )
    assert all(
        predicted_ms == pytest.approx(ms) for ms, predicted_ms in rows(predictions_df)
    )


def test_task_time_model_predicts_every_edge_case_range(spark, awkward_dir):
    held_out_rows = [
        row
        for row in rows(query_duckdb(awkward_dir, _RANGE_SIZES_SQL))
        if row[1] >= _CUTOFF
    ]
    result = rows(planning.task_time_model(spark, awkward_dir))
    assert [row[:5] for row in result] == [(*row[:4], row[5]) for row in held_out_rows]
    assert all(0 <= row[5] < math.inf for row in result)


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir", "awkward_dir"])
def test_forecast_beats_hourly_mean_without_data_leakage(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    log = collect_distinct_records(spark, data_dir)
    counts = defaultdict(lambda: np.zeros(14 * 24))
    for topic, *_, appended_at in log:
        if START_TIME <= appended_at < utc_datetime(2025, 3, 15):
            counts[topic][(appended_at - START_TIME) // timedelta(hours=1)] += 1
    topics = sorted(
        topic for topic, hourly_counts in counts.items() if hourly_counts[:288].any()
    )
    volumes = np.array([counts[topic].reshape(14, 24) for topic in topics])

    result = rows(planning.topic_volume_forecast(spark, data_dir))
    forecast_hours = [utc_datetime(2025, 3, 13) + timedelta(hours=n) for n in range(48)]
    assert [row[:2] for row in result] == [
        (topic, hour) for topic in topics for hour in forecast_hours
    ]
    assert [row[2] for row in result] == volumes[:, 12:].ravel().tolist()
    baseline_error = np.abs(
        volumes[:, 12:] - volumes[:, :12].mean(axis=1, keepdims=True)
    ).sum()
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in result)
        < baseline_error
    )

    train_only_dir = add_tables(
        tmp_path, log_records=[r for r in log if r[6] < forecast_hours[0]]
    )
    train_only_result = rows(planning.topic_volume_forecast(spark, train_only_dir))
    assert [row[3] for row in train_only_result] == [row[3] for row in result]
