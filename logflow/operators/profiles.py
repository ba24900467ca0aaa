"""Profile a log's topics: payloads, keys and partition skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.numbers import explode_numbers
from logflow.functions.payloads import key_text, payload_bytes
from logflow.functions.sketches import distinct_sketch, approx_quantiles
from logflow.functions.times import MINUTE, utc_date
from logflow.model import RECORD_ID_COLS
from logflow.operators.archive import compute_coverage
from logflow.operators.records import (
    select_distinct_records,
    build_offset_bitmaps,
    bitmap_record_count,
    explode_offset_bitmaps,
)
from logflow.plans.joins import join_aggregate, join_lookup
from logflow.plans.ordered import time_blocks, with_previous_row
from logflow.plans.workspace import materialize

_KEY_COLS = ["topic", "key_text"]
_SAMPLE_BUCKETS = 256
_DAYS_PER_WEEK = 7


def profile_payloads(log: DataFrame) -> DataFrame:
    """Count, per topic, the records with each data quality issue that can break text consumers."""
    value = F.col("msg_value")
    checks = {
        "null_keys": F.col("msg_key").isNull(),
        "null_values": value.isNull(),
        "empty_values": F.octet_length(value) == 0,
        "invalid_values": ~F.is_valid_utf8(value.cast("string")),
        "multi_line_values": F.contains(value, F.lit(b"\n")),
    }
    return (
        log.groupBy(
            *RECORD_ID_COLS,
            payload_bytes(),
            *(condition.alias(name) for name, condition in checks.items()),
        )
        .agg(F.count("*").alias("rows"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("rows") - 1).alias("repeated_rows"),
            *(F.count_if(name).alias(name) for name in checks),
            F.sum("payload_bytes").alias("total_bytes"),
            F.max("payload_bytes").alias("max_bytes"),
        )
    )


def estimate_size_quantiles(log: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate payload size quantiles per topic, excluding null values."""
    size = F.col("payload_bytes")
    return (
        select_distinct_records(
            log.filter(F.col("msg_value").isNotNull()), payload_bytes()
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("records"),
            F.max(size).alias("max_bytes"),
            *approx_quantiles(size, percentiles, "bytes"),
        )
    )


def compute_skew_by_topic(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute each topic's skew: the max-to-mean ratio of retained records per live partition."""
    size = F.col("retained")
    largest_partition = F.min_by("partition_id", F.struct(-size, "partition_id"))
    return (
        compute_coverage(log, bounds)
        .filter("live")
        .groupBy("topic")
        .agg(
            F.count("*").alias("partitions"),
            F.count_if(size == 0).alias("empty_partitions"),
            F.sum(size).alias("records"),
            largest_partition.alias("largest_partition"),
            F.max(size).alias("largest_records"),
            F.try_divide(F.max(size).cast("double") * F.count("*"), F.sum(size)).alias(
                "skew"
            ),
        )
    )


def find_multi_partition_keys(log: DataFrame) -> DataFrame:
    """Find the keys that span multiple partitions, and count their partition switches over time."""
    keyed = log.filter(F.col("msg_key").isNotNull()).withColumn("key_text", key_text())
    main_partition = F.min_by(
        "partition_id", F.struct(-F.col("records"), "partition_id")
    )
    multi_partition_keys = materialize(
        build_offset_bitmaps(keyed, "key_text")
        .groupBy(*_KEY_COLS, "partition_id")
        .agg(bitmap_record_count())
        .groupBy(*_KEY_COLS)
        .agg(
            F.count("*").alias("partitions"),
            F.sum("records").alias("records"),
            main_partition.alias("main_partition"),
        )
        .filter(F.col("partitions") > 1)
    )
    # Records with the same timestamp and partition sort together, so they can be reduced to one row.
    order_cols = ["appended_at", "partition_id"]
    key_events = (
        join_lookup(keyed, multi_partition_keys.select(*_KEY_COLS), _KEY_COLS)
        .select(*_KEY_COLS, *order_cols)
        .distinct()
    )
    switches = (
        with_previous_row(
            key_events, _KEY_COLS, order_cols, time_blocks("appended_at", 10 * MINUTE)
        )
        .groupBy(*_KEY_COLS)
        .agg(
            F.count_if(F.col("partition_id") != F.col("previous.partition_id")).alias(
                "switches"
            )
        )
    )
    return multi_partition_keys.join(switches, _KEY_COLS)


def estimate_distinct_keys(log: DataFrame) -> DataFrame:
    """Estimate each topic's distinct keys per day and over the 7-day window ending on that day.

    Each daily HyperLogLog sketch is built once and merged into the seven windows containing its day.
    """
    daily_sketches = (
        log.filter(F.col("msg_key").isNotNull())
        .groupBy("topic", utc_date("appended_at").alias("day"))
        .agg(distinct_sketch("msg_key").alias("sketch"))
    )
    daily_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_later", explode_numbers(range(_DAYS_PER_WEEK)))
        .groupBy("topic", F.date_add("day", "days_later").alias("append_day"))
        .agg(
            F.max(daily_estimate).alias("day_keys"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_keys"),
        )
        .filter(F.col("day_keys").isNotNull())
    )


def find_hot_keys(log: DataFrame, min_percent: int) -> DataFrame:
    """Find the keys that account for at least ``min_percent`` of their topic's keyed records.

    Counts are exact. A frequency sketch would also count duplicate rows, and the offset bitmaps
    already reduce shuffle volume the most for hot keys.
    """
    keyed = log.filter(F.col("msg_key").isNotNull()).withColumn("key_text", key_text())
    counts = (
        build_offset_bitmaps(keyed, "key_text")
        .groupBy(*_KEY_COLS)
        .agg(bitmap_record_count())
    )
    totals = counts.groupBy("topic").agg(F.sum("records").alias("keyed_records"))
    return (
        join_aggregate(counts, totals, ["topic"])
        .filter(F.col("records") * 100 >= F.col("keyed_records") * min_percent)
        .withColumnRenamed("records", "estimated_records")
    )


def sample_by_topic(log: DataFrame, size: int) -> DataFrame:
    """Return all rows of up to ``size`` records per topic, sampled by lowest record id hash.

    Only record ids are ranked, first within hash buckets and then per topic, so that no task sorts
    an entire topic regardless of ``size``.
    """
    sampled_ids = explode_offset_bitmaps(build_offset_bitmaps(log)).select(
        *RECORD_ID_COLS, F.xxhash64(*RECORD_ID_COLS).alias("draw")
    )
    for window_keys in (["topic", F.pmod("draw", F.lit(_SAMPLE_BUCKETS))], ["topic"]):
        row_num = F.row_number().over(
            Window.partitionBy(*window_keys).orderBy("draw", *RECORD_ID_COLS)
        )
        sampled_ids = sampled_ids.withColumn("place", row_num).filter(
            F.col("place") <= size
        )
    return join_lookup(
        log,
        materialize(sampled_ids.select(*RECORD_ID_COLS)),
        RECORD_ID_COLS,
        "left_semi",
    )
