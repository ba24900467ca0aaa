"""Jobs that profile topic payloads, keys, partition skew and traffic."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.times import utc_datetime
from logflow.operators import profiles, schemas, traffic
from logflow.operators.records import addressed_messages, select_distinct_records
from logflow.sources.data_folder import read_table, read_tables


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads per topic that break text consumers: nulls, invalid UTF-8, newlines, etc."""
    return profiles.profile_payloads(read_table(spark, data_dir, "log_records"))


def approx_payload_sizes(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate each topic's payload size percentiles, for tuning fetch and batch sizes."""
    return profiles.estimate_size_quantiles(
        read_table(spark, data_dir, "log_records"), percentiles
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each topic's retained records across its partitions."""
    return profiles.compute_skew_by_topic(
        *read_tables(spark, data_dir, "log_records", "partition_bounds")
    )


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and so may be consumed out of order."""
    return profiles.find_multi_partition_keys(
        read_table(spark, data_dir, "log_records")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct key count per day and per trailing week."""
    return profiles.estimate_distinct_keys(read_table(spark, data_dir, "log_records"))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_percent: int = 2
) -> DataFrame:
    """Find the hot keys that dominate a topic and skew its partitions."""
    return profiles.find_hot_keys(
        read_table(spark, data_dir, "log_records"), min_percent
    )


def sample_records(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return a small, uniform, deterministic sample of each topic for inspection."""
    log = read_table(spark, data_dir, "log_records")
    return addressed_messages(
        select_distinct_records(profiles.sample_by_topic(log, size), "msg_value")
    )


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc_datetime(2025, 3, 1),
    days: int = 14,
) -> DataFrame:
    """Flag the hours in which a topic's traffic spiked or dropped."""
    hourly_counts = traffic.compute_hourly_counts(
        read_table(spark, data_dir, "log_records"), start, days
    )
    return traffic.detect_anomalous_hours(hourly_counts, start, days)


def discover_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's JSON payload fields and types, with their first and last seen times."""
    return schemas.infer_payload_schema(read_table(spark, data_dir, "log_records"))
