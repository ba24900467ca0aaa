"""Analyze log traffic over time: batch sizes, hourly anomalies and forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import explode_numbers, floor_divide, or_zero
from logflow.functions.payloads import payload_bytes
from logflow.functions.times import (
    DAY,
    HOUR,
    interval_start,
    to_micros,
    micros_between,
    add_duration,
)
from logflow.model import PARTITION_COLS
from logflow.operators.records import (
    select_distinct_records,
    build_offset_bitmaps,
    bitmap_record_count,
)

HOURS_PER_DAY = DAY // HOUR
# An hour is anomalous if its count differs from the median by this factor plus this many records.
ANOMALY_FACTOR, ANOMALY_MARGIN = 3, 5

_SATURDAY = 5


def simulate_trigger_batches(log: DataFrame, interval: timedelta) -> DataFrame:
    """Return the size of each non-empty batch that this trigger interval would have produced."""
    batch_time = add_duration(interval_start("appended_at", interval), interval).alias(
        "batch_time"
    )
    return (
        select_distinct_records(log, batch_time, payload_bytes())
        .groupBy("batch_time", *PARTITION_COLS)
        .agg(
            F.count("*").alias("records"), F.sum("payload_bytes").alias("payload_bytes")
        )
        .groupBy("batch_time")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("partitions"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def compute_hourly_counts(log: DataFrame, start: datetime, days: int) -> DataFrame:
    """Count ``records`` per topic, ``day`` and ``hour`` since ``start``. Empty hours are omitted."""
    appended_at = F.col("appended_at")
    period_rows = log.filter(
        (appended_at >= F.lit(start)) & (appended_at < F.lit(start + days * DAY))
    )
    hour_index = floor_divide(
        micros_between(F.lit(start), appended_at), to_micros(HOUR)
    )
    day = floor_divide(F.col("hour_no"), HOURS_PER_DAY).cast("int").alias("day")
    hour = (F.col("hour_no") % HOURS_PER_DAY).cast("int").alias("hour")
    words = build_offset_bitmaps(period_rows, hour_index.alias("hour_no"))
    return words.groupBy("topic", day, hour).agg(bitmap_record_count())


def detect_anomalous_hours(counts: DataFrame, start: datetime, days: int) -> DataFrame:
    """Return the hours whose count is far above or below the topic's median for that hour of day."""
    sorted_counts = _collect_sorted_counts(F.lit(days))
    median = (sorted_counts[(days - 1) // 2] + sorted_counts[days // 2]) / 2
    records = F.col("records")
    baseline = F.col("usual")
    anomaly_type = F.when(
        records > ANOMALY_FACTOR * baseline + ANOMALY_MARGIN, "burst"
    ).when(baseline > ANOMALY_FACTOR * records + ANOMALY_MARGIN, "drop")
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("day", "records")))
    return (
        counts.groupBy("topic", "hour")
        .agg(median.alias("usual"), counts_by_day.alias("by_day"))
        .withColumn("day", explode_numbers(range(days)))
        .withColumn("records", or_zero(F.try_element_at("by_day", F.col("day"))))
        .select(
            "topic", _hour_start(start), "records", "usual", anomaly_type.alias("kind")
        )
        .filter(F.col("kind").isNotNull())
    )


def forecast_hourly_counts(
    counts: DataFrame, start: datetime, training_days: int, forecast_days: int
) -> DataFrame:
    """Forecast each topic's hourly counts after the training period, alongside the actual counts.

    The prediction is the interquartile mean of that hour's counts on days of the same type (weekday
    or weekend), so a single burst or outage does not skew it.
    """
    if training_days < 7:
        raise ValueError("a forecast needs a full week to learn from")
    horizon = range(training_days, training_days + forecast_days)
    weekend_flags = [
        (start + day * DAY).weekday() >= _SATURDAY for day in range(horizon.stop)
    ]
    is_weekend = F.lit(weekend_flags)[F.col("day")].alias("weekend")
    weekend_days = sum(weekend_flags[:training_days])
    sample_size = F.when(F.col("weekend"), weekend_days).otherwise(
        training_days - weekend_days
    )
    trim_count = F.floor(sample_size / 4).cast("int")
    trimmed_counts = F.slice(
        _collect_sorted_counts(sample_size),
        trim_count + 1,
        sample_size - 2 * trim_count,
    )
    trimmed_mean = F.aggregate(
        trimmed_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
    ) / (sample_size - 2 * trim_count)
    training_counts = counts.filter(F.col("day") < training_days)
    hourly_profile = (
        training_counts.select("*", is_weekend)
        .groupBy("topic", "weekend", "hour")
        .agg(trimmed_mean.alias("typical"))
    )
    return (
        training_counts.select("topic")
        .distinct()
        .withColumn("day", explode_numbers(horizon))
        .select("*", is_weekend, explode_numbers(range(HOURS_PER_DAY)).alias("hour"))
        .join(hourly_profile, ["topic", "weekend", "hour"], "left")
        .join(counts, ["topic", "day", "hour"], "left")
        .select(
            "topic",
            _hour_start(start),
            or_zero("records").alias("actual_records"),
            F.coalesce("typical", F.lit(0.0)).alias("predicted_records"),
        )
    )


def _collect_sorted_counts(days: Column) -> Column:
    """Aggregate a group's daily counts into a sorted array, filling missing days with 0."""
    zeros = F.array_repeat(F.lit(0).cast("long"), (days - F.count("*")).cast("int"))
    return F.concat(zeros, F.sort_array(F.collect_list("records")))


def _hour_start(start: datetime) -> Column:
    hour_index = F.col("day").cast("long") * HOURS_PER_DAY + F.col("hour")
    epoch_micros = F.unix_micros(F.lit(start)) + hour_index * to_micros(HOUR)
    return F.timestamp_micros(epoch_micros).alias("hour_start")
