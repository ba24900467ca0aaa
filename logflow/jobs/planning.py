"""Capacity planning jobs for sizing consumers and their batches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.times import utc_datetime
from logflow.jobs.common import (
    BILLING_SCOPE,
    BILLING_TOPICS,
    get_group_start_offsets,
    resolve_output_dir,
)
from logflow.model import PARTITION_COLS, Scope
from logflow.operators import backlog, capacity, traffic
from logflow.operators.audits import BATCH_COLS, RANGE_COLS
from logflow.operators.ranges import count_records_in_ranges
from logflow.plans.workspace import materialize
from logflow.sources.data_folder import read_table, read_tables, read_pruned_log
from logflow.sources.sinks import write_table


def split_backlog(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = BILLING_SCOPE,
    topics: Sequence[str] = BILLING_TOPICS,
    chunk_records: int = 200,
) -> DataFrame:
    """Split a group's backlog into equal-sized ranges so hot partitions can be read in parallel."""
    start_offsets = get_group_start_offsets(spark, data_dir, scope, topics)
    return backlog.split_into_chunks(
        read_pruned_log(spark, data_dir, start_offsets), start_offsets, chunk_records
    )


def balance_partitions(
    spark: SparkSession, data_dir: str, consumers: int = 16
) -> DataFrame:
    """Assign live partitions to consumers, balancing retained bytes across them."""
    log, bounds = read_tables(spark, data_dir, "log_records", "partition_bounds")
    return capacity.assign_consumers(
        materialize(capacity.compute_retained_bytes(log, bounds)), consumers
    )


def task_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = utc_datetime(2025, 3, 11),
) -> DataFrame:
    """Fit a model of task duration per offset range and return predictions for the holdout set.

    Writes the model to ``model`` and its holdout error to ``error``.
    """
    out = resolve_output_dir(spark, out_dir, "task_time_model")
    log, batch_ranges = read_tables(spark, data_dir, "log_records", "batch_ranges")
    ranges = materialize(
        count_records_in_ranges(
            log, batch_ranges.select(*RANGE_COLS, "task_ms").distinct()
        )
    )
    in_training_period = F.col("batch_time") < F.lit(train_before)
    training_set = ranges.filter(in_training_period & F.col("task_ms").isNotNull())
    model = write_table(capacity.fit_task_time(training_set), f"{out}/model")
    holdout = capacity.predict_task_time(ranges.filter(~in_training_period), model)
    predictions = write_table(holdout, f"{out}/held_out")
    write_table(
        capacity.compute_prediction_error(predictions, "task_ms", "predicted_ms"),
        f"{out}/error",
    )
    return predictions.select(*BATCH_COLS, *PARTITION_COLS, "records", "predicted_ms")


def topic_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime = utc_datetime(2025, 3, 1),
    training_days: int = 12,
    forecast_days: int = 2,
) -> DataFrame:
    """Forecast each topic's hourly record count for consumer capacity planning.

    Writes the forecast to ``forecast`` and its error against the actual counts to ``error``.
    """
    out = resolve_output_dir(spark, out_dir, "topic_volume_forecast")
    log = read_table(spark, data_dir, "log_records")
    hourly_counts = materialize(
        traffic.compute_hourly_counts(log, start, training_days + forecast_days)
    )
    predictions = traffic.forecast_hourly_counts(
        hourly_counts, start, training_days, forecast_days
    )
    forecast = write_table(predictions, f"{out}/forecast")
    error = capacity.compute_prediction_error(
        forecast, "actual_records", "predicted_records"
    )
    write_table(error, f"{out}/error")
    return forecast
