"""Consumer capacity planning: partition assignment and task time prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import floor_divide
from logflow.functions.payloads import payload_bytes
from logflow.model import PARTITION_COLS, PARTITION_SCHEMA
from logflow.operators.records import select_distinct_records
from logflow.operators.seek import filter_records_between
from logflow.plans.ordered import with_running_aggregates, running_sum
from logflow.plans.workspace import materialize

# Minimum number of historical ranges needed to fit a job- or topic-specific coefficient.
MIN_RANGES = 3


def compute_retained_bytes(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the total ``payload_bytes`` retained in each live partition."""
    retained = filter_records_between(log, bounds, "earliest_offset", "latest_offset")
    sizes = select_distinct_records(retained, payload_bytes()).groupBy(*PARTITION_COLS)
    return (
        bounds.select(*PARTITION_COLS)
        .join(
            sizes.agg(F.sum("payload_bytes").alias("payload_bytes")),
            PARTITION_COLS,
            "left",
        )
        .fillna(0, ["payload_bytes"])
    )


def assign_consumers(sizes: DataFrame, num_consumers: int) -> DataFrame:
    """Add a ``consumer_no`` to materialized partition sizes, balancing load across consumers.

    A partition larger than the remaining bytes per remaining consumer gets a dedicated consumer;
    fewer than ``num_consumers`` partitions can qualify. The rest are ordered by hash and split
    evenly by cumulative size. No consumer exceeds the mean load by more than one of its partitions.
    """
    size = F.col("payload_bytes")
    remaining_bytes = sizes.agg(F.sum(size)).first()[0] or 0
    dedicated = []
    for row in (
        sizes.orderBy(size.desc(), *PARTITION_COLS).limit(num_consumers).collect()
    ):
        if row.payload_bytes * (num_consumers - len(dedicated)) <= remaining_bytes:
            break
        dedicated.append((row.topic, row.partition_id, len(dedicated)))
        remaining_bytes -= row.payload_bytes
    num_shared = num_consumers - len(dedicated)

    dedicated_assignments = sizes.sparkSession.createDataFrame(
        dedicated, f"{PARTITION_SCHEMA}, placed INT"
    )
    cumulative_sizes = with_running_aggregates(
        sizes.join(
            F.broadcast(dedicated_assignments), PARTITION_COLS, "left"
        ).withColumns({"line": F.lit(0), "draw": F.xxhash64(*PARTITION_COLS)}),
        ["line"],
        ["draw", *PARTITION_COLS],
        [F.shiftright("draw", 54)],
        bytes_before=running_sum(F.when(F.col("placed").isNull(), size)),
    )
    shared_consumer = len(dedicated) + floor_divide(
        F.col("bytes_before"), max(-(-remaining_bytes // num_shared), 1)
    )
    hashed_consumer = F.pmod("draw", F.lit(num_consumers))
    consumer_no = F.coalesce(
        "placed", F.when(size > 0, shared_consumer), hashed_consumer
    ).cast("int")
    return cumulative_sizes.select(*sizes.columns, consumer_no.alias("consumer_no"))


def fit_task_time(ranges: DataFrame) -> DataFrame:
    """Fit ``task_ms = overhead_ms + per_record_ms * records`` to finished, materialized ranges.

    The overhead is estimated from empty ranges and the time per record from non-empty ones. Both
    are medians, so they are robust to stragglers. The model has one row per ``term`` for each job
    and topic, each job (null topic) and all jobs (null job); predictions use the most specific one.
    """
    records = F.col("records")
    task_ms = F.col("task_ms")
    overheads = materialize(
        _compute_medians(ranges.filter(records == 0), "overhead_ms", task_ms, F.lit(1))
    )
    if overheads.isEmpty():
        # There are no empty ranges, so fall back to the least-squares intercept as the overhead.
        intercept = F.greatest(
            F.round(F.regr_intercept(task_ms, records), 3), F.lit(0.0)
        )
        global_overhead = ranges.agg(
            F.lit("overhead_ms").alias("term"), intercept.alias("ms")
        )
        overheads = materialize(
            overheads.unionByName(global_overhead, allowMissingColumns=True)
        )
    non_empty_ranges = _with_model_term(
        ranges.filter(records > 0), overheads, "overhead_ms"
    )
    per_record_ms = F.greatest(task_ms - F.col("overhead_ms"), F.lit(0)) / records
    # Round to three significant digits, since an exact median holds every distinct value in memory.
    per_record_ms = F.format_string("%.2e", per_record_ms).cast("double")
    return overheads.unionByName(
        _compute_medians(non_empty_ranges, "per_record_ms", per_record_ms, records)
    )


def predict_task_time(ranges: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to ranges that have a ``records`` count."""
    terms = _with_model_term(
        _with_model_term(ranges, model, "overhead_ms"), model, "per_record_ms"
    )
    predicted = F.col("overhead_ms") + F.col("per_record_ms") * F.col("records")
    return terms.select(*ranges.columns, predicted.alias("predicted_ms"))


def compute_prediction_error(
    predictions: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return a single row of prediction error metrics, ignoring rows with no actual value."""
    error = F.col(predicted_col) - F.col(actual_col)
    return predictions.agg(
        F.count(actual_col).alias("outcomes"),
        F.avg(actual_col).alias("mean_outcome"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("bias"),
    )


def _compute_medians(
    ranges: DataFrame, term: str, value: Column, weight: Column
) -> DataFrame:
    """Compute the weighted median of ``value`` per job and topic, per job, and overall.

    Values are first rounded to four significant digits, since an exact median holds every distinct
    value in memory.
    """
    scale = F.pow(10.0, 3 - F.floor(F.log10(value)))
    rounded = F.when(value > 0, F.round(value * scale) / scale).when(value <= 0, 0.0)
    return (
        ranges.rollup("job_id", "topic")
        .agg(
            F.percentile(rounded, 0.5, weight).alias("ms"), F.count("*").alias("ranges")
        )
        .filter((F.col("ranges") >= MIN_RANGES) | F.col("job_id").isNull())
        .withColumn("ms", F.coalesce("ms", F.lit(0.0)))
        .select(F.lit(term).alias("term"), "job_id", "topic", "ms")
    )


def _with_model_term(ranges: DataFrame, model: DataFrame, term: str) -> DataFrame:
    coefficients = model.filter(F.col("term") == term)
    by_topic = coefficients.select("job_id", "topic", F.col("ms").alias("_topic_ms"))
    by_job = coefficients.filter(F.col("topic").isNull()).select(
        "job_id", F.col("ms").alias("_job_ms")
    )
    global_ms = coefficients.filter(F.col("job_id").isNull()).agg(F.max("ms")).scalar()
    return (
        ranges.join(by_topic, ["job_id", "topic"], "left")
        .join(by_job, "job_id", "left")
        .select(
            *ranges.columns,
            F.coalesce("_topic_ms", "_job_ms", global_ms, F.lit(0.0)).alias(term),
        )
    )
