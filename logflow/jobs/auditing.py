"""Jobs that audit the delivery guarantees of past runs from their ranges and printed output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.times import MINUTE
from logflow.jobs.common import resolve_output_dir
from logflow.operators import audits, printed
from logflow.plans.workspace import cached
from logflow.sources.data_folder import read_table, read_tables
from logflow.sources.sinks import write_table


def range_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List replays and skips: offset ranges that do not start where the previous range ended."""
    return audits.find_discontinuities(read_table(spark, data_dir, "batch_ranges"))


def uncommitted_ranges(
    spark: SparkSession, data_dir: str, tolerance: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find ranges that were output but never committed, which indicates a crash at commit time."""
    tables = read_tables(
        spark, data_dir, "batch_ranges", "consumer_jobs", "offset_commits"
    )
    return audits.find_uncommitted_ranges(*tables, tolerance)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit at-least-once delivery: count the records a job delivered zero, one or more times."""
    return audits.count_deliveries(
        *read_tables(spark, data_dir, "batch_ranges", "log_records")
    )


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of different jobs writing one group's offsets; no lock prevents this."""
    return audits.find_conflicting_runs(
        *read_tables(spark, data_dir, "batch_ranges", "consumer_jobs")
    )


def printed_output_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected lines that are missing from the jobs' printed output."""
    tables = read_tables(
        spark, data_dir, "printed_lines", "batch_ranges", "log_records"
    )
    return printed.find_missing_lines(*tables)


def recover_printed_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild records from executors' printed output, and quarantine unmatched lines."""
    output_dir = resolve_output_dir(spark, out_dir, "recover_printed_messages")
    lines_df, settings_df = read_tables(
        spark, data_dir, "printed_lines", "topic_settings"
    )
    with cached(printed.assign_lines_to_records(lines_df, settings_df)) as assigned_df:
        unmatched_df = assigned_df.filter(F.col("opened_at").isNull()).select(
            *lines_df.columns
        )
        write_table(unmatched_df, f"{output_dir}/quarantine")
        return write_table(
            printed.reassemble_messages(assigned_df), f"{output_dir}/records"
        )
