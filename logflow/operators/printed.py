"""Reconcile and parse the ``(topic,message)`` lines printed by executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.payloads import format_record_line
from logflow.operators.audits import get_finished_ranges
from logflow.operators.ranges import get_records_in_ranges
from logflow.plans.joins import join_aggregate, join_lookup
from logflow.plans.ordered import (
    counter_blocks,
    running_max,
    running_min,
    with_running_aggregates,
)
from logflow.plans.workspace import materialize


def find_missing_lines(
    printed_lines: DataFrame, ranges: DataFrame, log: DataFrame
) -> DataFrame:
    """Find the lines that a job printed fewer times than expected from its finished ranges."""
    jobs_with_output = printed_lines.select("job_id").distinct()
    finished_ranges = materialize(
        join_aggregate(
            get_finished_ranges(ranges), jobs_with_output, ["job_id"], "left_semi"
        )
    )
    filtered_log = join_lookup(
        log, finished_ranges.select("topic").distinct(), ["topic"], "left_semi"
    )
    expected = get_records_in_ranges(filtered_log, finished_ranges, "msg_value").select(
        "job_id",
        F.explode(F.split(format_record_line(), "\n")).alias("line"),
        F.lit(True).alias("due"),
    )
    actual = printed_lines.distinct().select(
        "job_id", "line", F.lit(False).alias("due")
    )
    return (
        expected.unionByName(actual)
        .groupBy("job_id", "line")
        .agg(
            F.count_if("due").alias("expected"),
            F.count_if(~F.col("due")).alias("printed"),
        )
        .filter(F.col("printed") < F.col("expected"))
    )


def assign_lines_to_records(
    printed_lines: DataFrame, topic_settings: DataFrame
) -> DataFrame:
    """Add ``opened_at``, the line number where each line's record starts, or null outside records.

    A record starts with ``(``, a known topic and a comma, and ends at the first line ending in
    ``)``. If another record starts first, it is treated as truncated. Running aggregates find the
    nearest opening and closing lines in both directions, so an unterminated record is never
    collected in memory.
    """
    line, line_no = F.col("line"), F.col("line_no")
    before_comma = F.substr(F.substring_index(line, ",", 1), F.lit(2))
    candidate_topic = F.when(line.startswith("(") & line.contains(","), before_comma)
    known_topics = topic_settings.select("topic", F.lit(True).alias("opens"))
    lines = join_lookup(
        printed_lines.withColumn("topic", candidate_topic),
        known_topics,
        ["topic"],
        "left",
    ).distinct()
    open_line_no = F.when(F.col("opens"), line_no)
    close_line_no = F.when(line.endswith(")"), line_no)
    with_boundaries = with_running_aggregates(
        lines,
        ["log_file"],
        ["line_no"],
        counter_blocks("line_no"),
        last_open=running_max(open_line_no),
        last_close=running_max(close_line_no),
        next_open=running_min(open_line_no, after=True),
        next_close=running_min(close_line_no, after=True),
    )
    opened_at = F.coalesce(open_line_no, "last_open")
    closed_at = F.coalesce(close_line_no, "next_close")
    not_yet_closed = F.col("last_close").isNull() | (F.col("last_close") < opened_at)
    not_truncated = F.col("next_open").isNull() | (closed_at < F.col("next_open"))
    is_in_record = not_yet_closed & closed_at.isNotNull() & not_truncated
    return with_boundaries.select(
        *printed_lines.columns,
        "topic",
        F.when(is_in_record, opened_at).alias("opened_at")
    )


def reassemble_messages(assigned_lines: DataFrame) -> DataFrame:
    """Return one row per complete record in the output of ``assign_lines_to_records``.

    Each aggregation group holds the lines of a single message.
    """
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    records = (
        assigned_lines.filter(F.col("opened_at").isNotNull())
        .groupBy("log_file", "opened_at")
        .agg(
            F.min_by("job_id", "line_no").alias("job_id"),
            F.min_by("topic", "line_no").alias("topic"),
            F.count("*").alias("lines"),
            text.alias("text"),
        )
    )
    prefix_length = F.length("topic") + len("(,")
    return records.select(
        "log_file",
        F.col("opened_at").alias("line_no"),
        "job_id",
        "topic",
        "lines",
        F.substr(
            "text", prefix_length + 1, F.length("text") - prefix_length - len(")")
        ).alias("message"),
    )
