"""The input tables and their declared schemas. Schemas are never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logflow.model import PARTITION_SCHEMA, SCOPE_SCHEMA
from logflow.sources.files import Location

SCHEMAS = {
    # Log records archived from the brokers. May contain duplicates.
    "log_records": f"{PARTITION_SCHEMA}, msg_offset BIGINT, msg_key BINARY, msg_value BINARY,"
    " created_at TIMESTAMP, appended_at TIMESTAMP",
    # The offset range currently retained by the brokers for each live partition.
    "partition_bounds": f"{PARTITION_SCHEMA}, earliest_offset BIGINT, latest_offset BIGINT",
    # Historical snapshots of the partition bounds.
    "offset_polls": f"{PARTITION_SCHEMA}, polled_at TIMESTAMP, earliest_offset BIGINT,"
    " latest_offset BIGINT",
    "topic_settings": "topic STRING, cleanup_policy STRING, retention_hours INT",
    "consumer_jobs": f"job_id BIGINT, {SCOPE_SCHEMA}, topic_list STRING, reset_policy STRING,"
    " brokers STRING, store_address STRING",
    # Every write to the offset store. The highest commit_seq is the latest.
    "offset_commits": f"commit_seq BIGINT, {SCOPE_SCHEMA}, {PARTITION_SCHEMA},"
    " committed_offset BIGINT, committed_at TIMESTAMP",
    # Offset ranges reported by past batches. task_ms is null if the output did not finish.
    "batch_ranges": f"job_id BIGINT, run_no INT, batch_time TIMESTAMP, {PARTITION_SCHEMA},"
    " from_offset BIGINT, until_offset BIGINT, task_ms BIGINT",
    # Standard output collected from executors, one row per physical line.
    "printed_lines": "job_id BIGINT, log_file STRING, line_no BIGINT, line STRING",
    # A dump of a hierarchical offset store.
    "store_nodes": "path STRING, node_data BINARY, modified_at TIMESTAMP",
    "seek_requests": f"request_id BIGINT, {SCOPE_SCHEMA}, {PARTITION_SCHEMA},"
    " target_offset BIGINT, requested_at TIMESTAMP",
}
LOG_SCHEMA = SCHEMAS["log_records"]
LOG_COLUMNS = [column.split()[0] for column in LOG_SCHEMA.split(",")]
COMMITS_SCHEMA = SCHEMAS["offset_commits"]
MESSAGES_SCHEMA = f"{PARTITION_SCHEMA}, msg_offset BIGINT, message STRING"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream, oldest first; by default all new files form one batch.

    ``files_per_batch`` is safe for views, which accept rows in any order, but not for a reader that
    commits offsets: a file deferred to a later batch may contain lower offsets.
    """
    # By default Spark ignores files a week older than the newest, which could drop late arrivals.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return reader.parquet(path).select(*StructType.fromDDL(schema).names)
