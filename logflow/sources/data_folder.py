"""Readers for the input tables in a data folder.

``offset_commits`` may be a plain table or a live offset store, so jobs can query the same offsets
that consumers are committing.
"""

from pyspark.sql import DataFrame, SparkSession

from logflow.model import Scope
from logflow.sources.offset_store import is_offset_store, read_commits
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import SCHEMAS, stream_files, table_path

COMMITS, LOG = "offset_commits", "log_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    path = table_path(data_dir, name)
    if name == COMMITS:
        return read_commits(spark, path)
    if name == LOG and (index := open_log_index(spark, data_dir)).exists():
        return index.scan()
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several of the input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables as a stream, picking up files as they are added."""
    path = table_path(data_dir, name)
    if is_offset_store(spark, path):
        raise ValueError(
            f"{path} is a store, whose files count only once they are published"
        )
    return stream_files(spark, path, SCHEMAS[name])


def read_scope_commits(
    spark: SparkSession, data_dir: str, scope: Scope | None
) -> DataFrame:
    """Read a superset of the commits for ``scope``. In a sharded store, only its shard is read."""
    return read_commits(spark, table_path(data_dir, COMMITS), scope)


def open_log_index(spark: SparkSession, data_dir: str) -> SpanIndex:
    """Return the log's index. Its reads fall back to a full scan if the log is not indexed."""
    return SpanIndex(spark, table_path(data_dir, LOG))


def read_pruned_log(
    spark: SparkSession, data_dir: str, start_offsets_df: DataFrame
) -> DataFrame:
    """Read the log, using its index, if any, to skip files entirely below the start offsets."""
    return open_log_index(spark, data_dir).seek(start_offsets_df, "start_offset")
