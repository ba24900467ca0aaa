"""The log source interface used by consumers, and its Parquet-backed implementation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from logflow.operators.records import filter_topics
from logflow.operators.seek import read_ranges, build_seek_filter
from logflow.sources.archive_files import ROOT_FOLDERS
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import LOG_SCHEMA, SCHEMAS, stream_files, table_path


class LogSource(Protocol):
    """A partitioned log that can be streamed from given offsets."""

    # Whether each partition's records arrive in offset order and without duplicates.
    ordered: bool

    def bounds(self, topics: Sequence[str] | None) -> DataFrame:
        """Return ``earliest_offset`` and ``latest_offset`` per partition; None selects all topics."""

    def stream(self, start_offsets_df: DataFrame) -> DataFrame:
        """Return a stream with at least every record from each partition's ``start_offset`` onward."""


@dataclass(frozen=True)
class ParquetLog:
    """A log archived as Parquet files.

    ``bounds_path`` points to a table of the brokers' offset bounds. Without it, bounds are derived
    from the archive and omit partitions that never had a record. Set ``ordered`` if rows are never
    duplicated or late, so consumers can skip deduplication. If the archive has a ``SpanIndex``, it
    supplies the bounds, and only files containing the requested offsets are opened. Unindexed files
    are discovered in the ``arrivals`` folders.
    """

    spark: SparkSession
    path: str
    bounds_path: str | None = None
    ordered: bool = False
    arrivals: Sequence[str] = ROOT_FOLDERS

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "ParquetLog":
        """Create a log from a data folder's records and partition bounds tables."""
        records_path, bounds_path = (
            table_path(data_dir, n) for n in ("log_records", "partition_bounds")
        )
        return cls(spark, records_path, bounds_path)

    @cached_property
    def index(self) -> SpanIndex:
        """The archive's index, which may not exist."""
        return SpanIndex(self.spark, self.path, self.arrivals)

    def bounds(self, topics: Sequence[str] | None) -> DataFrame:
        if self.bounds_path is None:
            return self.index.bounds(topics)
        bounds_df = self.spark.read.schema(SCHEMAS["partition_bounds"]).parquet(
            self.bounds_path
        )
        return filter_topics(bounds_df, topics)

    def stream(self, start_offsets_df: DataFrame) -> DataFrame:
        stream_df = stream_files(self.spark, self.path, LOG_SCHEMA)
        return stream_df.filter(build_seek_filter(start_offsets_df, "start_offset"))

    def read(self, ranges_df: DataFrame) -> DataFrame:
        """Read the records in the given offset ranges, joined with their range's columns.

        ``ranges_df`` must be materialized and contain one range per partition.
        """
        return read_ranges(
            self.index.seek(ranges_df, "from_offset", "until_offset"), ranges_df
        )
