"""A Parquet table with idempotent loads that stores each log record exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.bitmaps import chunk_index
from logflow.functions.times import utc_date
from logflow.model import RECORD_ID_COLS, PARTITION_COLS
from logflow.operators.records import build_offset_bitmaps, exclude_by_bitmap
from logflow.plans.workspace import Scratch
from logflow.sources.archive_files import parse_partition_columns
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import LOG_COLUMNS, LOG_SCHEMA, empty_table

APPEND_DAY_COL = "append_day"
TOPIC_BUCKET_COL = "topic_bucket"
NUM_TOPIC_BUCKETS = 16


def topic_bucket(topic: Column | str) -> Column:
    """Return a topic's hash bucket: the CRC-32 of its name modulo ``NUM_TOPIC_BUCKETS``."""
    return (F.crc32(topic) % NUM_TOPIC_BUCKETS).cast("int")


class RecordTable:
    """A partitioned Parquet table with a ``SpanIndex`` that tracks which offsets it contains.

    ``partition_by`` may include ``topic``, ``topic_bucket`` and ``append_day`` (the UTC date of
    ``appended_at``). Bucketing suits logs with many topics: topics in a bucket share files, each as
    a contiguous run of rows, so the file count scales with data volume rather than topic count.

    Only one writer at a time is supported. A load opens only the files whose offsets overlap the
    incoming records and does not list the rest. On an object store, files added externally are
    picked up after ``index.update()``.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.index = SpanIndex(spark, path)
        self._folders = list(partition_by)
        self._own_files: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RecordTable":
        """Open an existing archive, inferring its partition columns from the directory layout."""
        files = SpanIndex(spark, path).files
        if files.is_single:
            raise ValueError(f"{path} is a single file, which cannot have an index")
        sample_row = files.scan(with_paths=True).select(files.name()).first()
        partition_by = parse_partition_columns(sample_row.file) if sample_row else ()
        if unknown_cols := set(partition_by) - {
            *PARTITION_COLS,
            TOPIC_BUCKET_COL,
            APPEND_DAY_COL,
        }:
            raise ValueError(
                f"{path} has folders by {sorted(unknown_cols)}, which records do not tell"
            )
        return cls(spark, path, partition_by)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        exists = self.index.files.root.exists()
        return self._laid_out(
            self.index.scan() if exists else empty_table(self.spark, LOG_SCHEMA)
        )

    def merge(self, records: DataFrame) -> None:
        """Insert the ``records`` that are not in the table yet. The input must be deduplicated.

        An interrupted merge is recovered by rerunning it, as records already written are skipped.
        """
        self.replace([], records)

    def replace(self, files: Sequence[str], records: DataFrame) -> None:
        """Replace ``files`` with ``records``, skipping records already stored in other files.

        The input must be deduplicated. The old files are retired only after the write, so no data
        is missing for a concurrent reader or after a crash.
        """
        if self.index.is_behind():
            self.index.update()
        with Scratch(self.spark) as scratch:
            if overlapping_files := set(self._files_beside(records, scratch)) - set(
                files
            ):
                # Materialize the bitmaps so Spark knows their size and broadcasts a small overlap.
                bitmaps = scratch.table(
                    build_offset_bitmaps(self.index.files.read(overlapping_files))
                )
                records = exclude_by_bitmap(records, bitmaps)
            # Sorted files let a reader that starts from an offset skip row groups.
            output_df = self._laid_out(records).hint("rebalance", *self._folders)
            output_df = output_df.sortWithinPartitions(*self._folders, *RECORD_ID_COLS)
            self._own_files.update(self.index.append(output_df, self._folders))
        if files:
            self.index.retire(files)

    def clear_retired(self) -> list[str]:
        """Delete the retired files written by this instance and return the paths of the rest.

        Index readers no longer open the remaining files, but only the table's owner may delete them.
        """
        retired_files = {row.file for row in self.index.retired().toLocalIterator()}
        for name in self._own_files & retired_files:
            (self.index.files.root / name).remove()
        self._own_files -= retired_files
        return [f"{self.path}/{name}" for name in self._existing(sorted(retired_files))]

    def _laid_out(self, records: DataFrame) -> DataFrame:
        derived_cols = {
            TOPIC_BUCKET_COL: topic_bucket("topic"),
            APPEND_DAY_COL: utc_date("appended_at"),
        }
        partition_exprs = (
            expr.alias(name)
            for name, expr in derived_cols.items()
            if name in self._folders
        )
        return records.select(*LOG_COLUMNS, *partition_exprs)

    def _files_beside(self, records: DataFrame, scratch: Scratch) -> list[str]:
        """List the files that overlap the offset range of ``records`` in any offset chunk."""
        if not self.index.exists():
            return []
        ranges = records.groupBy(*PARTITION_COLS, chunk_index("msg_offset")).agg(
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
        )
        return self._existing(self.index.files_in(scratch.table(ranges)))

    def _existing(self, file_names: Sequence[str]) -> list[str]:
        return [name for name in file_names if (self.index.files.root / name).exists()]
