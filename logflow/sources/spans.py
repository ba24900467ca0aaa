"""An index of the offsets in each archive file, used to plan reads and prune files.

The index is stored in the archive's ``_spans`` directory, which Spark's readers ignore. Offset
bounds and batch boundaries are computed from the index alone, and only the names of the files to
read are collected to the driver.

Unindexed files are always read, so a missing or stale index slows reads but never drops records.
To find those files without listing the whole archive, the index tracks each directory's
modification time. For a large archive, the executors list the changed directories and filter out
the indexed files. Indexed files must be immutable; if one is deleted, reads that need it fail until
the next ``update``.
"""

import json
import time
from collections.abc import Sequence, Set
from datetime import timedelta
from functools import cached_property
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.bitmaps import chunk_index
from logflow.model import RECORD_ID_COLS, PARTITION_COLS, PARTITION_SCHEMA
from logflow.operators.archive import get_partition_extents
from logflow.operators.records import (
    build_offset_bitmaps,
    bitmap_record_count,
    filter_topics,
)
from logflow.operators.seek import build_seek_filter
from logflow.plans.joins import join_ranges, join_lookup
from logflow.sources.archive_files import (
    ROOT_FOLDERS,
    ArchiveFiles,
    Listing,
    ModificationTimes,
    iter_parent_folders,
)
from logflow.sources.files import Location
from logflow.sources.parts import PartFolder, number_of
from logflow.sources.sinks import write_table

# File pruning reads only the leading columns. The bitmaps are read for exact batch boundaries.
SPANS_SCHEMA = (
    f"file STRING, {PARTITION_SCHEMA}, first_offset BIGINT, last_offset BIGINT, records BIGINT,"
    " words ARRAY<STRUCT<word: BIGINT, mask: BIGINT>>"
)
EXTENT_COLS = ("first_offset", "last_offset")

# Up to this many indexed files, changed directories are listed on the driver to avoid a Spark job.
DRIVER_LISTING_FILES_CONF = "spark.logflow.driverListingFiles"
DEFAULT_DRIVER_LISTING_FILES = 10_000
FILES_PER_STEP = 10_000

# A consumer plans its whole backlog from one listing of parts, so retain superseded parts longer.
_GRACE_PERIOD = timedelta(days=1)
_TABLE_NAME = "rows"
_FILES_SCHEMA = "file STRING"


class SpanIndex:
    """An index with one span per file, partition and offset chunk.

    A span holds the first and last offset, the record count and an offset bitmap.

    Unindexed files are discovered in the ``arrivals`` directories, by default the whole archive.
    Object stores have no directory modification times, so set ``arrivals`` there to avoid a full
    listing. Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, archive: str, arrivals: Sequence[str] = ROOT_FOLDERS
    ):
        self._spark = spark
        self._archive = archive
        self._arrivals = arrivals
        self._path = f"{archive.rstrip('/')}/_spans"
        self._home = Location(spark, self._path)
        self._spans = PartFolder(spark, f"{self._path}/offsets")
        self._retired = PartFolder(spark, f"{self._path}/retired")
        self._own_stamps: Location | None = None
        self._last_look: tuple[ModificationTimes, set[str]] = {}, set()

    @cached_property
    def files(self) -> ArchiveFiles:
        """The archive's data files, accessed by name."""
        return ArchiveFiles(self._spark, self._archive)

    def exists(self) -> bool:
        """Return whether the archive has an index."""
        return (
            not Location(self._spark, self._archive).is_file() and self._spans.exists()
        )

    def read(self) -> DataFrame:
        """Read the spans of all non-retired files. The result may contain duplicates."""
        return self.read_since(set())[0]

    def read_since(self, seen_parts: set[str]) -> tuple[DataFrame, set[str]]:
        """Like ``read``, but skip ``seen_parts`` and also return all live parts of the index."""
        # Files are retired after their replacements are indexed, so list retired first to miss no data.
        retired = self.retired()
        parts = set(self._parts())
        return (
            self._all_spans(sorted(parts - seen_parts)).join(
                retired, "file", "left_anti"
            ),
            parts,
        )

    def retired(self) -> DataFrame:
        """Return each ``file`` that was replaced or deleted and is no longer read."""
        parts = self._retired.live() if self.exists() else []
        return self._retired.read(parts, _TABLE_NAME, _FILES_SCHEMA)

    def unindexed(self, processed_files: Set[str] = frozenset()) -> list[str]:
        """List the files missing from the index, excluding ``processed_files``.

        A directory is listed only if it has changed both since it was indexed and since the last
        call.
        """
        mtimes, (cached_mtimes, cached_files) = dict(self._stamps()), self._last_look
        for folder, mtime in cached_mtimes.items():
            mtimes[folder] = max(mtime or 0, mtimes.get(folder) or 0) or None
        listing = self._changes(
            mtimes, self._arrivals if self.exists() else ROOT_FOLDERS
        )
        unchanged_folders = set(listing.unchanged)
        candidates = {
            *listing.files,
            *(name for name in cached_files if dirname(name) in unchanged_folders),
        }
        unindexed_files = self._lacking(sorted(candidates - processed_files))
        self._last_look = listing.stamps, {
            *unindexed_files,
            *(candidates & processed_files),
        }
        return unindexed_files

    def bounds(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return each partition's ``earliest_offset`` and ``latest_offset``.

        Indexed files are not opened. Retired files are included, so deleting records does not
        change the bounds.
        """
        if not self.exists():
            return get_partition_extents(filter_topics(self.scan(), topics))
        unindexed_offsets = self.files.read(self.unindexed()).select(*RECORD_ID_COLS)
        span_bounds = self._all_spans(self._parts()).select(
            *PARTITION_COLS, F.explode(F.array(*EXTENT_COLS))
        )
        return get_partition_extents(
            filter_topics(unindexed_offsets.union(span_bounds), topics)
        )

    def scan(self, with_paths: bool = False) -> DataFrame:
        """Read all rows in non-retired files, optionally with their ``file_path``."""
        if not self.exists() or not self._retired.exists():
            return self.files.scan(with_paths)
        retired = self.retired()
        records = self.files.scan(with_paths=True).select("*", self.files.name())
        live_records = join_lookup(records, retired, ["file"], "left_anti").drop("file")
        return live_records if with_paths else live_records.drop("file_path")

    def seek(
        self, ranges: DataFrame, start_col: str, end_col: str | None = None
    ) -> DataFrame:
        """Read all rows of the files that may contain offsets in ``ranges``.

        ``ranges`` has one row per partition, covering the offsets ``[start_col, end_col)``.
        """
        if not self.exists():
            return self.scan()
        unindexed_files = self.unindexed()
        overlapping_files = collect_file_names(
            find_overlapping_spans(self.read(), ranges, start_col, end_col)
        )
        return self.files.read({*unindexed_files, *overlapping_files})

    def seek_ranges(self, ranges: DataFrame) -> DataFrame:
        """Like ``seek``, but allow any number of ranges per partition."""
        if not self.exists():
            return self.scan()
        unindexed_files = self.unindexed()
        return self.files.read({*unindexed_files, *self.files_in(ranges)})

    def files_in(self, ranges: DataFrame) -> list[str]:
        """List the indexed files that overlap any ``[from_offset, until_offset)`` range."""
        start = F.col("from_offset")
        end = F.col("until_offset")
        chunk_exprs = (
            chunk_index("first_offset"),
            chunk_index(start),
            chunk_index(end - 1),
        )
        ranges = ranges.select(*PARTITION_COLS, start, end).filter(start < end)
        spans = self.read().filter(
            build_seek_filter(ranges, "from_offset", "until_offset", EXTENT_COLS)
        )
        joined = join_ranges(spans, ranges, PARTITION_COLS, *chunk_exprs)
        return collect_file_names(
            joined.filter(
                (F.col("last_offset") >= start) & (F.col("first_offset") < end)
            )
        )

    def update(self, files_per_step: int = FILES_PER_STEP) -> None:
        """Index new files, reading only their offsets, and retire files that no longer exist.

        Each step is published separately, so an interrupted update loses at most one step.
        """
        if files_per_step < 1:
            raise ValueError("files_per_step must be positive")
        if self.files.is_single:
            raise ValueError(
                f"{self._archive} is a single file, which cannot have an index"
            )
        (self._home / "stamps").make_folder()
        listing = self._changes(self._stamps())
        if self.exists() and (deleted_files := self._vanished(listing)):
            self.retire(deleted_files)
        new_files = sorted(self._lacking(listing.files))
        # Publish a part even if there are no new files, to mark the index as up to date.
        for start in range(0, max(len(new_files), 1), files_per_step):
            records = self.files.read(
                new_files[start : start + files_per_step], with_paths=True
            )
            self._publish(compute_spans(records, self.files))
        self._note(
            listing.stamps, max(self._file_count() + len(new_files), len(listing.files))
        )

    def is_behind(self) -> bool:
        """Return whether the archive may contain unindexed files, using only cheap checks.

        This is the case after an interrupted ``append`` or ``update``, or when a directory's
        modification time has changed.
        """
        if not (parts := self._parts()):
            return self.files.root.exists()
        # A write first stages a load, then publishes parts, and finally writes a checkpoint.
        load_seq, checkpoint_seq = (
            max(seqs, default=0) for seqs in (self._loads(), self._notes())
        )
        if not load_seq <= max(map(number_of, parts)) <= checkpoint_seq:
            return True
        if not self.files.has_stamps:
            return False
        listing = self._changes(self._stamps())
        return bool(listing.changed if self._lists_in_tasks() else listing.files)

    def abandoned_loads(self) -> list[str]:
        """List the staging directories left by interrupted appends. They may contain records."""
        return [f"{self._path}/loads/{seq}" for seq in self._loads()]

    def append(self, records: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        """Write records as new, optionally partitioned files, index them and return their names.

        The files are written to a staging directory and then moved into place, so their names are
        known without listing the archive.
        """
        staging_path = f"{self._path}/loads/{self._next_number()}"
        records.write.partitionBy(*partition_by).parquet(staging_path)
        staged, mtimes = ArchiveFiles(self._spark, staging_path), dict(self._stamps())
        spans = write_table(
            compute_spans(staged.scan(with_paths=True), staged), f"{staging_path}/spans"
        )
        file_names = sorted(collect_file_names(spans))
        affected_folders = {
            folder for name in file_names for folder in iter_parent_folders(name)
        }
        # Advance a directory's stored mtime only if nothing else was added since it was recorded.
        up_to_date_folders = {
            folder
            for folder in affected_folders
            if self._holds_nothing_new(folder, mtimes)
        }
        self.files.move_in(staged.root, file_names)
        mtimes |= dict.fromkeys(affected_folders) | {
            folder: self.files.stamp(folder) for folder in up_to_date_folders
        }
        self._publish(staged.root / "spans")
        self._note(mtimes, self._file_count() + len(file_names))
        staged.root.remove()
        return file_names

    def retire(self, file_names: Sequence[str]) -> None:
        """Mark files as retired so that readers skip them."""
        folder = self._retired
        folder.publish(
            {_TABLE_NAME: self.files.table_of(file_names).coalesce(1)}, time.time_ns()
        )
        folder.fold(
            folder.live(),
            lambda parts: {_TABLE_NAME: folder.read(parts, _TABLE_NAME, _FILES_SCHEMA)},
        )

    def _parts(self) -> list[str]:
        return self._spans.live() if self.exists() else []

    def _all_spans(self, parts: Sequence[str]) -> DataFrame:
        return self._spans.read(parts, _TABLE_NAME, SPANS_SCHEMA)

    def _lists_in_tasks(self) -> bool:
        max_driver_files = int(
            self._spark.conf.get(
                DRIVER_LISTING_FILES_CONF, str(DEFAULT_DRIVER_LISTING_FILES)
            )
        )
        return self.files.tasks_can_list and self._file_count() > max_driver_files

    def _changes(
        self, mtimes: ModificationTimes, folders: Sequence[str] = ROOT_FOLDERS
    ) -> Listing:
        """Return a listing that includes all new files. Executor-side listings omit indexed files."""
        indexed_files = (
            self._all_spans(self._parts()).select("file")
            if self._lists_in_tasks()
            else None
        )
        return self.files.changes(mtimes, folders, indexed_files)

    def _lacking(self, file_names: list[str]) -> list[str]:
        if not file_names or not (parts := self._parts()):
            return file_names
        candidates = self.files.table_of(file_names)
        indexed_files = (
            self._all_spans(parts).select("file").join(candidates, "file", "left_semi")
        )
        return collect_file_names(candidates.subtract(indexed_files))

    def _loads(self) -> list[int]:
        return sorted(map(int, (self._home / "loads").children()))

    def _next_number(self) -> int:
        """Return a sequence number above that of every part and load, regardless of clock skew."""
        used_seqs = [*map(number_of, self._parts()), *self._loads()]
        return max(time.time_ns(), max(used_seqs, default=0) + 1)

    def _publish(self, spans: DataFrame | Location) -> None:
        self._spans.publish({_TABLE_NAME: spans}, self._next_number())

        def merge_parts(parts: Sequence[str]) -> dict[str, DataFrame]:
            return {
                _TABLE_NAME: self._all_spans(parts).orderBy(
                    *PARTITION_COLS, "first_offset"
                )
            }

        self._spans.fold(self._spans.live(), merge_parts)
        self._spans.sweep(_GRACE_PERIOD)

    def _vanished(self, listing: Listing) -> list[str]:
        if self._lists_in_tasks():
            listed_files = self.files.entries(listing.changed)
        else:
            listed_files = self.files.table_of(listing.files)
        missing_files = (
            self.read()
            .select("file")
            .distinct()
            .withColumn("folder", F.regexp_replace("file", "/?[^/]*$", ""))
            .join(
                self.files.table_of(listing.unchanged, "folder"), "folder", "left_anti"
            )
            .join(listed_files, "file", "left_anti")
        )
        return [
            name
            for name in collect_file_names(missing_files)
            if not (self.files.root / name).exists()
        ]

    def _holds_nothing_new(self, folder: str, mtimes: ModificationTimes) -> bool:
        if not (self.files.root / folder).exists():
            return True
        if not folder and not self.exists():
            return not self.files.changes({}).files
        return mtimes.get(folder) is not None and mtimes[folder] == self.files.stamp(
            folder
        )

    def _stamps(self) -> ModificationTimes:
        return self._newest_note().get("stamps", {})

    def _file_count(self) -> int:
        """Return the approximate indexed file count, used only to pick driver or executor listing."""
        return self._newest_note().get("files", 0)

    def _notes(self) -> list[int]:
        names = (self._home / "stamps").children() if self.exists() else []
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _newest_note(self) -> dict:
        latest_seq = max(self._notes(), default=None)
        content = latest_seq and (self._home / f"stamps/{latest_seq}.json").read()
        return json.loads(content or b"{}")

    def _note(self, mtimes: ModificationTimes, file_count: int) -> None:
        checkpoint = self._home / f"stamps/{self._next_number()}.json"
        checkpoint.write(json.dumps({"files": file_count, "stamps": mtimes}).encode())
        if self._own_stamps is not None:
            self._own_stamps.remove()
        self._own_stamps = checkpoint


def compute_spans(records: DataFrame, files: ArchiveFiles) -> DataFrame:
    """Compute the spans of records read from ``files`` with their paths. Only offsets are read."""
    bound_aggs = {"first": F.min("msg_offset"), "last": F.max("msg_offset")}
    return (
        build_offset_bitmaps(
            records,
            "file_path",
            chunk_index("msg_offset").alias("stretch"),
            **bound_aggs,
        )
        .groupBy("file_path", *PARTITION_COLS, "stretch")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            bitmap_record_count(),
            F.collect_list(F.struct("word", "mask")).alias("words"),
        )
        .select(files.name(), *PARTITION_COLS, *EXTENT_COLS, "records", "words")
        .sortWithinPartitions(*PARTITION_COLS, "first_offset")
    )


def find_overlapping_spans(
    spans: DataFrame, ranges: DataFrame, start_col: str, end_col: str | None = None
) -> DataFrame:
    """Return the spans that overlap their partition's range, joined with that range's bounds."""
    bounds = ranges.select(*PARTITION_COLS, *filter(None, (start_col, end_col)))
    joined = join_lookup(
        spans.filter(build_seek_filter(bounds, start_col, end_col, EXTENT_COLS)),
        bounds,
        PARTITION_COLS,
    )
    joined = joined.filter(F.col("last_offset") >= F.col(start_col))
    return (
        joined
        if end_col is None
        else joined.filter(F.col("first_offset") < F.col(end_col))
    )


def collect_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``file`` values to the driver, so that only those files are scanned."""
    return df.select("file").distinct().toArrow()["file"].to_pylist()
