"""File-level access to an archived log: discover new files, read by name and move in staged files.

File names are relative to the archive root, such as ``topic=a/part-1.parquet``.
"""

import re
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from posixpath import basename, dirname, join

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.files import Location
from logflow.sources.listing import list_folder_entries, tasks_can_list
from logflow.sources.tables import LOG_COLUMNS, LOG_SCHEMA, empty_table

# Each folder's modification time (mtime) as of its last listing, or None if it is unreliable.
ModificationTimes = Mapping[str, int | None]

ROOT_FOLDERS = ("",)

# File systems that update a folder's mtime whenever a file is added or removed.
_STAMPING_SCHEMES = ("file", "hdfs", "viewfs")
# On those file systems, changes at least this many milliseconds apart get distinct mtimes.
_MTIME_RESOLUTION_MS = 20
_GLOB_METACHAR = re.compile(r"[][{}*?\\]")
# Paths that Spark's file readers ignore.
_HIDDEN_PATH = re.compile(r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$")


@dataclass(frozen=True)
class Listing:
    """The ``files`` in changed folders, and the mtimes (``stamps``) of all visited folders."""

    files: list[str]
    stamps: dict[str, int | None]
    unchanged: list[str]

    @property
    def changed(self) -> list[str]:
        """The folders that had to be listed."""
        return sorted(self.stamps.keys() - set(self.unchanged))


class ArchiveFiles:
    """A single Parquet file, or a folder of them with partition subfolders such as ``topic=a``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Location(spark, path).qualified()
        self.is_single = Location(spark, path).is_file()
        self._base = dirname(self._path) if self.is_single else self._path
        self.root = Location(spark, self._base)
        self.has_stamps = self._base.partition(":")[0] in _STAMPING_SCHEMES
        self.tasks_can_list = tasks_can_list(spark, self._base)

    def changes(
        self,
        stamps: ModificationTimes,
        folders: Sequence[str] = ROOT_FOLDERS,
        known_files_df: DataFrame | None = None,
    ) -> Listing:
        """Walk ``folders`` recursively, listing only those whose mtime has changed or is unknown.

        If ``known_files_df`` is given, the executors do the listing one folder level at a time, and
        only names missing from it are collected to the driver.
        """
        if self.is_single:
            return Listing([self._path.rpartition("/")[2]], {}, [])
        subfolders = defaultdict(list)
        for folder in filter(None, stamps):
            subfolders[dirname(folder)].append(folder)
        listing = Listing([], {}, [])
        pending = [folder for folder in folders if (self.root / folder).exists()]
        while pending:
            current_level, pending, changed = pending, [], []
            for folder in current_level:
                mtime = listing.stamps[folder] = self.stamp(folder)
                if mtime is not None and mtime == stamps.get(folder):
                    listing.unchanged.append(folder)
                    pending += subfolders[folder]
                else:
                    changed.append(folder)
            entries = (
                self._list(changed)
                if known_files_df is None
                else self._list_unknown(changed, known_files_df)
            )
            for name, is_folder in entries:
                if not is_folder:
                    listing.files.append(name)
                elif "=" in basename(name):
                    pending.append(name)
        return listing

    def entries(self, folders: Sequence[str]) -> DataFrame:
        """List non-hidden entries of ``folders`` on the executors, as ``file`` and ``is_folder``."""
        entries_df = list_folder_entries(self._spark, self._base, folders)
        return entries_df.filter(~F.col("file").rlike(_HIDDEN_PATH.pattern))

    def stamp(self, folder: str) -> int | None:
        """Return the folder's mtime, which changes if a file is added or removed after this call.

        Returns None if that cannot be guaranteed: object stores do not track folder mtimes, and
        whole-second resolution is too coarse.
        """
        if not self.has_stamps:
            return None
        mtime = (self.root / folder).modified()
        if abs(time.time() * 1000 - mtime) < _MTIME_RESOLUTION_MS:
            time.sleep(_MTIME_RESOLUTION_MS / 1000)
        return mtime if mtime % 1000 else None

    def scan(self, with_paths: bool = False) -> DataFrame:
        """Read all files found by Spark's file listing, optionally adding a ``file_path`` column."""
        return _to_log_rows(
            self._spark.read.schema(LOG_SCHEMA).parquet(self._path), with_paths
        )

    def read(self, file_names: Iterable[str], with_paths: bool = False) -> DataFrame:
        """Like ``scan``, but read only the given files, without listing any folder."""
        paths_by_layout = defaultdict(list)
        for name in sorted(file_names):
            escaped_path = _GLOB_METACHAR.sub(r"\\\g<0>", join(self._base, name))
            paths_by_layout[parse_partition_columns(name)].append(escaped_path)
        reader = self._spark.read.schema(LOG_SCHEMA).option("basePath", self._base)
        dfs = [
            _to_log_rows(reader.parquet(*paths), with_paths)
            for paths in paths_by_layout.values()
        ]
        if not dfs:
            return empty_table(
                self._spark, LOG_SCHEMA + ", file_path STRING" * with_paths
            )
        return reduce(lambda a, b: a.union(b), dfs)

    def name(self) -> Column:
        """Return a ``file`` column with the archive-relative name derived from ``file_path``."""
        depth = re.sub(r"^[^/]*(//[^/]*)?", "", self._base).count("/")
        path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        return F.regexp_replace(
            path, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
        ).alias("file")

    def table_of(self, names: Sequence[str], column: str = "file") -> DataFrame:
        """Return ``names`` as a single-column DataFrame."""
        return self._spark.createDataFrame(
            pa.table({column: pa.array(names, pa.string())})
        )

    def move_in(self, staging_dir: Location, file_names: Sequence[str]) -> None:
        """Move this run's staged files into the archive, keeping their relative names.

        A folder that does not exist in the archive yet is moved as a whole.
        """
        moved, existing = set(), {""}
        self.root.make_folder()
        for name in file_names:
            for relative_path in (*iter_parent_folders(name), name):
                if relative_path in moved:
                    break
                if (
                    relative_path not in existing
                    and not (self.root / relative_path).exists()
                ):
                    (staging_dir / relative_path).move_to(self.root / relative_path)
                    moved.add(relative_path)
                    break
                existing.add(relative_path)

    def _list(self, folders: Sequence[str]) -> Iterator[tuple[str, bool]]:
        for folder in folders:
            for child in (self.root / folder).children():
                if not _HIDDEN_PATH.search(name := join(folder, child)):
                    yield name, not (
                        _is_parquet_file_name(child) or (self.root / name).is_file()
                    )

    def _list_unknown(
        self, folders: Sequence[str], known_files_df: DataFrame
    ) -> list[tuple[str, bool]]:
        return (
            self.entries(folders).join(known_files_df, "file", "left_anti").collect()
            if folders
            else []
        )


def parse_partition_columns(file_name: str) -> tuple[str, ...]:
    """Return the partition column names from a file's Hive-style relative path."""
    return tuple(folder.partition("=")[0] for folder in file_name.split("/")[:-1])


def iter_parent_folders(file_name: str) -> Iterator[str]:
    """Iterate over a file's parent folders, starting at the archive root (the empty string)."""
    parts = file_name.split("/")
    return ("/".join(parts[:depth]) for depth in range(len(parts)))


def _to_log_rows(df: DataFrame, with_paths: bool) -> DataFrame:
    records_df = df.select(LOG_COLUMNS + ["_metadata.file_path"] * with_paths)
    # Partition columns come last, and Spark writes an empty topic name to the null partition.
    return records_df if df.columns[0] == "topic" else records_df.fillna("", ["topic"])


def _is_parquet_file_name(name: str) -> bool:
    return name.endswith(".parquet") and "=" not in name
