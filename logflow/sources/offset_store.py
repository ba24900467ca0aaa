"""Offset store backed by an append-only commit table with last-write-wins semantics."""

import time
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logflow.model import (
    ENTRY_COLS,
    PARTITION_COLS,
    PARTITION_SCHEMA,
    SCOPE_COLS,
    SCOPE_SCHEMA,
    Scope,
    compute_shard,
)
from logflow.operators.commits import (
    get_retained_commits,
    get_current_offsets,
    latest_by_commit,
    get_committed_offsets,
)
from logflow.sources.files import Location
from logflow.sources.parts import GRACE_PERIOD, PartFolder, Tables, number_of
from logflow.sources.tables import COMMITS_SCHEMA

DEFAULT_SHARDS = 16

_COMMITS, _UNSEEN = "commits", "unseen"
# Each row is one version of the offset gap starting at unseen_from. An empty range closes the gap.
_GAPS_SCHEMA = (
    f"{SCOPE_SCHEMA}, {PARTITION_SCHEMA}, unseen_from BIGINT, unseen_until BIGINT,"
    " commit_seq BIGINT"
)
_HISTORY_NAME = "history"
_SHARD_COL = "shard_no"
# Number of hash buckets used to assign interleaved sequence numbers in parallel within one write.
_LANES = 1024
# Upper bound on commit_seq minus its part's number, given that a write has under a billion rows.
_SEQ_RANGE_PER_WRITE = 1 << 32


class OffsetStore:
    """Stores committed offsets for any number of scopes in one directory.

    A missing directory reads as empty. ``history`` is the path of a commit table or another store
    to bootstrap from; it is read in place and never modified. With ``shards``, each scope's commits
    go to one of that many subdirectories, and a consumer group reads only its own shard. ``shard``
    also migrates the history and older commits into the shards. The first write persists both
    settings, after which the store can be opened by path alone.

    Each write is atomic for every scope it contains. Different scopes may write concurrently, but
    there is no locking between writers of the same scope. A writer deletes its own superseded files
    once ``grace`` has elapsed, so a query must finish within that time of being planned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: str | None = None,
        shards: int | None = None,
        grace: timedelta = GRACE_PERIOD,
    ):
        self.spark, self.grace = spark, grace
        self.parts = PartFolder(spark, path)
        self._root = Location(spark, path)
        # Committing into a plain table would hide its rows and reset every consumer group in it.
        if not self.parts.exists() and _contains_parquet(self._root):
            raise ValueError(
                f"{path} is a plain table; give it as the history of a new store"
            )
        self._history = history and Location(spark, history).qualified()
        if stored_history := self._noted("history"):
            if self._history not in (None, stored_history):
                raise ValueError(
                    f"{path} starts from {stored_history}, not from {history}"
                )
            self._history = stored_history
        self._shards = None
        self._use_shards(shards)
        self._folders = {"": self.parts}
        self._highest_seq = 0
        self._numbered_parts: set[str] = set()
        self._own_parts: dict[str, list[str]] = defaultdict(list)

    @property
    def shards(self) -> int | None:
        """The number of shards. An unsharded store may become sharded while it is open."""
        self._shards = self._shards or int(self._noted("shards") or 0) or None
        return self._shards

    def commits(self, scope: Scope | None = None) -> DataFrame:
        """Return a snapshot of all commits, or of the parts that may contain ``scope``."""
        return self.read_parts(self.live_parts(scope))

    def commits_by_shard(self) -> DataFrame:
        """Return the commits stored in shards, each with the ``shard_no`` of its directory."""
        parts = [part for part in self.live_parts() if part.startswith(_SHARD_COL)]
        shard_no = F.regexp_extract(
            "_metadata.file_path", rf".*/{_SHARD_COL}=(\d+)/", 1
        )
        return self.read_parts(parts).withColumn(
            _SHARD_COL, shard_no.cast("int") if parts else F.lit(0)
        )

    def current(self) -> DataFrame:
        """Return the latest commit for each scope and partition."""
        return get_current_offsets(self.commits())

    def saved(self, scope: Scope, topics: Sequence[str] | None = None) -> DataFrame:
        """Return the ``committed_offset`` of each partition that ``scope`` has committed."""
        return get_committed_offsets(self.commits(scope), scope, topics)

    def unseen(self, scope: Scope) -> DataFrame:
        """Return the offset gaps that ``scope`` skipped, as ``[unseen_from, unseen_until)``."""
        gap_versions = scope.select(self._unseen_in(self.live_parts(scope)))
        open_gaps = _get_latest_gaps(gap_versions).filter("unseen_from < unseen_until")
        return open_gaps.select(*PARTITION_COLS, "unseen_from", "unseen_until")

    def save(
        self, scope: Scope, ranges: DataFrame, gaps: DataFrame | None = None
    ) -> None:
        """Commit the ``until_offset`` of each range (one per partition) for ``scope``.

        ``gaps`` holds offset gaps that are new or whose end changed. They are saved atomically with
        the offsets.
        """
        offsets = scope.label(
            ranges.withColumn("committed_offset", F.col("until_offset"))
        )
        self._write(offsets, scope, None if gaps is None else scope.label(gaps))

    def write(self, offsets: DataFrame) -> None:
        """Commit each row's ``committed_offset`` as the current offset of its scope and partition."""
        self._write(offsets)

    def compact(self, keep_since: datetime) -> None:
        """Rewrite all parts, retaining the current offsets and the commits since ``keep_since``."""
        parts = self.live_parts()
        self._rewrite(parts, get_retained_commits(self.read_parts(parts), keep_since))

    def shard(self, shards: int) -> None:
        """Deduplicate all commits and shard them by scope. Consumers may keep committing meanwhile.

        Old parts are retired only after all shards are published, so an interruption loses no data.
        """
        self._use_shards(shards)
        parts = self.live_parts()
        self._rewrite(parts, self.read_parts(parts).distinct())

    def expire(self) -> list[str]:
        """Delete this writer's expired parts and return the expired paths left by other writers."""
        folders = [self._folder(prefix) for prefix in self._prefixes(None)]
        for folder in folders:
            folder.sweep(self.grace)
        return [path for folder in folders for path in folder.expired(self.grace)]

    def live_parts(self, scope: Scope | None = None) -> list[str]:
        """List the live parts of the whole store or of one scope, including the history."""
        include_history = (
            self._history is not None and _HISTORY_NAME not in self.parts.retired()
        )
        # Parts migrate from the root directory to the shards, so list the root first to miss none.
        root_parts = self.parts.live()
        shard_parts = [
            p + part
            for p in self._prefixes(scope)[1:]
            for part in self._folder(p).live()
        ]
        return [_HISTORY_NAME] * include_history + root_parts + shard_parts

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the commits in a subset of ``live_parts``."""
        store_parts = [part for part in parts if part != _HISTORY_NAME]
        if store_parts == list(parts):
            return self.parts.read(store_parts, _COMMITS, COMMITS_SCHEMA)
        history = read_commits(self.spark, self._history)
        return (
            self.read_parts(store_parts).unionByName(history)
            if store_parts
            else history
        )

    def _write(
        self,
        offsets: DataFrame,
        scope: Scope | None = None,
        gaps: DataFrame | None = None,
    ) -> None:
        first_seq = self._next_seq(scope)
        bucket = F.pmod(F.xxhash64(*ENTRY_COLS), F.lit(_LANES))
        row_num = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy(*ENTRY_COLS))
            .cast("long")
        )
        commits = offsets.select(
            (first_seq + row_num * _LANES + bucket).alias("commit_seq"),
            *SCOPE_COLS,
            "topic",
            F.col("partition_id").cast("long"),
            F.col("committed_offset").cast("long"),
            F.current_timestamp().alias("committed_at"),
        )
        observation = Observation()
        tables = {
            _COMMITS: commits.observe(observation, F.max("commit_seq").alias("highest"))
        }
        if gaps is not None:
            tables[_UNSEEN] = gaps.withColumn(
                "commit_seq", F.lit(first_seq).cast("long")
            )
        published = self._publish(tables, first_seq, scope)
        self._highest_seq = (published and observation.get["highest"]) or first_seq
        for prefix, part in published.items():
            self._fold(prefix, part)

    def _fold(self, prefix: str, part: str) -> None:
        """Merge this writer's small parts, retaining every commit.

        Consumers commit every few seconds, so small parts would otherwise accumulate.
        """

        def merge_parts(parts: Sequence[str]) -> Tables:
            parts = [prefix + part for part in parts]
            return self._with_unseen(parts, self.read_parts(parts).hint("rebalance"))

        folder = self._folder(prefix)
        self._own_parts[prefix] = folder.fold(
            [*self._own_parts[prefix], part], merge_parts
        )
        self._numbered_parts.update(prefix + part for part in self._own_parts[prefix])
        for folder in self._folders.values():
            folder.sweep(self.grace)

    def _rewrite(self, parts: list[str], commits: DataFrame) -> None:
        # Sort by scope so that a starting consumer can skip the rows of all other consumer groups.
        output_df = (
            commits if self.shards else commits.orderBy(*ENTRY_COLS, "commit_seq")
        )
        self._publish(
            self._with_unseen(parts, output_df, of_all=True), self._next_seq()
        )
        for part in parts:
            folder, separator, name = part.rpartition("/")
            self._folder(folder + separator).retire([name])

    def _publish(
        self, tables: Tables, number: int, scope: Scope | None = None
    ) -> dict[str, str]:
        """Publish a part in each directory that receives rows and return the parts by prefix."""
        for name, value in (("history", self._history), ("shards", self.shards)):
            if value is not None and not self._noted(name):
                (self._root / f"_{name}").write(str(value).encode())
        self._use_shards(self.shards)
        if scope is not None or not self.shards:
            prefix = self._prefixes(scope)[-1] if scope else ""
            return {prefix: self._folder(prefix).publish(tables, number)}
        # Stage all shards in one job, then move each partition directory into its shard's new part.
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        tables_by_shard = defaultdict(dict)
        for name, df in tables.items():
            df = df.withColumn(_SHARD_COL, compute_shard(self.shards)).hint(
                "rebalance", _SHARD_COL
            )
            df = df.sortWithinPartitions(_SHARD_COL, *ENTRY_COLS, "commit_seq")
            df.write.partitionBy(_SHARD_COL).parquet(
                f"{self.parts.path}/{staging_dir}/{name}"
            )
            for prefix in _list_shards(self._root / staging_dir / name):
                tables_by_shard[prefix][name] = self._root / staging_dir / name / prefix
        published = {
            p: self._folder(p).publish(shard_tables, number)
            for p, shard_tables in tables_by_shard.items()
        }
        (self._root / staging_dir).remove()
        return published

    def _with_unseen(
        self, parts: list[str], commits: DataFrame, of_all: bool = False
    ) -> Tables:
        """Build the commit and gap tables for a part that replaces ``parts``.

        ``of_all`` means that every live part is being replaced. A closed gap is retained as a
        tombstone for as long as any part may contain an open version of it.
        """
        includes_history_store = _HISTORY_NAME in parts and is_offset_store(
            self.spark, self._history
        )
        if not includes_history_store and not self.parts.holding(parts, _UNSEEN):
            return {_COMMITS: commits}
        gaps = _get_latest_gaps(self._unseen_in(parts)).filter(
            F.col("was_open") | F.lit(not of_all)
        )
        return {_COMMITS: commits, _UNSEEN: gaps.drop("was_open")}

    def _unseen_in(self, parts: Sequence[str]) -> DataFrame:
        gap_versions = self.parts.read(
            self.parts.holding(parts, _UNSEEN), _UNSEEN, _GAPS_SCHEMA
        )
        if _HISTORY_NAME in parts and is_offset_store(self.spark, self._history):
            history_store = OffsetStore(self.spark, self._history)
            return gap_versions.unionByName(
                history_store._unseen_in(history_store.live_parts())
            )
        return gap_versions

    def _next_seq(self, scope: Scope | None = None) -> int:
        """Return a sequence number above all published ones, regardless of clock skew.

        Every part is numbered above anything its writer saw, so only the highest-numbered parts are
        read, once each, and the history is read only before the first write. The clock only serves
        to avoid collisions between concurrent writers or writers on different shards.
        """
        live_parts = self.live_parts(scope)
        seq_by_part = {
            part: number_of(part) for part in live_parts if part != _HISTORY_NAME
        }
        self._highest_seq = max([self._highest_seq, *seq_by_part.values()])
        seq_cutoff = max(seq_by_part.values(), default=0) - _SEQ_RANGE_PER_WRITE
        latest_parts = [
            part for part, seq in seq_by_part.items() if seq > seq_cutoff
        ] or live_parts
        if unread_parts := [
            part for part in latest_parts if part not in self._numbered_parts
        ]:
            top_rows = (
                self.read_parts(unread_parts)
                .select("commit_seq")
                .orderBy(F.desc("commit_seq"))
                .take(1)
            )
            self._highest_seq = max(
                [self._highest_seq, *(row.commit_seq for row in top_rows)]
            )
        self._numbered_parts = set(live_parts)
        return max(self._highest_seq + 1, time.time_ns())

    def _prefixes(self, scope: Scope | None) -> list[str]:
        """Return the root prefix, followed by the scope's shard or by all existing shards."""
        if not self.shards:
            return [""]
        shard_prefixes = (
            [f"{_SHARD_COL}={scope.shard(self.shards)}/"]
            if scope
            else _list_shards(self._root)
        )
        return ["", *shard_prefixes]

    def _folder(self, prefix: str) -> PartFolder:
        if prefix not in self._folders:
            self._folders[prefix] = PartFolder(
                self.spark, f"{self.parts.path}/{prefix}"
            )
        return self._folders[prefix]

    def _use_shards(self, shards: int | None) -> None:
        stored_shards = int(self._noted("shards") or 0)
        if shards is not None and (shards < 1 or stored_shards not in (0, shards)):
            raise ValueError(
                f"{self.parts.path} has {stored_shards} shards, and cannot get {shards}"
            )
        self._shards = shards or stored_shards or None

    def _noted(self, name: str) -> str:
        return (self._root / f"_{name}").read().decode()


def is_offset_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an initialized offset store rather than a plain table."""
    root = Location(spark, path)
    return PartFolder(spark, path).exists() or (
        not root.is_file() and (root / "_shards").exists()
    )


def read_commits(
    spark: SparkSession, path: str, scope: Scope | None = None
) -> DataFrame:
    """Read the commits in an offset store or a plain table.

    ``scope`` only prunes shards, so the result may also contain other scopes.
    """
    if is_offset_store(spark, path):
        return OffsetStore(spark, path).commits(scope)
    return spark.read.schema(COMMITS_SCHEMA).parquet(path)


def _get_latest_gaps(gap_versions: DataFrame) -> DataFrame:
    return gap_versions.groupBy(*ENTRY_COLS, "unseen_from").agg(
        latest_by_commit("unseen_until"),
        F.max("commit_seq").alias("commit_seq"),
        (F.max("unseen_until") > F.col("unseen_from")).alias("was_open"),
    )


def _list_shards(folder: Location) -> list[str]:
    return [
        f"{name}/"
        for name in sorted(folder.children())
        if name.startswith(f"{_SHARD_COL}=")
    ]


def _contains_parquet(location: Location) -> bool:
    return location.is_file() or any(
        name.endswith(".parquet") for name in location.children()
    )
