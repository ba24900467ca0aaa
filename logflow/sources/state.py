"""Parquet-backed state tables that a stream updates incrementally.

Each batch writes only its changed rows, and reads return the latest version of each key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logflow.sources.parts import GRACE_PERIOD, PartFolder, Tables, number_of

# Boolean tombstone column: true if the change deletes its key.
DELETED_COL = "_deleted"

_VERSION_COL = "_version"


@dataclass(frozen=True)
class StateTable:
    """A state table definition. Without ``keys``, the table is append-only.

    Files are sorted by ``layout``, so filters on that column can skip most Parquet pages.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    layout: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class StateStore:
    """A set of tables that are committed atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[StateTable]):
        self._folder = PartFolder(spark, path)
        self._tables = tables
        self._parts = self._folder.live()

    @property
    def is_empty(self) -> bool:
        """Whether nothing has been committed yet."""
        return not self._parts

    def read(
        self,
        table: StateTable,
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table's current rows.

        ``where`` and ``among`` (semi-joined by column name) are applied before versions are
        resolved, so they must not reject a version of a row if they accept an older one.
        """
        df = self._versions(table, self._parts)
        if where is not None:
            df = df.filter(where)
        if among is not None:
            # Rebalance so that a skewed key can be split; see join_aggregate.
            lookup_keys = (
                among.distinct()
                .hint("rebalance")
                .toDF(*(f"_{n}" for n in among.columns))
            )
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"_{name}")) for name in among.columns
            ]
            df = df.join(lookup_keys, join_conditions, "left_semi")
        if table.keys and len(self._parts) > 1:
            df = _get_latest_versions(table, df)
        return df.filter(~F.col(DELETED_COL)).select(*table.columns)

    def add_to(
        self,
        table: StateTable,
        batch_df: DataFrame,
        *agg_exprs: Column,
        where: Column | None = None,
    ) -> DataFrame:
        """Aggregate ``batch_df`` (one row per key) with the stored rows for the same keys."""
        if self.is_empty:
            return batch_df
        stored_df = self.read(table, where, among=batch_df.select(*table.keys))
        return stored_df.unionByName(batch_df).groupBy(*table.keys).agg(*agg_exprs)

    def commit(self, changes: Mapping[StateTable, DataFrame]) -> None:
        """Upsert rows, at most one per key, into every table."""
        version = 1 + max(map(number_of, self._parts), default=0)
        versioned = {
            table.name: _with_version(table, changes[table], version)
            for table in self._tables
        }
        self._parts.append(self._folder.publish(versioned, version))
        self._parts = self._folder.fold(self._parts, self._combined)

    def sweep(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Delete files that this writer superseded by compaction at least ``grace_period`` ago."""
        self._folder.sweep(grace_period)

    def _versions(self, table: StateTable, parts: Sequence[str]) -> DataFrame:
        schema = f"{table.schema}, {DELETED_COL} BOOLEAN, {_VERSION_COL} BIGINT"
        return self._folder.read(parts, table.name, schema)

    def _combined(self, parts: Sequence[str]) -> Tables:
        return {
            table.name: _compact_versions(table, self._versions(table, parts))
            for table in self._tables
        }


def _with_version(table: StateTable, df: DataFrame, version: int) -> DataFrame:
    is_deleted = (
        F.col(DELETED_COL)
        if DELETED_COL in df.columns
        else F.lit(False).alias(DELETED_COL)
    )
    versioned = df.select(
        *table.columns, is_deleted, F.lit(version).cast("long").alias(_VERSION_COL)
    )
    return versioned.sortWithinPartitions(table.layout) if table.layout else versioned


def _compact_versions(table: StateTable, versions: DataFrame) -> DataFrame:
    latest_df = _get_latest_versions(table, versions)
    if table.layout is None:
        return latest_df
    # Salt the sort with a hash so that rows with the same layout value can span several files.
    return latest_df.orderBy(table.layout, F.xxhash64(*table.columns))


def _get_latest_versions(table: StateTable, versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, keeping tombstones to mask rows in older parts."""
    if not table.keys:
        return versions.hint("rebalance")
    value_cols = [name for name in versions.columns if name not in table.keys]
    latest = F.max_by(F.struct(*value_cols), _VERSION_COL).alias("_newest")
    return versions.groupBy(*table.keys).agg(latest).select(*table.keys, "_newest.*")
