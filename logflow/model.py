"""Key columns, schemas and types shared across the library.

A record is identified by topic, partition and offset. Lower bounds (``earliest_offset``,
``start_offset``, ``from_offset``) are inclusive. Upper bounds (``latest_offset``, ``until_offset``,
``committed_offset``) are exclusive.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLS = ["topic", "partition_id"]
RECORD_ID_COLS = [*PARTITION_COLS, "msg_offset"]
SCOPE_COLS = ["namespace", "root_path", "group_id"]
# Key of an offset store entry: one committed offset per scope and partition.
ENTRY_COLS = [*SCOPE_COLS, *PARTITION_COLS]

PARTITION_SCHEMA = "topic STRING, partition_id BIGINT"
SCOPE_SCHEMA = "namespace STRING, root_path STRING, group_id STRING"

DEFAULT_NAMESPACE = "default"
DEFAULT_ROOT_PATH = "/consumers/offsets"


@dataclass(frozen=True)
class Scope:
    """The owner of a set of committed offsets. Scopes share a store but are isolated within it."""

    group_id: str
    namespace: str = DEFAULT_NAMESPACE
    root_path: str = DEFAULT_ROOT_PATH

    def __post_init__(self) -> None:
        if not self.group_id:
            raise ValueError("a scope needs a group id")

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that belong to this scope."""
        return df.filter(
            (F.col("namespace") == self.namespace)
            & (F.col("root_path") == self.root_path)
            & (F.col("group_id") == self.group_id)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Set the scope columns of every row to this scope's values."""
        return df.withColumns({name: F.lit(getattr(self, name)) for name in SCOPE_COLS})

    def shard(self, num_shards: int) -> int:
        """Return this scope's shard index, based only on a stable hash of its three fields."""
        shard_key = "\0".join(getattr(self, name) for name in SCOPE_COLS)
        return int(hashlib.sha256(shard_key.encode()).hexdigest()[:8], 16) % num_shards


def compute_shard(num_shards: int) -> Column:
    """Compute each row's shard index. This is the column equivalent of ``Scope.shard``."""
    hash_prefix = F.left(F.sha2(F.concat_ws("\0", *SCOPE_COLS), 256), F.lit(8))
    return (F.conv(hash_prefix, 16, 10).cast("long") % num_shards).cast("int")
