"""Sharded sums and lookups by 64-bit hash key, with many keys packed into each row.

One row per n-gram would make the shuffle several times larger than the text. Instead, each block of
documents sends each shard one compressed slice of its sorted keys. Shards are range-partitioned, so
their responses, sorted by shard, align with the block's keys and do not need to include them.

The numbers of blocks and shards both grow with the corpus, so one slice per pair would scale
quadratically. With many shards, a block therefore splits its keys into only a few wide ranges. A
relay task merges and deduplicates one range for a bundle of blocks, then splits it into narrower
ranges for the next hop. Responses follow the same route in reverse. At every hop, a task therefore
holds about as many keys as a single block.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Maximum slices per block or relay. With more, each slice would hold fewer than a thousand keys.
FAN_OUT = 1024

SLICE_DDL = "block long, part int, shard int, keys binary, values binary"
SLICE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "part": pa.int32(),
        "shard": pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_RELAY_KEYS = ("part", "shard", "bundle")


@dataclass(frozen=True)
class Hop:
    """One shuffle stage in routing ``load`` blocks' worth of keys to ``shards`` shards.

    Each slice covers ``width`` adjacent shards, and the next hop splits it into ``fan`` slices.
    """

    shards: int
    load: int
    fan: int
    width: int

    @classmethod
    def first(cls, shards: int, load: int, fan_out: int = FAN_OUT) -> "Hop":
        """Return the first hop of the shortest route with at most ``fan_out`` slices per sender."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        num_hops = next(n for n in count(1) if fan_out**n >= shards)
        fan = next(n for n in count(1) if n**num_hops >= shards)
        return cls(shards, max(load, 1), fan, fan ** (num_hops - 1))

    @property
    def is_last(self) -> bool:
        """Whether each slice targets a single shard."""
        return self.width == 1

    @property
    def bundles(self) -> int:
        """Number of tasks that share the slices of one key range."""
        num_ranges = -(-self.shards // self.width)
        return -(-self.load // num_ranges)

    def following(self) -> "Hop":
        """Return the next hop, which starts at this hop's relays."""
        return replace(self, width=self.width // self.fan)


def pack(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, so that leading zero bytes take almost no space."""
    planes = (
        np.ascontiguousarray(numbers)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, numbers.itemsize)
    )
    return zstandard.compress(planes.T.tobytes(), 1)


def unpack(packed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat array."""
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
    return (
        np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T)
        .view(dtype)
        .ravel()
    )


def deal(
    block: int, part: int, hop: Hop, keys: np.ndarray, values: np.ndarray | None = None
) -> pa.RecordBatch:
    """Range-partition a block's sorted ``keys`` and values for one table ``part`` into slices."""
    shard_by_key = (keys >> np.uint64(32)) * np.uint64(hop.shards) >> np.uint64(32)
    shards, starts = np.unique(shard_by_key // np.uint64(hop.width), return_index=True)
    spans = list(map(slice, starts, [*starts[1:], len(keys)]))
    return pa.record_batch(
        [
            [block] * len(spans),
            [part] * len(spans),
            shards.tolist(),
            [_pack_keys(keys[span]) for span in spans],
            [None if values is None else pack(values[span]) for span in spans],
        ],
        SLICE_SCHEMA,
    )


def sum_by_key(
    slices: DataFrame,
    hop: Hop,
    dtype: type,
    finalize: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Sum values by key into one row per part and shard, applying ``finalize`` to sums if given.

    ``slices`` must be partitioned for ``hop``, which should have one shard per block of its load.
    """

    def relay(rows: pa.Table) -> pa.Table:
        return _forward_slices(rows, hop, *_sum_slices(rows, dtype))

    def sum_shard(rows: pa.Table) -> pa.Table:
        keys, sums = _sum_slices(rows, dtype)
        packed = [[_pack_keys(keys)], [pack(finalize(sums) if finalize else sums)]]
        return pa.table(
            [[None], rows["part"][:1], rows["shard"][:1], *packed], schema=SLICE_SCHEMA
        )

    if hop.is_last:
        return slices.groupBy("part", "shard").applyInArrow(sum_shard, SLICE_DDL)
    return sum_by_key(
        _group_by_bundle(slices, hop).applyInArrow(relay, SLICE_DDL),
        hop.following(),
        dtype,
        finalize,
    )


def lookup_values(
    requests: DataFrame, hop: Hop, table: DataFrame, default: np.generic
) -> DataFrame:
    """Look up the keys of each slice in ``requests``, partitioned for ``hop``, in a table of sums.

    When many blocks query a small table, each shard is replicated once per bundle of blocks.
    """
    build_response = partial(_build_lookup_response, default=default)

    def respond_from_table(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(stored):
            return build_response(asked, np.zeros(1, np.uint64), np.array([default]))
        values = unpack(stored["values"][0], type(default))
        return build_response(asked, _concat_keys(stored), values)

    def relay(asked: pa.Table) -> pa.Table:
        return _forward_slices(asked, hop, _distinct_keys(asked))

    def respond_from_relay(asked: pa.Table, responses: pa.Table) -> pa.Table:
        values = gather_values(responses, asked["part"][0].as_py(), type(default))
        return build_response(asked, _distinct_keys(asked), values)

    if hop.is_last:
        lookup = table.withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.lit(hop.bundles - 1)))
        )
    else:
        merged = _group_by_bundle(requests, hop).applyInArrow(relay, SLICE_DDL)
        relay_keys = {
            "bundle": F.col("block"),
            "shard": F.floor(F.col("shard") / hop.fan),
        }
        lookup = lookup_values(merged, hop.following(), table, default).withColumns(
            {name: column.cast("int") for name, column in relay_keys.items()}
        )
    cogrouped = _group_by_bundle(requests, hop).cogroup(
        _realias_columns(lookup).groupBy(*_RELAY_KEYS)
    )
    return cogrouped.applyInArrow(
        respond_from_table if hop.is_last else respond_from_relay, SLICE_DDL
    )


def map_with_lookup_results(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row of ``blocks`` together with its lookup responses."""
    by_block = blocks.groupBy("block").cogroup(
        _realias_columns(responses).groupBy("block")
    )
    return by_block.applyInArrow(
        lambda block, block_responses: func(block, block_responses), schema
    )


def gather_values(responses: pa.Table, part: int, dtype: type) -> np.ndarray:
    """Return a block's looked-up values for one part, in key order."""
    part_rows = responses.filter(responses["part"].to_numpy() == part).sort_by("shard")
    return np.concatenate(
        [np.zeros(0, dtype), *(unpack(packed, dtype) for packed in part_rows["values"])]
    )


def _group_by_bundle(slices: DataFrame, hop: Hop) -> GroupedData:
    bundle = F.pmod(F.xxhash64("block"), F.lit(hop.bundles)).cast("int")
    return _realias_columns(slices).withColumn("bundle", bundle).groupBy(*_RELAY_KEYS)


def _forward_slices(
    rows: pa.Table, hop: Hop, keys: np.ndarray, values: np.ndarray | None = None
) -> pa.Table:
    """Build a relay's slices for the next hop, using its bundle id as the block id."""
    bundle = rows["bundle"][0].as_py()
    part = rows["part"][0].as_py()
    return pa.Table.from_batches([deal(bundle, part, hop.following(), keys, values)])


def _sum_slices(rows: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    keys = _concat_keys(rows)
    values = np.concatenate([unpack(packed, dtype) for packed in rows["values"]])
    order = np.argsort(keys)
    keys = keys[order]
    starts = _run_starts(keys)
    return keys[starts], np.add.reduceat(values.reshape(len(keys), -1)[order], starts)


def _build_lookup_response(
    asked: pa.Table, keys: np.ndarray, values: np.ndarray, default: np.generic
) -> pa.Table:
    results = []
    for packed in asked["keys"]:
        query_keys = _unpack_keys(packed)
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        results.append(
            pack(np.where(keys[indices] == query_keys, values[indices], default))
        )
    columns = [
        asked["block"],
        asked["part"],
        asked["shard"],
        [None] * len(results),
        results,
    ]
    return pa.table(columns, schema=SLICE_SCHEMA)


def _concat_keys(rows: pa.Table) -> np.ndarray:
    return np.concatenate([_unpack_keys(packed) for packed in rows["keys"]])


def _distinct_keys(rows: pa.Table) -> np.ndarray:
    keys = np.sort(_concat_keys(rows))
    return keys[_run_starts(keys)]


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression ids, so the two sides of a cogroup are not ambiguous."""
    return df.toDF(*df.columns)


def _pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)
