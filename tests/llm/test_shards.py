"""Tests for hash-sharded sums and lookups, using single-hop and multi-hop shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logflow.llm import shards
from logflow.llm.batches import ship_library
from logflow.llm.shards import Hop
from logflow.plans.workspace import materialize
from tests.support import spark_work

BOUNDARY_KEYS = np.array([0, 2**64 - 1], np.uint64)


def generate_key_blocks(seed, num_blocks, block_size):
    """Generate blocks of sorted keys. All blocks share a third of the keys and both boundary keys."""
    key_pool = np.random.default_rng(0).integers(0, 2**64, 40 * block_size, np.uint64)
    sample = np.random.default_rng(seed).choice
    shared_keys = np.concatenate([BOUNDARY_KEYS, key_pool[: block_size // 3]])
    return [
        np.unique(np.append(shared_keys, sample(key_pool, 2 * block_size // 3)))
        for _ in range(num_blocks)
    ]


def make_blocks_df(spark, blocks, hop):
    ship_library(spark)
    batches = [
        shards.deal(block_index << 33, 1, hop, keys, np.ones(len(keys), np.int64))
        for block_index, keys in enumerate(blocks)
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches).combine_chunks())


@pytest.mark.parametrize("shard_count, fan_out", [(11, 11), (11, 4), (11, 3), (2, 3)])
def test_sum_and_lookup_match_reference_counts_for_any_fan_out(
    spark, shard_count, fan_out
):
    stored_blocks = generate_key_blocks(1, 11, 30)
    query_blocks = [
        *generate_key_blocks(2, 20, 30),
        BOUNDARY_KEYS[:0],
        BOUNDARY_KEYS[1:],
    ]
    expected_counts = Counter(np.concatenate(stored_blocks).tolist())
    sum_hop, lookup_hop = (
        Hop.first(shard_count, len(blocks), fan_out)
        for blocks in (stored_blocks, query_blocks)
    )
    sums_df = materialize(
        shards.sum_by_key(
            make_blocks_df(spark, stored_blocks, sum_hop), sum_hop, np.int64
        )
    )
    results = shards.lookup_values(
        make_blocks_df(spark, query_blocks, lookup_hop),
        lookup_hop,
        sums_df,
        np.int64(0),
    ).toArrow()
    for block_index, keys in enumerate(query_blocks):
        block_results = results.filter(results["block"].to_numpy() == block_index << 33)
        assert shards.gather_values(block_results, 1, np.int64).tolist() == [
            expected_counts[key] for key in keys.tolist()
        ]


def test_multi_hop_sum_shuffles_far_fewer_rows_than_blocks_times_shards(spark):
    hop = Hop.first(100, 100, fan_out=10)
    slices_df = make_blocks_df(spark, generate_key_blocks(3, 100, 900), hop)
    with spark_work(spark) as metrics:
        assert len(shards.sum_by_key(slices_df, hop, np.int64).collect()) == 100
    assert metrics["rows_shuffled"] <= 2 * 100 * 10


@pytest.mark.parametrize("shard_count", [1, 8, 1024, 1025, 100_000, 10_000_000])
def test_hops_respect_fan_out_limit_and_at_most_one_block_per_task(shard_count):
    hops = [Hop.first(shard_count, 10_000_000)]
    while not hops[-1].is_last:
        hops.append(hops[-1].following())
    range_counts = [-(-shard_count // hop.width) for hop in hops]
    assert len(hops) <= 3 and range_counts[0] <= hops[0].fan <= shards.FAN_OUT
    assert all(
        hop.bundles * num_ranges >= hop.load
        for hop, num_ranges in zip(hops, range_counts)
    )
