"""Tests that records are routed to their target shards in cells that do not shrink as the shard count grows."""

from collections import Counter

import numpy as np
import pytest

from tillbook.llm.cells import (
    CELL_SCHEMA,
    GROUPS_PER_TASK,
    cogroup_cells,
    map_cells,
    serialize_cell,
    reduce_cells,
)
from tillbook.llm.routes import FAN_OUT, Route

N_BLOCKS, N_SHARDS, COMMON = 48, 60, 2**64 - 1


def generate_block_keys(block_id):
    """Generate full-range 64-bit keys with some duplicates, plus a hot key shared by all blocks. Block 0 has only the hot key."""
    random_values = (
        np.random.default_rng(block_id)
        .integers(0, 500, 80 if block_id else 0)
        .astype(np.uint64)
    )
    return np.append(random_values * 0x9E3779B97F4A7C15, np.uint64(COMMON))


@pytest.fixture
def blocks(spark):
    return spark.createDataFrame(
        [
            (n << 33, 0, serialize_cell([generate_block_keys(n)]))
            for n in range(N_BLOCKS)
        ],
        CELL_SCHEMA,
    )


@pytest.fixture
def counts():
    return Counter(
        key
        for block_id in range(N_BLOCKS)
        for key in generate_block_keys(block_id).tolist()
    )


def route_blocks(blocks, route):
    def partition_block(block_id, block):
        return route.deal(
            block[0] % route.n_targets,
            [np.ones(len(block[0]), np.uint8), block[0]],
            block_id,
        )

    return map_cells(blocks, partition_block)


@pytest.mark.parametrize(
    ("n_shards", "n_hops"),
    [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (400_000, 2), (10**8, 3)],
)
def test_route_uses_minimum_number_of_hops(n_shards, n_hops):
    route = Route.between(n_shards, n_shards)
    assert route.span == route.fan_out ** (n_hops - 1)
    assert route.fan_out <= FAN_OUT and route.span * route.fan_out >= n_shards


def test_cell_count_and_payload_size_stay_bounded_as_shard_count_grows():
    keys = np.random.default_rng(0).integers(0, 2**62, 300_000)
    payload_sizes = []
    for n_shards in (40, 4000, 400_000, 40_000_000):
        batches = Route.between(n_shards, n_shards).deal(
            (keys >> 32) % n_shards, [keys.astype(np.uint32)], 0
        )
        cells = [data for batch in batches for data in batch["data"]]
        assert len(cells) <= FAN_OUT
        payload_sizes.append(sum(map(len, cells)))
    assert max(payload_sizes) < 1.5 * payload_sizes[0]


def test_relays_pre_aggregate_hot_key(blocks, counts, relays):
    route = Route.between(N_BLOCKS, N_SHARDS, n_sums=1)
    received_rows = reduce_cells(
        route.carry(route_blocks(blocks, route)),
        N_SHARDS,
        lambda shard, arrays: {
            "shard": [shard] * len(arrays[0]),
            "n": arrays[0],
            "key": list(map(str, arrays[1])),
        },
        "shard long, n long, key string",
    ).collect()
    assert all(int(row.key) % N_SHARDS == row.shard for row in received_rows)
    assert (
        Counter(int(row.key) for row in received_rows for _ in range(row.n)) == counts
    )
    assert sum(int(row.key) == COMMON for row in received_rows) <= route.fan_out


def test_task_count_scales_with_shard_count(blocks):
    reduced_df = reduce_cells(
        blocks, 30 * GROUPS_PER_TASK, lambda shard, _: {"shard": [shard]}, "shard long"
    )
    cogrouped_df = cogroup_cells(
        blocks,
        blocks,
        30 * GROUPS_PER_TASK,
        lambda shard, *_: {"shard": [shard]},
        "shard long",
    )
    for result_df, n_inputs in ((reduced_df, 1), (cogrouped_df, 2)):
        assert (
            result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == n_inputs
        )
        assert result_df.rdd.getNumPartitions() == 30
