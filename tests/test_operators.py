"""Test the skew-resistant operators against the equivalent plain joins and window functions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lag,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from tests.compare import assert_rows_equal, collect_rows
from tests.samples import create_df
from tillbook.operators.components import connected_components
from tillbook.operators.groups import rollup_with_totals
from tillbook.operators.lookup import salted_left_join
from tillbook.operators.sequences import Sequences

pytestmark = pytest.mark.usefixtures("many_partitions")

NUM_ROWS = 3_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have the key "hot"."""
    choice = random.Random(1).choice
    rows = [
        {
            "key": choice(["hot", f"k{choice(range(200))}"]),
            "at": i,
            "value": choice([1] * 400 + [2, None]),
        }
        for i in range(NUM_ROWS)
    ]
    return create_df(spark, "key string, at int, value int", rows)


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_salted_join_matches_left_join_and_splits_hot_key(spark, skewed):
    left_df = skewed.replace("k1", None)
    lookup_df = create_df(
        spark,
        "key string, found int",
        [{"key": k, "found": 1} for k in ["hot", "k2", None]],
    )
    joined_df = salted_left_join(left_df, lookup_df, ["key"], rows_per_shard=20)
    assert_rows_equal(joined_df, collect_rows(left_df.join(lookup_df, "key", "left")))
    assert (
        max_partition_size(joined_df.filter("found IS DISTINCT FROM 0")) < NUM_ROWS / 3
    )


def test_lag_and_running_total_span_slice_boundaries(skewed):
    sequences = Sequences.of(skewed, ["key"], ["at"])
    assert sequences.sliced.filter("key = 'hot'").select("slice").distinct().count() > 2
    window = Window.partitionBy("key").orderBy("at")
    value = zeroifnull("value")
    lagged_df = skewed.withColumn("previous", lag(struct("at", "value")).over(window))
    columns = ["key", "at", to_json("previous").alias("previous")]
    assert_rows_equal(
        sequences.with_previous("value").select(columns),
        collect_rows(lagged_df.select(columns)),
    )
    totals_df = skewed.withColumn("total", F.sum(value).over(window))
    assert_rows_equal(
        sequences.with_running_total("total", value), collect_rows(totals_df)
    )


def test_runs_span_slice_boundaries(skewed):
    partial_runs_df = Sequences.of(skewed, ["key"], ["at"]).runs(
        "value", count("*").alias("rows")
    )
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (row["key"], row["at"]))
    expected = [
        {"key": key, "run": run_no, "value": value, "rows": len(list(run))}
        for key, rows in groupby(sorted_rows, lambda row: row["key"])
        for run_no, (value, run) in enumerate(
            groupby(rows, lambda row: row["value"]), start=1
        )
    ]
    assert partial_runs_df.count() > len(expected)
    assert_rows_equal(
        partial_runs_df.groupBy("key", "run", "value").agg(F.sum("rows").alias("rows")),
        expected,
    )


def test_connected_components_of_chain_hub_ring_and_isolated_nodes(spark):
    nodes = [f"n{n:04d}" for n in range(700)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:150]
    hub = nodes[150:650]
    ring = nodes[650:690]
    isolated = nodes[690:]
    links = [
        (node, f"chain{n + offset}")
        for n, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [
        (node, f"ring{(n + offset) % len(ring)}")
        for n, node in enumerate(ring)
        for offset in (0, 1)
    ]
    links += [(node, "hub") for node in hub] + [
        (node, None) for node in isolated + hub[:3]
    ]
    links_df = create_df(
        spark,
        "node string, link string",
        [{"node": n, "link": link} for n, link in links],
    )
    expected = [
        {"node": node, "group_id": min(component), "group_size": len(component)}
        for component in [chain, hub, ring, *([node] for node in isolated)]
        for node in component
    ]
    assert_rows_equal(connected_components(links_df), expected)


def test_rollup_returns_grand_total_for_empty_input(skewed):
    totals_df = rollup_with_totals(
        skewed.filter("at < 0"), "key", "value", count("*").alias("rows")
    )
    assert_rows_equal(totals_df, [{"key": None, "value": None, "rows": 0}])
