"""Connected components using the alternating large-star and small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

Each edge points from a ``node`` to a smaller ``parent``. The steps never add edges, and the number
of steps grows with the logarithm of a component's size rather than with its diameter.
"""

import sys
from collections.abc import Iterator
from itertools import batched, cycle

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from tillbook.operators.lookup import salted_left_join
from tillbook.storage.scratch import Staging, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 100


def find_local_components(edges: np.ndarray) -> dict[str, np.ndarray]:
    """Run in-memory union-find, mapping each non-root ``node`` to its component's minimum as ``parent``."""
    codes, ids = pd.factorize(edges.ravel(), sort=True)
    endpoints = codes.reshape(-1, 2)
    roots = np.arange(len(ids))
    while (roots[endpoints[:, 0]] != roots[endpoints[:, 1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(ids)))
    return {"node": ids[leaves], "parent": ids[roots[leaves]]}


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition into stars, like a map-side combiner.

    Linked IDs tend to be close, so range partitioning resolves most components before the first step.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            yield pd.DataFrame(find_local_components(pd.concat(chunk).to_numpy()))

    return edges.repartitionByRange("node", "parent").mapInPandas(
        contract_partition, edges.schema
    )


def _with_min_parent(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``smallest``, the minimum parent of the given endpoint of each edge."""
    min_parents = edges.groupBy(col("node").alias(endpoint)).agg(
        F.min("parent").alias("smallest")
    )
    return salted_left_join(edges, min_parents, [endpoint])


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    return _with_min_parent(edges, "parent").selectExpr(
        "node", "coalesce(smallest, parent) AS parent", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to the node's minimum parent."""
    return _with_min_parent(edges, "node").selectExpr(
        "if(parent = smallest, node, parent) AS node",
        "smallest AS parent",
        "parent != smallest AS moved",
    )


def _store(staging: Staging, edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate and stage the edges. Return them with their total count and the number that moved."""
    metrics = Observation()
    deduplicated = edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
    observed = deduplicated.observe(
        metrics, count("*").alias("all"), count_if("moved").alias("moved")
    )
    staged = staging.write(observed.drop("moved"))
    return staged, metrics.get["all"], metrics.get["moved"]


def converge_to_stars(staging: Staging, edges: DataFrame) -> DataFrame:
    """Iterate until each node points directly to the minimum node of its component.

    Input edges may point in either direction. The minimum nodes themselves have no output row.
    """
    contracted = _contract_edges(staging.write(edges.select("node", "parent")))
    edges, edge_count, _ = _store(staging, contracted.withColumn("moved", lit(False)))
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while edge_count and unchanged_steps < 2:
        edges, edge_count, moved_count = _store(staging, next(steps)(edges))
        unchanged_steps = 0 if moved_count else unchanged_steps + 1
    return edges


def connected_components(
    links: DataFrame, link_condition: Column | bool = True
) -> DataFrame:
    """Group the nodes that share a link, directly or transitively.

    ``links`` must have distinct ``node, link`` rows and is scanned several times. A null link only
    declares that the node exists. ``link_condition`` is an aggregate over a link's rows that decides
    whether the link connects them. Returns ``node, group_id, group_size``, where the ID is the minimum node.
    """
    non_null_links = links.where(isnotnull("link"))
    link_roots = non_null_links.groupBy("link").agg(
        when(lit(link_condition), F.min("node")).alias("parent")
    )
    # A star around each link's minimum node gives the same connectivity as all pairwise edges.
    edges = salted_left_join(non_null_links, link_roots, ["link"]).where(
        "node != parent"
    )
    with Staging(links.sparkSession) as staging:
        with_parent = (
            links.select("node")
            .distinct()
            .join(converge_to_stars(staging, edges), "node", "left")
        )
        members = materialize(
            with_parent.selectExpr("node", "coalesce(parent, node) AS group_id")
        )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_left_join(members, sizes, ["group_id"]).select(
        "node", "group_id", "group_size"
    )
