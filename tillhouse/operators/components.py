"""Connected components by iterative graph contraction.

Each iteration hashes the edges into partitions of bounded size, merges connected nodes within each
partition, and relabels every node with the lowest-priority node it was merged with. Priorities are
rehashed in every iteration, so a constant fraction of the nodes is eliminated each time and even a
long chain converges in a logarithmic number of iterations. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tillhouse.datasets import BIGINT, build_schema
from tillhouse.runtime import register_package_by_value
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` on an edge (``a``, ``b``) with a representative of its ``component``."""
    register_package_by_value()
    edges = materialize(edges.where(col("a") != col("b")))
    mappings = []
    for iteration in itertools.count():
        n_partitions = math.ceil(edges.count() / edges_per_task)
        mappings.append(
            materialize(
                _merge_within_partitions(edges, max(n_partitions, 1), iteration)
            )
        )
        if n_partitions <= 1:
            break
        edges = materialize(_contract_edges(edges, mappings[-1]))

    # Compose the mappings from last (smallest) to first, so each is joined only once.
    components = mappings.pop()
    while mappings:
        final_labels = components.toDF("component", "final")
        components = (
            mappings.pop()
            .join(final_labels, "component", "left")
            .select("node", coalesce("final", "component").alias("component"))
        )
    return components


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, in one task."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_within_partitions(
    edges: DataFrame, n_partitions: int, iteration: int
) -> DataFrame:
    seed = lit(iteration)
    node_type = edges.schema["a"].dataType
    partitioned_edges = edges.select(
        "a",
        "b",
        xxhash64(seed, "a").alias("priority_a"),
        xxhash64(seed, "b").alias("priority_b"),
        pmod(xxhash64(seed, "a", "b"), lit(n_partitions)).alias("slice"),
    )
    merged = partitioned_edges.groupBy("slice").applyInPandas(
        _union_find_partition,
        build_schema(node=node_type, component=node_type, priority=BIGINT),
    )
    return merged.groupBy("node").agg(
        min_by("component", "priority").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _union_find_partition(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one partition, indexing nodes by priority so the lowest is the root."""
    endpoints = pd.DataFrame(
        {
            "node": pd.concat([edges.a, edges.b], ignore_index=True),
            "priority": pd.concat(
                [edges.priority_a, edges.priority_b], ignore_index=True
            ),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values("priority", ignore_index=True)
    a, b = np.split(pd.Index(nodes.node).get_indexer(endpoints.node), 2)
    roots = nodes.iloc[label_local_components(len(nodes), a, b)].reset_index(drop=True)
    return pd.DataFrame(
        {"node": nodes.node, "component": roots.node, "priority": roots.priority}
    )
