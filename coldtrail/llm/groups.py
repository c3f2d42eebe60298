"""Group near duplicates into connected components without collecting all links on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.operators.components import connected_components
from coldtrail.operators.skew import lookup_join
from coldtrail.storage.scratch import materialize

LINKS_PER_TASK = 1_000_000


def with_component_leaders(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``leader`` to ``(node, first)`` rows: the minimum ``first`` in the component under ``links`` ``(a, b)``."""
    linked = materialize(
        nodes.select("node", "first").join(
            _find_components(links, links_per_task), "node"
        )
    )
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = lookup_join(
        linked, leaders, ["component"], "inner", spread_by="node"
    ).select("node", "leader")
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each connected component to a star, returning every node and the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _find_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Find connected components within each partition, then merge those that share nodes across partitions."""
    links = materialize(links.distinct())
    partitioned_links = links.repartition(links.count() // links_per_task + 1)
    local_roots = materialize(
        partitioned_links.mapInArrow(_contract_partition, "node long, root long")
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("home"))
    root_links = local_roots.join(min_roots, "node").selectExpr(
        "root AS a", "home AS b"
    )
    root_components = connected_components(root_links).withColumnRenamed("node", "home")
    labelled = lookup_join(
        min_roots, root_components, ["home"], "left", spread_by="node"
    )
    return labelled.select("node", F.coalesce("component", "home").alias("component"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        links = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            list(contract_to_stars(links["a"].to_numpy(), links["b"].to_numpy())),
            ["node", "root"],
        )
