"""Cluster embeddings whose cosine similarity meets a threshold, using the collision counting in ``projections``.

Matching pairs are never shuffled: each task emits only a node's degree and one edge per node for connected components.
Three measures keep large duplicate groups from causing quadratic work or task skew:

- Exact duplicates are collapsed into a single node up front.
- Near duplicates form a clique. Vectors within half the threshold angle of a common point are all linked to each
  other, so their edges are counted without pairwise comparison. They are still searched against all other vectors.
- Cells that are still oversized are split into blocks, and each pair of blocks is searched independently.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import to_list_array
from coldtrail.llm.groups import contract_to_stars, with_component_leaders
from coldtrail.llm.projections import ProjectionPlan
from coldtrail.operators.skew import lookup_join
from coldtrail.storage.scratch import materialize

_CELL_KEYS = ["dimensions", "tiling", "cell"]
_NO_CLIQUE = -1
# Maximum number of hot cells whose centroids seed cliques. Cliques are only a performance optimization.
_MAX_CLIQUES = 256


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings. A pair exactly at the threshold is found with probability ``recall``.

    Cells are sized for up to ``cell_size`` distinct vectors and split into blocks of about ``block_size``.
    """

    recall: float = 0.999
    cell_size: int = 512
    block_size: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    search: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns each row's id, ``n_links`` (the number of other rows it is linked to), ``component_id`` (the smallest id in
    its component) and ``kept`` (whether its id equals ``component_id``).

    Cosine similarity is computed exactly in double precision, so pairs below ``threshold`` are never linked. Vectors
    that are null, empty or all zero, or contain a null or non-finite element, have no links. Vectors of different
    lengths are never linked to each other. Duplicate rows are all returned and linked like any other exact duplicates.
    ``component_id`` is null only if the component has no non-null id.
    """
    vector = F.col(vector_column)
    digest = F.when(
        _is_valid_vector(vector),
        F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector)),
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"), vector.alias("vector"), digest.alias("digest")
    )
    aggregations = (
        F.any_value("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first"),
    )
    distinct = rows.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    plan = ProjectionPlan.calibrate(
        nodes.count(), threshold, search.recall, search.cell_size, search.seed
    )
    links = materialize(
        _link_similar_vectors(
            nodes.select("node", "copies", "vector"), plan, search.block_size
        )
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_leaders(
        nodes.drop("vector"),
        links.filter("node <> root").selectExpr("node AS a", "root AS b"),
    )
    lookup = materialize(
        components.join(degrees, "node", "left").select(
            "digest", "leader", "n_links", "copies"
        )
    )

    joined = lookup_join(
        rows.drop("vector"), lookup, ["digest"], "left", spread_by="id"
    )
    component_id = F.coalesce("leader", "id")
    return joined.select(
        F.col("id").alias(id_column),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )


def _link_similar_vectors(
    nodes: DataFrame, plan: ProjectionPlan, block_size: int
) -> DataFrame:
    """Return rows with a linked ``node``, a partial ``n_links`` count, and a ``root`` in the same component."""
    nodes = nodes.withColumns(
        {
            "dimensions": F.size("vector"),
            "cells": _apply_vector_udf(plan.cells, plan.tilings),
        }
    )
    centroids = _find_hot_cell_centroids(
        nodes.withColumn("cell", F.col("cells")[0]), block_size
    )
    clique = _apply_vector_udf(
        lambda vectors: plan.cliques(vectors, centroids)[:, None], 1
    )[0]
    nodes = nodes.withColumn(
        "clique", clique if centroids else F.lit(_NO_CLIQUE).cast("long")
    )

    def link_blocks(rows: pa.Table) -> pa.Table:
        return _link_blocks(rows, plan)

    cell_nodes = nodes.select("*", F.posexplode("cells").alias("tiling", "cell")).drop(
        "cells"
    )
    block_pairs = _explode_block_pairs(cell_nodes, block_size).groupBy(
        *_CELL_KEYS, "low", "high"
    )
    block_links = block_pairs.applyInArrow(
        link_blocks, "node long, n_links long, root long"
    )

    members = nodes.filter(F.col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    clique_links = members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "total - copies AS n_links", "root"
    )
    return block_links.unionByName(clique_links)


def _find_hot_cell_centroids(nodes: DataFrame, block_size: int) -> list[list[float]]:
    keys = ["dimensions", "cell"]
    hot_cells = nodes.groupBy(keys).count().filter(F.col("count") > block_size)
    largest = materialize(hot_cells.orderBy(F.desc("count"), *keys).limit(_MAX_CLIQUES))
    elements = nodes.join(F.broadcast(largest), keys).select(
        *largest.columns, F.posexplode("vector")
    )
    means = elements.groupBy(*largest.columns, "pos").agg(F.avg("col").alias("mean"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "centre"
    )
    return [
        row.centre
        for row in means.groupBy(largest.columns)
        .agg(centroid)
        .orderBy(F.desc("count"), *keys)
        .collect()
    ]


def _explode_block_pairs(cell_nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each row once per block pair (``low``, ``high``) that includes its ``block``.

    A clique with more than ``block_size`` nodes in a cell gets dedicated blocks. These are paired with all other
    blocks in the cell, but not with each other.
    """
    counts = cell_nodes.groupBy(*_CELL_KEYS, "clique").count()
    group_id = (
        F.when(F.col("count") > block_size, F.col("clique"))
        .otherwise(_NO_CLIQUE)
        .alias("crowd")
    )
    groups = counts.groupBy(*_CELL_KEYS, group_id).agg(
        F.ceil(F.sum("count") / block_size).alias("blocks")
    )
    layouts = groups.groupBy(_CELL_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("crowd", "blocks"))).alias("layout")
    )
    split_cells = materialize(layouts.filter(F.array_max(F.map_values("layout")) > 1))

    layout = F.coalesce(
        "layout", F.create_map(F.lit(_NO_CLIQUE), F.lit(1)).cast("map<long, long>")
    )
    group_id = F.when(
        F.map_contains_key(layout, F.col("clique")), F.col("clique")
    ).otherwise(_NO_CLIQUE)
    block = F.shiftleft(group_id, 32) + F.pmod(F.xxhash64("node"), layout[group_id])
    rows = cell_nodes.join(split_cells, _CELL_KEYS, "left").withColumns(
        {"crowd": group_id, "block": block}
    )
    exploded = rows.select("*", F.explode(layout).alias("other", "blocks")).filter(
        f"other <> crowd OR other = {_NO_CLIQUE}"
    )
    exploded = exploded.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    other_block = F.shiftleft("other", 32) + F.col("index")
    pair = F.least("block", other_block).alias("low"), F.greatest(
        "block", other_block
    ).alias("high")
    return exploded.select(*cell_nodes.columns, "block", *pair)


def _link_blocks(rows: pa.Table, plan: ProjectionPlan) -> pa.Table:
    """Link similar vectors between two blocks of a cell, or within a single block."""
    rows = rows.sort_by("block")
    tiling, low, high = (rows[name][0].as_py() for name in ("tiling", "low", "high"))
    node, copies, block, clique = (
        rows[name].to_numpy() for name in ("node", "copies", "block", "clique")
    )
    vectors = _to_matrix(rows["vector"].combine_chunks())
    a, b = plan.candidates(
        vectors,
        n_queries=block.searchsorted(low, "right"),
        first_other=block.searchsorted(high),
    )
    not_same_clique = (clique[a] != clique[b]) | (clique[a] == _NO_CLIQUE)
    a, b = a[not_same_clique], b[not_same_clique]
    is_linked = plan.verify(vectors, a, b, tiling)
    a, b = a[is_linked], b[is_linked]
    n_links = np.bincount(a, copies[b], len(node)) + np.bincount(
        b, copies[a], len(node)
    )
    members, roots = contract_to_stars(a, b)
    return pa.table(
        {
            "node": node[members],
            "n_links": n_links[members].astype(np.int64),
            "root": node[roots],
        }
    )


def _apply_vector_udf(func: Callable[[np.ndarray], np.ndarray], width: int) -> Column:
    """Map each ``vector`` to ``width`` integers by calling ``func`` on matrices of equal-length vectors."""

    @F.arrow_udf("array<long>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        results = np.empty((len(vectors), width), np.int64)
        for length in np.unique(lengths):
            results[lengths == length] = func(
                _to_matrix(vectors.filter(lengths == length))
            )
        return to_list_array(results.ravel(), np.arange(len(vectors) + 1) * width)

    return project_udf("vector")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
