"""Connected components by randomized contraction.

In each iteration, every node merges into the node with the smallest hash among itself and its neighbours.
Reseeding the hash each time shrinks any graph, even a long chain, by a constant factor in expectation, and fully
contracted components drop out. The iteration count is therefore logarithmic and the total work linear. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs
from coldtrail.operators.skew import lookup_join
from coldtrail.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node of the undirected graph with edges ``(a, b)``.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    merge_maps = []
    for seed in count():
        normalized_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(normalized_edges.distinct())
        if edges.isEmpty():
            break
        merge_maps.append(materialize(_find_merge_targets(edges, seed)))
        edges = edges.selectExpr("*", "xxhash64(a, b) AS edge_hash")
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(
                edges, endpoint, merge_maps[-1], spread_by="edge_hash"
            )

    if not merge_maps:
        return edges.toDF("node", "component")
    labels = merge_maps.pop()
    while merge_maps:
        labels = materialize(
            _relabel_nodes(merge_maps.pop(), "target", labels, spread_by="node")
        )
    return labels.selectExpr("node", "target AS component")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in ("a", "b")
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({candidates}) AS winner"
    )
    return endpoints.groupBy("node").agg(*named_exprs(target="min(winner).id"))


def _relabel_nodes(
    df: DataFrame, column: str, targets: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    lookup = targets.selectExpr(f"node AS {column}", "target AS _renamed")
    joined = lookup_join(df, lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")
