"""Connected components by iterative graph contraction.

In each iteration, every node picks a nearby root that comes early in a pseudo-random order, and
nodes with the same root are merged. The graph shrinks by a constant fraction per iteration
regardless of its shape, so the number of iterations is logarithmic and the first one dominates the
cost (Boegeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.joins import lookup
from rosterfold.runtime.scratch import materialize, materialize_result


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each `node`'s `component` (the smallest node id in it) and `component_size`.

    `edges` has `node` and `other` columns. Edges are undirected and may contain duplicates.
    """
    roots = materialize_result(edges.sparkSession, lambda: _find_roots(edges))
    components = roots.groupBy("root").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return nodes.join(lookup(roots, components, ["root"]), "node", "left").select(
        *nodes.columns,
        F.coalesce("lowest", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def build_shared_value_edges(
    node_values: DataFrame, max_nodes: int | None = None
) -> DataFrame:
    """Build edges connecting nodes that share a value, with one edge per node and shared value.

    `node_values` has distinct rows of `node` and the value columns, and is read twice. Values
    shared by more than `max_nodes` nodes are too common to be identifying and produce no edges.
    """
    value_cols = [column for column in node_values.columns if column != "node"]
    hubs = node_values.groupBy(*value_cols).agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    hubs = hubs.where(F.col("holders") > 1)
    if max_nodes is not None:
        hubs = hubs.where(F.col("holders") <= max_nodes)
    return lookup(node_values, hubs, value_cols).select("node", "other")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to the `root` that its component contracts to."""
    edges = _normalize_edges(edges)
    root_maps = []
    while not edges.isEmpty():
        root_map = _choose_roots(edges, seed=len(root_maps))
        root_maps.append(root_map)
        flipped = lookup(edges, root_map, ["node"]).selectExpr(
            "other AS node", "root AS other"
        )
        edges = _normalize_edges(
            lookup(flipped, root_map, ["node"]).selectExpr("root AS node", "other")
        )

    roots = root_maps.pop() if root_maps else edges.withColumnRenamed("other", "root")
    for root_map in reversed(root_maps):
        final_roots = roots.selectExpr("node AS root", "root AS final")
        joined = lookup(root_map, final_roots, ["root"], "left")
        roots = joined.selectExpr("node", "coalesce(final, root) AS root")
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(ordered.where("node != other").distinct())


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `root` for one contraction step.

    The root is the node's first neighbour in hash order, or that neighbour's first neighbour if it
    sorts earlier. All leaves of a hub therefore get the same root, and a star of any size contracts
    in one iteration.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "other").alias("draw"), F.col("other").alias("id")
    )
    first_hop = symmetric_edges.groupBy("node").agg(F.min(sort_key).alias("first"))
    second_hop = first_hop.selectExpr("node AS choice", "first AS second")
    joined = lookup(
        first_hop.withColumn("choice", F.col("first.id")), second_hop, ["choice"]
    )
    return materialize(joined.selectExpr("node", "least(first, second).id AS root"))
