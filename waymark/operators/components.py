"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node follows the minimum-hash neighbour for two hops and merges into whichever of the two
visited nodes has the lower hash. A star or a clique contracts in one iteration, and any other graph, including long
chains, shrinks by a constant factor on average. An iteration uses only aggregations and skew joins, so high-degree
nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.joins import skew_join
from waymark.runtime import stored, stores_only_result


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return stored(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `label` it merges into, which is a node at most two hops away."""
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, next)")
    first_hops = neighbours.groupBy("node").agg(
        F.expr(f"min_by(next, xxhash64({seed}, next)) AS next")
    )
    two_hop_paths = skew_join(
        first_hops, first_hops.toDF("next", "beyond"), ["next"], "inner"
    )
    min_hash_node = (
        f"IF(xxhash64({seed}, next) < xxhash64({seed}, beyond), next, beyond)"
    )
    return stored(two_hop_paths.selectExpr("node", f"{min_hash_node} AS label"))


@stores_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`'s minimum node. Self-loops are ignored."""
    edges = _distinct_edges(edges.toDF("a", "b"))
    merge_history = []
    while edges.count():
        merge_history.append(_choose_merges(edges, seed=len(merge_history)))
        for endpoint in ("a", "b"):
            edges = (
                skew_join(edges, merge_history[-1].toDF(endpoint, "label"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = _distinct_edges(edges)
    if not merge_history:
        return edges.toDF("node", "component")

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        joined = skew_join(merges, labels.toDF("label", "final"), ["label"])
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    if merge_history:
        labels = stored(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["label"]).drop("label")


def add_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the minimum node in the component of `node_col`. An isolated node maps to itself."""
    labelled = skew_join(
        df, connected_components(edges).toDF(node_col, "_component"), [node_col]
    )
    return labelled.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )
