"""Compute connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isotherm.sources.scratch import MaterializationScope, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the components of an undirected graph with bigint edge columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the ID of a representative node. Nodes with no edge to
    another node are omitted.

    Each pass merges every node into the neighbour with the lowest random rank. That shrinks any
    graph by a constant factor, so even a long chain takes only a logarithmic number of passes
    (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    merges = []
    with MaterializationScope(edges.sparkSession) as scope:
        remaining_edges = scope.store(edges.filter("a <> b"))
        while not remaining_edges.isEmpty():
            merges.append(
                materialize(_choose_merge_targets(remaining_edges, seed=len(merges)))
            )
            remaining_edges = scope.replace(
                remaining_edges, _contract_edges(remaining_edges, merges[-1])
            )

    labels = merges.pop() if merges else edges.toDF("node", "component").limit(0)
    while merges:
        labels = _remap_labels(merges.pop(), labels)
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    lower_ranked_sql = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower"
    targets = (
        edges.selectExpr("explode(array(a, b)) AS node", lower_ranked_sql)
        .groupBy("node")
        .agg(expr(f"min_by(lower, xxhash64({seed}, lower)) AS component"))
    )
    # Following the pointers a few more hops merges far more nodes per pass, at the cost of joins.
    return _remap_labels(
        _remap_labels(_remap_labels(targets, targets), targets), targets
    )


def _remap_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace component labels using ``mapping``, leaving unmatched labels unchanged."""
    joined = labels.join(mapping.toDF("component", "next"), "component", "left")
    return joined.selectExpr("node", "coalesce(next, component) AS component")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        edges.join(merges.toDF("a", "new_a"), "a")
        .join(merges.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
