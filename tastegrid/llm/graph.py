"""Connected components over id graphs, and helpers for filtering rows by id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import BROADCAST_BYTES, limit
from tastegrid.scaling.scratch import materialize

_BROADCAST_BYTES_PER_ROW = 80


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `node, component` for every non-root node. A component is labelled by its minimum id.

    Each iteration makes a node's smallest neighbor its parent, redirects its other edges to that
    parent and applies path halving, until every component is a star. The edge count never grows,
    and a chain of n nodes takes about log n iterations. Each iteration is materialized to shared
    scratch storage.

    Args:
        pairs: Edge list with two id columns. Self-loops, duplicate edges and edges with a null
            endpoint are ignored.
    """
    while True:
        edges = pairs.toDF("a", "b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = materialize(edges.filter("high != low").distinct())
        edges_by_node = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, below)"
        ).groupBy("node")
        nodes = edges_by_node.agg(
            F.expr("min(below) AS parent"), F.expr("count(*) = 1 AS is_leaf")
        )
        children = materialize(nodes.filter("parent IS NOT NULL"))
        parents = children.drop("is_leaf")
        if children.filter("NOT is_leaf").isEmpty():
            return parents.toDF("node", "component")
        edges_with_parents = lookup_join(edges, parents.toDF("high", "parent"), "high")
        edges_with_parents = lookup_join(
            edges_with_parents, parents.toDF("low", "above"), "low"
        )
        pairs = edges_with_parents.selectExpr(
            "if(low = parent, high, parent)", "coalesce(above, low)"
        )


def assign_components(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the component's minimum id, and `kept`, true for rows with that id."""
    labelled = lookup_join(df, connected_components(edges).toDF(key, "smaller"), key)
    component_expr = f"coalesce(smaller, {key}) AS component_id"
    return labelled.selectExpr(*df.columns, component_expr, "smaller IS NULL AS kept")


def materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize a DataFrame of ids and add a broadcast hint if its row count is small enough.

    Spark's auto-broadcast threshold is lower; above it, a join would shuffle every text it filters.
    """
    ids = materialize(ids)
    can_broadcast = ids.count() * _BROADCAST_BYTES_PER_ROW <= limit(
        ids.sparkSession, BROADCAST_BYTES
    )
    return F.broadcast(ids) if can_broadcast else ids


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on index pairs within a task. `roots` maps each index to its set's minimum."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
