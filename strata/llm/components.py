"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components of edges at hand: each node that is not the least of its
    component, and that least node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[x], label[y]), label.copy()
        for end in (x, y, label[x], label[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges ``a``, ``b``.

    Local contraction: each node merges into its least neighbour, edges follow,
    and what is left is a smaller graph of the same kind.  The merges, replayed
    backwards, name each node's component.  Every step is an aggregation or an
    equi-join, so a node with very many edges is no bottleneck."""
    merges = []
    edges = edges.where("a <> b").select("a", "b")
    while True:
        both = edges.union(edges.select("b", "a"))
        merge, _ = materialize(both.groupBy("a").agg(F.min("b").alias("b"))
                               .select(F.col("a").alias("node"), F.least("a", "b").alias("into")), "merges")
        merges.append(merge)
        edges, _ = materialize(
            edges.join(merge.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            break
    found = merges.pop().withColumnRenamed("into", "component")
    for merge in reversed(merges):
        later = found.withColumnRenamed("node", "into")
        found = merge.join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
