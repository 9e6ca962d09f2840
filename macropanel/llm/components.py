"""Connected components of a graph held in a table, and of a small one held in arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.shared import materialize


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of links ``a[i] - b[i]`` and the smallest node each can reach through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[x], label[y])
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        while (jump := label[label]).tobytes() != label.tobytes():
            label = jump
        if (before == label).all():
            return nodes, nodes[label]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component_id).

    ``links`` has long columns ``a`` and ``b``; repeats, either direction, self links and
    nulls are allowed (nulls link nothing). Nodes without a link to another are not returned.

    Alternates two rewrites, each an aggregate and a join: every node's larger neighbours, then
    its smaller ones, are linked to the smallest neighbour instead. Paths shrink geometrically
    until each component is a star around its smallest node. The minima are written first,
    so that both join sides come from plain exchanges and a hot centre can be split.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        state = now
        both = edges.union(edges.select("b", "a"))
        low = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "minima")
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.distinct(), "links")
        low = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "minima")
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(low.select("a", F.col("low").alias("b")).union(small).distinct(), "links")
