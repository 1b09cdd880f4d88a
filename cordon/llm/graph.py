"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two long columns: ``a``, ``b``).

    The component is its smallest node. Two star operations alternate: every node's larger
    neighbours, then its smaller ones, are re-linked to its smallest neighbour, until each
    component is a star round its smallest node. Minima are combined inside tasks before each
    shuffle, so a node with very many links is no bottleneck, and the number of passes grows
    with the logarithm of a component's width. Links with a null end are left out.
    """
    links = links.select("a", "b").where("a != b")
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours v of u go to u's smallest neighbour; u's own link to it stays.
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v").where("u != v").distinct()
        edges = stored(small)
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links ``a[i]``-``b[i]``: each node's smallest reachable node."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (hop := label[label]).tolist() != label.tolist():
            label = hop
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
