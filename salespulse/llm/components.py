"""Connected components of a graph that may have very large groups, by alternating stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Large-star joins each node's larger neighbours to its smallest one, small-star its smaller
    neighbours; the two alternate until every node hangs on the smallest of its component. Only
    minima are gathered per node, never lists of neighbours, so a node with very many links needs no
    more memory than any other. Links of a node to itself and repeated links change nothing.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u > v").distinct())
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before:
            break
        before = mark
        edges = saved(_small_star(_large_star(edges)))
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v"), F.col("v"))).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def local_stars(linked: np.ndarray) -> np.ndarray:
    """For a block's symmetric link matrix, the smallest row number that each row can reach."""
    n = len(linked)
    label = np.arange(n)
    linked = linked | np.eye(n, dtype=bool)
    while True:
        lower = np.where(linked, label, n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
