"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored


def min_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row number connected to each of n rows by the links a[i]-b[i]."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction: neighbours of each node are tied to the smallest of them.

    The large star moves neighbours above the node, the small star those below it. Minimum
    and join instead of collected neighbour lists: a hub needs no row that holds them all.
    """
    if larger:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = edges.join(low, "u")
    if larger:
        return near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    moved = near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node; component is its smallest reachable node.

    links holds pairs of long ids in columns a and b, in any direction and with repeats. Pairs
    with a null or with equal ends are left out. Every round is written to shared storage.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull())
                   .where("u <> v").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")


__all__ = ["connected_components", "min_labels"]
