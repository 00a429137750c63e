"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage

MAX_ROUNDS = 60


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (id, component): the smallest id reachable from each linked id.

    Every round hangs the neighbours of a node under the smallest of them,
    first the larger neighbours, then the smaller ones, until each component
    is a star around its smallest id. The number of rounds grows with the
    logarithm of the component size. Minima are combined before the shuffle
    and stored, since adaptive execution splits a join at a hot node only if
    no side is an aggregate by that node. Each round is checkpointed in the
    shared folder, so lost executors cost at most one round. Links of a node
    with itself and NULL ends are ignored.
    """
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    edges = links.where(F.col(a) != F.col(b)).select(hi, lo).distinct().checkpoint()
    before = None
    for _ in range(MAX_ROUNDS):
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        before = state
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = stage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least")
    return both.where("v > u").join(least, "u") \
        .select(F.col("v").alias("hi"), F.col("least").alias("lo")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = stage(edges.groupBy("hi").agg(F.min("lo").alias("least")), "least")
    moved = edges.join(least, "hi").where("lo > least") \
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", "least")).distinct()


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row connected with each row by pairs (a, b)."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root
