"""Connected components of link tables that fit no single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import stored


def spanning_links(n: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Replace the links among ``n`` nodes of one task by one link from each node to the smallest it reaches."""
    root = np.arange(n)
    for left, right in links:
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while True:  # shorten paths until every node points at a root
                up = root[root]
                if (up == root).all():
                    break
                root = up
    moved = np.flatnonzero(root != np.arange(n))
    if len(moved):
        yield moved, root[moved]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for all nodes of the links (``node``, ``other``).

    Rounds of large-star and small-star: each links the neighbours of a node to
    the smallest of them, until every component is a star around its smallest
    node. Every round is written to the shared folder, and only aggregates that
    combine before the shuffle and joins that can be split see a busy node.
    """
    a, b = F.col("node"), F.col("other")
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
                   "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before = state
        # Large star: neighbours above a node are linked to the smallest around it.
        both = edges.union(edges.select(b.alias("node"), a.alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        # Small star: a node and its neighbours below it are linked to the smallest of those.
        lowest = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(lowest, "node").where("other > least").select(
            F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(small.union(lowest.select("node", F.col("least").alias("other"))).distinct(), "links")
