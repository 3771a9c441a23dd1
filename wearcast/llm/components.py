"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import cut_lineage


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 linked by the pairs (a, b): the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (up := root[root]).tolist() != root.tolist():
            root = up
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Columns (node, root) for every node of ``links`` (a, b): root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node in its
    neighbourhood. The link table never grows, and the rounds needed grow with
    the logarithm of the number of nodes. An empty table gives an empty
    result; links of a node with itself and NULL ends are ignored.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = cut_lineage(links, "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = (both.where("b > a").join(lowest, "a")
              .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = (up.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        links = cut_lineage(down, "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
