"""Connected groups of linked items.

Tasks that find links reduce them to a spanning forest before they emit
anything (:func:`spanning_forest`), so a group of thousands of alike items
yields one link per item instead of one per pair.  :func:`link_roots` then joins
the forests of all tasks into groups by alternating star contractions, each of
them a partial aggregation and an equi-join that adaptive execution can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import settled


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(item, root) for every linked item that is not its group's smallest one."""
    if not len(a):
        return a, b
    items, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = place[: len(a)], place[len(a) :]
    root = np.arange(len(items))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(items))
    return items[moved], items[root[moved]]


def _centred(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replaces each of ``pairs`` (u, v) by (v, least neighbour of u among ``links``)."""
    least = settled(links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least")))
    return pairs.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def link_roots(links: DataFrame) -> DataFrame:
    """(item, root) of every item in ``links`` (a, b), root being the group's smallest item.

    Roots themselves are left out, as are links of an item to itself.  Each round
    first moves the larger neighbours of every item to its smallest neighbour,
    then the smaller ones; it ends when a round changes nothing, after a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = settled(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select(F.col("u").alias("item"), F.col("v").alias("root"))
        seen = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = settled(_centred(both, both.filter("v > u")).filter("u != v").distinct())
        down = edges.unionByName(edges.select("u", F.col("u").alias("v")))
        edges = settled(_centred(edges, down).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct())
