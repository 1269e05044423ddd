"""Iterative graph operators expressed as joins and aggregations.

* :func:`connected_components` labels each node with the smallest node id of
  its connected group, by alternating min-label aggregation over a bipartite
  node/attribute edge list until no label changes.
* :func:`follow_links` walks a one-parent-per-node link table to its end,
  detecting cycles.
* :func:`ancestors` emits every ancestor of every node of a parent-link table
  with its depth, stopping at cycles.

Every iteration cuts its lineage with a reliable ``checkpoint()`` into the
session's checkpoint folder, so a long walk neither grows an unbounded plan nor
depends on executors that may be lost.  Iterations are bounded by the graph's
depth (or diameter); the work in each is proportional to the unfinished part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import shared_root


def _cut(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, node: str, attr: str) -> DataFrame:
    """(node, cluster_id) for every node with an edge; cluster_id is the smallest node id in its group."""
    e = edges.select(F.col(node).alias("n"), F.col(attr).alias("a")).distinct()
    e = _cut(e)
    labels = e.select("n").distinct().withColumn("label", F.col("n"))
    while True:
        attr_label = e.join(labels, "n").groupBy("a").agg(F.min("label").alias("label"))
        proposed = e.join(attr_label, "a").groupBy("n").agg(F.min("label").alias("p"))
        nxt = labels.join(proposed, "n", "left").select("n", F.least("label", F.coalesce("p", "label")).alias("label"))
        nxt = _cut(nxt)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "n").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("cluster_id"))


def follow_links(links: DataFrame) -> DataFrame:
    """Walk ``links(node, parent)`` from every node that has a link.

    Returns (node, top, chain_length, cycle).  ``top`` is the last node reached
    (one without a link); when the walk returns to a visited node, ``cycle`` is
    true, ``top`` is the smallest node on the cycle and ``chain_length`` counts
    the links followed up to and including the one that revisits.
    """
    links = _cut(links.select("node", "parent"))
    state = links.select("node", F.col("parent").alias("cur"), F.lit(1).alias("steps"), F.array("node", "parent").alias("path"))
    done_parts = []
    while True:
        step = state.join(links.select(F.col("node").alias("cur"), F.col("parent").alias("nxt")), "cur", "left")
        step = _cut(step)
        ended = step.filter(F.col("nxt").isNull()).select(
            "node", F.col("cur").alias("top"), F.col("steps").alias("chain_length"), F.lit(False).alias("cycle")
        )
        revisit = F.array_contains("path", F.col("nxt"))
        cycled = step.filter(F.col("nxt").isNotNull() & revisit).select(
            "node",
            F.array_min(F.slice("path", F.array_position("path", F.col("nxt")).cast("int"), F.size("path"))).alias("top"),
            (F.col("steps") + 1).alias("chain_length"),
            F.lit(True).alias("cycle"),
        )
        done_parts += [ended, cycled]
        state = step.filter(F.col("nxt").isNotNull() & ~revisit).select(
            "node", F.col("nxt").alias("cur"), (F.col("steps") + 1).alias("steps"), F.concat("path", F.array("nxt")).alias("path")
        )
        state = _cut(state)
        if state.limit(1).count() == 0:
            break
    out = done_parts[0]
    for p in done_parts[1:]:
        out = out.unionByName(p)
    return out


def ancestors(links: DataFrame, group: str, node: str, parent: str) -> DataFrame:
    """Every (group, node, ancestor, depth) reachable through ``links``; links must point at existing rows.

    A walk stops where a node has no link, and before revisiting a node already
    on its path, so nothing is emitted twice.
    """
    lk = _cut(links.select(F.col(group).alias("g"), F.col(node).alias("n"), F.col(parent).alias("p")))
    frontier = lk.filter(F.col("n") != F.col("p")).select(
        "g", F.col("n").alias("start"), F.col("p").alias("cur"), F.lit(1).alias("depth"), F.array("n", "p").alias("path")
    )
    emitted = []
    while True:
        frontier = _cut(frontier)
        if frontier.limit(1).count() == 0:
            break
        emitted.append(frontier.select("g", "start", "cur", "depth"))
        step = frontier.join(lk.select("g", F.col("n").alias("cur"), F.col("p").alias("nxt")), ["g", "cur"])
        frontier = step.filter(~F.array_contains("path", F.col("nxt"))).select(
            "g", "start", F.col("nxt").alias("cur"), (F.col("depth") + 1).alias("depth"), F.concat("path", F.array("nxt")).alias("path")
        )
    if not emitted:
        return lk.limit(0).select(
            F.col("g").alias(group), F.col("n").alias(node), F.col("p").alias("ancestor_code"), F.lit(0).alias("depth")
        )
    out = emitted[0]
    for p in emitted[1:]:
        out = out.unionByName(p)
    return out.select(F.col("g").alias(group), F.col("start").alias(node), F.col("cur").alias("ancestor_code"), F.col("depth").cast("int"))
