"""Sharding documents by a k-d tree over their metadata.

A node of the tree is cut at the weighted median of the dimension in which it is
widest, until there is one leaf per shard, each with its share of the bytes.  The
medians are found on the cluster: a pass sums the bytes in a fixed number of key
ranges per node, and the next pass looks only into the range that holds the median.
Copies of a text share one place in the tree, so a cut passes between groups of
copies, unless a group is too large for the shards to come out even.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .frames import numbered, settled

DIMENSIONS = ("size", "source", "lang")

_PLACE_BITS = 20
_TEXT_BITS = 22
_ROW_BITS = 21
_RANGES = 4096
_TOLERANCE = 0.001
_SLOT_ROWS = 1000


@dataclass
class Node:
    """Shards ``first`` to ``first + shards - 1``; once cut, rows with ``key`` of ``dim`` under ``cut`` go left."""

    first: int
    shards: int
    dim: str = DIMENSIONS[0]
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def column(self, of: str = "first") -> Column:
        """The leaf that a row belongs to, as the number of its first shard."""
        if not self.left:
            return F.lit(self.first)
        return F.when(F.col(f"key_{self.dim}") < self.cut, self.left.column()).otherwise(self.right.column())


def _keys(places: DataFrame) -> DataFrame:
    """A 63-bit key per dimension: the place in it, then the text, then the row."""
    text = F.shiftrightunsigned("text_hash", 64 - _TEXT_BITS)
    row = F.shiftrightunsigned(F.xxhash64("row"), 64 - _ROW_BITS)
    key = lambda d: F.shiftleft(F.shiftleft(F.col(f"place_{d}"), _TEXT_BITS).bitwiseOR(text), _ROW_BITS).bitwiseOR(row)
    return places.select("*", *(key(d).alias(f"key_{d}") for d in DIMENSIONS))


def _cut_level(rows: DataFrame, root: Node, nodes: list[Node]) -> None:
    """Cuts all ``nodes``, the present leaves with more than one shard, at their weighted medians."""
    by_first = {n.first: n for n in nodes}
    leaf = root.column().alias("leaf")
    stats = rows.groupBy(leaf).agg(
        F.sum("size").alias("bytes"), *(f(f"key_{d}").alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max)))
    )
    open_: dict[int, tuple[int, int, float]] = {}
    total = {}
    for r in stats.collect():
        node = by_first.get(r["leaf"])
        if node:
            width = {d: (r[f"high_{d}"] >> (_TEXT_BITS + _ROW_BITS)) - (r[f"low_{d}"] >> (_TEXT_BITS + _ROW_BITS)) for d in DIMENSIONS}
            node.dim = max(DIMENSIONS, key=width.__getitem__)
            total[node.first] = r["bytes"]
            open_[node.first] = (r[f"low_{node.dim}"], r[f"high_{node.dim}"] + 1, r["bytes"] * (node.shards // 2) / node.shards)
    while open_:
        listed = [(f, by_first[f].dim, low, -(-(high - low) // _RANGES)) for f, (low, high, _) in open_.items()]
        pick = lambda k: F.coalesce(*(F.when(F.col("leaf") == f, x) for f, *xs in listed for x in [k(*xs)]))
        key = pick(lambda d, low, step: F.col(f"key_{d}"))
        start, step = pick(lambda d, low, step: F.lit(low)), pick(lambda d, low, step: F.lit(step))
        sums = (
            rows.withColumn("leaf", leaf).filter(F.col("leaf").isin(list(open_)))
            .select("leaf", "size", F.floor((key - start).cast("decimal(20,0)") / step).cast("long").alias("part"))
            .filter(F.col("part").between(0, _RANGES - 1)).groupBy("leaf", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
        )
        steps = {f: (low, s) for f, _, low, s in listed}
        for f in list(open_):
            low, step = steps[f]
            _, high, wanted = open_.pop(f)
            before = 0
            for part, size, count in sorted((r["part"], r["bytes"], r["rows"]) for r in sums if r["leaf"] == f):
                if before + size >= wanted:
                    edge = low + part * step
                    if step == 1 or count == 1 or size <= _TOLERANCE * total[f] / by_first[f].shards:
                        by_first[f].cut = edge if wanted - before < before + size - wanted else edge + step
                    else:
                        open_[f] = (edge, min(high, edge + step), wanted - before)
                    break
                before += size
            else:
                by_first[f].cut = high
    for n in nodes:
        half = n.shards // 2
        n.left, n.right = Node(n.first, half), Node(n.first + half, n.shards - half)


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang"
) -> DataFrame:
    """Puts every row into one of ``shards`` shards of nearly equal bytes.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.  NULL
    texts have size 1 and the checksum of an empty text.  Repeated rows and ids keep a
    row each.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    place = lambda c: F.shiftrightunsigned(F.crc32(F.coalesce(c, F.lit("")).cast("binary")), 32 - _PLACE_BITS)
    rows = settled(
        numbered(docs, "row_").select(
            F.col("row_").alias("row"),
            F.col(id_col).alias("id"),
            (F.octet_length(data) + 1).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.xxhash64(data).alias("text_hash"),
            F.col(source_col).cast("string").alias("source"),
            F.col(lang_col).cast("string").alias("lang"),
        )
    )
    texts = settled(rows.groupBy("text_hash").agg(F.min("source").alias("source"), F.min("lang").alias("lang")))
    scaled = F.least(F.log2(F.col("size").cast("double")) / 32, F.lit(1 - 2.0**-_PLACE_BITS)) * (1 << _PLACE_BITS)
    placed = rows.drop("source", "lang").join(texts, "text_hash").select(
        "row", "id", "size", "text_crc32", "text_hash",
        scaled.cast("long").alias("place_size"), place(F.col("source")).alias("place_source"), place(F.col("lang")).alias("place_lang"),
    )
    keyed = settled(_keys(placed).drop("text_hash", *(f"place_{d}" for d in DIMENSIONS)))

    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _cut_level(keyed, root, level)
        level = [child for n in level for child in (n.left, n.right) if child.shards > 1]

    blocks = keyed.count() // (shards * _SLOT_ROWS) + 1
    out = keyed.select("row", "id", "size", "text_crc32", root.column().cast("int").alias("shard"), F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
    starts = settled(out.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows")))
    earlier = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = starts.select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    place_in = F.row_number().over(W.partitionBy("shard", "block").orderBy("row"))
    return out.join(starts, ["shard", "block"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + place_in - 1).cast("long").alias("slot")
    )
