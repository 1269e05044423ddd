"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Equal
fingerprints are folded into one first, so copies cost nothing further.  The
distinct fingerprints are ordered by the population counts of their four 16-bit
parts and cut into tiles.  Two fingerprints that differ in at most r bits have
part counts that differ by at most r in sum, so a pair of tiles whose count
ranges lie further apart is skipped; every other pair is compared exactly with
exclusive-or and bit counts.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import numbered, settled, stored, unused_name
from .links import link_roots, spanning_forest

PARTS = 4
PART_BITS = 64 // PARTS
TILE_ROWS = 4096
_STRIP = 256
_HELD_LINKS = 1_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text.

    ASCII letters are lower-cased and words are runs of anything but ASCII white
    space.  A text with fewer words than a shingle is one shingle; one without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), dtype=">u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 8192):
        ones += np.unpackbits(hashes[start : start + 8192].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of up to TILE_ROWS ordered fingerprints: its first one, count ranges and all of them packed."""

    def tile(rows: np.ndarray) -> pa.RecordBatch:
        counts = np.bitwise_count(rows.view(np.uint16).reshape(-1, PARTS))
        return pa.RecordBatch.from_pydict(
            {
                "tile": pa.array([int(rows[0])], pa.int64()),
                "low": pa.array([counts.min(axis=0).tolist()], pa.list_(pa.int32())),
                "high": pa.array([counts.max(axis=0).tolist()], pa.list_(pa.int32())),
                "prints": pa.array([rows.tobytes()], pa.binary()),
            }
        )

    held = np.empty(0, dtype=np.int64)
    for batch in batches:
        held = np.concatenate([held, batch.column(0).to_numpy(zero_copy_only=False)])
        while len(held) >= TILE_ROWS:
            yield tile(held[:TILE_ROWS].copy())
            held = held[TILE_ROWS:]
    if len(held):
        yield tile(held.copy())


def _compare_tiles(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("prints_a"), batch.column("prints_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                from_a, from_b, held = [], [], 0
                for start in range(0, len(a), _STRIP):
                    near = np.bitwise_count(a[start : start + _STRIP, None] ^ b[None, :]) <= max_distance
                    i, j = np.nonzero(near)
                    i, j = a[start + i], b[j]
                    different = i != j
                    from_a.append(i[different])
                    from_b.append(j[different])
                    held += len(i)
                    if held > _HELD_LINKS:
                        i, j = spanning_forest(np.concatenate(from_a), np.concatenate(from_b))
                        from_a, from_b, held = [i], [j], len(i)
                i, j = spanning_forest(np.concatenate(from_a), np.concatenate(from_b))
                if len(i):
                    yield pa.RecordBatch.from_pydict({"a": pa.array(i.view(np.int64)), "b": pa.array(j.view(np.int64))})

    return compare


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (distinct, column ``print``) within ``max_distance`` bits.

    The links form a spanning forest of each tile pair, so the groups they make
    are those of all pairs within the distance.
    """
    part = [F.bit_count(F.shiftrightunsigned("print", PART_BITS * k).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for k in range(PARTS)]
    order = [c.alias(f"part{k}") for k, c in enumerate(part)]
    ordered = prints.select("print", *order)
    keys = [f"part{k}" for k in range(PARTS)] + ["print"]
    tiles = settled(
        ordered.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("print")
        .mapInArrow(_pack_tiles, "tile long, low array<int>, high array<int>, prints binary")
    )
    first = tiles.select("tile", "low", "high", F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("part0"))
    second = tiles.select(
        F.col("tile").alias("tile_b"),
        F.col("low").alias("low_b"),
        F.col("high").alias("high_b"),
        F.explode(F.sequence(F.col("low")[0] - max_distance, F.col("high")[0] + max_distance)).alias("part0"),
    )
    gap = sum(
        F.greatest(F.lit(0), F.col("low")[k] - F.col("high_b")[k], F.col("low_b")[k] - F.col("high")[k]) for k in range(PARTS)
    )
    pairs = settled(
        first.join(second, "part0").filter(F.col("tile") <= F.col("tile_b")).filter(gap <= max_distance).select("tile", "tile_b").distinct()
    )
    return (
        pairs.join(tiles.select("tile", F.col("prints").alias("prints_a")), "tile")
        .join(tiles.select(F.col("tile").alias("tile_b"), F.col("prints").alias("prints_b")), "tile_b")
        .select("prints_a", "prints_b")
        .mapInArrow(_compare_tiles(max_distance), "a long, b long")
    )


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked within ``max_distance`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hexadecimal digits) and ``component_id``, the smallest id in the group, which
    links of links belong to.  NULL and empty texts have fingerprint zero and are
    linked like any other.  Repeated ids keep a row each; a NULL id gets its group's
    smallest non-NULL id, if there is one.  Other columns of ``docs`` are ignored.
    """
    marks = settled(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print")))
    prints = settled(marks.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = settled(link_roots(near_fingerprints(prints.select("print"), max_distance)))
    rooted = prints.join(roots, prints["print"] == roots["item"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    rooted = settled(rooted)
    groups = settled(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    names = settled(rooted.select("print", "root").join(groups, "root").select("print", "component_id"))
    return marks.join(names, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The first row, in stored order, of each group of near duplicates, with its columns unchanged."""
    row = unused_name(docs, "row")
    rows = stored(numbered(docs, row))
    groups = simhash_groups(rows, row, text_col, shingle_words, max_distance)
    first = settled(groups.filter(F.col(row) == F.col("component_id")).select(row))
    return rows.join(first, row, "left_semi").drop(row)
