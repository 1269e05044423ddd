"""Near-duplicate embeddings by exact comparison of clustered shards.

Vectors are clustered, and each cluster is cut into shards of bounded size, so a large
group of near copies is spread over many tasks.  Angles obey the triangle inequality:
two shards whose centres lie further apart than their radii and the widest angle of a
link cannot hold a link between them, and are skipped.  Every other pair of shards is
compared in double precision, without the rows that lie too far from the other shard
along the line between both centres.  No link is missed, whatever the clusters are
like; recall is measured against brute force on a sample all the same.

Equal vectors are folded into one before all this.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import numbered, settled
from .links import link_roots, spanning_forest

SHARD_ROWS = 1000
CLUSTER_SAMPLE = 20_000
AUDITED_ROWS = 200

_STRIP = 1024
_ROUNDING = 1e-6


def unit_rows(vectors) -> np.ndarray:
    """Vectors scaled to unit length, in double precision."""
    x = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _centres(rows: np.ndarray, count: int) -> np.ndarray:
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
    for _ in range(10):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def _shard_rows(size: int) -> int:
    """Rows per shard of a space with ``size`` vectors: more in a large one, since each shard is sent once per partner."""
    return max(SHARD_ROWS, min(8 * SHARD_ROWS, size // 16))


def _sharded(points: DataFrame) -> DataFrame:
    """``points`` (row, space, vector, copies) with their ``shard``, a part of bounded size of the nearest cluster.

    Clusters are fitted on at most CLUSTER_SAMPLE rows, however many there are; they
    only decide how many pairs of shards can be skipped.
    """
    sizes = {r["space"]: r["count"] for r in points.groupBy("space").count().filter(F.col("count") > SHARD_ROWS).collect()}
    if not sizes:
        return points.withColumn("shard", F.lit(0).cast("long"))
    sample = points.filter(F.col("space").isin(list(sizes))).orderBy(F.xxhash64("row"), "row").limit(CLUSTER_SAMPLE).select("space", "vector").toPandas()
    centres = {
        space: _centres(unit_rows(group["vector"]), min(-(-sizes[space] // _shard_rows(sizes[space])), max(1, len(group) // 8)))
        for space, group in sample.groupby("space")
    }

    @F.pandas_udf("long")
    def nearest(spaces: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series(0, index=spaces.index)
        for space, group in vectors.groupby(spaces):
            if space in centres:
                out[group.index] = np.argmax(unit_rows(group) @ centres[space].T, axis=1)
        return out

    clustered = settled(points.withColumn("cluster", nearest("space", "vector")))
    counts = clustered.groupBy("space", "cluster").count().filter(F.col("count") > SHARD_ROWS).collect()
    parts = [(r["space"], r["cluster"], -(-r["count"] // _shard_rows(sizes[r["space"]]))) for r in counts]
    cut = points.sparkSession.createDataFrame(parts, "space string, cluster long, parts long")
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
    return clustered.join(F.broadcast(cut), ["space", "cluster"], "left").select(*points.columns, (F.shiftleft("cluster", 32) + part).alias("shard"))


_SHARD = "space string, shard long, rows array<long>, copies array<long>, vectors binary, centre array<double>, radius double"


def _pack(members: pd.DataFrame) -> pd.DataFrame:
    """One row for a whole shard, with its unit vectors, their centre and the widest angle to it."""
    x = unit_rows(members["vector"])
    centre = x.mean(axis=0)
    centre = centre / length if (length := np.linalg.norm(centre)) > _ROUNDING else x[0]
    radius = float(np.arccos(np.clip(x @ centre, -1, 1)).max())
    first = members.iloc[0]
    return pd.DataFrame(
        {
            "space": [first["space"]], "shard": [first["shard"]], "rows": [members["row"].to_numpy()], "copies": [members["copies"].to_numpy()],
            "vectors": [x.tobytes()], "centre": [centre], "radius": [radius],
        }
    )


def _paired(shards: DataFrame, least: float) -> DataFrame:
    """``shards`` once for each ``pair`` (of shard numbers, the lower first) that may hold a link, a shard with itself included."""
    several = shards.groupBy("space").count().filter("count > 1").select("space")
    known = {
        space: (g["shard"].to_numpy(), np.stack(g["centre"]), g["radius"].to_numpy())
        for space, g in shards.join(several, "space", "left_semi").select("space", "shard", "centre", "radius").toPandas().groupby("space")
    }
    widest = math.acos(min(1.0, max(-1.0, least)))

    @F.pandas_udf("array<long>")
    def partners(spaces: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for space, number in zip(spaces, numbers):
            if space not in known:
                out.append([number])
                continue
            shard, centre, radius = known[space]
            own = int(np.nonzero(shard == number)[0][0])
            apart = np.arccos(np.clip(centre @ centre[own], -1, 1))
            near = apart <= radius + radius[own] + widest + _ROUNDING
            near[own] = True
            out.append(shard[near].tolist())
        return pd.Series(out, dtype=object)

    other = shards.withColumn("other", F.explode(partners("space", "shard")))
    return other.select("space", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "rows", "copies", "vectors")


def _joined(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(item, root) links that connect all items ``a`` (rows) and ``b`` (columns) that ``near`` connects.

    Each round takes one link per row and column that still has one to another group.
    """
    items, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    at_a, at_b = place[: len(a)], place[len(a) :]
    root, left = np.arange(len(items)), near
    u = v = np.empty(0, dtype=np.int64)
    while True:
        i, j = np.nonzero(left.any(axis=1))[0], np.nonzero(left.any(axis=0))[0]
        if not len(i):
            return items[u], items[v]
        u = np.concatenate([u, at_a[i], at_a[left[:, j].argmax(axis=0)]])
        v = np.concatenate([v, at_b[left[i].argmax(axis=1)], at_b[j]])
        u, v = spanning_forest(u, v)
        root[u] = v
        left = near & (root[at_a][:, None] != root[at_b][None, :])


def _comparer(least: float):
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + _ROUNDING
    found_type = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def compare(pair: pa.Table) -> pa.Table:
        """Rows (a, NULL, links) with the number of links of a vector, and rows (a, b, NULL) that connect linked ones."""
        sides = []
        for rows, copies, vectors in zip(*(pair.column(c).to_pylist() for c in ("rows", "copies", "vectors"))):
            sides.append((np.array(rows), np.array(copies), np.frombuffer(vectors).reshape(len(rows), -1)))
        (a, copies_a, x), (b, copies_b, y) = sides[0], sides[-1]
        alone = len(sides) == 1
        if not alone:
            line = x.mean(axis=0) - y.mean(axis=0)
            line = line / max(np.linalg.norm(line), 1e-300)
            on_x, on_y = x @ line, y @ line
            keep_a, keep_b = on_x <= on_y.max() + reach, on_y >= on_x.min() - reach
            a, copies_a, x, b, copies_b, y = a[keep_a], copies_a[keep_a], x[keep_a], b[keep_b], copies_b[keep_b], y[keep_b]
        links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        from_, to = [], []
        for start in range(0, len(a), _STRIP):
            strip = slice(start, start + _STRIP)
            near = x[strip] @ y.T >= least
            if alone:
                near[np.arange(len(near)), start + np.arange(len(near))] = False
            i, j = np.nonzero(near.any(axis=1))[0], np.nonzero(near.any(axis=0))[0]
            if not len(i):
                continue
            near = near[np.ix_(i, j)]
            links_a[start + i] += (near @ copies_b[j].astype(np.float64)).astype(np.int64)
            if not alone:
                links_b[j] += (copies_a[strip][i].astype(np.float64) @ near).astype(np.int64)
            u, v = _joined(near, a[strip][i], b[j])
            from_.append(u)
            to.append(v)
        u, v = spanning_forest(np.concatenate(from_), np.concatenate(to)) if from_ else (np.empty(0, np.int64),) * 2
        counted, links = np.concatenate([a, b]), np.concatenate([links_a, links_b])
        counted, links = counted[links > 0], links[links > 0]
        none = lambda n: pa.nulls(n, pa.int64())
        return pa.table(
            [
                pa.chunked_array([pa.array(counted, pa.int64()), pa.array(u, pa.int64())]),
                pa.chunked_array([none(len(counted)), pa.array(v, pa.int64())]),
                pa.chunked_array([pa.array(links, pa.int64()), none(len(u))]),
            ],
            schema=found_type,
        )

    return compare


def audited_recall(points: DataFrame, links: DataFrame, least: float, rows: int = AUDITED_ROWS) -> float:
    """Share of the true links of up to ``rows`` vectors that were found; 1 if they have none.

    The sampled vectors are compared with all others, on the cluster.
    """
    picked = points.orderBy(F.xxhash64("row", F.lit(1)), "row").limit(rows).join(links, "row", "left").select("row", "space", "vector", F.coalesce("links", F.lit(0)).alias("links")).toPandas()
    by_space = {space: (g["row"].to_numpy(), unit_rows(g["vector"])) for space, g in picked.groupby("space")}

    def count(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for space, g in frame.groupby("space"):
                if space in by_space:
                    own, x = by_space[space]
                    near = (x @ unit_rows(g["vector"]).T >= least) & (own[:, None] != g["row"].to_numpy()[None, :])
                    yield pa.RecordBatch.from_pydict({"row": own, "links": (near @ g["copies"].to_numpy()).astype(np.int64)})

    true = points.select("row", "space", "vector", "copies").mapInArrow(count, "row long, links long").groupBy("row").agg(F.sum("links").alias("true")).toPandas()
    both = picked.merge(true, on="row", how="inner") if len(picked) else picked.assign(true=0)
    wanted = both["true"].sum()
    return float(np.minimum(both["links"], both["true"]).sum() / wanted) if wanted else 1.0


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links vectors of one label whose cosine is ``least`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest id it is linked to in any number of steps, or its
    own), ``kept`` (whether that is its own) and ``audited_recall``.  Rows without a
    label, and vectors that are NULL, empty, zero or hold a NULL or non-finite
    component, have no links; vectors of different lengths are never linked.
    """
    spoilt = F.exists(vector_col, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col(label_col).isNotNull() & ~spoilt & F.exists(vector_col, lambda v: v != 0)
    rows = settled(
        numbered(vectors, "row_").select(
            F.col("row_").alias("row"),
            F.col(id_col).alias("id"),
            F.when(usable, F.concat_ws(":", F.col(label_col).cast("string"), F.size(vector_col))).alias("space"),
            F.when(usable, F.col(vector_col)).alias("vector"),
        )
    )
    equal = settled(
        rows.filter("space is not null").groupBy("space", "vector").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    )
    points = equal.select(F.col("first").alias("row"), "space", "vector", "copies")
    shards = settled(_sharded(points).groupBy("space", "shard").applyInPandas(_pack, _SHARD))
    found = settled(_paired(shards, least).groupBy("space", "low", "high").applyInArrow(_comparer(least), "a long, b long, links long"))
    links = settled(found.filter("b is null").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links")))
    recall = audited_recall(points, links, least)
    roots = settled(link_roots(found.filter("b is not null").select("a", "b")))
    rooted = settled(
        equal.join(roots, equal["first"] == roots["item"], "left").join(links.withColumnRenamed("row", "first"), "first", "left")
        .select("space", "vector", "first_id", F.coalesce("root", "first").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    groups = settled(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    known = settled(rooted.join(groups, "root").select("space", "vector", "n_links", "component_id"))
    linked = rows.join(known, ["space", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return linked.withColumns({"kept": F.col(id_col).eqNullSafe(F.col("component_id")), "audited_recall": F.lit(recall)})
