"""How far the sources of a language use different terms, counted over term digests.

Terms are text of any length, and most of them are rare.  So tasks store what they
count once, and only 64-bit digests of the terms are shuffled to sum the counts and to
drop rare terms.  The text of a term is read back for those that stay; the least and the
greatest text of each digest show whether different terms share it, and such terms are
then counted apart by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import settled, stored
from .hash_sets import hash_set

SCALE = 1_000_000_000
SMOOTHING = 5

_NO_TERM = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_PLAIN = bytes.maketrans(_NO_TERM, b" " * len(_NO_TERM))
_HELD_TERMS = 5_000_000
_MATRIX_CELLS = 1_000_000


def _count_terms(digest_bits: int):
    mask = (1 << digest_bits) - 1

    def rows(numbers: dict[bytes, int], held: dict[tuple, list]) -> Iterator[pa.RecordBatch]:
        terms = np.array([*numbers, None], dtype=object)[:-1]
        digests = np.fromiter((xxhash.xxh64_intdigest(t) & mask for t in numbers), np.uint64, len(numbers)).view(np.int64)
        told: dict[str, np.ndarray] = {}
        for (lang, source), per_doc in held.items():
            every = np.concatenate([np.zeros(0, np.int64), *(d[0] for d in per_doc)])
            once = np.concatenate([np.zeros(0, np.int64), *(d[1] for d in per_doc)])
            found, n = np.unique(every, return_counts=True)
            docs = np.unique(once, return_counts=True)[1]
            before = told.setdefault(lang, np.zeros(len(numbers), bool))
            first = ~before[found]
            before[found] = True
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * (len(found) + 1), pa.string()),
                    "source": pa.array([source] * (len(found) + 1), pa.string()),
                    "digest": pa.array([None, *digests[found].tolist()], pa.int64()),
                    "term": pa.array([None, *terms[found].tolist()], pa.binary()).cast(pa.string()),
                    "first": pa.array([False, *first.tolist()], pa.bool_()),
                    "n": pa.array([0, *n.tolist()], pa.int64()),
                    "docs": pa.array([0, *docs.tolist()], pa.int64()),
                }
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per language and source: each term's digest, text, occurrences and documents, and one row without a term.

        ``first`` marks one row of each language and term, enough to read the texts from.
        """
        numbers: dict[bytes, int] = {}
        held: dict[tuple, list] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary())):
                terms = text.as_py().lower().translate(_PLAIN).split()
                for t in set(terms).difference(numbers):
                    numbers[t] = len(numbers)
                every = np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms))
                held.setdefault((lang, source), []).append((every, np.unique(every)))
                size += len(terms) + 20
                if size > _HELD_TERMS:
                    yield from rows(numbers, held)
                    numbers, held, size = {}, {}, 0
        yield from rows(numbers, held)

    return count


def _kept_terms(counted: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """(lang, source, digest, part, n) of the kept terms, and (lang, digest, part, term).

    ``part`` is 0, or tells apart terms that share a digest.
    """
    sums = settled(counted.filter("digest is not null").groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    likely = settled(sums.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).select("lang", "digest"))
    known = hash_set(likely.select("digest"))

    @F.pandas_udf("boolean")
    def may_stay(digests: pd.Series) -> pd.Series:
        return pd.Series(known.holds(digests.to_numpy(np.int64)))

    texts = counted.filter("digest is not null").filter(may_stay("digest"))
    named = settled(
        texts.filter("first").groupBy("lang", "digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest")).join(likely, ["lang", "digest"])
    )
    shared = named.filter("least <> greatest").select("lang", "digest")
    single = named.filter("least = greatest").select("lang", "digest", F.lit(0).alias("part"), F.col("least").alias("term"))
    counts = sums.join(single.select("lang", "digest", "part"), ["lang", "digest"]).select("lang", "source", "digest", "part", "n")
    if shared.isEmpty():
        return counts, single
    split = settled(
        texts.join(shared, ["lang", "digest"]).groupBy("lang", "source", "digest", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    apart = split.groupBy("lang", "digest", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    apart = settled(apart.select("lang", "digest", F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term")).alias("part"), "term"))
    more = split.join(apart, ["lang", "digest", "term"]).select("lang", "source", "digest", "part", "n")
    return counts.unionByName(more), single.unionByName(apart)


def _share(n: str, total: str, terms: str) -> F.Column:
    """A term's smoothed share in billionths, rounded down, plus one."""
    return F.expr(f"1L + (({SCALE}BD * cast({n} + {SMOOTHING} as decimal(20))) div cast({total} + {SMOOTHING} * {terms} as decimal(20)))")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, place, sums) of the summed absolute differences between each source's shares and every other's."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in set(langs):
            rows = [k for k, x in enumerate(langs) if x == lang]
            absent = np.array(batch.column("absent")[rows[0]].as_py(), np.int64)
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            step = max(1, _MATRIX_CELLS // len(absent))
            for start in range(0, len(rows), step):
                some = rows[start : start + step]
                shares = np.tile(absent, (len(some), 1))
                for i, k in enumerate(some):
                    used = batch.column("used")[k].values
                    shares[i, used.field("place").to_numpy()] = used.field("share").to_numpy()
                for j in range(len(absent)):
                    total[j] += np.abs(shares - shares[:, j : j + 1]).sum(axis=0)
    for lang, total in sums.items():
        for start in range(0, len(total), 1000):
            part = total[start : start + 1000]
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(part)), "place": pa.array(range(start, start + len(part)), pa.int32()), "sums": pa.array(part.tolist(), pa.list_(pa.int64()))}
            )


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = 30,
    per_group: int = 50,
    digest_bits: int = 64,
) -> DataFrame:
    """What sets the sources of each language apart, by the terms that ``least_docs`` of its documents or more have.

    Terms are runs of letters: ASCII letters, lower-cased, and everything beyond ASCII.
    A term's share in a group is its smoothed part of all kept terms there, in billionths.
    Returns lang, source, part, item, value and rank:

    * part ``pair``: every other source of the language, with the summed absolute
      difference between all shares of the two;
    * part ``term``: the ``per_group`` terms whose share in the source exceeds that in the
      whole language most, with the excess.

    NULL texts, languages and sources count as empty ones.  Repeated rows count each time,
    and other columns are ignored.  A group without terms still has its pairs.  Equal values
    are ranked by item.  ``digest_bits`` shortens digests; results stay the same.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    texts = docs.select(blank(lang_col).alias("lang"), blank(source_col).alias("source"), blank(text_col).alias("text"))
    counted = stored(texts.mapInArrow(_count_terms(digest_bits), "lang string, source string, digest long, term string, first boolean, n long, docs long"))
    counts, names = _kept_terms(counted, least_docs)
    counts, names = settled(counts), settled(names)

    sizes = counted.filter("digest is null").select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left"
    )
    kept = names.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    by_lang = Window.partitionBy("lang")
    groups = settled(
        sizes.join(kept, "lang", "left").select(
            "lang",
            "source",
            F.coalesce("size", F.lit(0)).alias("size"),
            F.coalesce("terms", F.lit(0)).alias("terms"),
            (F.row_number().over(by_lang.orderBy("source")) - 1).alias("place"),
            F.sum(F.coalesce("size", F.lit(0))).over(by_lang).alias("lang_size"),
        )
    )
    some = F.col("terms") > 0
    absent = F.when(some, _share("0", "size", "greatest(terms, 1)")).otherwise(0)
    langs = settled(
        groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "source", absent.alias("absent")))).alias("sources"))
    )
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "digest", "part", "n", "terms", "lang_size", F.struct("place", _share("n", "size", "terms").alias("share")).alias("used")
    )
    terms = settled(
        settled(shares).groupBy("lang", "digest", "part").agg(
            F.sum("n").alias("n"), F.first("terms").alias("terms"), F.first("lang_size").alias("lang_size"), F.collect_list("used").alias("used")
        ).withColumn("expected", _share("n", "lang_size", "terms"))
    )

    apart = (
        terms.select("lang", "used").join(langs.select("lang", F.col("sources.absent").alias("absent")), "lang")
        .mapInArrow(_distances, "lang string, place int, sums array<long>")
        .select("lang", "place", F.posexplode("sums").alias("other", "value"))
        .groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    )
    pairs = (
        groups.select("lang", "source", "place").join(langs, "lang").select("lang", "source", "place", F.explode("sources").alias("o"))
        .filter(F.col("o.place") != F.col("place")).select("lang", "source", "place", F.col("o.place").alias("other"), F.col("o.source").alias("item"))
        .join(apart, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    excess = terms.select("lang", "digest", F.col("part").alias("same"), "expected", F.explode("used").alias("u")).select(
        "lang", "digest", "same", "u.place", (F.col("u.share") - F.col("expected")).alias("value")
    )
    leading = excess.filter("value > 0").withColumn("r", F.rank().over(Window.partitionBy("lang", "place").orderBy(F.desc("value")))).filter(F.col("r") <= per_group)
    telling = (
        leading.join(names.withColumnRenamed("part", "same"), ["lang", "digest", "same"]).join(groups.select("lang", "source", "place"), ["lang", "place"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    )
    ranked = pairs.unionByName(telling).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= per_group))
