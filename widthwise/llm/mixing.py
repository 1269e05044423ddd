"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking scales the cells'
token weights until their sums by source, by language and by topic all match the
targets; each document is then sampled with a probability in proportion to its cell's
weight, such that the sample has the wanted share of all tokens at any corpus size.
Every source, language and topic has its own target, however small it is.  Only cells
that have documents are kept, so their table grows with the sources, not with the corpus.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import settled, unused_name

TOPICS = 4
TOPIC_ROUNDS = 5
TEMPER = 0.8
KEPT_SHARE = 0.5
OTHER = "(other)"

_BUCKETS = 128
_WORD = re.compile(r"[^\W\d_]+")
_ROUNDS = 200
_REMEMBERED_WORDS = 500_000


def word_profiles(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word frequencies of unit length, and the word count, of each text."""
    bucket: dict[str, int] = {}
    rows, counts = [], []
    for text in texts:
        words = _WORD.findall((text or "").lower())
        for w in set(words).difference(bucket):
            bucket[w] = zlib.crc32(w.encode("utf-8", "replace")) % _BUCKETS
        profile = np.sqrt(np.bincount(np.fromiter(map(bucket.__getitem__, words), np.int64, len(words)), minlength=_BUCKETS))
        rows.append((profile / max(np.linalg.norm(profile), 1e-9)).astype(np.float32))
        counts.append(len(words))
        if len(bucket) > _REMEMBERED_WORDS:
            bucket.clear()
    return np.array(rows, np.float32).reshape(-1, _BUCKETS), np.array(counts, np.int64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _topic_sums(centres: dict[str, np.ndarray]):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(lang, topic, sums) of the profiles nearest to each centre, their number last."""
        sums = {lang: np.zeros((len(c), _BUCKETS + 1)) for lang, c in centres.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            rows = np.array([np.frombuffer(p.as_buffer(), np.uint8) for p in batch.column("profile")], np.float32).reshape(-1, _BUCKETS)
            for lang in set(langs.tolist()):
                own = rows[langs == lang]
                np.add.at(sums[lang], np.argmax(own @ centres[lang].T, axis=1), np.hstack([own, np.ones((len(own), 1))]))
        found = [(lang, k, row) for lang, rows in sums.items() for k, row in enumerate(rows.tolist()) if row[-1]]
        if found:
            lang, topic, values = zip(*found)
            yield pa.RecordBatch.from_pydict({"lang": lang, "topic": pa.array(topic, pa.int32()), "sums": pa.array(values, pa.list_(pa.float64()))})

    return add


def fit_topics(docs: DataFrame, topics: int = TOPICS, rounds: int = TOPIC_ROUNDS) -> dict[str, np.ndarray]:
    """Topic centres of each language, fitted on all rows of ``docs`` (id, text, lang) by spherical k-means.

    Every round is one aggregation; only the centres, ``topics`` for each language, reach
    the driver.  Words hardly overlap between languages, so topics are found inside each
    one: topic 0 is every language's most common topic, and so on.
    """

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in np.round(255 * word_profiles(texts)[0]).astype(np.uint8)], dtype=object)

    order = F.xxhash64("id", "text")
    profiles = settled(docs.select(F.coalesce("lang", F.lit(OTHER)).alias("lang"), order.alias("order"), profile("text").alias("profile")))
    first = profiles.groupBy("lang", F.pmod("order", F.lit(topics)).alias("part")).agg(F.min_by("profile", "order").alias("profile")).orderBy("lang", "part").collect()
    centres: dict[str, list | np.ndarray] = {OTHER: [np.zeros(_BUCKETS)]}
    for lang, own in itertools.groupby(first, key=lambda r: r["lang"]):
        centres[lang] = [np.frombuffer(r["profile"], np.uint8) for r in own]
    centres = {lang: _unit(np.array(c, np.float64)).astype(np.float32) for lang, c in centres.items()}
    for _ in range(rounds if first else 0):
        sums = profiles.select("lang", "profile").mapInArrow(_topic_sums(centres), "lang string, topic int, sums array<double>")
        total = sums.select("lang", "topic", F.posexplode("sums").alias("at", "value")).groupBy("lang", "topic", "at").agg(F.sum("value").alias("value")).toPandas()
        for lang, own in total.groupby("lang"):
            table = own.pivot(index="topic", columns="at", values="value").to_numpy()
            ranked = table[np.argsort(-table[:, -1], kind="stable")]
            centres[lang] = _unit(ranked[:, :-1]).astype(np.float32)
    return centres


def tempered(tokens: dict[str, float], power: float = TEMPER) -> dict[str, float]:
    """Target shares that are closer together than the given amounts: each amount to ``power``, in proportion."""
    scaled = {k: v**power for k, v in tokens.items() if v > 0}
    return {k: v / sum(scaled.values()) for k, v in scaled.items()}


def rake(tokens: np.ndarray, targets: list[np.ndarray], places: np.ndarray | None = None) -> np.ndarray:
    """Weights by which ``tokens`` must be scaled for its marginals to match the targets.

    ``tokens`` has one axis per marginal; or it is flat, and ``places`` has for each
    marginal the value's number of every cell.  Targets are shares; those of values
    without tokens are spread over the others.
    """
    cells = tokens.ravel()
    places = np.indices(tokens.shape).reshape(tokens.ndim, -1) if places is None else places
    fitted = cells / max(cells.sum(), 1e-300)
    for _ in range(_ROUNDS):
        worst = 0.0
        for place, target in zip(places, targets):
            now = np.bincount(place, weights=fitted, minlength=len(target))
            wanted = np.where(now > 0, target, 0)
            factor = np.divide(wanted / max(wanted.sum(), 1e-300), now, out=np.ones(len(now)), where=now > 0)
            worst = max(worst, np.abs(factor - 1).max(initial=0))
            fitted = fitted * factor[place]
        if worst < 1e-9:
            break
    return np.divide(fitted * cells.sum(), cells, out=np.zeros_like(fitted), where=cells > 0).reshape(tokens.shape)


def probabilities(weights: np.ndarray, tokens: np.ndarray, share: float) -> np.ndarray:
    """Chances in proportion to ``weights``, at most 1, that keep ``share`` of all ``tokens``; what the bound takes goes to the others."""
    chance = np.zeros(len(weights))
    free = weights > 0
    while free.any():
        left = share * tokens.sum() - tokens[chance >= 1].sum()
        chance[free] = weights[free] * max(left, 0) / max((tokens * weights)[free].sum(), 1e-300)
        full = free & (chance >= 1)
        if not full.any():
            break
        chance[full] = 1.0
        free &= ~full
    return chance


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    targets: dict[str, dict[str, float]] | None = None,
    seed: int = 42,
    kept_share: float = KEPT_SHARE,
    keep: list[str] | None = None,
) -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of the mixing decision, and that column's name.

    ``keep`` names the columns to return if the others are not needed (source and
    language are); these narrow rows are stored, and each text is read once.

    The struct has ``topic``, ``n_tokens`` (words), ``weight`` (its cell's raked
    weight), ``probability`` and ``selected``.  The sample has about ``kept_share`` of all
    words.  Cells that would need their documents more than once give all they have, and
    the others make up for it.  ``targets`` may give shares for ``source``, ``lang`` and
    ``topic``; without them the corpus's own shares are tempered.  NULL sources and
    languages count as other ones.  Rows with equal id and text are decided alike.
    """
    centres = fit_topics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))

    @F.pandas_udf("topic string, n_tokens long")
    def described(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        profiles, counts = word_profiles(texts)
        topic = np.zeros(len(texts), dtype=int)
        own = langs.fillna(OTHER).to_numpy(dtype=object)
        for lang in set(own):
            topic[own == lang] = np.argmax(profiles[own == lang] @ centres[lang].T, axis=1)
        return pd.DataFrame({"topic": topic.astype(str), "n_tokens": counts})

    about = unused_name(docs, "about")
    drawn, cell, planned = (unused_name(docs, f"{about}_{part}") for part in ("draw", "cell", "plan"))
    rows = docs.select(
        *(keep or docs.columns),
        described(F.col(text_col), F.col(lang_col)).alias(about),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) / F.lit(float(1 << 53))).alias(drawn),
    )
    if keep:
        rows = settled(rows)
    sums = (
        rows.groupBy(F.col(source_col).alias("source"), F.col(lang_col).alias("lang"), F.col(f"{about}.topic").alias("topic"))
        .agg(F.sum(f"{about}.n_tokens").alias("tokens"))
    )
    named = {dim: sorted(set(aims) - {OTHER}) for dim, aims in (targets or {}).items()}

    def folded(dim: str, column: Column) -> Column:
        known = F.when(column.isin(named[dim]), column) if dim in named else column.cast("string")
        return F.coalesce(known, F.lit(OTHER))

    cells = sums.groupBy(
        folded("source", F.col("source")).alias("source"), folded("lang", F.col("lang")).alias("lang"), folded("topic", F.col("topic")).alias("topic")
    ).agg(F.sum("tokens").alias("tokens")).toPandas()

    dims = ("source", "lang", "topic")
    tokens = cells["tokens"].to_numpy(dtype=float)
    places, aims = [], []
    for d in dims:
        place, values = pd.factorize(cells[d], sort=True)
        share = (targets or {}).get(d) or tempered(dict(zip(values, np.bincount(place, weights=tokens, minlength=len(values)))))
        places.append(place)
        aims.append(np.array([share.get(v, 0.0) for v in values]))
    weights = rake(tokens, aims, np.array(places))
    chances = probabilities(weights, tokens, kept_share)
    listed = [(*cell, float(w), float(p)) for cell, w, p in zip(cells[list(dims)].itertuples(index=False, name=None), weights, chances)]
    plan = docs.sparkSession.createDataFrame(listed, "source string, lang string, topic string, weight double, probability double").select(
        F.struct("source", "lang", "topic").alias(cell), F.struct("weight", "probability").alias(planned)
    )
    key = F.struct(folded("source", F.col(source_col)).alias("source"), folded("lang", F.col(lang_col)).alias("lang"), folded("topic", F.col(f"{about}.topic")).alias("topic"))
    chosen = rows.withColumn(cell, key).join(F.broadcast(plan), cell, "left")
    probability = F.coalesce(F.col(f"{planned}.probability"), F.lit(0.0))
    decision = F.struct(
        F.col(f"{about}.topic").alias("topic"),
        F.col(f"{about}.n_tokens").alias("n_tokens"),
        F.coalesce(F.col(f"{planned}.weight"), F.lit(0.0)).alias("weight"),
        probability.alias("probability"),
        (F.col(drawn) < probability).alias("selected"),
    )
    return chosen.select(*(keep or docs.columns), decision.alias(about)), about


def mixing_report(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", lang_col: str = "lang", **options) -> DataFrame:
    """One row per document: id, source, language and the mixing decision's columns."""
    rows, about = mixed(docs, id_col=id_col, source_col=source_col, lang_col=lang_col, keep=[id_col, source_col, lang_col], **options)
    return rows.select(id_col, source_col, lang_col, f"{about}.*")


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mixture selects, with their columns unchanged."""
    rows, about = mixed(docs, **options)
    return rows.filter(F.col(f"{about}.selected")).select(docs.columns)
