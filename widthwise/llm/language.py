"""Language identification in two steps: family first, then the languages within it.

Telling Romance from Germanic text is easy, telling close relatives apart is not,
so each step has its own linear support vector machines, one for every pair of
families and one for every pair of languages inside a family.  They see hashed
letter bigrams and trigrams of the whole text.  The models are fitted on a sample of
bounded size; predicting is one pass over the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TRAINING_ROWS = 2000

# ISO 639-1 codes by language family; a language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "en de nl sv da no nb nn is af fy lb yi",
    "Romance": "fr es it pt ro ca gl oc",
    "Slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "Uralic": "fi et hu",
    "Turkic": "tr az kk uz ky tk",
    "Semitic": "ar he mt am",
    "Indo-Aryan": "hi ur bn mr gu pa ne si",
    "Celtic": "ga cy gd br",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_FEATURES = 4096
_BLOCK = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
_LOWER = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    """Whether a text has a character that Unicode calls a letter."""
    return any(m.group().isalpha() for m in _LETTER.finditer(text or ""))


def letter_profile(text: str | None) -> np.ndarray:
    """Hashed bigram and trigram frequencies of a whole text, square-rooted and of unit length."""
    data = _LOWER[np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), dtype=np.uint8)]
    counts = np.zeros(_FEATURES)
    for start in range(0, len(data) - 1, _BLOCK):
        b = data[start : start + _BLOCK + 2]
        two = (b[:-1] * 256 + b[1:])[:_BLOCK]
        three = b[:-2] * 65536 + b[1:-1] * 256 + b[2:]
        for codes, salt in ((two, 0x9E3779B1), (three, 0x85EBCA6B)):
            mixed = (codes + 1) * np.uint32(salt)
            counts += np.bincount((mixed >> 20).astype(np.int64), minlength=_FEATURES)
    root = np.sqrt(counts)
    return (root / max(np.linalg.norm(root), 1e-9)).astype(np.float32)


def fit_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights (the last is the intercept) of a linear support vector machine with squared hinge loss.

    Both classes weigh the same, whatever their sizes.  Fitted by accelerated gradient descent.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    each = cost * np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    step = 1 / (1 + 4 * (each[:, None] * x**2).sum())
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead * np.r_[np.ones(len(w) - 1), 0] - 2 * x.T @ (each * y * slack))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


class OneVersusOne:
    """Support vector machines for every pair of labels; the label with the most convincing margins wins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        fitted = []
        for i, j in self.pairs:
            both = np.isin(labels, [self.labels[i], self.labels[j]])
            fitted.append(fit_svm(rows[both], labels[both] == self.labels[i]))
        self.weights = np.array(fitted)

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """How well each label does against the others, from 0 to 1, per row."""
        if len(self.labels) == 1:
            return np.ones((len(rows), 1))
        wins = 1 / (1 + np.exp(-4 * (rows @ self.weights[:, :-1].T + self.weights[:, -1])))
        out = np.zeros((len(rows), len(self.labels)))
        for k, (i, j) in enumerate(self.pairs):
            out[:, i] += wins[:, k]
            out[:, j] += 1 - wins[:, k]
        return out / (len(self.labels) - 1)


class LanguageModel:
    """Family machines, and language machines for each family."""

    def __init__(self, rows: np.ndarray, langs: Iterable[str]):
        langs = np.array(list(langs), dtype=object)
        families = np.array([FAMILY_OF.get(x.lower(), x) for x in langs], dtype=object)
        self.families = OneVersusOne(rows, families)
        self.within = [OneVersusOne(rows[families == f], langs[families == f]) for f in self.families.labels]

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        shares = self.families.shares(rows)
        family = shares.argmax(axis=1)
        names, scores = np.full(len(rows), UNKNOWN, dtype=object), np.zeros(len(rows))
        for k, inner in enumerate(self.within):
            at = np.nonzero(family == k)[0]
            if len(at):
                own = inner.shares(rows[at])
                names[at] = np.array(inner.labels, dtype=object)[own.argmax(axis=1)]
                scores[at] = shares[at, k] * own.max(axis=1)
        return names.tolist(), scores


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """A model from about ``training_rows`` distinct texts in all, spread evenly over the languages; None if no row has a letter and a language.

    Which texts take part depends on a hash of them alone, and copies of a text count once.
    """

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(t).tobytes() if has_letter(t) else None for t in texts], dtype=object)

    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: max(1, r["texts"]) for r in known.groupBy("lang").agg(F.approx_count_distinct("mark", 0.02).alias("texts")).collect()}
    if not sizes:
        return None
    each = max(2, training_rows // len(sizes))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))))
    draw = F.shiftrightunsigned("mark", 11) / F.lit(float(1 << 53))
    drawn = known.filter(draw < share[F.col("lang")]).dropDuplicates(["lang", "mark"])
    rows = drawn.select("lang", profile("text").alias("profile")).filter("profile is not null").collect()
    if not rows:
        return None
    return LanguageModel(np.array([np.frombuffer(r["profile"], np.float32) for r in rows]), [r["lang"] for r in rows])


def language_column(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1); texts that are NULL or have no letter are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        usable = [k for k, t in enumerate(texts) if model and has_letter(t)]
        for start in range(0, len(usable), 1000):
            at = usable[start : start + 1000]
            names[at], scores[at] = model.predict(np.array([letter_profile(texts.iloc[k]) for k in at]))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return identify(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``docs``, learned from ``labelled`` only."""
    model = fit_languages(labelled, text_col, lang_col)
    return docs.select(F.col(id_col), language_column(F.col(text_col), model).alias("found_")).select(id_col, "found_.*")
