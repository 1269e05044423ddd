"""Sanitising personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Other words may still reveal them: a word that the corpus hardly uses except next
to one address points at its owner.  So document co-occurrence is counted for
every found value and the words around it.  What a word leaves unknown about a value is

    -log2(both / (word + 1))

bits, where ``word`` counts the documents with the word and ``both`` those where it stands
next to the value; one more document is assumed to have the word.  This does not depend
on the size of the corpus.  A value that stands in more than a sixth of all documents, such as
the contact address of a large site, is hardly news: the share above that is added in bits, so
that ordinary words beside it stay.  Words that leave little more than a bit and a half are generalised, those that
leave less than half a bit are removed, wherever they occur.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import numbered, settled, stored, unused_name

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

CONTEXT_WORDS = 6
GENERALISE_BITS = 1.6
REMOVE_BITS = 0.5
COMMON_SHARE = 1 / 6
SPARE_DOCUMENTS = 10

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_SKETCH_BITS = 1 << 22


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that texts without one cost nothing."""
    free = 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        start = at
        while start > free:
            block = max(free, start - 64)
            run = _LOCAL.search(text, block, start).start()
            start = run
            if run > block:
                break
        if start < at:
            yield start, m.end()
            free = m.end()


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index into KINDS, end) of the personal data in a text, in that order; spans of one kind never overlap."""
    found = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m.group())) <= 19 and _passes_luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def _free_words(text: str, spans: list[tuple[int, int, int]]) -> list[re.Match]:
    """The words of a text that lie outside of all spans."""
    words, at = [], 0
    for m in _WORD.finditer(text):
        while at < len(spans) and spans[at][2] <= m.start():
            at += 1
        if not any(s < m.end() and m.start() < e for s, _, e in spans[at : at + len(KINDS)]):
            words.append(m)
    return words


def _context(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The words next to each span, outside of all spans, with the span they stand next to."""
    words = _free_words(text, spans)
    starts = [m.start() for m in words]
    near = []
    for k, (start, _, end) in enumerate(spans):
        i, j = bisect_left(starts, start), bisect_left(starts, end)
        near += [{"span": k, "word": w} for w in {m.group().lower() for m in words[max(0, i - CONTEXT_WORDS) : i] + words[j : j + CONTEXT_WORDS]}]
    return near


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    near_type = pa.list_(pa.struct([("span", pa.int32()), ("word", pa.string())]))
    for batch in batches:
        spans, near = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = personal_spans(text)
            spans.append([{"start": s, "kind": k, "end": e, "value": text[s:e]} for s, k, e in found])
            near.append(_context(text, found) if found else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(spans, spans_type), pa.array(near, near_type)], ["row", "spans", "near"]
        )


def _word_counter(sketch: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bits = np.frombuffer(sketch, dtype=np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column("text"):
                seen.update(set(map(str.lower, set(_WORD.findall(text.as_py() or "")))))
            words = list(seen)
            at = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), dtype=np.int64, count=len(words)) % _SKETCH_BITS
            kept = np.nonzero(bits[at >> 3] >> (at & 7) & 1)[0].tolist()
            if kept:
                yield pa.RecordBatch.from_pydict({"word": [words[k] for k in kept], "n": pa.array([seen[words[k]] for k in kept], pa.int64())})

    return count


def _sketch(words: DataFrame) -> bytes:
    """A bit set of fixed size (half a megabyte) that has every word's hash, to count few other words."""
    at = F.crc32(F.col("word").cast("binary")) % _SKETCH_BITS
    rows = (
        words.select(at.alias("at"))
        .groupBy((F.col("at") / 32).cast("int").alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 as int))")).alias("bits"))
        .collect()
    )
    out = np.zeros(_SKETCH_BITS // 32, dtype="<u4")
    for r in rows:
        out[r["block"]] = r["bits"]
    return out.tobytes()


def _common_values(found: DataFrame) -> DataFrame:
    """(kind, value, excess) of values in more than COMMON_SHARE of the documents, with how many times that share they have.

    SPARE_DOCUMENTS more are assumed to be without the value, so that small tables have no common ones by chance.
    """
    usual = COMMON_SHARE * (found.count() + SPARE_DOCUMENTS)
    values = F.array_distinct(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value"))))
    return found.select(F.inline(values)).groupBy("kind", "value").agg((F.count(F.lit(1)) / usual).alias("excess")).filter("excess > 1")


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(word, bits) for words that reveal a value they stand next to, with the least that they leave unknown of any.

    ``docs`` has the column ``text``; ``found`` is what :func:`find_personal_data` returns for it.
    """
    near = settled(_near(found).distinct())
    common = settled(_common_values(found))
    both = near.groupBy("kind", "value", "word").agg(F.count(F.lit(1)).alias("both")).join(common, ["kind", "value"], "left")
    most = both.groupBy("word").agg(F.max(F.col("both") / F.coalesce("excess", F.lit(1.0))).alias("both"))
    around = near.select("row", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("around"))
    left = lambda word_docs: -F.log2(F.col("both") / (F.col(word_docs) + 1))
    # Words next to many values are too common to reveal one; only the others are counted in all texts.
    rare = settled(most.join(around, "word").filter(left("around") <= GENERALISE_BITS).select("word", "both"))
    word_docs = docs.select("text").mapInArrow(_word_counter(_sketch(rare)), "word string, n long").groupBy("word").agg(F.sum("n").alias("word_docs"))
    return rare.join(word_docs, "word").select("word", left("word_docs").alias("bits")).filter(F.col("bits") <= GENERALISE_BITS)


def _word_finder(sketch: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bits = np.frombuffer(sketch, dtype=np.uint8)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(row, word, start, end) of the words in the sketch, outside of personal data."""
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            words = [set(map(str.lower, set(_WORD.findall(t)))) for t in texts]
            every = list(set().union(*words))
            at = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in every), dtype=np.int64, count=len(every)) % _SKETCH_BITS
            wanted = {every[k] for k in np.nonzero(bits[at >> 3] >> (at & 7) & 1)[0].tolist()}
            found = []
            for row, text, own in zip(batch.column("row").to_pylist(), texts, words):
                if not wanted.isdisjoint(own):
                    found += [(row, w, m.start(), m.end()) for m in _free_words(text, personal_spans(text)) if (w := m.group().lower()) in wanted]
            if found:
                row, word, start, end = zip(*found)
                yield pa.RecordBatch.from_pydict({"row": pa.array(row, pa.int64()), "word": word, "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})

    return find


def _near(found: DataFrame) -> DataFrame:
    one = found.select("row", "spans", F.explode("near").alias("n"))
    span = F.col("spans")[F.col("n.span")]
    return one.select("row", span["kind"].alias("kind"), span["value"].alias("value"), "n.word")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(row, spans, near) for every row of ``docs`` (row, text)."""
    return docs.select("row", "text").mapInArrow(
        _find,
        "row long, spans array<struct<start int, kind int, end int, value string>>, "
        "near array<struct<span int, word string>>",
    )


def privacy_spans(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(numbered documents, spans to change per row number).

    The second has one row per document: ``row``, ``spans`` (start, kind, end,
    value) of personal data and ``words`` (start, end, removed) of disclosing words,
    wherever in the corpus they stand.  NULL and empty texts have neither.
    """
    row = unused_name(docs, "row")
    rows = stored(numbered(docs, row))
    texts = rows.select(F.col(row).alias("row"), F.col(text_col).alias("text"))
    found = settled(find_personal_data(texts))
    telling = settled(disclosing_words(texts, found))
    places = texts.mapInArrow(_word_finder(_sketch(telling)), "row long, word string, start int, end int")
    words = settled(
        places.join(telling, "word").select("row", "start", "end", (F.col("bits") < REMOVE_BITS).alias("removed"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "removed"))).alias("words"))
    )
    none = F.array().cast("array<struct<start int, end int, removed boolean>>")
    return rows, found.select("row", "spans").join(words, "row", "left").select("row", "spans", F.coalesce("words", none).alias("words"))


def privacy_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts by kind, ``base_spans`` and ``spans``.

    Both are strings of ``kind:start:end``, by start and then kind, with offsets in
    characters; ``spans`` has the disclosing words too, as kind ``term``.
    """
    rows, marks = privacy_spans(docs.select(id_col, text_col), text_col)
    row = rows.columns[-1]
    kind = lambda k: F.element_at(F.array(*map(F.lit, (*KINDS, TERM))), k + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s["kind"]), s["start"], s["end"])), ",")
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    more = F.transform("words", lambda w: F.struct(w["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), w["end"].alias("end")))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    report = marks.select(F.col("row").alias(row), *counts, listed(base).alias("base_spans"), listed(F.array_sort(F.concat(base, more))).alias("spans"))
    return rows.select(row, F.col(id_col)).join(report, row).drop(row)


def rewrite(text: str, spans: list, words: list) -> str:
    """``text`` with personal data replaced by its kind, and disclosing words generalised or removed."""
    changes = [(s["start"], s["end"], f"[{KINDS[s['kind']].upper()}]") for s in spans]
    for w in words:
        general = "[NAME]" if text[w["start"]].isupper() else "[WORD]"
        changes.append((w["start"], w["end"], "" if w["removed"] else general))
    out, at = [], 0
    for start, end, new in sorted(changes, key=lambda c: (c[0], -c[1])):
        if start >= at:
            out += [text[at:start], new]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words taken out of their texts.

    All rows and columns stay, repeated rows too; NULL and empty texts are left as they are.
    """

    @F.pandas_udf("string")
    def rewritten(texts: pd.Series, spans: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else rewrite(t, s, w) for t, s, w in zip(texts, spans, words)], dtype=object)

    rows, marks = privacy_spans(docs, text_col)
    row = rows.columns[-1]
    to_do = unused_name(rows, f"{row}_marks")
    changes = marks.filter((F.size("spans") > 0) | (F.size("words") > 0)).select(F.col("row").alias(row), F.struct("spans", "words").alias(to_do))
    changed = rows.join(changes, row, "left").withColumn(text_col, rewritten(F.col(text_col), F.col(f"{to_do}.spans"), F.col(f"{to_do}.words")))
    return changed.select(docs.columns)
