"""License notices in documents, found by patience alignment with templates.

A stretch of a document is aligned with a template around words that occur once in
both: the longest run of them in the same order holds the two texts together, and the
gaps between are aligned in the same way.  The share of the template's words that find
a partner is its coverage.

Related licenses differ in a few words, such as a version number or "Lesser".  Those
stand in braces in the template and must all find their partner, side by side if they
are so in the template.  Where notices overlap, the one with most words found is reported.  Only the surroundings of a
template's rarest word in braces are aligned, so most documents cost one set comparison.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_COVERAGE = 0.8
MENTION = "-"
_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_VERSION = re.compile(r"^v(?=\d)|(?<=\d)(?:\.0)+$")


def load_templates(path: str | None = None) -> list[tuple[str, str]]:
    """(license, notice) pairs from a file of ``[license]`` lines with the notice under each; a license may have several.

    Words in braces decide: without them the notice is another license's.  A ``*`` in
    the name and the notice stands for each of the versions that follow the name.  The
    name ``-`` marks a passage that mentions licenses without granting one.
    """
    text = Path(path or Path(__file__).with_name("license_notices.txt")).read_text("utf-8")
    parts = re.split(r"^\[(.+)\]$", text, flags=re.M)[1:]
    found = []
    for title, notice in zip(parts[::2], parts[1::2]):
        name, *versions = title.split()
        found += [(name.replace("*", v), notice.strip().replace("*", v)) for v in versions or [""]]
    return found


def _plain(word: str) -> str:
    """The word in lower case, versions without their ``v`` and closing zeros: v2.0 is 2."""
    return _VERSION.sub("", word.lower()) if word[-1:].isdigit() else word.lower()


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of the words of ``b`` that find a partner in ``a``, both in order."""
    matched, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        anchors = _anchors(a, b, a0, a1, b0, b1)
        if anchors:
            matched += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


def _anchors(a: list[str], b: list[str], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """Places of the words that are unique in both stretches: the longest run of them that is in order in both."""

    def once(words: list[str], low: int, high: int) -> dict[str, int]:
        at: dict[str, int] = {}
        for k in range(low, high):
            at[words[k]] = -1 if words[k] in at else k
        return at

    in_b = once(b, b0, b1)
    pairs = [(i, in_b[w]) for w, i in once(a, a0, a1).items() if i >= 0 and in_b.get(w, -1) >= 0]
    ends: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        before.append(tops[pile - 1] if pile else -1)
        ends[pile:pile + 1] = [j]
        tops[pile:pile + 1] = [k]
    run, k = [], tops[-1] if tops else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


class Template:
    """A notice as plain words, with the places of those that decide."""

    def __init__(self, name: str, notice: str, least_coverage: float):
        self.name = name
        marked = [(m[2], bool(m[1])) for m in re.finditer(rf"(\{{?)({_WORD.pattern})", notice)]
        self.words = [_plain(w) for w, _ in marked]
        self.decisive = [k for k, (_, braced) in enumerate(marked) if braced]
        if not self.decisive:
            raise ValueError(f"the notice of {name!r} has no word in braces")
        self.joined = [k for k in self.decisive if k + 1 in self.decisive]
        self.required = frozenset(self.words[k] for k in self.decisive)
        self.kinds = frozenset(self.words)
        self.missing = math.floor(len(self.words) * (1 - least_coverage) + 1e-9)

    def align(self, words: list[str], low: int, high: int) -> list[int] | None:
        """Places of the template's words between ``low`` and ``high``, or None if too few or not those that decide are there."""
        low, high = max(0, low), min(len(words), high)
        window = words[low:high]
        if len(self.kinds.difference(window)) > self.missing:
            return None
        pairs = patience(window, self.words)
        partner = {j: i for i, j in pairs}
        if len(pairs) + self.missing < len(self.words) or not partner.keys() >= set(self.decisive):
            return None
        if any(partner[k + 1] != partner[k] + 1 for k in self.joined):
            return None
        return [low + i for i, _ in pairs]


class Scanner:
    """Finds notices in single texts.

    Besides the given notices, each license is known by its ``SPDX-License-Identifier``.
    """

    def __init__(self, templates: list[tuple[str, str]], least_coverage: float):
        tags = [(name, "{SPDX} {License} {Identifier} " + _WORD.sub(r"{\g<0>}", name)) for name in dict.fromkeys(n for n, _ in templates) if name != MENTION]
        self.templates = [Template(name, notice, least_coverage) for name, notice in [*templates, *tags]]

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of every notice in order, with offsets in characters; none overlap."""
        present = set(map(_plain, set(_WORD.findall(text.lower()))))
        likely = [t for t in self.templates if t.required <= present]
        if not likely:
            return []
        found = list(_WORD.finditer(text))
        words = [_plain(m.group()) for m in found]
        places: dict[str, list[int]] = defaultdict(list)
        for k, word in enumerate(words):
            places[word].append(k)
        hits = []
        for template in likely:
            hits += [(len(at), len(at) / len(template.words), at[0], at[-1], template.name) for at in self._places(template, words, places)]
        kept: list[tuple[int, int, str, float]] = []
        for _, covered, first, last, name in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:])):
            k = bisect_left(kept, (first,))
            if (k == 0 or kept[k - 1][1] < first) and (k == len(kept) or kept[k][0] > last):
                kept.insert(k, (first, last, name, covered))
        return [(name, covered, found[first].start(), found[last].end()) for first, last, name, covered in kept if name != MENTION]

    @staticmethod
    def _places(template: Template, words: list[str], places: dict[str, list[int]]) -> Iterator[list[int]]:
        """Every place where the template is found: as it stands first, then with up to half as many words between."""
        size, done = len(template.words), -1
        at = min(template.decisive, key=lambda k: len(places[template.words[k]]))
        for k in places.get(template.words[at], ()):
            if k <= done:
                continue
            start, slack = k - at, size // 2 + 1
            aligned = template.align(words, start, start + size) or template.align(words, start - slack, start + size + slack)
            if aligned:
                done = aligned[-1]
                yield aligned


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str]] | None = None,
    least_coverage: float = LEAST_COVERAGE,
) -> DataFrame:
    """One row per document: its id and ``licenses``, an array of (license, coverage, start, end).

    A license is listed once, with its best coverage.  NULL and empty texts, and those
    without a notice, have an empty array.
    """
    texts = templates or load_templates()
    found_type = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(texts, least_coverage)
        for batch in batches:
            out = []
            for text in batch.column("text"):
                best: dict[str, tuple] = {}
                for hit in scanner.scan(text.as_py() or ""):
                    if hit[0] not in best or hit[1] > best[hit[0]][1]:
                        best[hit[0]] = hit
                out.append([dict(zip(("license", "coverage", "start", "end"), h)) for h in sorted(best.values(), key=lambda h: (-h[1], h[2]))])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, found_type)], ["id", "licenses"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {id_type}, licenses array<struct<license string, coverage double, start int, end int>>"
    )
    return found.withColumnRenamed("id", id_col)
