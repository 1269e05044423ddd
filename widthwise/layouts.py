"""Record layouts for fixed-width extracts.

A layout names every field of a record by its 1-based start and width, in
position order, together with how the characters are decoded.  Layouts are
plain configuration: they are validated when built (no gap, overlap,
duplicate name or impossible decimal) and turn into Spark column
expressions in :mod:`widthwise.functions.decode`.

The compact spec form ``Name:width:kind`` lists fields from character 1 with
no gaps.  Kinds:

``t``       text, left-justified; trailing spaces removed
``d``       digit identifier, kept verbatim (leading zeros matter)
``D``       date ``yyyyMMdd``; ``99999999`` means open / none
``i``       unsigned integer
``nP,S``    unsigned decimal(P,S) with an implied point
``sP,S``    a sign character, then ``nP,S``; only ``-`` negates
``f``       filler: counted in the record length, dropped
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import SparkSession
from pyspark.sql import types as T

TEXT = "text"
DIGITS = "digits"
DATE = "date"
INT = "int"
DECIMAL = "decimal"
FILLER = "filler"

DATE_SENTINEL = "99999999"


@dataclass(frozen=True)
class Field:
    name: str
    start: int  # 1-based character position
    length: int  # characters, sign included
    kind: str
    precision: int = 0
    scale: int = 0
    signed: bool = False

    @property
    def end(self) -> int:
        return self.start + self.length - 1

    @property
    def is_filler(self) -> bool:
        return self.kind == FILLER

    @property
    def spark_type(self) -> T.DataType:
        if self.kind in (TEXT, DIGITS):
            return T.StringType()
        if self.kind == DATE:
            return T.DateType()
        if self.kind == INT:
            return T.IntegerType()
        if self.kind == DECIMAL:
            return T.DecimalType(self.precision, self.scale)
        raise ValueError(f"filler field {self.name} has no Spark type")

    @property
    def audit_kind(self) -> str | None:
        """'date', 'int' or 'decimal' for fields that can fail to decode."""
        return self.kind if self.kind in (DATE, INT, DECIMAL) else None


@dataclass(frozen=True)
class Layout:
    domain: str
    record_length: int
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    required_key: str | None = None
    tracked: tuple[str, ...] = ()
    rule: str = "LATEST"
    file: str | None = None
    extra: dict = dc_field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        validate(self)

    @property
    def table_name(self) -> str:
        return self.domain.lower()

    @property
    def columns(self) -> tuple[Field, ...]:
        """Non-filler fields in layout order: the typed row."""
        return tuple(f for f in self.fields if not f.is_filler)

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.columns])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.domain} has no field {name}")

    def with_fields(self, spec: str, domain: str | None = None) -> "Layout":
        """The same record type under another field list (for example an older layout)."""
        return Layout(
            domain=domain or self.domain,
            record_length=self.record_length,
            fields=parse_spec(spec),
            key=self.key,
            required_key=self.required_key,
            tracked=self.tracked,
            rule=self.rule,
            file=self.file,
        )


def _parse_kind(token: str, width: int, name: str) -> tuple[str, int, int, bool]:
    if token == "t":
        return TEXT, 0, 0, False
    if token == "d":
        return DIGITS, 0, 0, False
    if token == "D":
        if width != 8:
            raise ValueError(f"date field {name} must be 8 wide, not {width}")
        return DATE, 0, 0, False
    if token == "i":
        return INT, 0, 0, False
    if token == "f":
        return FILLER, 0, 0, False
    if token[0] in "ns" and "," in token:
        p, s = (int(x) for x in token[1:].split(","))
        return DECIMAL, p, s, token[0] == "s"
    raise ValueError(f"unknown field kind {token!r} for {name}")


def parse_spec(spec: str) -> tuple[Field, ...]:
    """Parse ``Name:width:kind`` tokens, placed one after another from character 1."""
    fields = []
    pos = 1
    for token in spec.split():
        name, width, kind = token.split(":", 2)
        width = int(width)
        k, p, s, signed = _parse_kind(kind, width, name)
        fields.append(Field(name, pos, width, k, p, s, signed))
        pos += width
    return tuple(fields)


def validate(layout: Layout) -> None:
    """Reject layouts that would silently corrupt decoding."""
    names = [f.name for f in layout.fields if not f.is_filler]
    lowered = [n.lower() for n in names]
    dupes = sorted({n for n in lowered if lowered.count(n) > 1})
    if dupes:
        raise ValueError(f"{layout.domain}: duplicate field names {dupes}")
    pos = 1
    for f in sorted(layout.fields, key=lambda f: f.start):
        if f.length <= 0:
            raise ValueError(f"{layout.domain}.{f.name}: width must be positive")
        if f.start != pos:
            what = "gap" if f.start > pos else "overlap"
            raise ValueError(f"{layout.domain}.{f.name}: {what} at character {min(pos, f.start)}")
        if f.kind == DECIMAL:
            if not 0 <= f.scale <= f.precision or f.precision > 38 or f.precision == 0:
                raise ValueError(f"{layout.domain}.{f.name}: bad decimal({f.precision},{f.scale})")
            if f.length != f.precision + (1 if f.signed else 0):
                raise ValueError(
                    f"{layout.domain}.{f.name}: width {f.length} does not hold decimal({f.precision},{f.scale})"
                    + (" plus its sign" if f.signed else "")
                )
        pos = f.end + 1
    if pos - 1 != layout.record_length:
        raise ValueError(f"{layout.domain}: fields cover {pos - 1} characters, record length is {layout.record_length}")
    for k in layout.key + layout.tracked + ((layout.required_key,) if layout.required_key else ()):
        if k not in names:
            raise ValueError(f"{layout.domain}: key or tracked column {k} is not a field")


def _kind_of(field: dict) -> tuple[str, int, int]:
    """Field kind, precision and scale that a catalog field's column type asks for."""
    if field.get("is_filler"):
        return FILLER, 0, 0
    if field["kind"] == "X":
        return TEXT, 0, 0
    column = T.DataType.fromDDL(field["spark_type"])
    if isinstance(column, T.DecimalType):
        return DECIMAL, column.precision, column.scale
    kinds = {T.StringType(): DIGITS, T.DateType(): DATE, T.IntegerType(): INT}
    if column not in kinds:
        raise ValueError(f"{field['name']}: a numeric field cannot become {column.simpleString()}")
    return kinds[column], 0, 0


def from_catalog_entry(domain: str, entry: dict) -> Layout:
    """Build a layout from a JSON catalog entry ``{file, record_length, fields: [...], key: [...], tracked: [...]}``.

    Each field holds ``name, start, length, kind ('X' or '9'), signed, spark_type,
    is_filler``.  ``key`` and ``tracked`` are optional; curation needs a key, and keeps
    a history if there are tracked columns, or the latest state if not.
    """
    fields = tuple(
        Field(f["name"], int(f["start"]), int(f["length"]), *_kind_of(f), bool(f.get("signed", False))) for f in entry["fields"]
    )
    key, tracked = tuple(entry.get("key", ())), tuple(entry.get("tracked", ()))
    return Layout(
        domain=domain.upper(),
        record_length=int(entry["record_length"]),
        fields=fields,
        file=entry.get("file"),
        key=key,
        tracked=tracked,
        required_key=key[-1] if key else None,
        rule="SCD2" if tracked else "LATEST_COMPOSITE" if len(key) > 1 else "LATEST",
    )


def to_catalog_entry(layout: Layout) -> dict:
    """The catalog entry that :func:`from_catalog_entry` reads back as the same fields and keys."""
    fields = [
        {
            "name": f.name,
            "start": f.start,
            "length": f.length,
            "kind": "X" if f.kind in (TEXT, FILLER) else "9",
            "signed": f.signed,
            "spark_type": "string" if f.is_filler else f.spark_type.simpleString(),
            "is_filler": f.is_filler,
        }
        for f in layout.fields
    ]
    return {"file": layout.file, "record_length": layout.record_length, "fields": fields, "key": layout.key, "tracked": layout.tracked}


def write_catalog(spark: SparkSession, path: str, layouts: Iterable[Layout]) -> None:
    """Write a layout catalog (a small JSON document) to any file system that Spark writes to."""
    text = json.dumps({lay.domain: to_catalog_entry(lay) for lay in layouts})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def load_catalog(spark: SparkSession, path: str) -> dict[str, Layout]:
    """Read a layout catalog (a small JSON document) from any file system that Spark reads."""
    raw = json.loads(spark.read.text(path, wholetext=True).first()[0])
    return {d.upper(): from_catalog_entry(d, e) for d, e in raw.items()}


@dataclass(frozen=True)
class DatedLayout:
    """A layout and the first and last day of the files written under it (None: no bound)."""

    layout: Layout
    valid_from: dt.date | None = None
    valid_to: dt.date | None = None


def write_dated_catalog(spark: SparkSession, path: str, versions: Iterable[DatedLayout]) -> None:
    """Write a layout catalog in which a record type has a list of layouts with validity dates."""
    entries: dict[str, list[dict]] = {}
    for v in versions:
        days = {name: day and day.isoformat() for name, day in (("valid_from", v.valid_from), ("valid_to", v.valid_to))}
        entries.setdefault(v.layout.domain, []).append(to_catalog_entry(v.layout) | days)
    spark.createDataFrame([(json.dumps(entries),)], "value string").coalesce(1).write.text(path)


def load_dated_catalog(spark: SparkSession, path: str) -> dict[str, tuple[DatedLayout, ...]]:
    """Read a layout catalog with or without validity dates: each record type's layouts, oldest first.

    Layouts of one type whose dates overlap are refused.
    """
    day = lambda text: dt.date.fromisoformat(text) if text else None
    found = {}
    for domain, entries in json.loads(spark.read.text(path, wholetext=True).first()[0]).items():
        versions = [
            DatedLayout(from_catalog_entry(domain, e), day(e.get("valid_from")), day(e.get("valid_to")))
            for e in (entries if isinstance(entries, list) else [entries])
        ]
        versions.sort(key=lambda v: v.valid_from or dt.date.min)
        for older, newer in zip(versions, versions[1:]):
            if (older.valid_to or dt.date.max) >= (newer.valid_from or dt.date.min):
                raise ValueError(f"{domain}: two layouts are valid on {newer.valid_from or older.valid_to}")
        found[domain.upper()] = tuple(versions)
    return found
