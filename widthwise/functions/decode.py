"""Native Spark expressions that decode fixed-width fields.

Every decoder is a built-in Column expression (substring, rtrim, regex test,
``try_cast``), so a whole layout decodes inside whole-stage code generation,
never raises on dirty input under ANSI mode, and never runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..layouts import DATE, DATE_SENTINEL, DECIMAL, DIGITS, FILLER, INT, TEXT, Field, Layout

_DIGITS_ONLY = "^[0-9]+$"
# Built decoder columns per (Spark context, field or layout, value column): building one
# costs a dozen calls into the JVM, and the same layouts are decoded again and again.
_COLUMN_CACHE: dict = {}
_EIGHT_DIGITS = r"^[0-9]{8}\z"
_BLOCK_CHARS = 48


def raw_slice(field: Field, value: str | Column = "value") -> Column:
    """The field's characters, counted in characters (not bytes)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.substring(col, field.start, field.length)


def decode_text(raw: Column) -> Column:
    """Trailing spaces removed, nothing else; a blank field is '' (never NULL)."""
    return F.rtrim(raw)


def decode_identifier(raw: Column) -> Column:
    """Digit identifiers are kept verbatim: leading zeros, spaces and signs stay."""
    return raw


def decode_date(raw: Column) -> Column:
    """``yyyyMMdd`` to a date; the all-nines sentinel and anything not a real date give NULL.

    Only eight digits pass the regex, and the cast takes only real calendar days; it
    needs no date parser and never raises under ANSI mode.
    """
    ok = raw.rlike(_EIGHT_DIGITS) & (raw != F.lit(DATE_SENTINEL))
    iso = F.concat_ws("-", F.substring(raw, 1, 4), F.substring(raw, 5, 2), F.substring(raw, 7, 2))
    return F.when(ok, iso).try_cast(T.DateType())


def _unsigned_digits(raw: Column) -> tuple[Column, Column]:
    trimmed = F.trim(raw)
    return trimmed, trimmed.rlike(_DIGITS_ONLY)


def decode_integer(raw: Column, signed: bool = False) -> Column:
    """Digits (spaces at either end ignored) to a 32-bit int; blank, non-digit or overflow give NULL."""
    sign, digits = _split_sign(raw, signed)
    trimmed, ok = _unsigned_digits(digits)
    value = F.when(ok, trimmed.try_cast(T.LongType()))
    value = _apply_sign(value, sign)
    return value.try_cast(T.IntegerType())


def decode_decimal(raw: Column, precision: int, scale: int, signed: bool = False) -> Column:
    """Digits with an implied point before the last ``scale`` digits, exact.

    The point is inserted into the text and the string cast once, so no value
    passes through a double.  Blank or non-digit fields give NULL.
    """
    sign, digits = _split_sign(raw, signed)
    trimmed, ok = _unsigned_digits(digits)
    padded = F.lpad(trimmed, precision, "0")
    if scale > 0:
        text = F.concat(F.substring(padded, 1, precision - scale), F.lit("."), F.substring(padded, precision - scale + 1, scale))
    else:
        text = padded
    dtype = T.DecimalType(precision, scale)
    value = F.when(ok & (F.length(trimmed) <= precision), text.try_cast(dtype))
    return _apply_sign(value, sign).cast(dtype)


def _split_sign(raw: Column, signed: bool) -> tuple[Column | None, Column]:
    if not signed:
        return None, raw
    return F.substring(raw, 1, 1), F.substring(raw, 2, 1 << 20)


def _apply_sign(value: Column, sign: Column | None) -> Column:
    """Only '-' negates; a space, '+', a letter or a digit is positive."""
    if sign is None:
        return value
    return F.when(sign == F.lit("-"), -value).otherwise(value)


def decode_raw(field: Field, raw: Column) -> Column:
    """Decode a field's already-cut characters."""
    if field.kind == TEXT:
        return decode_text(raw)
    if field.kind == DIGITS:
        return decode_identifier(raw)
    if field.kind == DATE:
        return decode_date(raw)
    if field.kind == INT:
        return decode_integer(raw, field.signed)
    if field.kind == DECIMAL:
        return decode_decimal(raw, field.precision, field.scale, field.signed)
    if field.kind == FILLER:
        raise ValueError(f"filler field {field.name} is not decoded")
    raise ValueError(f"unknown kind {field.kind}")


def decode_field(field: Field, value: str | Column = "value") -> Column:
    """One field decoded straight from the line (for filters and single lookups)."""
    if not isinstance(value, str):
        return decode_raw(field, raw_slice(field, value))
    key = _context_key() + ("field", field, value)
    col = _COLUMN_CACHE.get(key)
    if col is None:
        col = _COLUMN_CACHE[key] = decode_raw(field, raw_slice(field, value))
    return col


def typed_columns(layout: Layout, value: str | Column = "value") -> list[Column]:
    """One aliased decoder per non-filler field, in layout order."""
    return [decode_field(f, value).alias(f.name) for f in layout.columns]


def decode_columns(layout: Layout, names, value: str | Column = "value") -> list[Column]:
    """Decoders for a subset of fields, aliased by name."""
    return [decode_field(layout.field(n), value).alias(n) for n in names]


def _slice_name(field: Field) -> str:
    return f"__raw_{field.name}"


def _context_key() -> tuple:
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    return (id(sc), sc.applicationId if sc else None)


def _cut_and_decode(fields: tuple[Field, ...], value: str | Column) -> tuple[list[Column], list[Column], list[Column]]:
    """Columns that cut a line into blocks of neighbouring fields, these into fields, and that decode them."""
    blocks: list[list[Field]] = []
    for f in sorted(fields, key=lambda f: f.start):
        if not blocks or f.end - blocks[-1][0].start >= _BLOCK_CHARS:
            blocks.append([])
        blocks[-1].append(f)
    line = F.col(value) if isinstance(value, str) else value
    whole, cuts = [], {}
    for k, block in enumerate(blocks):
        start = block[0].start
        whole.append(F.substring(line, start, block[-1].end - start + 1).alias(f"__block_{k}"))
        for f in block:
            cuts[f] = F.substring(F.col(f"__block_{k}"), f.start - start + 1, f.length).alias(_slice_name(f))
    return whole, [cuts[f] for f in fields], [decode_raw(f, F.col(_slice_name(f))).alias(f.name) for f in fields]


def _cached_columns(layout: Layout, fields: tuple[Field, ...], value: str) -> tuple[list[Column], list[Column], list[Column]]:
    key = _context_key() + (layout.fields, fields, value)
    hit = _COLUMN_CACHE.get(key)
    if hit is None:
        hit = _COLUMN_CACHE[key] = _cut_and_decode(fields, value)
    return hit


def decode_frame(df: DataFrame, layout: Layout, value: str | Column = "value", keep=(), names=None) -> DataFrame:
    """Typed columns of ``layout`` (or the fields ``names``), plus ``keep`` columns, in three projections.

    Finding a place in a line means walking its characters up to there.  So the first
    projection cuts the line into short blocks, the second each block into fields, and the
    third decodes these; decoders read their slice several times.
    """
    fields = tuple(layout.field(n) for n in names) if names else tuple(layout.columns)
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    blocks, cuts, decodes = _cached_columns(layout, fields, value) if isinstance(value, str) else _cut_and_decode(fields, value)
    whole = df.select(*blocks, *keep_cols)
    kept = whole.columns[len(blocks):]
    return whole.select(*cuts, *kept).select(*decodes, *kept)
