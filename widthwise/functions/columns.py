"""Small column helpers shared by loads, curation and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layouts import Layout
from .decode import decode_field

FILE_NAME_PATTERN = r"_([0-9]{8})_(S[0-9]{3})\.TXT$"


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def file_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)


def name_date(path: str | Column) -> Column:
    """The ``yyyymmdd`` date in a landed file name ``..._<yyyymmdd>_S<nnn>.TXT``; NULL if absent."""
    col = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(col, FILE_NAME_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def sender(path: str | Column) -> Column:
    col = F.col(path) if isinstance(path, str) else path
    s = F.regexp_extract(col, FILE_NAME_PATTERN, 2)
    return F.when(s != "", s)


def is_blank(col: Column) -> Column:
    """True for NULL or all-space text."""
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def required_key_blank(layout: Layout, value: str | Column = "value") -> Column:
    """Whether a valid line's required key decodes to '' or NULL."""
    return is_blank(decode_field(layout.field(layout.required_key), value))


def version_order(layout: Layout, value: str = "value") -> Column:
    """The ordering that picks a key's latest version.

    Landing time of the file first, then the decoded ``Last_Update_Date`` (NULL
    lowest), then the file path, then the line itself, so every tie is broken
    deterministically.  Struct comparison in Spark orders fields left to right
    with NULL lowest.  A layout without that date is ordered by the rest.
    """
    has_date = "Last_Update_Date" in layout.column_names
    updated = decode_field(layout.field("Last_Update_Date"), value) if has_date else F.lit(None).cast("date")
    return F.struct(
        F.col("file_modification_time").alias("fmt"),
        updated.alias("lud"),
        F.col("source_file").alias("src"),
        F.col(value).alias("value"),
    )


def null_safe_differs(left: Column, right: Column) -> Column:
    """NULL equals NULL; NULL against a value is a difference."""
    return ~left.eqNullSafe(right)


def refuse_blank_keys(df, key: str):
    """Return ``df`` unchanged if no row has a blank or NULL ``key``; otherwise raise.

    The strict counterpart of quarantining: use it where one bad row must stop a write.
    """
    if df.filter(is_blank(F.col(key))).limit(1).count() > 0:
        raise ValueError(f"rows with a blank {key} cannot be written")
    return df
