"""Curated rows written back as fixed-width extract files, for systems that read that format."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domains import DOMAINS, SCD2
from ..layouts import DATE, DATE_SENTINEL, DECIMAL, INT, Field, Layout
from ..tables import Workspace
from .curation import CuratedTables, curated


def encode_field(field: Field) -> Column:
    """A decoded column as the characters of its field: decoding them gives the same value.

    Unknown dates are written as the open date, unknown numbers as spaces.
    """
    if field.is_filler:
        return F.lit(" " * field.length)
    value = F.col(field.name)
    if field.kind == DATE:
        return F.coalesce(F.replace(value.cast("string"), F.lit("-"), F.lit("")), F.lit(DATE_SENTINEL))
    if field.kind not in (INT, DECIMAL):
        return F.rpad(F.coalesce(value, F.lit("")), field.length, " ")
    digits = F.ltrim(F.replace(F.abs(value).cast("string"), F.lit("."), F.lit("")), F.lit("0"))
    number = F.lpad(digits, field.length - field.signed, "0")
    if field.signed:
        number = F.concat(F.when(value < 0, "-").otherwise("+"), number)
    return F.coalesce(number, F.lit(" " * field.length))


def encode_lines(rows: DataFrame, layout: Layout) -> DataFrame:
    """Typed rows as lines of exactly the record length."""
    return rows.select(F.concat(*[encode_field(f) for f in layout.fields]).alias("value"))


def export_extracts(spark: SparkSession, lines_dir: str | CuratedTables, root: str, parallel_types: int = 9) -> DataFrame:
    """Write a folder of CRLF-ended lines per record type under ``root``; returns the lines as written.

    Record types are independent, so their jobs are submitted together.
    """

    def export(lay: Layout) -> DataFrame:
        rows = curated(spark, lines_dir, lay.domain)
        if lay.rule == SCD2:
            rows = rows.filter("is_current")
        folder = f"{root.rstrip('/')}/{lay.table_name}"
        encode_lines(rows, lay).write.option("lineSep", "\r\n").text(folder)
        return spark.read.option("lineSep", "\r\n").text(folder).select(F.lit(lay.domain).alias("domain"), "value")

    with ThreadPoolExecutor(max_workers=parallel_types) as pool:
        return reduce(DataFrame.unionByName, pool.map(export, DOMAINS.values()))


def export_curated_extracts(spark: SparkSession, lines_dir: str | CuratedTables) -> DataFrame:
    """Current curated records of every type as extract lines, written to the working folder."""
    return export_extracts(spark, lines_dir, Workspace(spark).path("extracts"))
