"""Batch loads: landed extract files to typed tables, with rejects quarantined.

A load reads a landing folder of text files, keeps lines of the exact record
length, decodes them under the layout with one projection, writes the typed
table (overwrite by default, or append for periodic drops) and appends every
wrong-length line unchanged, with its length, to ``<table>_rejects``.

Counts are measured while writing (``Observation``), so a load scans its input
twice (once per output table) and never a third time to report.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domains import resolve
from ..functions.columns import name_date, utc_date
from ..layouts import DatedLayout, Layout
from ..operators.framing import fixed_width_scan
from ..sources.landing import read_landed_text
from ..tables import Workspace, align_to, append_if_any, write_table

REPORTED_REJECT_CAP = 1000

LOAD_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("loaded_rows", T.LongType(), False),
        T.StructField("rejected_rows", T.LongType(), False),
        T.StructField("reported_rejects", T.LongType(), False),
    ]
)


@dataclass
class LoadResult:
    domain: str
    table_name: str
    table: str
    rejects_table: str
    loaded_rows: int
    rejected_rows: int

    @property
    def reported_rejects(self) -> int:
        """Rejects as reported in a warning: capped, while every reject is still stored."""
        return min(self.rejected_rows, REPORTED_REJECT_CAP)

    def as_row(self) -> tuple:
        return (self.domain, self.table_name, self.loaded_rows, self.rejected_rows, self.reported_rejects)


def load_lines(
    lines: DataFrame,
    layout: Layout,
    ws: Workspace,
    write_mode: str = "overwrite",
    table_name: str | None = None,
) -> LoadResult:
    """Frame, decode and write one record type's lines; quarantine the rest."""
    name = table_name or layout.table_name
    typed, rejects = fixed_width_scan(lines, layout)
    reject_rows = rejects.select("value", F.col("raw_length").cast("int").alias("_raw_length"))
    rejects_table = ws.table(f"{name}_rejects")
    n_rejects = append_if_any(reject_rows, rejects_table, ws.table_path(f"{name}_rejects"))
    obs = Observation()
    table = ws.table(name)
    write_table(typed, table, ws.table_path(name), mode=write_mode, observation=obs)
    return LoadResult(layout.domain, name, table, rejects_table, int(obs.get.get("rows", 0)), n_rejects)


def dated_scan(lines: DataFrame, versions: tuple[DatedLayout, ...]) -> tuple[DataFrame, DataFrame]:
    """(typed rows with ``source_file``, rejects) of lines whose files were written under several layouts.

    The date in a file's name picks its layout.  Typed rows have the columns of the last
    layout; those that an older one lacks are NULL.  Lines without their own layout's
    record length are rejects, as are all lines of a file that no layout is valid for.
    """
    newest = versions[-1].layout
    schema = T.StructType([*newest.schema.fields, T.StructField("source_file", T.StringType())])
    date, length = name_date("source_file"), F.lit(None).cast("int")
    typed = None
    for v in versions:
        own = date.isNotNull()
        if v.valid_from:
            own &= date >= F.lit(v.valid_from)
        if v.valid_to:
            own &= date <= F.lit(v.valid_to)
        length = F.when(own, F.lit(v.layout.record_length)).otherwise(length)
        rows = align_to(fixed_width_scan(lines.filter(own), v.layout, keep=["source_file"])[0], schema)
        typed = rows if typed is None else typed.unionByName(rows)
    return typed, lines.filter(~F.length("value").eqNullSafe(length))


def load_dated_lines(lines: DataFrame, versions: tuple[DatedLayout, ...], ws: Workspace, write_mode: str = "overwrite", table_name: str | None = None) -> LoadResult:
    """Like :func:`load_lines`, for files written under several layouts."""
    layout = versions[-1].layout
    name = table_name or layout.table_name
    typed, rejects = dated_scan(lines, versions)
    rejects_table = ws.table(f"{name}_rejects")
    n_rejects = append_if_any(rejects.select("value", F.length("value").alias("_raw_length")), rejects_table, ws.table_path(f"{name}_rejects"))
    obs = Observation()
    write_table(typed, ws.table(name), ws.table_path(name), mode=write_mode, observation=obs)
    return LoadResult(layout.domain, name, ws.table(name), rejects_table, int(obs.get.get("rows", 0)), n_rejects)


def load_landing_folder(
    spark: SparkSession, layout: Layout, landing_dir: str, ws: Workspace, write_mode: str = "overwrite", table_name: str | None = None
) -> LoadResult:
    """Load every text file under ``landing_dir`` as one record type."""
    return load_lines(read_landed_text(spark, landing_dir), layout, ws, write_mode, table_name)


def load_all_domains(
    spark: SparkSession,
    landing_root: str,
    ws: Workspace,
    domain: str = "ALL",
    write_mode: str = "overwrite",
    folders: dict | None = None,
    parallel_types: int = 9,
) -> DataFrame:
    """Load one record type (named in any case) or ``ALL`` of them from ``<landing_root>/<folder>``.

    An unknown name raises ``KeyError`` before anything is written.  Returns one
    summary row per record type loaded.
    """
    layouts = resolve(domain)
    folders = folders or {}

    def load(lay: Layout) -> LoadResult:
        return load_landing_folder(spark, lay, f"{landing_root.rstrip('/')}/{folders.get(lay.domain, lay.table_name)}", ws, write_mode)

    # Record types are independent: their jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_types, len(layouts)))) as pool:
        results = list(pool.map(load, layouts))
    return spark.createDataFrame([r.as_row() for r in results], LOAD_SUMMARY_SCHEMA)


APPEND_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("load_order", T.IntegerType(), False),
        T.StructField("appended_rows", T.LongType(), False),
        T.StructField("rejected_rows", T.LongType(), False),
        T.StructField("table_rows_after", T.LongType(), False),
    ]
)


def landed_files(spark: SparkSession, landing_dir: str) -> list[tuple[str, object]]:
    """(path, landing time) of every file in a landing folder, in landing order.

    Only file metadata is listed (one row per file); no line reaches the driver.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "modificationTime")
        .orderBy("modificationTime", "path")
        .collect()
    )
    return [(r["path"], r["modificationTime"]) for r in files]


def landed_files_by_day(spark: SparkSession, landing_dir: str) -> list[tuple[str, dt.date]]:
    """(path, UTC landing day) of every file in a landing folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
    return [(r[0], r[1]) for r in files.select("path", utc_date("modificationTime")).collect()]


def append_drops(spark: SparkSession, layout: Layout, landing_dir: str, ws: Workspace, table_name: str | None = None) -> DataFrame:
    """Load the files of a landing folder one drop at a time in append mode, in landing order.

    Nothing is deduplicated: re-sent and repeated lines add rows again.  Returns
    one row per file with what its load appended and rejected, and the typed
    table's row count afterwards.
    """
    name = table_name or layout.table_name
    table = ws.table(name)
    rows = []
    for order, (path, _) in enumerate(landed_files(spark, landing_dir), start=1):
        res = load_lines(read_landed_text(spark, path), layout, ws, write_mode="append", table_name=name)
        rows.append((path.rsplit("/", 1)[-1], order, res.loaded_rows, res.rejected_rows, spark.table(table).count()))
    return spark.createDataFrame(rows, APPEND_REPORT_SCHEMA)
