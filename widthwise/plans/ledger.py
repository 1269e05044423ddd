"""Appending each landed file exactly once, with a ledger of what was loaded.

A run is given the whole landing folder and loads the files that the ledger lacks.  Their
rows lie in one partition for each file, and the ledger gets its entries last: a run that
breaks off before that is repeated for the same files and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..file_tables import FILE, FileTable
from ..layouts import Layout
from ..operators.framing import fixed_width_scan
from ..sources.landing import LINE_SCHEMA, with_provenance
from ..tables import Workspace, create_table_if_absent, write_table
from .loads import landed_files_by_day

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("typed_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)


def ledger(ws: Workspace, layout: Layout) -> DataFrame:
    """The files of a record type loaded so far (by name), created empty if there are none."""
    name = f"{layout.table_name}_ledger"
    create_table_if_absent(ws.spark, ws.table(name), LEDGER_SCHEMA, ws.table_path(name), comment=f"{layout.domain} files loaded, one row each")
    return ws.spark.table(ws.table(name))


def append_new_files(
    layout: Layout, landing_dir: str, ws: Workspace, load_day: dt.date, before_recording: Callable[[], None] | None = None
) -> int:
    """Appends the files of ``landing_dir`` that are not in the ledger to the typed and rejects tables; returns how many they were.

    A file is known by its name.  ``before_recording`` is called once the rows are written.
    """
    spark, name = ws.spark, layout.table_name
    known = {r["source_file"] for r in ledger(ws, layout).select("source_file").collect()}
    new = {file: path for path, _ in landed_files_by_day(spark, landing_dir) if (file := path.rsplit("/", 1)[-1]) not in known}
    if not new:
        return 0
    files = list(new)
    typed = FileTable(ws, name, T.StructType([*layout.schema.fields, T.StructField("source_file", T.StringType())]))
    rejects = FileTable(ws, f"{name}_rejects", LINE_SCHEMA)
    good, bad = fixed_width_scan(with_provenance(spark.read.text(list(new.values()))), layout, keep=["source_file"])
    rejects.put(bad, files)
    typed.put(good, files)
    if before_recording:
        before_recording()
    rows = {f: [0, 0] for f in files}
    for k, table in enumerate((typed, rejects)):
        for r in spark.table(table.table).filter(F.col(FILE).isin(files)).groupBy(FILE).count().collect():
            rows[r[0]][k] = r[1]
    entries = spark.createDataFrame([(layout.domain, f, load_day, *n) for f, n in rows.items()], LEDGER_SCHEMA)
    write_table(entries.coalesce(1), ws.table(f"{name}_ledger"), ws.table_path(f"{name}_ledger"), mode="append")
    return len(files)
