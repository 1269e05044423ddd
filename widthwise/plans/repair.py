"""Histories by the files' own dates, whatever the order in which the files land.

Beside a history lies what each file date said of every key: the latest line of that date.
New lines are merged into these sightings, and only the histories of their keys are
worked out again, so a late file's version is spliced in where it belongs: between
versions, at the start, or before a later file that had seemed to change nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domains import DOMAINS, SCD2
from ..functions import duck_sql
from ..functions.columns import name_date, utc_date
from ..functions.decode import decode_columns, decode_field, decode_frame
from ..keyed_tables import KeyedTable
from ..layouts import Layout
from ..operators.history import any_tracked_differs, history_schema
from ..sources.landing import read_domain_lines
from ..tables import Workspace, append_if_any
from .curation import split_blank_keys, valid_lines


class DatedHistory:
    """A type-2 history dated by file names (a file without a date counts on the day that it landed)."""

    def __init__(self, ws: Workspace, layout: Layout, table_name: str | None = None, **options):
        self.layout, self.ws = layout, ws
        self.name = table_name or f"{layout.table_name}_history"
        keys = [T.StructField(k, layout.schema[k].dataType) for k in layout.key]
        newest = T.StructType([T.StructField("updated", T.DateType()), T.StructField("source_file", T.StringType()), T.StructField("line", T.StringType())])
        seen = T.StructType([*keys, T.StructField("file_date", T.DateType()), T.StructField("newest", newest)])
        self.seen = KeyedTable(ws, f"{self.name}_sightings", seen, layout.key, **options)
        schema = T.StructType([*history_schema(layout.schema).fields, T.StructField("source_file", T.StringType())])
        self.versions = KeyedTable(ws, self.name, schema, layout.key, **options)

    def apply(self, lines: DataFrame) -> None:
        """Merges landed lines of any dates; applying the same lines again changes nothing.  Blank keys are quarantined."""
        keys, lay = list(self.layout.key), self.layout
        keyed, blank = split_blank_keys(valid_lines(lines, lay), lay)
        date = F.coalesce(name_date("source_file"), utc_date("file_modification_time"))
        newest = F.struct(decode_field(lay.field("Last_Update_Date")).alias("updated"), "source_file", F.col("value").alias("line"))
        new = keyed.select(*decode_columns(lay, keys), date.alias("file_date"), newest.alias("newest"))
        new = new.groupBy(*keys, "file_date").agg(F.max("newest").alias("newest")).persist()
        try:
            parts = self.seen.parts_of(new)
            seen = self.seen.rows(parts).unionByName(new).groupBy(*keys, "file_date").agg(F.max("newest").alias("newest"))
            self.seen.replace(seen, parts)
            touched = self.seen.rows(parts).join(new.select(*keys).distinct(), keys, "left_semi")
            others = self.versions.rows(parts).join(new.select(*keys), keys, "left_anti")
            self.versions.replace(others.unionByName(dated_versions(touched, lay)), parts)
        finally:
            new.unpersist()
        append_if_any(blank, self.ws.table(f"{self.name}_blank_keys"), self.ws.table_path(f"{self.name}_blank_keys"))


def dated_versions(seen: DataFrame, layout: Layout) -> DataFrame:
    """The versions that sightings (keys, file_date, newest) open, each with the file of its line."""
    by_date = Window.partitionBy(*layout.key).orderBy("file_date")
    told = seen.select(*layout.key, "file_date", "newest.source_file", F.col("newest.line").alias("_line"), F.lag("newest.line").over(by_date).alias("_before"))
    differs = any_tracked_differs(lambda c: decode_field(layout.field(c), "_line"), lambda c: decode_field(layout.field(c), "_before"), layout.tracked)
    opened = told.filter(F.col("_before").isNull() | differs)
    dated = opened.select("_line", "source_file", F.col("file_date").alias("effective_date"), F.lead("file_date").over(by_date).alias("end_date"))
    current = F.col("end_date").isNull().alias("is_current")
    return decode_frame(dated, layout, value="_line", keep=["effective_date", "end_date", current, "source_file"])


def late_file_history_repair(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Applies member and provider files one landing day at a time, late ones included; one row for each version of the two histories."""
    ws = Workspace(spark)

    def history(layout: Layout) -> DataFrame:
        lines, table = read_domain_lines(spark, lines_dir, layout), DatedHistory(ws, layout)
        landed = utc_date("file_modification_time")
        for (day,) in sorted(lines.select(landed).distinct().collect()):
            table.apply(lines.filter(landed == F.lit(day)))
        return table.versions.rows().select(
            F.lit(layout.domain).alias("domain"), F.col(layout.key[0]).alias("record_key"), "effective_date", "end_date", "is_current", "source_file"
        )

    with ThreadPoolExecutor(max_workers=2) as pool:
        members, providers = pool.map(history, [lay for lay in DOMAINS.values() if lay.rule == SCD2])
    return members.unionByName(providers)


def _dated_history_sql(layout: Layout) -> str:
    key, updated = duck_sql.decode_sql(layout.field(layout.key[0])), duck_sql.decode_sql(layout.field("Last_Update_Date"))
    changed = " OR ".join(f'"{t}" IS DISTINCT FROM lag("{t}") OVER w' for t in layout.tracked)
    return f"""
SELECT '{layout.domain}' AS domain, k AS record_key, d AS effective_date, lead(d) OVER (PARTITION BY k ORDER BY d) AS end_date,
       lead(d) OVER (PARTITION BY k ORDER BY d) IS NULL AS is_current, source_file
FROM (
  SELECT k, d, source_file, lag(d) OVER w IS NULL OR {changed} AS opens
  FROM (
    SELECT *, row_number() OVER (PARTITION BY k, d ORDER BY u DESC NULLS LAST, source_file DESC, value DESC) AS rn
    FROM (
      SELECT {key} AS k, {updated} AS u, source_file, value, {duck_sql.typed_select(layout)},
             CAST(strptime(regexp_extract(source_file, '_([0-9]{{8}})_S[0-9]{{3}}\\.TXT$', 1), '%Y%m%d') AS DATE) AS d
      FROM ({duck_sql.keyed_lines_sql(layout)})
    )
  ) WHERE rn = 1
  WINDOW w AS (PARTITION BY k ORDER BY d)
) WHERE opens"""


LATE_FILE_HISTORY_REPAIR_SQL = " UNION ALL ".join(_dated_history_sql(lay) for lay in DOMAINS.values() if lay.rule == SCD2)
