"""Loads that watch over what enters a typed table: refused files and repaired rejects."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domains import DOMAINS, LINE_TABLES
from ..functions import duck_sql
from ..functions.columns import required_key_blank, version_order
from ..functions.decode import decode_columns, decode_frame
from ..layouts import Layout
from ..operators.framing import record_length_split
from ..sources.landing import read_domain_lines
from ..tables import Workspace, append_if_any, shared_root, write_table


def _every_type(spark: SparkSession, lines_dir: str, load) -> DataFrame:
    """Runs ``load(lines, layout, workspace)`` for all record types together and stacks what they return."""
    ws = Workspace(spark)
    with ThreadPoolExecutor(max_workers=len(DOMAINS)) as pool:
        frames = list(pool.map(lambda lay: load(read_domain_lines(spark, lines_dir, lay), lay, ws), DOMAINS.values()))
    return reduce(DataFrame.unionByName, frames)


def load_unless_blank_keys(lines: DataFrame, layout: Layout, ws: Workspace) -> DataFrame:
    """Load whole files only: one that holds a blank required key adds no row to the typed table.

    Files are judged by one aggregation, and all accepted ones are written by one job.
    The typed table keeps each row's ``source_file``, from which the rows written are
    counted.  Wrong-length lines are quarantined for every file.
    """
    shared_root(lines.sparkSession)
    valid = F.length("value") == layout.record_length
    files = (
        lines.groupBy("source_file")
        .agg(F.count_if(valid).alias("valid_lines"), F.count_if(valid & required_key_blank(layout)).alias("blank_key_lines"))
        .checkpoint()
    )
    good, rejects = record_length_split(lines, layout.record_length)
    append_if_any(rejects, ws.table(f"{layout.table_name}_rejects"), ws.table_path(f"{layout.table_name}_rejects"))
    accepted = good.join(files.filter("blank_key_lines > 0").select("source_file"), "source_file", "left_anti")
    table = ws.table(layout.table_name)
    write_table(decode_frame(accepted, layout, keep=["source_file"]), table, ws.table_path(layout.table_name))
    written = lines.sparkSession.table(table).groupBy("source_file").agg(F.count(F.lit(1)).alias("written_rows"))
    return files.join(written, "source_file", "left").select(
        F.lit(layout.domain).alias("domain"),
        "source_file",
        "valid_lines",
        "blank_key_lines",
        F.when(F.col("blank_key_lines") > 0, "REFUSED").otherwise("LOADED").alias("status"),
        F.coalesce("written_rows", F.lit(0)).alias("written_rows"),
    )


def load_with_key_guard(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Every landed file of every type, with whether it was loaded or refused for a blank key."""
    return _every_type(spark, lines_dir, load_unless_blank_keys)


def recover_trimmed(lines: DataFrame, layout: Layout, ws: Workspace) -> DataFrame:
    """Load ``lines``, with rejects that lost only trailing filler padded to full length again.

    Returns every repaired line with its outcome: ``BLANK_KEY`` (stays in quarantine),
    ``NEW_KEY``, ``LATEST`` (now its key's latest version) or ``OLDER``.
    """
    keys, spare = list(layout.key), layout.fields[-1].length if layout.fields[-1].is_filler else 0
    good, rejects = record_length_split(lines, layout.record_length)
    trimmed = F.col("raw_length").between(layout.record_length - spare, layout.record_length - 1)
    padded = rejects.filter(trimmed).withColumn("value", F.rpad("value", layout.record_length, " "))
    repaired = padded.withColumn("_blank", required_key_blank(layout))

    name, quarantine = layout.table_name, f"{layout.table_name}_rejects"
    write_table(decode_frame(good, layout), ws.table(name), ws.table_path(name))
    write_table(decode_frame(repaired.filter("not _blank"), layout), ws.table(name), ws.table_path(name), mode="append")
    kept = rejects.filter(~trimmed | required_key_blank(layout, F.rpad("value", layout.record_length, " ")))
    append_if_any(kept, ws.table(quarantine), ws.table_path(quarantine))

    order = version_order(layout)
    ours = repaired.select(*decode_columns(layout, keys), "source_file", "value", "_blank", order.alias("_order"))
    newest = ours.groupBy(*keys).agg(F.max("_order").alias("_repaired"))
    loaded = (
        good.select(*decode_columns(layout, keys), order.alias("_order"))
        .join(newest.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.max("_order").alias("_valid"))
    )
    outcome = (
        F.when(F.col("_blank"), "BLANK_KEY")
        .when(F.col("_valid").isNull(), "NEW_KEY")
        .when(F.col("_order") == F.greatest("_valid", "_repaired"), "LATEST")
        .otherwise("OLDER")
    )
    return ours.join(newest, keys).join(loaded, keys, "left").select(
        F.lit(layout.domain).alias("domain"), "source_file", "value", outcome.alias("outcome")
    )


def reprocess_trimmed_rejects(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Rejected lines of every type that could be repaired, and what each one changes in the curated data."""
    return _every_type(spark, lines_dir, recover_trimmed)


# Reference SQL (DuckDB, line tables as views) for the loads above.
def _blank_sql(lay: Layout) -> str:
    return f"coalesce(rtrim({duck_sql.decode_sql(lay.field(lay.required_key))}, ' '), '') = ''"


LOAD_WITH_KEY_GUARD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{lay.domain}' AS domain, source_file, v AS valid_lines, b AS blank_key_lines,
       CASE WHEN b > 0 THEN 'REFUSED' ELSE 'LOADED' END AS status, CASE WHEN b > 0 THEN 0 ELSE v END AS written_rows
FROM (SELECT source_file, count(*) FILTER (WHERE length(value) = {lay.record_length}) AS v,
             count(*) FILTER (WHERE length(value) = {lay.record_length} AND {_blank_sql(lay)}) AS b
      FROM {LINE_TABLES[lay.domain]} GROUP BY source_file)"""
    for lay in DOMAINS.values()
)


def _repaired_sql(lay: Layout) -> str:
    key = "(" + " || '::' || ".join(duck_sql.decode_sql(lay.field(k)) for k in lay.key) + ")"
    updated = duck_sql.decode_sql(lay.field("Last_Update_Date"))
    return f"""SELECT '{lay.domain}' AS domain, source_file, value,
       CASE WHEN blank THEN 'BLANK_KEY' WHEN NOT any_valid THEN 'NEW_KEY' WHEN place = 1 THEN 'LATEST' ELSE 'OLDER' END AS outcome
FROM (SELECT *, bool_or(NOT repaired) OVER (PARTITION BY k) AS any_valid,
             rank() OVER (PARTITION BY k ORDER BY file_modification_time DESC, lud DESC NULLS LAST, source_file DESC, value DESC) AS place
      FROM (SELECT source_file, file_modification_time, value, repaired, {key} AS k, {updated} AS lud, {_blank_sql(lay)} AS blank
            FROM (SELECT source_file, file_modification_time, rpad(value, {lay.record_length}, ' ') AS value,
                         length(value) < {lay.record_length} AS repaired
                  FROM {LINE_TABLES[lay.domain]}
                  WHERE length(value) BETWEEN {lay.record_length - lay.fields[-1].length} AND {lay.record_length})))
WHERE repaired"""


REPROCESS_TRIMMED_REJECTS_SQL = "\nUNION ALL\n".join(_repaired_sql(lay) for lay in DOMAINS.values())
