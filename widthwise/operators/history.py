"""Type-2 history (SCD2): one row per version with a half-open validity interval.

A dimension row carries all business columns plus ``effective_date``,
``end_date`` (exclusive; NULL while current) and ``is_current``.  A version
opens when any tracked column differs from the key's current version (NULL
equals NULL; NULL against a value is a change).  Changes to untracked columns
alone, and keys absent from a source, change nothing.

Two forms are provided:

* the incremental operators :func:`scd2_seed`, :func:`scd2_close_changed` and
  :func:`scd2_merge`, which apply one source snapshot to a dimension as joins
  on the key (no ``MERGE`` statement is needed, and the result is written once);
* :func:`scd2_replay`, which computes the history that replaying every landed
  file in landing order would produce, in one pass: lines are reduced to one row
  per (key, file) by partial aggregation, then a window per key (bounded by the
  number of files, never by the number of lines) finds where tracked values
  change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import null_safe_differs, utc_date
from ..functions.decode import decode_columns, decode_field, decode_frame
from ..layouts import Layout


@dataclass(frozen=True)
class HistoryColumns:
    effective: str = "effective_date"
    end: str = "end_date"
    current: str = "is_current"


DEFAULT = HistoryColumns()


def history_schema(business: T.StructType, h: HistoryColumns = DEFAULT) -> T.StructType:
    """The business columns plus the three history columns."""
    fields = list(business.fields) + [
        T.StructField(h.effective, T.DateType(), True),
        T.StructField(h.end, T.DateType(), True),
        T.StructField(h.current, T.BooleanType(), True),
    ]
    return T.StructType(fields)


def any_tracked_differs(left, right, tracked) -> Column:
    """OR over tracked columns of a NULL-safe difference; ``left``/``right`` map a name to a Column."""
    return reduce(lambda a, b: a | b, [null_safe_differs(left(c), right(c)) for c in tracked])


def tracked_change_detection(current: DataFrame, source: DataFrame, keys, tracked) -> DataFrame:
    """Keys present in both frames whose tracked columns differ."""
    keys = list(keys)
    c = current.select(*keys, *[F.col(t).alias(f"_c_{t}") for t in tracked])
    s = source.select(*keys, *[F.col(t).alias(f"_s_{t}") for t in tracked])
    joined = c.join(s, keys, "inner")
    return joined.filter(any_tracked_differs(lambda t: F.col(f"_c_{t}"), lambda t: F.col(f"_s_{t}"), tracked)).select(*keys)


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (dt.date, dt.datetime)):
        return F.lit(as_of.isoformat()[:10]).cast("date")
    return F.lit(str(as_of)).cast("date")


def scd2_seed(source: DataFrame, as_of, h: HistoryColumns = DEFAULT) -> DataFrame:
    """An empty dimension's first load: every source row current from ``as_of``, no end date."""
    return source.withColumns(
        {h.effective: _as_date(as_of), h.end: F.lit(None).cast("date"), h.current: F.lit(True)}
    )


def _mark_changed(dimension: DataFrame, source: DataFrame, keys, tracked, h: HistoryColumns) -> DataFrame:
    """Current rows with a ``_changed`` flag: matched in the source and different in a tracked column."""
    keys = list(keys)
    src = source.select(*keys, *[F.col(t).alias(f"_s_{t}") for t in tracked], F.lit(True).alias("_matched"))
    current = dimension.filter(F.col(h.current))
    joined = current.join(src, keys, "left")
    changed = F.coalesce(F.col("_matched"), F.lit(False)) & any_tracked_differs(
        lambda t: F.col(t), lambda t: F.col(f"_s_{t}"), tracked
    )
    return joined.withColumn("_changed", changed).drop("_matched", *[f"_s_{t}" for t in tracked])


def scd2_close_changed(dimension: DataFrame, source: DataFrame, keys, tracked, as_of, h: HistoryColumns = DEFAULT) -> DataFrame:
    """The closing pass alone: changed current versions end at ``as_of``; nothing is added."""
    cols = dimension.columns
    marked = _mark_changed(dimension, source, keys, tracked, h)
    closed = marked.select(
        *[
            F.when(F.col("_changed"), _as_date(as_of)).otherwise(F.col(c)).alias(c)
            if c == h.end
            else F.when(F.col("_changed"), F.lit(False)).otherwise(F.col(c)).alias(c)
            if c == h.current
            else F.col(c)
            for c in cols
        ]
    )
    return dimension.filter(~F.col(h.current)).unionByName(closed)


def scd2_merge(
    dimension: DataFrame,
    source: DataFrame,
    keys,
    tracked,
    as_of,
    h: HistoryColumns = DEFAULT,
    carry_untracked: bool = True,
) -> DataFrame:
    """Apply one source snapshot: close changed versions, then open a version for every
    source key without a current row (new keys and just-closed keys).

    ``carry_untracked=False`` leaves untracked columns NULL in new versions, as a
    merge that inserts only the key and tracked columns would.
    """
    keys = list(keys)
    closed = scd2_close_changed(dimension, source, keys, tracked, as_of, h)
    still_current = closed.filter(F.col(h.current)).select(*keys)
    opening = source.join(still_current, keys, "left_anti")
    business = [c for c in dimension.columns if c not in (h.effective, h.end, h.current)]
    if not carry_untracked:
        keep = set(keys) | set(tracked)
        opening = opening.select(
            *[F.col(c) if c in keep else F.lit(None).cast(dimension.schema[c].dataType).alias(c) for c in business]
        )
    new_rows = scd2_seed(opening.select(*business), as_of, h)
    return closed.unionByName(new_rows)


def opened_versions(valid_lines: DataFrame, layout: Layout, before: DataFrame | None = None, keys=None, tracked=None) -> DataFrame:
    """The versions that one run per landed file opens, in order of (file time, file path).

    Returns the keys, the file's time and path, and ``_src``, the line that the version
    holds.  ``before`` gives each key's latest line over earlier runs, as keys and an
    order struct ``_version``; without it every key's first line opens a version.
    """
    keys, tracked = list(keys or layout.key), list(tracked or layout.tracked)
    lud = decode_field(layout.field("Last_Update_Date")).alias("_lud")
    per_file = (
        valid_lines.select(*decode_columns(layout, keys), "file_modification_time", "source_file", lud, "value")
        .groupBy(*keys, "file_modification_time", "source_file")
        .agg(F.max(F.struct("_lud", "value")).alias("_m"))
    )
    order = F.struct(
        F.col("file_modification_time").alias("fmt"),
        F.col("_m._lud").alias("lud"),
        F.col("source_file").alias("src"),
        F.col("_m.value").alias("value"),
    )
    lined = per_file.select(*keys, "file_modification_time", "source_file", order.alias("_order"), F.lit(True).alias("_new"))
    if before is not None:
        known = F.col("_version")
        lined = lined.unionByName(
            before.select(
                *keys, known["fmt"].alias("file_modification_time"), known["src"].alias("source_file"), known.alias("_order"), F.lit(False).alias("_new")
            )
        )
    runs = Window.partitionBy(*keys).orderBy("_new", "file_modification_time", "source_file")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sourced = lined.withColumn("_src", F.max("_order").over(so_far).getField("value")).withColumn("_prev", F.lag("_src").over(runs))
    opens = F.col("_prev").isNull() | any_tracked_differs(
        lambda t: decode_field(layout.field(t), "_src"), lambda t: decode_field(layout.field(t), "_prev"), tracked
    )
    return sourced.filter(F.col("_new") & opens).select(*keys, "file_modification_time", "source_file", "_src")


def scd2_replay(valid_lines: DataFrame, layout: Layout, keys=None, tracked=None, h: HistoryColumns = DEFAULT) -> DataFrame:
    """The history produced by one run per landed file, in order of (file time, file path).

    A run's source is the latest version of each key among the files landed so
    far; its ``as_of`` is the UTC date of the file's landing time.  Runs that do
    not touch a key leave it as it is, so only the (key, file) pairs present in
    the lines matter:

    1. reduce lines to the latest line per (key, file), map-side combined;
    2. per key, a running maximum over files in landing order gives each run's source line;
    3. a run opens a version when its source differs from the previous run's in a tracked column;
    4. each version ends where the key's next version starts.
    """
    keys = list(keys or layout.key)
    versions = opened_versions(valid_lines, layout, keys=keys, tracked=tracked).withColumn(h.effective, utc_date("file_modification_time"))
    runs = Window.partitionBy(*keys).orderBy("file_modification_time", "source_file")
    dated = versions.withColumn(h.end, F.lead(h.effective).over(runs))
    return decode_frame(dated, layout, value="_src", keep=[h.effective, h.end, F.col(h.end).isNull().alias(h.current)])


def tracked_changes_per_file(valid_lines: DataFrame, layout: Layout, keys=None, tracked=None) -> DataFrame:
    """For each file F and key K in it: K's latest line within F against K's latest line
    among files ordered before F.  One row per (F, K) whose tracked columns differ,
    with the differing column names in layout order."""
    keys = list(keys or layout.key)
    tracked = list(tracked or layout.tracked)
    tracked = [f.name for f in layout.columns if f.name in tracked]
    lud = decode_field(layout.field("Last_Update_Date")).alias("_lud")
    per_file = (
        valid_lines.select(*decode_columns(layout, keys), "file_modification_time", "source_file", lud, "value")
        .groupBy(*keys, "file_modification_time", "source_file")
        .agg(F.max(F.struct("_lud", "value")).alias("_m"))
    )
    runs = Window.partitionBy(*keys).orderBy("file_modification_time", "source_file")
    before = runs.rowsBetween(Window.unboundedPreceding, -1)
    order = F.struct(
        F.col("file_modification_time").alias("fmt"),
        F.col("_m._lud").alias("lud"),
        F.col("source_file").alias("src"),
        F.col("_m.value").alias("value"),
    )
    compared = per_file.select(
        *keys, "source_file", F.col("_m.value").alias("_cur"), F.max(order).over(before).getField("value").alias("_prev")
    ).filter(F.col("_prev").isNotNull())
    differs = {t: null_safe_differs(decode_field(layout.field(t), "_cur"), decode_field(layout.field(t), "_prev")) for t in tracked}
    names = F.filter(F.array(*[F.when(d, F.lit(t)) for t, d in differs.items()]), lambda x: x.isNotNull())
    return compared.select("source_file", *keys, names.alias("changed_columns")).filter(F.size("changed_columns") > 0)


def valid_on(date_col: Column, h: HistoryColumns = DEFAULT) -> Column:
    """The version valid on a date: ``effective <= d < end`` (an open end never ends)."""
    return (F.col(h.effective) <= date_col) & (F.col(h.end).isNull() | (date_col < F.col(h.end)))


def as_of_join(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str, fact_date: str, dim_cols, h: HistoryColumns = DEFAULT) -> DataFrame:
    """Attach to each fact the dimension version valid on its date (left join; NULLs when none).

    An equi-join on the key with the interval as a join condition: each key
    has few versions, so the join is a sort-merge (or hash) join on the key, and
    adaptive execution splits a key that holds many facts.
    """
    d = dimension.select(
        F.col(dim_key).alias("_dk"),
        F.col(h.effective).alias("_eff"),
        F.col(h.end).alias("_end"),
        *[F.col(c).alias(f"_d_{c}") for c in dim_cols],
    )
    cond = (
        (F.col(fact_key) == F.col("_dk"))
        & (F.col("_eff") <= F.col(fact_date))
        & (F.col("_end").isNull() | (F.col(fact_date) < F.col("_end")))
    )
    joined = facts.join(d, cond, "left")
    return joined.drop("_dk", "_end").withColumnsRenamed({f"_d_{c}": c for c in dim_cols})
