"""Latest state per key.

A key's latest version is its greatest line under :func:`version_order`
(landing time, then ``Last_Update_Date``, then file, then the line).  Picking
it is one ``groupBy(key).agg(max(order))``: partial aggregation collapses a hot
key's lines on the map side before the shuffle, so a key holding a third of
all rows costs one row per map task, not one task holding them all.  The
winning line is decoded once, after the reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import version_order
from ..functions.decode import decode_columns, decode_frame
from ..layouts import Layout

ORDER = "_version"


def with_version_order(lines: DataFrame, layout: Layout, keys) -> DataFrame:
    """Decoded key columns plus the order struct of each line."""
    return lines.select(*decode_columns(layout, keys), version_order(layout).alias(ORDER))


def latest_lines(lines: DataFrame, layout: Layout, keys=None) -> DataFrame:
    """One row per key: the key columns and the order struct of its latest line."""
    keys = list(keys or layout.key)
    return with_version_order(lines, layout, keys).groupBy(*keys).agg(F.max(ORDER).alias(ORDER))


def decode_latest(latest: DataFrame, layout: Layout, extra: list[Column] | tuple = ()) -> DataFrame:
    """Typed rows of the winning lines (all layout columns, in layout order)."""
    flat = latest.select(F.col(f"{ORDER}.value").alias("value"), *extra)
    return decode_frame(flat, layout, keep=flat.columns[1:])


def latest_state(lines: DataFrame, layout: Layout, keys=None) -> DataFrame:
    """Typed latest version of every key among ``lines`` (valid, non-blank-key lines)."""
    return decode_latest(latest_lines(lines, layout, keys), layout)


def repeated_keys(df: DataFrame, keys) -> DataFrame:
    """Keys that occur on more than one row."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def merge_latest_state(target: DataFrame, source: DataFrame, keys, require_unique: bool = True) -> DataFrame:
    """Upsert: a matched key takes the source row whole (NULLs included), new keys are
    inserted, keys absent from the source are kept.  Keys compare with ``=``.

    A source holding a key twice has no defined winner: it is refused (reduce it
    first with :func:`latest_state`, which orders versions).
    """
    keys = list(keys)
    if require_unique and repeated_keys(source, keys).limit(1).count() > 0:
        raise ValueError(f"source holds repeated keys {keys}; pick one version per key before merging")
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source)


def merge_by_order(state: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """Merge two (keys, order struct) frames keeping, per key, the later version.

    Re-applying the same incoming rows leaves the same state, which makes a
    retried micro-batch harmless.
    """
    keys = list(keys)
    return state.unionByName(incoming).groupBy(*keys).agg(F.max(ORDER).alias(ORDER))
