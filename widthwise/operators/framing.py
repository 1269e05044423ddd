"""Record framing and typed projection: the core of every load.

``record_length_split`` keeps lines of exactly the record length (in
characters, filler included) and routes every other line, empty and
end-of-file marks included, to rejects with its length.  ``fixed_width_scan``
adds the one-``select`` decode of the valid lines.  Neither shuffles; both run
as a filter and a projection fused above the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.decode import decode_frame
from ..layouts import Layout


def record_length_split(lines: DataFrame, record_length: int) -> tuple[DataFrame, DataFrame]:
    """(valid lines, rejects with ``raw_length``)."""
    measured = lines.withColumn("raw_length", F.length("value"))
    good = measured.filter(F.col("raw_length") == F.lit(record_length)).drop("raw_length")
    bad = measured.filter(F.col("raw_length") != F.lit(record_length))
    return good, bad


def layout_projection(lines: DataFrame, layout: Layout, keep=()) -> DataFrame:
    """Cut each line into the layout's named, decoded columns (fillers omitted), plus ``keep`` columns."""
    return decode_frame(lines, layout, keep=keep)


def fixed_width_scan(lines: DataFrame, layout: Layout, keep=()) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the valid lines, and the wrong-length lines as rejects."""
    good, bad = record_length_split(lines, layout.record_length)
    return layout_projection(good, layout, keep), bad
