"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import shared_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut.

    Used for narrow working tables that several later steps read, so that a lost
    executor costs a re-read instead of a re-computation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Adds a row number that is unique per row.

    Each evaluation may number the rows anew, since a scan is split by the cores there
    are at the time; whatever is used more than once must be settled or stored first.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from Parquet files in the shared folder; for wide rows, of which later steps need some columns."""
    path = f"{shared_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
