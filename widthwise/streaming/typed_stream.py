"""Typed load as a stream: new raw rows to typed rows, rejects and quarantine.

Each micro-batch is split by the stored record length: wrong-length rows go to
the rejects table first, then valid rows with a blank required key go to the
quarantine table, and the rest are decoded into the typed table with their
source file and load time.  All three outputs are partitioned by micro-batch
id and written with dynamic partition overwrite, so a retried micro-batch
replaces exactly its own output: nothing is lost or written twice, whatever
step a failure interrupted.  A new checkpoint needs new targets, because
micro-batch ids restart at 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..functions.columns import required_key_blank
from ..functions.decode import decode_frame
from ..layouts import Layout
from ..tables import create_table_if_absent
from .raw_ingest import STORED_RAW_SCHEMA, raw_stream

RAW_COLUMNS = ["value", "record_length", "source_file", "file_modification_time", "ingest_timestamp", "domain"]


@dataclass(frozen=True)
class TypedTargets:
    """Folders (and, once declared, catalog tables) of the typed, rejects and quarantine
    outputs of one typed stream."""

    typed: str
    rejects: str
    quarantine: str
    tables: tuple[str, str, str] | None = None

    @classmethod
    def under(cls, root: str, namespace: str | None = None, name: str | None = None) -> "TypedTargets":
        root = root.rstrip("/")
        tables = None
        if namespace and name:
            tables = (f"{namespace}.{name}", f"{namespace}.{name}_rejects", f"{namespace}.{name}_quarantine")
        return cls(f"{root}/typed", f"{root}/rejects", f"{root}/quarantine", tables)


def typed_schema(layout: Layout) -> T.StructType:
    return T.StructType(
        list(layout.schema.fields)
        + [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("silver_load_timestamp", T.TimestampType(), True),
        ]
    )


def declare_typed_tables(spark: SparkSession, layout: Layout, targets: TypedTargets) -> None:
    """Create the three tables with declared types, partitioned by micro-batch id, if absent."""
    if targets.tables is None:
        return
    batch = [T.StructField("batch_id", T.LongType(), True)]
    schemas = (
        T.StructType(list(typed_schema(layout).fields) + batch),
        T.StructType(list(STORED_RAW_SCHEMA.fields) + [T.StructField("domain", T.StringType(), True)] + batch),
        T.StructType(list(STORED_RAW_SCHEMA.fields) + [T.StructField("domain", T.StringType(), True)] + batch),
    )
    comments = (
        f"Typed {layout.domain} rows decoded from the raw table",
        f"{layout.domain} raw rows of the wrong record length",
        f"{layout.domain} valid raw rows whose required key is blank",
    )
    for table, path, schema, comment in zip(targets.tables, (targets.typed, targets.rejects, targets.quarantine), schemas, comments):
        create_table_if_absent(spark, table, schema, path, partition_by=("batch_id",), comment=comment)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, table: str | None = None) -> None:
    """Replace this micro-batch's partition of a table (and only it), then register it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    if table is not None:
        df.sparkSession.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch_id={int(batch_id)})")


def typed_batch_writer(
    layout: Layout, targets: TypedTargets, on_rejects_written: Callable[[int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: rejects, then quarantine, then typed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = F.col("record_length") == F.lit(layout.record_length)
            tables = targets.tables or (None, None, None)
            write_batch_partition(batch.filter(~valid).select(*RAW_COLUMNS), targets.rejects, batch_id, tables[1])
            if on_rejects_written is not None:
                on_rejects_written(batch_id)
            good = batch.filter(valid)
            blank = required_key_blank(layout)
            write_batch_partition(good.filter(blank).select(*RAW_COLUMNS), targets.quarantine, batch_id, tables[2])
            typed = decode_frame(
                good.filter(~blank), layout, keep=["source_file", F.current_timestamp().alias("silver_load_timestamp")]
            )
            write_batch_partition(typed, targets.typed, batch_id, tables[0])
        finally:
            batch.unpersist()

    return write


class LoadCounts(StreamingQueryListener):
    """Loaded, rejected and quarantined rows of each micro-batch of the typed streams of a session.

    Register it with ``spark.streams.addListener``.  The counts are observed while a
    micro-batch is loaded, so they cost no scan of their own.
    """

    METRICS = "typed_load"

    def __init__(self, report: Callable[[str, int, dict[str, int]], None]):
        self.report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        counts = event.progress.observedMetrics.get(self.METRICS)
        if counts is not None:
            self.report(event.progress.name, event.progress.batchId, counts.asDict())

    def onQueryTerminated(self, event) -> None:
        pass


def counted(raw: DataFrame, layout: Layout) -> DataFrame:
    """``raw`` with its rows counted by where they will go, for :class:`LoadCounts`."""
    valid, blank = F.col("record_length") == F.lit(layout.record_length), required_key_blank(layout)
    return raw.observe(
        LoadCounts.METRICS,
        F.count_if(valid & ~blank).alias("loaded_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid & blank).alias("quarantined_rows"),
    )


def start_typed_stream(
    spark: SparkSession,
    layout: Layout,
    raw_root: str,
    targets: TypedTargets,
    checkpoint: str,
    on_rejects_written: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Drain new raw rows of ``layout``'s record type into its typed targets, then stop."""
    declare_typed_tables(spark, layout, targets)
    return (
        counted(raw_stream(spark, raw_root, layout), layout)
        .writeStream.queryName(f"typed_{layout.table_name}_{uuid.uuid4().hex[:8]}")
        .foreachBatch(typed_batch_writer(layout, targets, on_rejects_written))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_typed_stream(spark: SparkSession, layout: Layout, raw_root: str, targets: TypedTargets, checkpoint: str, on_rejects_written=None) -> None:
    q = start_typed_stream(spark, layout, raw_root, targets, checkpoint, on_rejects_written)
    q.awaitTermination()


def read_typed(spark: SparkSession, layout: Layout, targets: TypedTargets) -> DataFrame:
    """The typed table without its micro-batch partition column."""
    schema = typed_schema(layout)
    try:
        return spark.read.parquet(targets.typed).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)

