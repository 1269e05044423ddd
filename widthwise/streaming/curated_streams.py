"""Streams that keep curated tables current as files land.

* :func:`start_latest_state_stream`: a streaming aggregation keyed by the
  record key keeps, in Spark's state store, the order struct of each key's
  latest line (one row of state per key).  Each micro-batch emits the keys it
  changed (update mode) and appends them as its own partition; readers keep
  per key the latest version, so re-applying a batch is harmless.
* :func:`start_history_stream`: every landed file is one type-2 history run;
  the state store keeps each key's latest line, and only the versions that the
  files open are appended.
* :func:`start_landing_volume_stream`: per-file line counts, final per
  micro-batch because a file never spans two; late files count on their
  landing day and nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.columns import required_key_blank, utc_date
from ..functions.decode import decode_columns, decode_field, decode_frame
from ..layouts import Layout
from ..operators.latest import ORDER, decode_latest, latest_lines
from .raw_ingest import landed_text_stream


def valid_keyed(lines: DataFrame, layout: Layout) -> DataFrame:
    valid = F.length("value") == F.lit(layout.record_length)
    return lines.filter(valid & ~required_key_blank(layout))


def start_latest_state_stream(
    spark: SparkSession,
    layout: Layout,
    landing_dir: str,
    state_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the latest version of every key current as files land (state: one row per key).

    Each micro-batch emits only the keys whose latest version changed, already
    carrying their running maximum from the state store; they are written as
    that micro-batch's partition (a retry replaces it), so a write costs the
    batch, not the table.  Readers reduce to the latest row per key
    (:func:`latest_state_table`).  With ``compact_every=k``, every k-th
    micro-batch also writes a snapshot of the reduced state, so readers scan
    the newest snapshot and only the partitions after it.  The state store's
    partition count is fixed by ``spark.sql.shuffle.partitions`` when the
    checkpoint is first used.
    """
    lines = landed_text_stream(spark, landing_dir, max_files_per_trigger)
    keys = list(layout.key)
    latest = latest_lines(valid_keyed(lines, layout), layout, keys)

    def append_updates(updates: DataFrame, batch_id: int) -> None:
        _write_batch(updates, state_path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest_state(spark, state_path, layout, upto=batch_id)

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _snapshots(spark: SparkSession, state_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{state_path.rstrip('/')}_snapshots")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def _reduced_state(spark: SparkSession, state_path: str, layout: Layout, upto: int | None = None) -> DataFrame:
    """Latest order struct per key over the newest snapshot and the partitions after it."""
    keys = list(layout.key)
    updates = spark.read.parquet(state_path)
    if upto is not None:
        updates = updates.filter(F.col("batch_id") <= upto)
    snaps = _snapshots(spark, state_path)
    if snaps is not None:
        usable = snaps if upto is None else snaps.filter(F.col("upto") <= upto)
        newest = usable.agg(F.max("upto")).first()[0]
        if newest is not None:
            base = usable.filter(F.col("upto") == newest).drop("upto")
            updates = base.unionByName(updates.filter(F.col("batch_id") > newest).drop("batch_id"))
            return updates.groupBy(*keys).agg(F.max(ORDER).alias(ORDER))
    return updates.drop("batch_id").groupBy(*keys).agg(F.max(ORDER).alias(ORDER))


def compact_latest_state(spark: SparkSession, state_path: str, layout: Layout, upto: int) -> None:
    """Write the reduced state over micro-batches up to ``upto`` as a snapshot (rewriting it is harmless)."""
    (
        _reduced_state(spark, state_path, layout, upto)
        .withColumn("upto", F.lit(upto).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(f"{state_path.rstrip('/')}_snapshots")
    )


def latest_state_table(spark: SparkSession, state_path: str, layout: Layout) -> DataFrame:
    """Typed rows of every key's latest version across all merged micro-batches."""
    return decode_latest(_reduced_state(spark, state_path, layout), layout)


def _batch_partitions(path: str, spark: SparkSession, schema: T.StructType) -> DataFrame:
    """All micro-batch partitions written so far under ``path`` (empty before the first)."""
    try:
        return spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
        raise


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _version_schema(layout: Layout) -> T.StructType:
    """Opened versions: the typed row, its effective date, and the file that opened it."""
    more = [("effective_date", T.DateType()), ("opened_at", T.TimestampType()), ("opened_by", T.StringType())]
    return T.StructType(list(layout.schema.fields) + [T.StructField(name, kind) for name, kind in more])


def _open_versions(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The versions that a key's new lines open, one run per file in landing order; lines without a key come back as they are.

    The state is the key's latest line so far, in the order of versions, and its tracked columns.
    """
    if not key[0].strip(" "):
        for frame in frames:
            yield frame[["value", "landed", "source_file"]].assign(blank=True)
        return
    by_file: dict[tuple, tuple] = {}
    for frame in frames:
        for landed, file, updated, value, tracked in zip(frame["landed"], frame["source_file"], frame["updated"], frame["value"], frame["tracked"]):
            line = (int(landed), int(updated), file, value, tracked)
            by_file[landed, file] = max(by_file.get((landed, file), line), line)
    latest = state.get if state.exists else None
    opened = []
    for (landed, file), line in sorted(by_file.items()):
        before, latest = latest, line if latest is None else max(latest, line)
        if before is None or before[4] != latest[4]:
            opened.append((latest[3], landed, file, False))
    state.update(latest)
    yield pd.DataFrame(opened, columns=["value", "landed", "source_file", "blank"])


def start_history_stream(spark: SparkSession, layout: Layout, landing_dir: str, root: str, checkpoint: str) -> StreamingQuery:
    """Type-2 history of landed files: those new in a micro-batch apply in order of (file time, file path).

    Spark's state store holds each key's latest line, so a run reads no earlier output.
    Each micro-batch appends the versions that its files open (new keys, and keys whose
    tracked columns changed) as its own partition of ``versions``, which a retry
    replaces; valid lines without a key go to ``blank_keys``.  The end of a version is the
    start of the key's next one, derived when reading (:func:`history_table`).  The number
    of state partitions is fixed when the checkpoint is first used.
    """
    lines = landed_text_stream(spark, landing_dir)
    keys = decode_columns(layout, list(layout.key))
    has_date = "Last_Update_Date" in layout.column_names
    updated = F.unix_date(decode_field(layout.field("Last_Update_Date"))) if has_date else F.lit(None).cast("int")
    dated = lines.filter(F.length("value") == F.lit(layout.record_length)).select(
        *keys,
        "value",
        "source_file",
        F.unix_micros("file_modification_time").alias("landed"),
        F.coalesce(updated, F.lit(-(1 << 31))).alias("updated"),
        F.to_json(F.struct(*decode_columns(layout, list(layout.tracked)))).alias("tracked"),
    )
    versions = dated.groupBy(*layout.key).applyInPandasWithState(
        _open_versions,
        "value string, landed long, source_file string, blank boolean",
        "landed long, updated long, source_file string, value string, tracked string",
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            at = F.timestamp_micros("landed")
            _write_batch(batch.filter("blank").select("value", "source_file", at.alias("file_modification_time")), f"{root}/blank_keys", batch_id)
            opened = batch.filter("not blank").select("value", utc_date(at).alias("effective_date"), at.alias("opened_at"), F.col("source_file").alias("opened_by"))
            _write_batch(decode_frame(opened, layout, keep=opened.columns[1:]), f"{root}/versions", batch_id)
        finally:
            batch.unpersist()

    return versions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def history_table(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """The type-2 history: every opened version, ended where its key's next version starts."""
    versions = _batch_partitions(f"{root}/versions", spark, _version_schema(layout))
    nxt = F.lead("effective_date").over(Window.partitionBy(*layout.key).orderBy("batch_id", "opened_at", "opened_by"))
    return versions.select(*layout.column_names, "effective_date", nxt.alias("end_date")).withColumn(
        "is_current", F.col("end_date").isNull()
    )


VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("landing_day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("valid_lines", T.LongType()),
    ]
)


def start_landing_volume_stream(
    spark: SparkSession, layout: Layout, landing_dir: str, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Per landed file of one record type: its landing day, lines and valid lines.

    The file source hands every file whole to exactly one micro-batch, so each
    micro-batch's per-file counts are final: they are aggregated as a batch job
    and written as that micro-batch's partition (dynamic overwrite, so a retry
    replaces them).  No state store is needed and nothing is dropped for
    lateness; a late file simply counts on its own landing day.
    """
    lines = landed_text_stream(spark, landing_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        per_file = batch.groupBy(utc_date("file_modification_time").alias("landing_day"), "source_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.length("value") == F.lit(layout.record_length)).alias("valid_lines"),
        )
        (
            per_file.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_path)
        )

    return lines.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def landing_daily_volume(spark: SparkSession, per_file_paths: dict[str, str]) -> DataFrame:
    """Lines, valid lines, rejects and files per record type and landing day."""
    frames = []
    for domain, path in per_file_paths.items():
        try:
            df = spark.read.schema(VOLUME_SCHEMA).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
        frames.append(df.withColumn("domain", F.lit(domain)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("domain", "landing_day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("valid_lines").cast("bigint").alias("valid_lines"),
        (F.sum("lines") - F.sum("valid_lines")).cast("bigint").alias("rejected_lines"),
        F.count_distinct("source_file").alias("files"),
    )
