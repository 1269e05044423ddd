"""Raw ingest: newly landed files to an append-only table of lines with provenance.

One Structured Streaming query per record type reads its landing folder with
the file source (which remembers every file it has read, so a file rewritten
in place under a seen name is not read again), tags every line, valid or not,
with its length, file name, file time, ingest time and record type, and appends
to that type's part of the raw table through the Parquet file sink.  The sink's
own log decides which files readers see, so a failed micro-batch never shows
half-written output.  Runs drain what has arrived, then stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..domains import DOMAINS
from ..functions.columns import file_name
from ..layouts import Layout

RAW_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("record_length", T.IntegerType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("file_modification_time", T.TimestampType(), True),
        T.StructField("ingest_timestamp", T.TimestampType(), True),
        T.StructField("domain", T.StringType(), True),
    ]
)
# columns stored in each record type's folder; ``domain`` is the folder itself
STORED_RAW_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "domain"])

# Files older than this, relative to the newest seen, are still read (late files are never dropped).
DEFAULT_MAX_FILE_AGE = "36500d"


def domain_dir(raw_root: str, layout: Layout) -> str:
    return f"{raw_root.rstrip('/')}/domain={layout.domain}"


def landed_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of lines of files landing in ``landing_dir``, oldest files first."""
    reader = spark.readStream.format("text").option("maxFileAge", DEFAULT_MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
    )


def raw_lines(lines: DataFrame) -> DataFrame:
    """Lines tagged with their character length, file name, file time and ingest time."""
    return lines.select(
        "value",
        F.length("value").cast("int").alias("record_length"),
        file_name("source_file").alias("source_file"),
        "file_modification_time",
        F.current_timestamp().alias("ingest_timestamp"),
    )


def start_raw_ingest(
    spark: SparkSession,
    layout: Layout,
    landing_dir: str,
    raw_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start draining ``landing_dir`` into the record type's part of the raw table."""
    lines = raw_lines(landed_text_stream(spark, landing_dir, max_files_per_trigger))
    return (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/raw/{layout.domain}")
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName(f"raw_{layout.table_name}_{abs(hash((landing_dir, raw_root))) % 10**8}")
        .start(domain_dir(raw_root, layout))
    )


RAW_COMMENTS = {
    "value": "the line, terminator removed",
    "record_length": "length of the line in characters",
    "source_file": "name of the landed file",
    "file_modification_time": "when the file landed",
    "ingest_timestamp": "when the line was written here",
    "domain": "record type",
}


def publish_raw_view(spark: SparkSession, view: str, raw_root: str, layouts: dict[str, Layout] | None = None) -> None:
    """A catalog view over the committed lines of every record type ingested so far.

    It reads each type's folder through the stream's own log, so files of a
    micro-batch that never committed do not show.
    """
    layouts = layouts or DOMAINS
    parts = [
        f"SELECT {', '.join(STORED_RAW_SCHEMA.names)}, '{d}' AS domain FROM parquet.`{domain_dir(raw_root, layouts[d])}`"
        for d in layouts
        if _committed(spark, raw_root, layouts[d]) is not None
    ]
    if parts:
        columns = ", ".join(f"{name} COMMENT '{RAW_COMMENTS[name]}'" for name in (*STORED_RAW_SCHEMA.names, "domain"))
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns}) COMMENT 'Landed extract lines, unchanged, with file provenance' AS "
            + " UNION ALL ".join(parts)
        )


def _committed(spark: SparkSession, raw_root: str, layout: Layout) -> DataFrame | None:
    """One record type's committed lines, or None if its stream has not committed a batch yet."""
    try:
        return spark.read.schema(STORED_RAW_SCHEMA).parquet(domain_dir(raw_root, layout))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_available(
    spark: SparkSession,
    landing_dirs: dict[str, str],
    raw_root: str,
    checkpoint_root: str,
    view: str | None = None,
    layouts: dict[str, Layout] | None = None,
) -> None:
    """Drain every record type's landing folder once, then stop (one checkpoint per type).

    Record types are looked up in ``layouts`` (default: the nine known types).
    """
    layouts = layouts or DOMAINS
    queries = [start_raw_ingest(spark, layouts[d], path, raw_root, checkpoint_root) for d, path in landing_dirs.items()]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    if view is not None:
        publish_raw_view(spark, view, raw_root, layouts)


def read_raw(spark: SparkSession, raw_root: str, domains=None, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """The raw table: every record type's committed lines (per the file sink logs), with ``domain``."""
    layouts = layouts or DOMAINS
    found = {d: _committed(spark, raw_root, layouts[d]) for d in domains or layouts}
    frames = [df.withColumn("domain", F.lit(d)) for d, df in found.items() if df is not None]
    if not frames:
        return spark.createDataFrame([], RAW_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_stream(spark: SparkSession, raw_root: str, layout: Layout) -> DataFrame:
    """New raw rows of one record type, as a stream over its committed sink output."""
    return (
        spark.readStream.schema(STORED_RAW_SCHEMA)
        .format("parquet")
        .load(domain_dir(raw_root, layout))
        .withColumn("domain", F.lit(layout.domain))
    )
