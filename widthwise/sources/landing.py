"""Reading landed extract lines.

Landed lines always carry three columns: ``value`` (the line, terminator
removed), ``source_file`` (the file's full path) and
``file_modification_time`` (when the file landed).  They come either from text
files in a landing folder, read with Spark's text source and its hidden
``_metadata`` column, or from a columnar table that already holds lines in that
shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domains import LINE_TABLES
from ..layouts import Layout

LINE_COLUMNS = ("value", "source_file", "file_modification_time")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("file_modification_time", T.TimestampType(), True),
    ]
)


def with_provenance(text_df: DataFrame) -> DataFrame:
    """Attach each line's file path and file time from the text source's metadata."""
    return text_df.select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
    )


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` (UTF-8; CRLF, LF and CR all end a line)."""
    return with_provenance(spark.read.option("recursiveFileLookup", "true").text(path))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed lines; only the three line columns are read."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def line_table_path(lines_dir: str, layout: Layout) -> str:
    return f"{lines_dir.rstrip('/')}/{LINE_TABLES[layout.domain]}.parquet"


def read_domain_lines(spark: SparkSession, lines_dir: str, layout: Layout) -> DataFrame:
    """Landed lines of one record type from a folder of line tables named ``<table>.parquet``."""
    return read_line_table(spark, line_table_path(lines_dir, layout))
