"""Tables in Spark's session catalog, stored as Parquet under a shared folder.

Tables are declared before they are written (namespace, column types,
comments), written whole (overwrite) or added to (append), and widened when a
newer layout brings columns: the table keeps the union of old and new columns,
and earlier rows read NULL in the new ones.  A changed type for an existing
column refuses the write.

Working data lives under a shared folder: the one the cluster names in
``spark.checkpoint.dir``, so that it survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set.  A local-mode session without one (a test or a
    laptop run) gets a fresh folder of its own, set once for the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that keep working data")
        root = tempfile.mkdtemp(prefix="widthwise-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


class Workspace:
    """A namespace and a folder for one run's tables, under the shared root."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str | None = None):
        self.spark = spark
        tag = uuid.uuid4().hex[:10]
        self.namespace = namespace or f"ww_{tag}"
        self.root = (root or f"{shared_root(spark)}/widthwise/{tag}").rstrip("/")
        ensure_namespace(spark, self.namespace, f"{self.root}/tables")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def table_path(self, name: str) -> str:
        return self.path("tables", name)


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


def create_table_if_absent(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: tuple[str, ...] = (),
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` from a declared ``StructType``, as Parquet at ``location``."""
    column_comments = column_comments or {}
    cols = []
    for f in schema.fields:
        c = f"`{f.name}` {_ddl_type(f.dataType)}"
        if f.name in column_comments:
            c += " COMMENT '" + column_comments[f.name].replace("'", "\\'") + "'"
        cols.append(c)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    if comment:
        ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
    ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def widen_table(spark: SparkSession, table: str, incoming: T.StructType) -> T.StructType:
    """Add incoming columns the table lacks; refuse a changed type.  Returns the widened schema."""
    current = spark.table(table).schema
    by_name = {f.name.lower(): f for f in current.fields}
    added = []
    for f in incoming.fields:
        old = by_name.get(f.name.lower())
        if old is None:
            added.append(f)
        elif old.dataType != f.dataType:
            raise TypeError(f"{table}.{f.name}: type {old.dataType.simpleString()} cannot become {f.dataType.simpleString()}")
    if added:
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return spark.table(table).schema


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder columns by name into ``schema``; columns the frame lacks become typed NULLs."""
    have = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, table: str, location: str, mode: str = "overwrite", observation: Observation | None = None) -> None:
    """Write ``df`` into a Parquet table, creating it from ``df``'s schema if absent.

    Both modes merge schemas: new columns are added to the table first, and the
    rows are then aligned to the table by column name.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"write mode must be overwrite or append, not {mode!r}")
    spark = df.sparkSession
    create_table_if_absent(spark, table, df.schema, location)
    schema = widen_table(spark, table, df.schema)
    out = align_to(df, schema)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.insertInto(table, overwrite=(mode == "overwrite"))
    spark.catalog.refreshTable(table)


def append_if_any(df: DataFrame, table: str, location: str) -> int:
    """Append rows (rejects, quarantine) unchanged; an empty frame writes nothing.

    Returns the number of rows appended, measured during the write itself.
    """
    spark = df.sparkSession
    create_table_if_absent(spark, table, df.schema, location)
    obs = Observation()
    schema = widen_table(spark, table, df.schema)
    align_to(df, schema).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def business_column_scan(spark: SparkSession, table: str, lineage=("source_file", "silver_load_timestamp", "batch_id")) -> DataFrame:
    """A whole typed table without its lineage columns."""
    df = spark.table(table)
    return df.drop(*[c for c in lineage if c in df.columns])
