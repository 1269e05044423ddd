"""A first look at new extracts: load them by a layout catalog file and profile every column."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domains import DOMAINS
from ..layouts import Layout, load_catalog, write_catalog
from ..sources.landing import read_domain_lines
from ..tables import Workspace
from .loads import load_lines

# Registers of a distinct-count sketch, as a power of two: a standard error below one percent.
SKETCH_BITS = 14


def column_profile(typed: DataFrame, layout: Layout) -> DataFrame:
    """One row per field: filled rows, about how many distinct values, and the least and greatest one.

    All fields share one aggregation; each keeps a sketch of fixed size, so nothing
    but one row per task is shuffled.
    """
    measures = []
    for k, f in enumerate(layout.columns):
        text = F.col(f.name).cast("string")
        filled = F.when(F.trim(text) != "", F.col(f.name))
        measures += [
            F.count(filled).alias(f"_n{k}"),
            F.hll_sketch_agg(filled.cast("string"), F.lit(SKETCH_BITS)).alias(f"_d{k}"),
            F.min(filled).cast("string").alias(f"_lo{k}"),
            F.max(filled).cast("string").alias(f"_hi{k}"),
        ]
    rows = [
        F.struct(
            F.lit(layout.domain).alias("domain"),
            F.lit(f.name).alias("field"),
            F.lit(k + 1).alias("position"),
            F.lit(f.spark_type.simpleString()).alias("spark_type"),
            F.col("_rows").alias("loaded_rows"),
            F.col(f"_n{k}").alias("filled_rows"),
            F.coalesce(F.hll_sketch_estimate(f"_d{k}"), F.lit(0)).alias("approx_distinct"),
            F.col(f"_lo{k}").alias("min_value"),
            F.col(f"_hi{k}").alias("max_value"),
        )
        for k, f in enumerate(layout.columns)
    ]
    return typed.agg(F.count(F.lit(1)).alias("_rows"), *measures).select(F.inline(F.array(*rows)))


def profile_by_catalog(spark: SparkSession, lines_dir: str, catalog: str, ws: Workspace) -> DataFrame:
    """Load every record type that the catalog file describes, and profile the typed tables."""

    def load(layout: Layout) -> DataFrame:
        return column_profile(spark.table(load_lines(read_domain_lines(spark, lines_dir, layout), layout, ws).table), layout)

    layouts = load_catalog(spark, catalog).values()
    with ThreadPoolExecutor(max_workers=len(layouts)) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(load, layouts)))


def catalog_load_profile(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Profile of all record types, loaded by a catalog file of the declared layouts."""
    ws = Workspace(spark)
    catalog = ws.path("layouts.json")
    write_catalog(spark, catalog, DOMAINS.values())
    return profile_by_catalog(spark, lines_dir, catalog, ws)
