"""Curation: typed lines to curated tables, by each record type's rule.

* ``SCD2`` (members, providers): type-2 history replaying landed files in
  landing order (:func:`widthwise.operators.history.scd2_replay`).
* ``LATEST``: the latest version of every key, whole row.
* ``LATEST_COMPOSITE`` (code tables): latest per (table id, code), plus the
  joined ``Reference_Key`` as the last column; the pair, not the joined text,
  identifies a row.

Valid lines whose required key is blank never reach a curated table; they are
quarantined with their file.  Each curated table is written once per run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domains import DOMAINS, LATEST, LATEST_COMPOSITE, SCD2
from ..functions import duck_sql
from ..functions.columns import required_key_blank
from ..functions.decode import decode_frame
from ..layouts import Layout
from ..operators.framing import record_length_split
from ..operators.history import history_schema, scd2_replay, scd2_seed
from ..operators.latest import latest_state
from ..sources.landing import read_domain_lines
from ..tables import Workspace, append_if_any, create_table_if_absent, write_table


def valid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of exactly the record length."""
    return record_length_split(lines, layout.record_length)[0]


def split_blank_keys(valid: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """(lines with a usable key, lines whose required key is blank)."""
    blank = required_key_blank(layout)
    return valid.filter(~blank), valid.filter(blank)


def keyed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    return split_blank_keys(valid_lines(lines, layout), layout)[0]


def reference_key(table_id: str = "Reference_Table_ID", code: str = "Code_Value") -> F.Column:
    """The joined code-table key ``<table>::<code>``, for display and lookups by one column."""
    return F.concat(F.coalesce(F.col(table_id), F.lit("")), F.lit("::"), F.coalesce(F.col(code), F.lit("")))


def curated_frame(lines: DataFrame, layout: Layout) -> DataFrame:
    """The curated form of one record type's landed lines, as a DataFrame."""
    keyed = keyed_lines(lines, layout)
    if layout.rule == SCD2:
        return scd2_replay(keyed, layout)
    latest = latest_state(keyed, layout)
    if layout.rule == LATEST_COMPOSITE:
        return latest.withColumn("Reference_Key", reference_key())
    if layout.rule == LATEST:
        return latest
    raise ValueError(f"unknown curation rule {layout.rule}")


def curated_schema(layout: Layout) -> T.StructType:
    if layout.rule == SCD2:
        return history_schema(layout.schema)
    if layout.rule == LATEST_COMPOSITE:
        return T.StructType(list(layout.schema.fields) + [T.StructField("Reference_Key", T.StringType(), True)])
    return layout.schema


@dataclass
class CurationResult:
    domain: str
    rule: str
    table: str
    quarantine_table: str
    blank_key_lines: int


def curate_lines(lines: DataFrame, layout: Layout, ws: Workspace, table_name: str | None = None) -> CurationResult:
    """Create the curated table if absent, quarantine blank keys, write the curated rows once."""
    spark = lines.sparkSession
    name = table_name or f"{layout.table_name}_curated"
    table = ws.table(name)
    create_table_if_absent(spark, table, curated_schema(layout), ws.table_path(name))
    valid = valid_lines(lines, layout)
    _, blank = split_blank_keys(valid, layout)
    qname = f"{name}_blank_keys"
    n_blank = append_if_any(blank.select("value", "source_file", "file_modification_time"), ws.table(qname), ws.table_path(qname))
    write_table(curated_frame(lines, layout), table, ws.table_path(name), mode="overwrite")
    return CurationResult(layout.domain, layout.rule, table, ws.table(qname), n_blank)


def seed_history(source: DataFrame, layout: Layout, ws: Workspace, as_of, table_name: str | None = None) -> DataFrame:
    """First load of a history table: every source row current from ``as_of``.  A table that holds rows is refused."""
    spark = source.sparkSession
    name = table_name or f"{layout.table_name}_curated"
    table = ws.table(name)
    create_table_if_absent(spark, table, curated_schema(layout), ws.table_path(name))
    if not spark.table(table).isEmpty():
        raise ValueError(f"{table} already holds a history; merge into it instead")
    write_table(scd2_seed(source, as_of), table, ws.table_path(name))
    return spark.table(table)


def curate_from_dir(spark: SparkSession, lines_dir: str, domain: str) -> DataFrame:
    """Curate one record type from a folder of line tables; returns the curated table."""
    layout = DOMAINS[domain]
    ws = Workspace(spark)
    result = curate_lines(read_domain_lines(spark, lines_dir, layout), layout, ws)
    return spark.table(result.table)


@dataclass(frozen=True)
class CuratedTables:
    """A folder of curated Parquet tables, one per record type, named by its lower-case type.

    Every report takes one in place of a folder of landed lines.  It then reads only
    the columns it needs, and its filters reach the scan.
    """

    folder: str

    def path(self, domain: str) -> str:
        return f"{self.folder.rstrip('/')}/{DOMAINS[domain].table_name}"

    def write(self, spark: SparkSession, lines_dir: str, domains: tuple[str, ...] = tuple(DOMAINS)) -> None:
        """Curate the landed lines of ``domains`` into new tables here."""
        for domain in domains:
            curated(spark, lines_dir, domain).write.parquet(self.path(domain))


def curated(spark: SparkSession, lines_dir: str | CuratedTables, domain: str) -> DataFrame:
    """The curated rows of one record type: read from curated tables, or computed lazily from landed lines."""
    if isinstance(lines_dir, CuratedTables):
        return spark.read.parquet(lines_dir.path(domain))
    layout = DOMAINS[domain]
    return curated_frame(read_domain_lines(spark, lines_dir, layout), layout)


def current_rows(spark: SparkSession, lines_dir: str, domain: str) -> DataFrame:
    """Current versions of a type-2 dimension."""
    return curated(spark, lines_dir, domain).filter(F.col("is_current")).drop("effective_date", "end_date", "is_current")


CURATION_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("source_keys", T.LongType(), False),
        T.StructField("curated_rows", T.LongType(), False),
        T.StructField("current_rows", T.LongType(), False),
        T.StructField("blank_key_lines", T.LongType(), False),
    ]
)


def curate_all_domains(spark: SparkSession, lines_dir: str, parallel_types: int = 9) -> DataFrame:
    """Curate every record type by its rule, writing nine curated tables; one summary row each.

    ``source_keys`` counts distinct keys among valid non-blank-key lines,
    ``current_rows`` the current versions (all rows for latest-state tables).
    Record types are independent, so their jobs are submitted together.
    """
    ws = Workspace(spark)

    def curate(layout: Layout) -> tuple:
        lines = read_domain_lines(spark, lines_dir, layout)
        res = curate_lines(lines, layout, ws)
        table = spark.table(res.table)
        current_row = F.col("is_current") if layout.rule == SCD2 else F.lit(True)
        rows, current = table.agg(F.count(F.lit(1)), F.count_if(current_row)).first()
        source_keys = decode_frame(keyed_lines(lines, layout), layout).select(*layout.key).distinct().count()
        return (layout.domain, layout.rule, int(source_keys), int(rows), int(current), res.blank_key_lines)

    with ThreadPoolExecutor(max_workers=max(1, parallel_types)) as pool:
        summaries = list(pool.map(curate, DOMAINS.values()))
    return spark.createDataFrame(summaries, CURATION_SUMMARY_SCHEMA)


def curate_member_history(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "MEMBER")


def curate_provider_history(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "PROVIDER")


def curate_medical_claims_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "MEDICAL_CLAIMS")


def curate_pharmacy_claims_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "PHARMACY_CLAIMS")


def curate_finance_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "FINANCE")


def curate_prior_auth_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "PRIOR_AUTH")


def curate_tpl_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "TPL")


def curate_drug_rebate_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "DRUG_REBATE")


def curate_code_tables_latest(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curate_from_dir(spark, lines_dir, "REFERENCE")


# Reference SQL (DuckDB, line tables as views): latest state per key of each record type.
CURATED_LATEST_SQL = {
    d: duck_sql.latest_sql(lay) for d, lay in DOMAINS.items() if lay.rule == LATEST
}
CURATED_CODE_TABLES_SQL = (
    f"SELECT *, \"Reference_Table_ID\" || '::' || \"Code_Value\" AS \"Reference_Key\" FROM ({duck_sql.latest_sql(DOMAINS['REFERENCE'])})"
)
CURATED_HISTORY_SQL = {d: duck_sql.history_sql(lay) for d, lay in DOMAINS.items() if lay.rule == SCD2}


def _curate_all_sql() -> str:
    parts = []
    for d, lay in DOMAINS.items():
        keys = ", ".join(duck_sql.decode_sql(lay.field(k)) for k in lay.key)
        blank = f"rtrim({duck_sql.decode_sql(lay.field(lay.required_key))}, ' ') = ''"
        if lay.rule == SCD2:
            rows = f"(SELECT count(*) FROM ({duck_sql.history_sql(lay)}))"
            current = f"(SELECT count(*) FILTER (WHERE is_current) FROM ({duck_sql.history_sql(lay)}))"
        else:
            rows = current = f"(SELECT count(DISTINCT ({keys})) FROM ({duck_sql.keyed_lines_sql(lay)}))"
        parts.append(
            f"""SELECT '{d}' AS domain, '{lay.rule}' AS rule,
       (SELECT count(DISTINCT ({keys})) FROM ({duck_sql.keyed_lines_sql(lay)})) AS source_keys,
       {rows} AS curated_rows, {current} AS current_rows,
       (SELECT count(*) FROM ({duck_sql.valid_lines_sql(lay)}) WHERE {blank}) AS blank_key_lines"""
        )
    return "\nUNION ALL\n".join(parts)


CURATE_ALL_DOMAINS_SQL = _curate_all_sql()
