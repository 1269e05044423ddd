"""Member and provider reports built on the type-2 histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domains import MEMBER, PROVIDER
from ..functions import duck_sql
from ..operators.graph import connected_components, follow_links
from ..operators.history import valid_on
from .curation import curated, current_rows

MONTHS_FIRST = dt.date(2024, 2, 1)
MONTHS_LAST = dt.date(2024, 12, 1)


def month_starts(spark: SparkSession, first=MONTHS_FIRST, last=MONTHS_LAST) -> DataFrame:
    """First days of each month from ``first`` to ``last``: a calendar, generated by Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )


def member_snapshot_as_of(spark: SparkSession, lines_dir: str, as_of: str = "2024-07-15") -> DataFrame:
    """The member table as it stood on ``as_of``: the version valid that day, per member."""
    hist = curated(spark, lines_dir, "MEMBER")
    return hist.filter(valid_on(F.lit(as_of).cast("date"))).select(*MEMBER.column_names, "effective_date")


def provider_snapshot_as_of(spark: SparkSession, lines_dir: str, as_of: str = "2024-07-15") -> DataFrame:
    """The provider table as it stood on ``as_of``: the version valid that day, per provider."""
    hist = curated(spark, lines_dir, "PROVIDER")
    return hist.filter(valid_on(F.lit(as_of).cast("date"))).select(*PROVIDER.column_names, "effective_date")


def member_months(hist: DataFrame, months: DataFrame) -> DataFrame:
    """Active members per month start and aid category.

    Versions are expanded to the month starts they cover (at most the calendar's
    length each) instead of joining every version with every month.
    """
    first = months.select(F.min("month")).scalar()
    last = months.select(F.max("month")).scalar()
    active = hist.filter(F.col("Eligibility_Status") == "A")
    # first month start on or after the version's start, last one before its end
    start = F.greatest(F.lit(first), F.add_months(F.trunc(F.date_sub("effective_date", 1), "month"), 1))
    end = F.least(F.lit(last), F.trunc(F.date_sub(F.coalesce("end_date", F.lit(dt.date(9999, 12, 31))), 1), "month"))
    covered = active.select(
        "Member_ID",
        "Aid_Category",
        F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))).otherwise(F.array())).alias("month"),
    )
    distinct = covered.join(months, "month", "left_semi").select("month", "Aid_Category", "Member_ID").distinct()
    return distinct.groupBy("month", "Aid_Category").agg(F.count(F.lit(1)).alias("members"))


def member_months_by_aid_category(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Active members per aid category on the first day of each month, from the member history."""
    return member_months(curated(spark, lines_dir, "MEMBER"), month_starts(spark))


def member_identity_clusters(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Members that are likely one person: linked by a shared SSN (not blank or all zeros)
    or a shared Medicaid id, transitively."""
    cur = current_rows(spark, lines_dir, "MEMBER").select("Member_ID", "SSN", "Medicaid_ID")
    ssn = cur.filter((F.trim("SSN") != "") & ~F.col("SSN").rlike("^0+$")).select(
        "Member_ID", F.concat(F.lit("S:"), "SSN").alias("attr")
    )
    mid = cur.filter(F.trim("Medicaid_ID") != "").select("Member_ID", F.concat(F.lit("M:"), "Medicaid_ID").alias("attr"))
    held = ssn.unionByName(mid)
    # most members share nothing: only attributes held by several enter the iteration
    shared = held.groupBy("attr").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    edges = held.join(shared.select("attr"), "attr", "left_semi")
    comp = connected_components(edges, "Member_ID", "attr")
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    sized = comp.join(sizes, "cluster_id")
    return sized.filter(F.col("cluster_size") >= 2).select("Member_ID", "cluster_id", "cluster_size")


def provider_group_rollup(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Roll each affiliated provider up its chain of group affiliations to the top-level group."""
    cur = current_rows(spark, lines_dir, "PROVIDER").select("Provider_ID", "Group_Affiliation_ID")
    links = (
        cur.alias("p")
        .filter(F.trim("Group_Affiliation_ID") != "")
        .join(cur.select(F.col("Provider_ID").alias("_g")), F.col("Group_Affiliation_ID") == F.col("_g"), "left_semi")
        .filter(F.col("Provider_ID") != F.col("Group_Affiliation_ID"))
        .select(F.col("Provider_ID").alias("node"), F.col("Group_Affiliation_ID").alias("parent"))
    )
    out = follow_links(links)
    return out.select(
        F.col("node").alias("Provider_ID"),
        F.col("top").alias("top_group_id"),
        F.col("chain_length").cast("int"),
        F.col("cycle"),
    )


def pcp_panel_load(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Active members per primary care provider against the provider's panel capacity."""
    members = current_rows(spark, lines_dir, "MEMBER").filter(
        (F.col("Eligibility_Status") == "A") & (F.trim("PCP_Provider_ID") != "")
    )
    counts = members.groupBy("PCP_Provider_ID").agg(F.count(F.lit(1)).alias("members"))
    prov = current_rows(spark, lines_dir, "PROVIDER").select(
        F.col("Provider_ID").alias("PCP_Provider_ID"), "Panel_Capacity", F.lit(True).alias("_known")
    )
    j = counts.join(prov, "PCP_Provider_ID", "left")
    cap = F.col("Panel_Capacity")
    return j.select(
        "PCP_Provider_ID",
        "members",
        F.coalesce("_known", F.lit(False)).alias("known_provider"),
        cap,
        F.when(cap.isNull(), F.lit(None).cast("boolean")).otherwise((cap > 0) & (F.col("members") > cap)).alias("over_capacity"),
    )


# Reference SQL (DuckDB, line tables as views) for the history-based reports above.
_MEMBER_HISTORY = f"hist AS ({duck_sql.history_sql(MEMBER)})"
_PROVIDER_HISTORY = f"phist AS ({duck_sql.history_sql(PROVIDER)})"
_MEMBER_COLUMNS = ", ".join(f'"{c}"' for c in MEMBER.column_names)

MEMBER_SNAPSHOT_AS_OF_SQL = f"""WITH {_MEMBER_HISTORY}
SELECT {_MEMBER_COLUMNS}, effective_date FROM hist
WHERE effective_date <= DATE '2024-07-15' AND (end_date IS NULL OR DATE '2024-07-15' < end_date)"""

MEMBER_MONTHS_BY_AID_CATEGORY_SQL = f"""WITH {_MEMBER_HISTORY},
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m))
SELECT month, "Aid_Category", count(DISTINCT "Member_ID") AS members
FROM months JOIN hist ON effective_date <= month AND (end_date IS NULL OR month < end_date)
WHERE "Eligibility_Status" = 'A' GROUP BY ALL"""

PCP_PANEL_LOAD_SQL = f"""WITH {_MEMBER_HISTORY}, {_PROVIDER_HISTORY},
m AS (SELECT "PCP_Provider_ID", count(*) AS members FROM hist
      WHERE is_current AND "Eligibility_Status" = 'A' AND rtrim("PCP_Provider_ID", ' ') <> '' GROUP BY 1),
p AS (SELECT "Provider_ID", "Panel_Capacity" FROM phist WHERE is_current)
SELECT m."PCP_Provider_ID", m.members, p."Provider_ID" IS NOT NULL AS known_provider, p."Panel_Capacity",
       CASE WHEN p."Panel_Capacity" IS NULL THEN NULL ELSE p."Panel_Capacity" > 0 AND m.members > p."Panel_Capacity" END AS over_capacity
FROM m LEFT JOIN p ON p."Provider_ID" = m."PCP_Provider_ID\""""

PROVIDER_GROUP_ROLLUP_SQL = f"""WITH RECURSIVE {_PROVIDER_HISTORY},
cur AS (SELECT "Provider_ID" AS id, "Group_Affiliation_ID" AS g FROM phist WHERE is_current),
links AS (SELECT a.id AS node, a.g AS parent FROM cur a JOIN cur b ON b.id = a.g WHERE rtrim(a.g, ' ') <> '' AND a.g <> a.id),
walk AS (
  SELECT node AS start, parent AS cur, 1 AS steps, [node, parent] AS path FROM links
  UNION ALL
  SELECT w.start, l.parent, w.steps + 1, list_append(w.path, l.parent)
  FROM walk w JOIN links l ON l.node = w.cur WHERE NOT list_contains(w.path, l.parent)
),
ends AS (SELECT w.*, l.parent AS nxt FROM walk w LEFT JOIN links l ON l.node = w.cur)
SELECT start AS "Provider_ID",
       CASE WHEN nxt IS NULL THEN cur ELSE list_min(list_slice(path, list_position(path, nxt), len(path))) END AS top_group_id,
       CAST(CASE WHEN nxt IS NULL THEN steps ELSE steps + 1 END AS INTEGER) AS chain_length,
       nxt IS NOT NULL AS cycle
FROM ends WHERE nxt IS NULL OR list_contains(path, nxt)"""

MEMBER_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {_MEMBER_HISTORY},
cur AS (SELECT "Member_ID", "SSN", "Medicaid_ID" FROM hist WHERE is_current),
edges AS (
  SELECT "Member_ID" AS m, 'S:' || "SSN" AS a FROM cur WHERE trim("SSN") <> '' AND NOT regexp_full_match("SSN", '0+')
  UNION SELECT "Member_ID", 'M:' || "Medicaid_ID" FROM cur WHERE trim("Medicaid_ID") <> ''
),
pairs AS (SELECT DISTINCT e1.m AS a, e2.m AS b FROM edges e1 JOIN edges e2 ON e1.a = e2.a),
reach(m, r) AS (SELECT a, b FROM pairs UNION SELECT reach.m, pairs.b FROM reach JOIN pairs ON pairs.a = reach.r),
comp AS (SELECT m, min(r) AS cluster_id, count(DISTINCT r) AS cluster_size FROM reach GROUP BY m)
SELECT m AS "Member_ID", cluster_id, cluster_size FROM comp WHERE cluster_size >= 2"""
