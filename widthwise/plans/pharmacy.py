"""Pharmacy, rebate, finance, coverage, authorization and code-table reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..domains import DOMAINS
from ..functions import duck_sql
from ..functions.columns import is_blank
from ..operators.graph import ancestors
from .curation import curated


def paid_fills(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Curated fills that were paid and not reversed."""
    return curated(spark, lines_dir, "PHARMACY_CLAIMS").filter(
        (F.col("Claim_Status") == "P") & (F.col("Reversal_Indicator") != "Y")
    )


def top_drugs_by_paid(spark: SparkSession, lines_dir: str, top: int = 20) -> DataFrame:
    """The drug codes with the greatest paid amount on paid, unreversed fills (top ``top``)."""
    per_code = paid_fills(spark, lines_dir).groupBy("NDC_Code").agg(
        F.count(F.lit(1)).alias("fills"), F.sum("Paid_Amount").alias("paid")
    )
    best = per_code.orderBy(F.desc_nulls_last("paid"), F.asc("NDC_Code")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("paid"), F.asc("NDC_Code")))
    return best.select(rank.cast("int").alias("rank"), "NDC_Code", "fills", "paid")


def pharmacy_refill_gaps(spark: SparkSession, lines_dir: str, max_gap_days: int = 30) -> DataFrame:
    """Refills of the same drug product by a member arriving long after the prior supply ran out.

    Each (member, drug product) group is split by month of fill, so no window
    holds more than a month of one group's fills: the previous fill is found
    within the month, and a month's first fill takes the last fill of the
    group's previous month (one row per month, found by a window over months).
    """
    group = ["Member_ID", "GCN_Sequence_Number"]
    fills = (
        paid_fills(spark, lines_dir)
        .filter(F.col("Fill_Date").isNotNull() & F.col("Days_Supply").isNotNull())
        .select(*group, "Rx_Claim_ID", "Fill_Date", "Days_Supply", F.trunc("Fill_Date", "month").alias("_month"))
    )
    fill = F.struct("Fill_Date", "Rx_Claim_ID", "Days_Supply")
    in_month = Window.partitionBy(*group, "_month").orderBy("Fill_Date", "Rx_Claim_ID")
    with_prev = fills.withColumn("_prev", F.lag(fill).over(in_month))
    tails = fills.groupBy(*group, "_month").agg(F.max(fill).alias("_tail"))
    carried = tails.select(
        *group, "_month", F.lag("_tail").over(Window.partitionBy(*group).orderBy("_month")).alias("_carried")
    )
    joined = with_prev.join(carried, [*group, "_month"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    gaps = joined.select(
        *group,
        "Rx_Claim_ID",
        prev.getField("Rx_Claim_ID").alias("previous_rx_claim_id"),
        "Fill_Date",
        F.datediff("Fill_Date", F.date_add(prev.getField("Fill_Date"), prev.getField("Days_Supply"))).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") > max_gap_days)


def pharmacy_prior_auth_match(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Whether fills citing a prior authorization point to an approved one for the same member and dates."""
    fills = curated(spark, lines_dir, "PHARMACY_CLAIMS").filter(~is_blank(F.col("Prior_Auth_Number"))).select(
        "Rx_Claim_ID", "Prior_Auth_Number", "Member_ID", "Fill_Date"
    )
    pa = curated(spark, lines_dir, "PRIOR_AUTH").select(
        F.col("PA_ID"), F.col("Member_ID").alias("_pa_member"), "Decision_Status", "Start_Date", "End_Date"
    )
    j = fills.join(pa, F.col("Prior_Auth_Number") == F.col("PA_ID"), "left")
    fill = F.col("Fill_Date")
    result = (
        F.when(F.col("PA_ID").isNull(), "NO_AUTH")
        .when(~F.col("_pa_member").eqNullSafe(F.col("Member_ID")), "OTHER_MEMBER")
        .when(~F.col("Decision_Status").isin("A", "M"), "NOT_APPROVED")
        .when(
            fill.isNull()
            | (F.col("Start_Date").isNotNull() & (fill < F.col("Start_Date")))
            | (F.col("End_Date").isNotNull() & (fill > F.col("End_Date"))),
            "OUT_OF_DATES",
        )
        .otherwise("OK")
    )
    return j.select("Rx_Claim_ID", "Prior_Auth_Number", "Member_ID", "Fill_Date", result.alias("result"))


def rebate_utilization_reconciliation(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Dispensed units and fills per drug code and quarter against units and prescriptions invoiced."""
    used = (
        paid_fills(spark, lines_dir)
        .filter(F.col("Fill_Date").isNotNull())
        .groupBy("NDC_Code", F.year("Fill_Date").alias("year"), F.quarter("Fill_Date").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("claim_count"), F.sum("Quantity_Dispensed").alias("claim_units"))
    )
    quarter = F.when(F.col("Rebate_Quarter").rlike("^[0-9]$"), F.col("Rebate_Quarter").cast("int"))
    invoiced = (
        curated(spark, lines_dir, "DRUG_REBATE")
        .groupBy(F.col("NDC_Code").alias("_ndc"), F.col("Rebate_Year").alias("_year"), quarter.alias("_quarter"))
        .agg(F.sum("Units_Reimbursed").alias("invoiced_units"), F.sum("Number_Of_Prescriptions").alias("invoiced_prescriptions"))
    )
    cond = (F.col("NDC_Code") == F.col("_ndc")) & (F.col("year") == F.col("_year")) & (F.col("quarter") == F.col("_quarter"))
    j = used.join(invoiced, cond, "full")
    return j.select(
        F.coalesce("NDC_Code", "_ndc").alias("NDC_Code"),
        F.coalesce("year", "_year").cast("int").alias("year"),
        F.coalesce("quarter", "_quarter").cast("int").alias("quarter"),
        "claim_count",
        "claim_units",
        "invoiced_units",
        F.col("invoiced_prescriptions").cast("bigint"),
    )


def fiscal_period_ledger(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Non-voided transactions by fiscal year, period, fund and type, with federal and state shares."""
    f = curated(spark, lines_dir, "FINANCE").filter(F.col("Void_Indicator") != "Y")
    return f.groupBy("Fiscal_Year", "Fiscal_Period", "Fund_Code", "Transaction_Type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Amount").alias("net_amount"),
        F.sum("Federal_Share_Amount").alias("federal_share"),
        F.sum("State_Share_Amount").alias("state_share"),
    )


def rebate_dispute_aging(spark: SparkSession, lines_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Unpaid or disputed rebate invoice lines per labeler, bucketed by days past due."""
    r = curated(spark, lines_dir, "DRUG_REBATE").filter(
        F.col("Payment_Received_Date").isNull() | (F.col("Dispute_Indicator") == "Y")
    )
    age = F.datediff(F.lit(as_of), F.col("Payment_Due_Date"))
    bucket = (
        F.when(F.col("Payment_Due_Date").isNull(), "UNKNOWN")
        .when(age <= 0, "NOT_DUE")
        .when(age <= 30, "1-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("OVER_90")
    )
    owed = F.coalesce("Rebate_Amount_Invoiced", F.lit(0)) - F.coalesce("Rebate_Amount_Collected", F.lit(0))
    return r.groupBy("Labeler_Code", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count_if(F.col("Dispute_Indicator") == "Y").alias("disputed_lines"),
        F.sum(owed).cast("decimal(22,2)").alias("outstanding"),
    )


def tpl_coverage_overlaps(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Pairs of a member's other-insurance coverages of the same type whose dates overlap."""
    t = curated(spark, lines_dir, "TPL").filter(
        F.col("Effective_Date").isNotNull() & (F.col("Term_Date").isNull() | (F.col("Term_Date") >= F.col("Effective_Date")))
    ).select("Member_ID", "Coverage_Type", "TPL_ID", "Effective_Date", "Term_Date")
    a = t.alias("a")
    b = t.alias("b")
    cond = (
        (F.col("a.Member_ID") == F.col("b.Member_ID"))
        & (F.col("a.Coverage_Type") == F.col("b.Coverage_Type"))
        & (F.col("a.TPL_ID") < F.col("b.TPL_ID"))
        & (F.col("b.Term_Date").isNull() | (F.col("a.Effective_Date") <= F.col("b.Term_Date")))
        & (F.col("a.Term_Date").isNull() | (F.col("b.Effective_Date") <= F.col("a.Term_Date")))
    )
    return a.join(b, cond).select(
        F.col("a.Member_ID").alias("Member_ID"),
        F.col("a.Coverage_Type").alias("Coverage_Type"),
        F.col("a.TPL_ID").alias("tpl_id_1"),
        F.col("b.TPL_ID").alias("tpl_id_2"),
        F.greatest("a.Effective_Date", "b.Effective_Date").alias("overlap_start"),
        F.least("a.Term_Date", "b.Term_Date").alias("overlap_end"),
    )


def pa_decision_turnaround(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Authorization decision turnaround per urgency and service type: count, mean, exact 90th percentile."""
    from .claims import exact_percentiles_by

    pa = curated(spark, lines_dir, "PRIOR_AUTH").filter(F.col("Requested_Date").isNotNull() & F.col("Decision_Date").isNotNull())
    days = pa.select("Urgency_Indicator", "Service_Type", F.datediff("Decision_Date", "Requested_Date").alias("days"))
    keys = ["Urgency_Indicator", "Service_Type"]
    stats = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"), F.avg("days").alias("mean_days"))
    p90 = exact_percentiles_by(days, keys, "days", (90,))
    return stats.join(p90, keys).select(*keys, "requests", "mean_days", F.col("_p90").cast("double").alias("p90_days"))


def code_ancestry(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Every ancestor of every code-table entry through its parent chain, with depth."""
    codes = curated(spark, lines_dir, "REFERENCE").select("Reference_Table_ID", "Code_Value", "Parent_Code")
    present = codes.select(F.col("Reference_Table_ID").alias("_t"), F.col("Code_Value").alias("_c"))
    links = codes.filter(~is_blank(F.col("Parent_Code"))).join(
        present,
        (F.col("Reference_Table_ID") == F.col("_t")) & (F.col("Parent_Code") == F.col("_c")),
        "left_semi",
    )
    return ancestors(links, "Reference_Table_ID", "Code_Value", "Parent_Code")


# Reference SQL (DuckDB, line tables as views) for the exactly-stated reports above.
_FILLS = f"fills AS ({duck_sql.latest_sql(DOMAINS['PHARMACY_CLAIMS'])})"
_AUTHS = f"auths AS ({duck_sql.latest_sql(DOMAINS['PRIOR_AUTH'])})"
_FINANCE = f"finance AS ({duck_sql.latest_sql(DOMAINS['FINANCE'])})"
_REBATES = f"rebates AS ({duck_sql.latest_sql(DOMAINS['DRUG_REBATE'])})"
_COVERAGES = f"coverages AS ({duck_sql.latest_sql(DOMAINS['TPL'])})"

TOP_DRUGS_BY_PAID_SQL = f"""WITH {_FILLS},
per_code AS (SELECT "NDC_Code", count(*) AS fills, sum("Paid_Amount") AS paid FROM fills
             WHERE "Claim_Status" = 'P' AND "Reversal_Indicator" <> 'Y' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY paid DESC NULLS LAST, "NDC_Code") AS INTEGER) AS rank, "NDC_Code", fills, paid
FROM per_code ORDER BY rank LIMIT 20"""

FISCAL_PERIOD_LEDGER_SQL = f"""WITH {_FINANCE}
SELECT "Fiscal_Year", "Fiscal_Period", "Fund_Code", "Transaction_Type", count(*) AS transactions,
       sum("Amount") AS net_amount, sum("Federal_Share_Amount") AS federal_share, sum("State_Share_Amount") AS state_share
FROM finance WHERE "Void_Indicator" <> 'Y' GROUP BY ALL"""

REBATE_DISPUTE_AGING_SQL = f"""WITH {_REBATES},
r AS (SELECT *, DATE '2025-01-01' - "Payment_Due_Date" AS age FROM rebates
      WHERE "Payment_Received_Date" IS NULL OR "Dispute_Indicator" = 'Y')
SELECT "Labeler_Code",
       CASE WHEN "Payment_Due_Date" IS NULL THEN 'UNKNOWN' WHEN age <= 0 THEN 'NOT_DUE' WHEN age <= 30 THEN '1-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'OVER_90' END AS bucket,
       count(*) AS open_lines, count(*) FILTER (WHERE "Dispute_Indicator" = 'Y') AS disputed_lines,
       CAST(sum(coalesce("Rebate_Amount_Invoiced", 0) - coalesce("Rebate_Amount_Collected", 0)) AS DECIMAL(22,2)) AS outstanding
FROM r GROUP BY ALL"""

PHARMACY_PRIOR_AUTH_MATCH_SQL = f"""WITH {_FILLS}, {_AUTHS}
SELECT f."Rx_Claim_ID", f."Prior_Auth_Number", f."Member_ID", f."Fill_Date",
       CASE WHEN a."PA_ID" IS NULL THEN 'NO_AUTH'
            WHEN a."Member_ID" IS DISTINCT FROM f."Member_ID" THEN 'OTHER_MEMBER'
            WHEN a."Decision_Status" NOT IN ('A', 'M') THEN 'NOT_APPROVED'
            WHEN f."Fill_Date" IS NULL OR f."Fill_Date" < a."Start_Date" OR f."Fill_Date" > a."End_Date" THEN 'OUT_OF_DATES'
            ELSE 'OK' END AS result
FROM fills f LEFT JOIN auths a ON a."PA_ID" = f."Prior_Auth_Number"
WHERE rtrim(f."Prior_Auth_Number", ' ') <> ''"""

TPL_COVERAGE_OVERLAPS_SQL = f"""WITH {_COVERAGES},
t AS (SELECT * FROM coverages WHERE "Effective_Date" IS NOT NULL AND ("Term_Date" IS NULL OR "Term_Date" >= "Effective_Date"))
SELECT a."Member_ID", a."Coverage_Type", a."TPL_ID" AS tpl_id_1, b."TPL_ID" AS tpl_id_2,
       greatest(a."Effective_Date", b."Effective_Date") AS overlap_start,
       CASE WHEN a."Term_Date" IS NULL THEN b."Term_Date" WHEN b."Term_Date" IS NULL THEN a."Term_Date"
            ELSE least(a."Term_Date", b."Term_Date") END AS overlap_end
FROM t a JOIN t b ON a."Member_ID" = b."Member_ID" AND a."Coverage_Type" = b."Coverage_Type" AND a."TPL_ID" < b."TPL_ID"
WHERE (b."Term_Date" IS NULL OR a."Effective_Date" <= b."Term_Date") AND (a."Term_Date" IS NULL OR b."Effective_Date" <= a."Term_Date")"""

PHARMACY_REFILL_GAPS_SQL = f"""WITH {_FILLS},
f AS (SELECT *, lag("Rx_Claim_ID") OVER w AS prev_id, lag("Fill_Date") OVER w AS prev_date, lag("Days_Supply") OVER w AS prev_days
      FROM fills WHERE "Claim_Status" = 'P' AND "Reversal_Indicator" <> 'Y' AND "Fill_Date" IS NOT NULL AND "Days_Supply" IS NOT NULL
      WINDOW w AS (PARTITION BY "Member_ID", "GCN_Sequence_Number" ORDER BY "Fill_Date", "Rx_Claim_ID"))
SELECT "Member_ID", "GCN_Sequence_Number", "Rx_Claim_ID", prev_id AS previous_rx_claim_id, "Fill_Date",
       CAST("Fill_Date" - (prev_date + prev_days) AS INTEGER) AS gap_days
FROM f WHERE prev_id IS NOT NULL AND "Fill_Date" - (prev_date + prev_days) > 30"""

REBATE_UTILIZATION_RECONCILIATION_SQL = f"""WITH {_FILLS}, {_REBATES},
used AS (SELECT "NDC_Code" AS ndc, CAST(year("Fill_Date") AS INTEGER) AS y, CAST(quarter("Fill_Date") AS INTEGER) AS q,
                count(*) AS claim_count, sum("Quantity_Dispensed") AS claim_units
         FROM fills WHERE "Claim_Status" = 'P' AND "Reversal_Indicator" <> 'Y' AND "Fill_Date" IS NOT NULL GROUP BY ALL),
inv AS (SELECT "NDC_Code" AS ndc, "Rebate_Year" AS y,
               CASE WHEN regexp_full_match("Rebate_Quarter", '[0-9]') THEN CAST("Rebate_Quarter" AS INTEGER) END AS q,
               sum("Units_Reimbursed") AS invoiced_units, CAST(sum("Number_Of_Prescriptions") AS BIGINT) AS invoiced_prescriptions
        FROM rebates GROUP BY ALL)
SELECT coalesce(u.ndc, i.ndc) AS "NDC_Code", coalesce(u.y, i.y) AS year, coalesce(u.q, i.q) AS quarter,
       u.claim_count, u.claim_units, i.invoiced_units, i.invoiced_prescriptions
FROM used u FULL JOIN inv i ON u.ndc = i.ndc AND u.y = i.y AND u.q = i.q"""

CODE_ANCESTRY_SQL = f"""WITH RECURSIVE codes AS ({duck_sql.latest_sql(DOMAINS['REFERENCE'])}),
links AS (
  SELECT c."Reference_Table_ID" AS t, c."Code_Value" AS c, c."Parent_Code" AS p
  FROM codes c JOIN codes q ON q."Reference_Table_ID" = c."Reference_Table_ID" AND q."Code_Value" = c."Parent_Code"
  WHERE rtrim(c."Parent_Code", ' ') <> '' AND c."Parent_Code" <> c."Code_Value"
),
walk AS (
  SELECT t, c AS start, p AS cur, 1 AS depth, [c, p] AS path FROM links
  UNION ALL
  SELECT w.t, w.start, l.p, w.depth + 1, list_append(w.path, l.p)
  FROM walk w JOIN links l ON l.t = w.t AND l.c = w.cur WHERE NOT list_contains(w.path, l.p)
)
SELECT t AS "Reference_Table_ID", start AS "Code_Value", cur AS ancestor_code, CAST(depth AS INTEGER) AS depth FROM walk"""

PA_DECISION_TURNAROUND_SQL = f"""WITH {_AUTHS},
d AS (SELECT "Urgency_Indicator", "Service_Type", "Decision_Date" - "Requested_Date" AS days FROM auths
      WHERE "Requested_Date" IS NOT NULL AND "Decision_Date" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY "Urgency_Indicator", "Service_Type") AS n FROM d
           WINDOW w AS (PARTITION BY "Urgency_Indicator", "Service_Type" ORDER BY days))
SELECT "Urgency_Indicator", "Service_Type", max(n) AS requests, avg(days) AS mean_days,
       CAST(min(days) FILTER (WHERE pos * 100 >= n * 90) AS DOUBLE) AS p90_days
FROM ranked GROUP BY 1, 2"""
