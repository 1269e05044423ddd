"""Medical claim reports over the curated (latest-state) claims and the histories.

Every report aggregates before it joins: per-provider, per-member and
per-authorization measures are reduced with partial aggregation first, so a
provider that bills a tenth of all claims never lands whole in one task; joins
against histories are equi-joins on the key with the validity interval as a
condition, and adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..domains import DOMAINS
from ..functions import duck_sql
from ..functions.columns import is_blank, utc_date
from ..operators.history import as_of_join
from ..operators.latest import ORDER, decode_latest, latest_lines
from ..sources.landing import read_domain_lines
from .curation import curated, current_rows, keyed_lines
from .members import MONTHS_FIRST, MONTHS_LAST, member_months, month_starts


def claims(spark: SparkSession, lines_dir: str) -> DataFrame:
    return curated(spark, lines_dir, "MEDICAL_CLAIMS")


def provider_paid_by_month(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Paid claims, paid and billed totals per billing provider and month of payment."""
    c = claims(spark, lines_dir).filter((F.col("Claim_Status") == "P") & F.col("Paid_Date").isNotNull())
    return c.groupBy("Billing_Provider_ID", F.trunc("Paid_Date", "month").alias("paid_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("Paid_Amount").alias("paid"),
        F.sum("Billed_Amount").alias("billed"),
    )


def inpatient_readmissions(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Hospital stays from paid inpatient claims, and whether the member came back within 30 days.

    Claims that share a day, directly or through others, are one stay.  Claims are
    reduced to one row per member and admission date first, so a window holds a
    member's days and never all claims.
    """
    paid = claims(spark, lines_dir).filter(
        (F.col("Claim_Status") == "P") & ~is_blank(F.col("Member_ID")) & (F.col("Admission_Date") <= F.col("Discharge_Date"))
    )
    days = paid.groupBy("Member_ID", "Admission_Date").agg(
        F.max("Discharge_Date").alias("_out"), F.count(F.lit(1)).alias("_claims"), F.sum("Paid_Amount").alias("_paid")
    )
    by_day = Window.partitionBy("Member_ID").orderBy("Admission_Date")
    left = F.max("_out").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("_new", F.when(left >= F.col("Admission_Date"), 0).otherwise(1))
    stays = (
        starts.withColumn("_stay", F.sum("_new").over(by_day))
        .groupBy("Member_ID", "_stay")
        .agg(
            F.min("Admission_Date").alias("admitted"),
            F.max("_out").alias("discharged"),
            F.sum("_claims").alias("claims"),
            F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(21,2)").alias("paid"),
        )
        .withColumn("next_admitted", F.lead("admitted").over(Window.partitionBy("Member_ID").orderBy("admitted")))
    )
    back = F.coalesce(F.datediff("next_admitted", "discharged") <= 30, F.lit(False))
    return stays.select("Member_ID", "admitted", "discharged", "claims", "paid", "next_admitted", back.alias("readmitted"))


def member_history_as_of_join_coverage(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Per landing month, the claims whose member has no history version valid on the service date.

    Versions are gathered per member first (at most one per landed file), so each
    claim meets one row.
    """
    lay = DOMAINS["MEDICAL_CLAIMS"]
    latest = latest_lines(keyed_lines(read_domain_lines(spark, lines_dir, lay), lay), lay)
    landed = decode_latest(latest, lay, [F.trunc(utc_date(F.col(f"{ORDER}.fmt")), "month").alias("landing_month")])
    spans = curated(spark, lines_dir, "MEMBER").groupBy("Member_ID").agg(
        F.collect_list(F.struct("effective_date", "end_date")).alias("_spans"), F.min("effective_date").alias("_first")
    )
    day = F.col("From_DOS")
    valid = F.exists("_spans", lambda v: (v["effective_date"] <= day) & (v["end_date"].isNull() | (day < v["end_date"])))
    judged = landed.select("landing_month", "Member_ID", "From_DOS").join(spans, "Member_ID", "left").select(
        "landing_month", (~F.coalesce(valid, F.lit(False))).alias("_uncovered"), F.coalesce(day < F.col("_first"), F.lit(False)).alias("_early")
    )
    return judged.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if("_uncovered").alias("uncovered_claims"),
        F.count_if(F.col("_uncovered") & F.col("_early")).alias("before_first_version"),
        (F.count_if("_uncovered") / F.count(F.lit(1))).alias("uncovered_share"),
    )


def exact_percentiles_by(df: DataFrame, group, value: str, percents) -> DataFrame:
    """Exact percentiles per group: for p in ``percents``, the smallest value L such that at
    least p percent of the group's values are <= L.

    Rows are reduced to (group, value, count) first, so the per-group running
    sum runs over distinct values (days, here), never over rows; the result is
    exact and as cheap to distribute as a sketch.
    """
    group = [group] if isinstance(group, str) else list(group)
    counted = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value)
    ranked = counted.select(
        *group,
        value,
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*group)).alias("_n"),
    )
    return ranked.groupBy(*group).agg(
        *[F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"_p{p}") for p in percents]
    )


def claim_lag_percentiles(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of days from service to receipt, per claim type (exact)."""
    c = claims(spark, lines_dir).filter(F.col("From_DOS").isNotNull() & F.col("Received_Date").isNotNull())
    lags = c.select("Claim_Type", F.datediff("Received_Date", "From_DOS").alias("lag"))
    counts = lags.groupBy("Claim_Type").agg(F.count(F.lit(1)).alias("claims"))
    pct = exact_percentiles_by(lags, "Claim_Type", "lag", (50, 90, 99))
    return counts.join(pct, "Claim_Type").select(
        "Claim_Type",
        "claims",
        F.col("_p50").cast("double").alias("p50"),
        F.col("_p90").cast("double").alias("p90"),
        F.col("_p99").cast("double").alias("p99"),
    )


def distinct_count_by(df: DataFrame, group: str, item: str) -> DataFrame:
    """Distinct ``item`` per ``group`` as two aggregations: distinct pairs first (hashed on
    both columns, so a hot group spreads over many tasks), then a count per group."""
    return df.select(group, item).distinct().groupBy(group).agg(F.count(F.lit(1)).alias("distinct_items"))


def approx_members_per_provider(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Distinct members served per billing provider, with the provider's claim count.

    The distinct count is computed exactly by a two-phase aggregation, which is as
    cheap to distribute as a sketch here and carries no estimation error.
    """
    c = claims(spark, lines_dir).filter(~is_blank(F.col("Member_ID")))
    counts = c.groupBy("Billing_Provider_ID").agg(F.count(F.lit(1)).alias("claims"))
    members = distinct_count_by(c, "Billing_Provider_ID", "Member_ID")
    return members.join(counts, "Billing_Provider_ID").select(
        "Billing_Provider_ID", F.col("distinct_items").alias("approx_members"), "claims"
    )


def frequent_utilizers_approx(spark: SparkSession, lines_dir: str, top: int = 100) -> DataFrame:
    """The members with the most claims (top ``top``), with their claim counts.

    Counts are exact (partial aggregation per member); the top-k keeps only
    ``top`` rows per task before the final merge.
    """
    c = claims(spark, lines_dir).filter(~is_blank(F.col("Member_ID")))
    counts = c.groupBy("Member_ID").agg(F.count(F.lit(1)).alias("approx_claims"))
    return counts.orderBy(F.desc("approx_claims"), F.asc("Member_ID")).limit(top)


def exact_median_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, low, high): the one or two middle values of each group, whose mean is its median.

    A first pass counts rows by ranges of the value, a few thousand per group at
    most; only the ranges that hold the middle are then ordered value by value.  So
    no task sorts a whole group, however many rows or values it has.
    """
    part = F.floor(F.log2(F.greatest(F.col(value).cast("double"), F.lit(0.0)) + 1) * 64)
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_part", part)
    parts = counted.groupBy(group, "_part").agg(F.sum("_c").alias("_in_part"))
    up_to = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    def holds(position: Column, before: str, rows: str) -> Column:
        return (F.col(before) < position) & (position <= F.col(before) + F.col(rows))

    middle = parts.select(
        group,
        "_part",
        "_in_part",
        (F.sum("_in_part").over(up_to) - F.col("_in_part")).alias("_before_part"),
        F.sum("_in_part").over(Window.partitionBy(group)).alias("n"),
    ).filter(holds(low, "_before_part", "_in_part") | holds(high, "_before_part", "_in_part"))
    inside = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(middle, [group, "_part"]).withColumn("_before", F.col("_before_part") + F.sum("_c").over(inside) - F.col("_c"))
    return ranked.groupBy(group).agg(
        F.first("n").alias("n"),
        F.max(F.when(holds(low, "_before", "_c"), F.col(value))).alias("low"),
        F.max(F.when(holds(high, "_before", "_c"), F.col(value))).alias("high"),
    )


def billed_amount_outliers(spark: SparkSession, lines_dir: str, min_claims: int = 20, factor: int = 3) -> DataFrame:
    """Claims billed above ``factor`` times their principal procedure's median billed amount, compared exactly."""
    c = claims(spark, lines_dir).filter(F.col("Billed_Amount").isNotNull() & ~is_blank(F.col("Principal_Procedure_Code")))
    med = exact_median_by(c, "Principal_Procedure_Code", "Billed_Amount").filter((F.col("n") >= min_claims) & (F.col("high") > 0))
    j = c.select("Claim_ID", "Principal_Procedure_Code", "Billed_Amount").join(med, "Principal_Procedure_Code")
    median = (F.col("low") + F.col("high")).cast("double") / 2
    return j.filter(2 * F.col("Billed_Amount") > factor * (F.col("low") + F.col("high"))).select(
        "Claim_ID",
        "Principal_Procedure_Code",
        "Billed_Amount",
        median.alias("median_billed"),
        (F.col("Billed_Amount").cast("double") / median).alias("ratio"),
    )


def claims_member_as_of(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Each claim with its member's attributes as they were on the date of service."""
    c = claims(spark, lines_dir).select("Claim_ID", "Member_ID", "From_DOS")
    hist = curated(spark, lines_dir, "MEMBER")
    cols = ["Aid_Category", "Eligibility_Status", "MCO_Plan_ID", "PCP_Provider_ID", "County_Code"]
    j = as_of_join(c, hist, "Member_ID", "Member_ID", "From_DOS", cols)
    return j.select("Claim_ID", "Member_ID", "From_DOS", *cols, F.col("_eff").alias("member_effective_date"))


def claims_provider_as_of(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Each claim with its billing provider's attributes as they were on the date of service."""
    c = claims(spark, lines_dir).select("Claim_ID", "Billing_Provider_ID", "From_DOS")
    hist = curated(spark, lines_dir, "PROVIDER")
    cols = ["Provider_Name", "Specialty_Code_1", "Status", "Group_Affiliation_ID"]
    j = as_of_join(c, hist, "Billing_Provider_ID", "Provider_ID", "From_DOS", cols)
    return j.select("Claim_ID", "Billing_Provider_ID", "From_DOS", *cols, F.col("_eff").alias("provider_effective_date"))


def claims_eligibility_check(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Whether each claim's member was eligible on the date of service (current eligibility span)."""
    c = claims(spark, lines_dir).select("Claim_ID", "Member_ID", "From_DOS")
    m = current_rows(spark, lines_dir, "MEMBER").select(
        F.col("Member_ID").alias("_m"), "Eligibility_Start", "Eligibility_End", F.lit(True).alias("_found")
    )
    j = c.join(m, F.col("Member_ID") == F.col("_m"), "left")
    dos, start, end = F.col("From_DOS"), F.col("Eligibility_Start"), F.col("Eligibility_End")
    result = (
        F.when(F.col("_found").isNull(), "NO_MEMBER")
        .when(dos.isNull() | start.isNull(), "UNKNOWN")
        .when((start <= dos) & (end.isNull() | (dos <= end)), "ELIGIBLE")
        .otherwise("NOT_ELIGIBLE")
    )
    return j.select("Claim_ID", "Member_ID", "From_DOS", result.alias("eligibility_result"))


def claims_provider_enrollment_check(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Whether each claim's billing provider was enrolled and not terminated on the date of service."""
    c = claims(spark, lines_dir).select("Claim_ID", "Billing_Provider_ID", "From_DOS")
    p = current_rows(spark, lines_dir, "PROVIDER").select(
        F.col("Provider_ID").alias("_p"), "Enrollment_Date", "Termination_Date", F.lit(True).alias("_found")
    )
    j = c.join(p, F.col("Billing_Provider_ID") == F.col("_p"), "left")
    dos, start, end = F.col("From_DOS"), F.col("Enrollment_Date"), F.col("Termination_Date")
    result = (
        F.when(F.col("_found").isNull(), "NO_PROVIDER")
        .when(dos.isNull() | start.isNull(), "UNKNOWN")
        .when((start <= dos) & (end.isNull() | (dos <= end)), "ENROLLED")
        .otherwise("NOT_ENROLLED")
    )
    return j.select("Claim_ID", "Billing_Provider_ID", "From_DOS", result.alias("enrollment_result"))


CODE_FIELDS = (
    ("Principal_Diagnosis_Code", "DIAG"),
    ("Diagnosis_Code_2", "DIAG"),
    ("Diagnosis_Code_3", "DIAG"),
    ("Diagnosis_Code_4", "DIAG"),
    ("Principal_Procedure_Code", "PROC"),
    ("Procedure_Code_2", "PROC"),
)


def claim_code_validation(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Diagnosis and procedure codes on claims that are unknown or not in force on the date of service."""
    c = claims(spark, lines_dir)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("code_field"), F.col(f).alias("code"), F.lit(t).alias("table")) for f, t in CODE_FIELDS]
    )
    fields = c.select("Claim_ID", "From_DOS", F.inline(pairs)).filter(~is_blank(F.col("code")))
    codes = curated(spark, lines_dir, "REFERENCE").select(
        F.col("Reference_Table_ID").alias("table"),
        F.col("Code_Value").alias("code"),
        "Effective_Date",
        "Termination_Date",
        F.lit(True).alias("_found"),
    )
    codes = codes.filter(F.col("table").isin("DIAG", "PROC"))
    j = fields.join(codes, ["table", "code"], "left")
    dos = F.col("From_DOS")
    status = (
        F.when(F.col("_found").isNull(), "UNKNOWN_CODE")
        .when(dos.isNull(), "NO_DATE")
        .when(
            (F.col("Effective_Date").isNotNull() & (dos < F.col("Effective_Date")))
            | (F.col("Termination_Date").isNotNull() & (dos > F.col("Termination_Date"))),
            "NOT_EFFECTIVE",
        )
    )
    return j.select("Claim_ID", "code_field", "code", status.alias("status")).filter(F.col("status").isNotNull())


DUPLICATE_KEYS = ["Member_ID", "Billing_Provider_ID", "From_DOS", "Principal_Procedure_Code", "Billed_Amount"]


def duplicate_claim_detection(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Distinct claims sharing member, billing provider, service date, procedure and billed amount."""
    c = claims(spark, lines_dir).filter((F.col("Claim_Status") != "R") & (F.col("Claim_Frequency_Code") != "8"))
    for k in DUPLICATE_KEYS:
        col = F.col(k)
        c = c.filter(col.isNotNull() & (~is_blank(col) if k not in ("From_DOS", "Billed_Amount") else F.lit(True)))
    c = c.select("Claim_ID", *DUPLICATE_KEYS)
    groups = c.groupBy(*DUPLICATE_KEYS).agg(
        F.count(F.lit(1)).alias("group_size"), F.min("Claim_ID").alias("first_claim_id")
    ).filter(F.col("group_size") >= 2)
    return c.join(groups, DUPLICATE_KEYS).select("Claim_ID", *DUPLICATE_KEYS, "group_size", "first_claim_id")


def claim_payment_reconciliation(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Claim paid amounts against the net of financial transactions posted to each claim."""
    c = claims(spark, lines_dir).select("Claim_ID", F.col("Claim_Status").alias("_status"), F.col("Paid_Amount").alias("claim_paid"), F.lit(True).alias("_claim"))
    f = curated(spark, lines_dir, "FINANCE").filter(~is_blank(F.col("Claim_ID")) & (F.col("Void_Indicator") != "Y"))
    net = f.groupBy("Claim_ID").agg(F.sum("Amount").alias("finance_net"), F.lit(True).alias("_txn"))
    j = c.join(net, "Claim_ID", "full").filter((F.col("_status") == "P") | F.col("_txn").isNotNull())
    diff = F.coalesce("finance_net", F.lit(0)) - F.coalesce("claim_paid", F.lit(0))
    status = (
        F.when(F.col("_claim").isNull(), "FINANCE_ONLY")
        .when(F.col("_txn").isNull(), "CLAIM_ONLY")
        .when(diff == 0, "MATCH")
        .otherwise("MISMATCH")
    )
    return j.select("Claim_ID", "claim_paid", "finance_net", diff.cast("decimal(22,2)").alias("difference"), status.alias("status"))


def tpl_coordination_check(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Paid claims with no third-party recovery although the member had verified medical coverage that day."""
    c = claims(spark, lines_dir).filter(
        (F.col("Claim_Status") == "P")
        & (F.col("TPL_Amount").isNull() | (F.col("TPL_Amount") == 0))
        & F.col("From_DOS").isNotNull()
    ).select("Claim_ID", "Member_ID", "From_DOS", "Paid_Amount")
    t = curated(spark, lines_dir, "TPL").filter((F.col("Coverage_Type") == "MD") & (F.col("Verification_Status") == "V")).select(
        "TPL_ID", F.col("Member_ID").alias("_m"), "Carrier_Code", "Effective_Date", "Term_Date"
    )
    cond = (
        (F.col("Member_ID") == F.col("_m"))
        & (F.col("Effective_Date") <= F.col("From_DOS"))
        & (F.col("Term_Date").isNull() | (F.col("From_DOS") <= F.col("Term_Date")))
    )
    return c.join(t, cond).select("Claim_ID", "TPL_ID", "Member_ID", "From_DOS", "Carrier_Code", "Paid_Amount")


def prior_auth_unit_usage(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Units approved on each authorization against units billed on paid claims citing it."""
    pa = curated(spark, lines_dir, "PRIOR_AUTH").filter(F.col("Decision_Status").isin("A", "M")).select(
        "PA_ID", "Member_ID", "Approved_Units"
    )
    use = (
        claims(spark, lines_dir)
        .filter(F.col("Claim_Status") == "P")
        .groupBy(F.col("Prior_Auth_Number").alias("PA_ID"))
        .agg(F.count(F.lit(1)).alias("_claims"), F.sum("Units").alias("_units"))
    )
    j = pa.join(use, "PA_ID", "left")
    used = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return j.select(
        "PA_ID",
        "Member_ID",
        "Approved_Units",
        F.coalesce(F.col("_claims"), F.lit(0)).cast("bigint").alias("claims"),
        used.alias("used_units"),
        F.when(F.col("Approved_Units").isNotNull(), used > F.col("Approved_Units")).alias("over_used"),
    )


def member_utilization_summary(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Per current member: paid medical claims, pharmacy fills and authorizations in one row."""
    m = current_rows(spark, lines_dir, "MEMBER").select("Member_ID", "Aid_Category")
    med = (
        claims(spark, lines_dir)
        .filter(F.col("Claim_Status") == "P")
        .groupBy("Member_ID")
        .agg(F.count(F.lit(1)).alias("medical_claims"), F.sum("Paid_Amount").alias("medical_paid"))
    )
    rx = (
        curated(spark, lines_dir, "PHARMACY_CLAIMS")
        .filter((F.col("Claim_Status") == "P") & (F.col("Reversal_Indicator") != "Y"))
        .groupBy("Member_ID")
        .agg(F.count(F.lit(1)).alias("rx_fills"), F.sum("Paid_Amount").alias("rx_paid"))
    )
    pa = curated(spark, lines_dir, "PRIOR_AUTH").groupBy("Member_ID").agg(F.count(F.lit(1)).alias("authorizations"))
    j = m.join(med, "Member_ID", "left").join(rx, "Member_ID", "left").join(pa, "Member_ID", "left")
    return j.select(
        "Member_ID",
        "Aid_Category",
        F.coalesce("medical_claims", F.lit(0)).cast("bigint").alias("medical_claims"),
        F.coalesce("medical_paid", F.lit(0)).cast("decimal(21,2)").alias("medical_paid"),
        F.coalesce("rx_fills", F.lit(0)).cast("bigint").alias("rx_fills"),
        F.coalesce("rx_paid", F.lit(0)).cast("decimal(19,2)").alias("rx_paid"),
        F.coalesce("authorizations", F.lit(0)).cast("bigint").alias("authorizations"),
    )


def pmpm_cost_by_aid_category(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Paid medical cost per member per month by aid category (the category on the service date)."""
    hist = curated(spark, lines_dir, "MEMBER")
    months = month_starts(spark)
    c = claims(spark, lines_dir).filter((F.col("Claim_Status") == "P") & F.col("From_DOS").isNotNull()).select(
        "Claim_ID", "Member_ID", "From_DOS", "Paid_Amount"
    )
    attributed = as_of_join(c, hist, "Member_ID", "Member_ID", "From_DOS", ["Aid_Category"]).filter(F.col("_eff").isNotNull())
    month = F.trunc("From_DOS", "month")
    paid = (
        attributed.filter((month >= F.lit(MONTHS_FIRST)) & (month <= F.lit(MONTHS_LAST)))
        .groupBy(month.alias("month"), "Aid_Category")
        .agg(F.sum("Paid_Amount").alias("_paid"))
    )
    mm = member_months(hist, months).withColumnRenamed("members", "member_months")
    j = mm.join(paid, ["month", "Aid_Category"], "full")
    member_months_col = F.coalesce("member_months", F.lit(0)).cast("bigint")
    paid_col = F.coalesce("_paid", F.lit(0)).cast("decimal(21,2)")
    return j.select(
        "month",
        "Aid_Category",
        member_months_col.alias("member_months"),
        paid_col.alias("paid"),
        F.when(member_months_col > 0, paid_col.cast("double") / member_months_col).alias("pmpm"),
    )


# Reference SQL (DuckDB, line tables as views) for the exactly-stated reports above.
_CLAIMS = f"claims AS ({duck_sql.latest_sql(DOMAINS['MEDICAL_CLAIMS'])})"
_FINANCE = f"finance AS ({duck_sql.latest_sql(DOMAINS['FINANCE'])})"
_AUTHS = f"auths AS ({duck_sql.latest_sql(DOMAINS['PRIOR_AUTH'])})"

PROVIDER_PAID_BY_MONTH_SQL = f"""WITH {_CLAIMS}
SELECT "Billing_Provider_ID", CAST(date_trunc('month', "Paid_Date") AS DATE) AS paid_month,
       count(*) AS claims, sum("Paid_Amount") AS paid, sum("Billed_Amount") AS billed
FROM claims WHERE "Claim_Status" = 'P' AND "Paid_Date" IS NOT NULL GROUP BY ALL"""

DUPLICATE_CLAIM_DETECTION_SQL = f"""WITH {_CLAIMS},
c AS (SELECT * FROM claims WHERE "Claim_Status" <> 'R' AND "Claim_Frequency_Code" <> '8'
      AND rtrim("Member_ID", ' ') <> '' AND rtrim("Billing_Provider_ID", ' ') <> ''
      AND "From_DOS" IS NOT NULL AND rtrim("Principal_Procedure_Code", ' ') <> '' AND "Billed_Amount" IS NOT NULL),
g AS (SELECT *, count(*) OVER w AS group_size, min("Claim_ID") OVER w AS first_claim_id FROM c
      WINDOW w AS (PARTITION BY "Member_ID", "Billing_Provider_ID", "From_DOS", "Principal_Procedure_Code", "Billed_Amount"))
SELECT "Claim_ID", "Member_ID", "Billing_Provider_ID", "From_DOS", "Principal_Procedure_Code", "Billed_Amount", group_size, first_claim_id
FROM g WHERE group_size >= 2"""

CLAIM_PAYMENT_RECONCILIATION_SQL = f"""WITH {_CLAIMS}, {_FINANCE},
net AS (SELECT "Claim_ID", sum("Amount") AS finance_net FROM finance
        WHERE rtrim("Claim_ID", ' ') <> '' AND "Void_Indicator" <> 'Y' GROUP BY 1),
j AS (SELECT coalesce(c."Claim_ID", n."Claim_ID") AS "Claim_ID", c."Claim_Status" AS st, c."Claim_ID" IS NOT NULL AS has_claim,
             n."Claim_ID" IS NOT NULL AS has_txn, c."Paid_Amount" AS claim_paid, n.finance_net
      FROM claims c FULL JOIN net n ON c."Claim_ID" = n."Claim_ID")
SELECT "Claim_ID", claim_paid, CAST(finance_net AS DECIMAL(21,2)) AS finance_net,
       CAST(coalesce(finance_net, 0) - coalesce(claim_paid, 0) AS DECIMAL(22,2)) AS difference,
       CASE WHEN NOT has_claim THEN 'FINANCE_ONLY' WHEN NOT has_txn THEN 'CLAIM_ONLY'
            WHEN coalesce(finance_net, 0) - coalesce(claim_paid, 0) = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM j WHERE st = 'P' OR has_txn"""

PRIOR_AUTH_UNIT_USAGE_SQL = f"""WITH {_CLAIMS}, {_AUTHS},
use AS (SELECT "Prior_Auth_Number" AS pa, count(*) AS n, sum("Units") AS u FROM claims WHERE "Claim_Status" = 'P' GROUP BY 1)
SELECT a."PA_ID", a."Member_ID", a."Approved_Units", coalesce(n, 0) AS claims, CAST(coalesce(u, 0) AS BIGINT) AS used_units,
       CASE WHEN a."Approved_Units" IS NULL THEN NULL ELSE coalesce(u, 0) > a."Approved_Units" END AS over_used
FROM auths a LEFT JOIN use ON use.pa = a."PA_ID" WHERE a."Decision_Status" IN ('A', 'M')"""

_CODES = f"codes AS ({duck_sql.latest_sql(DOMAINS['REFERENCE'])})"
_COVERAGES = f"coverages AS ({duck_sql.latest_sql(DOMAINS['TPL'])})"

CLAIM_CODE_VALIDATION_SQL = f"""WITH {_CLAIMS}, {_CODES},
fields AS (
  {" UNION ALL ".join(f"SELECT \"Claim_ID\", \"From_DOS\", '{f}' AS code_field, \"{f}\" AS code, '{t}' AS tbl FROM claims" for f, t in CODE_FIELDS)}
),
checked AS (
  SELECT f.*, c."Code_Value" IS NOT NULL AS found, c."Effective_Date" AS eff, c."Termination_Date" AS term
  FROM fields f LEFT JOIN codes c ON c."Reference_Table_ID" = f.tbl AND c."Code_Value" = f.code
  WHERE rtrim(f.code, ' ') <> ''
)
SELECT "Claim_ID", code_field, code,
       CASE WHEN NOT found THEN 'UNKNOWN_CODE' WHEN "From_DOS" IS NULL THEN 'NO_DATE'
            WHEN "From_DOS" < eff OR "From_DOS" > term THEN 'NOT_EFFECTIVE' END AS status
FROM checked
WHERE NOT found OR "From_DOS" IS NULL OR "From_DOS" < eff OR "From_DOS" > term"""

TPL_COORDINATION_CHECK_SQL = f"""WITH {_CLAIMS}, {_COVERAGES}
SELECT c."Claim_ID", t."TPL_ID", c."Member_ID", c."From_DOS", t."Carrier_Code", c."Paid_Amount"
FROM claims c JOIN coverages t ON t."Member_ID" = c."Member_ID"
WHERE c."Claim_Status" = 'P' AND (c."TPL_Amount" IS NULL OR c."TPL_Amount" = 0) AND c."From_DOS" IS NOT NULL
  AND t."Coverage_Type" = 'MD' AND t."Verification_Status" = 'V'
  AND t."Effective_Date" <= c."From_DOS" AND (t."Term_Date" IS NULL OR c."From_DOS" <= t."Term_Date")"""

_MEMBER_HISTORY = f"hist AS ({duck_sql.history_sql(DOMAINS['MEMBER'])})"
_PROVIDER_HISTORY = f"phist AS ({duck_sql.history_sql(DOMAINS['PROVIDER'])})"
_FILLS = f"fills AS ({duck_sql.latest_sql(DOMAINS['PHARMACY_CLAIMS'])})"

CLAIMS_MEMBER_AS_OF_SQL = f"""WITH {_CLAIMS}, {_MEMBER_HISTORY}
SELECT c."Claim_ID", c."Member_ID", c."From_DOS", h."Aid_Category", h."Eligibility_Status", h."MCO_Plan_ID",
       h."PCP_Provider_ID", h."County_Code", h.effective_date AS member_effective_date
FROM claims c LEFT JOIN hist h ON h."Member_ID" = c."Member_ID" AND h.effective_date <= c."From_DOS"
  AND (h.end_date IS NULL OR c."From_DOS" < h.end_date)"""

CLAIMS_PROVIDER_AS_OF_SQL = f"""WITH {_CLAIMS}, {_PROVIDER_HISTORY}
SELECT c."Claim_ID", c."Billing_Provider_ID", c."From_DOS", h."Provider_Name", h."Specialty_Code_1", h."Status",
       h."Group_Affiliation_ID", h.effective_date AS provider_effective_date
FROM claims c LEFT JOIN phist h ON h."Provider_ID" = c."Billing_Provider_ID" AND h.effective_date <= c."From_DOS"
  AND (h.end_date IS NULL OR c."From_DOS" < h.end_date)"""

CLAIMS_ELIGIBILITY_CHECK_SQL = f"""WITH {_CLAIMS}, {_MEMBER_HISTORY},
cur AS (SELECT "Member_ID", "Eligibility_Start", "Eligibility_End" FROM hist WHERE is_current)
SELECT c."Claim_ID", c."Member_ID", c."From_DOS",
       CASE WHEN m."Member_ID" IS NULL THEN 'NO_MEMBER'
            WHEN c."From_DOS" IS NULL OR m."Eligibility_Start" IS NULL THEN 'UNKNOWN'
            WHEN m."Eligibility_Start" <= c."From_DOS" AND (m."Eligibility_End" IS NULL OR c."From_DOS" <= m."Eligibility_End") THEN 'ELIGIBLE'
            ELSE 'NOT_ELIGIBLE' END AS eligibility_result
FROM claims c LEFT JOIN cur m ON m."Member_ID" = c."Member_ID\""""

CLAIMS_PROVIDER_ENROLLMENT_CHECK_SQL = f"""WITH {_CLAIMS}, {_PROVIDER_HISTORY},
cur AS (SELECT "Provider_ID", "Enrollment_Date", "Termination_Date" FROM phist WHERE is_current)
SELECT c."Claim_ID", c."Billing_Provider_ID", c."From_DOS",
       CASE WHEN p."Provider_ID" IS NULL THEN 'NO_PROVIDER'
            WHEN c."From_DOS" IS NULL OR p."Enrollment_Date" IS NULL THEN 'UNKNOWN'
            WHEN p."Enrollment_Date" <= c."From_DOS" AND (p."Termination_Date" IS NULL OR c."From_DOS" <= p."Termination_Date") THEN 'ENROLLED'
            ELSE 'NOT_ENROLLED' END AS enrollment_result
FROM claims c LEFT JOIN cur p ON p."Provider_ID" = c."Billing_Provider_ID\""""

MEMBER_UTILIZATION_SUMMARY_SQL = f"""WITH {_CLAIMS}, {_MEMBER_HISTORY}, {_FILLS}, {_AUTHS},
med AS (SELECT "Member_ID", count(*) AS n, sum("Paid_Amount") AS paid FROM claims WHERE "Claim_Status" = 'P' GROUP BY 1),
rx AS (SELECT "Member_ID", count(*) AS n, sum("Paid_Amount") AS paid FROM fills
       WHERE "Claim_Status" = 'P' AND "Reversal_Indicator" <> 'Y' GROUP BY 1),
pa AS (SELECT "Member_ID", count(*) AS n FROM auths GROUP BY 1)
SELECT h."Member_ID", h."Aid_Category", coalesce(med.n, 0) AS medical_claims,
       CAST(coalesce(med.paid, 0) AS DECIMAL(21,2)) AS medical_paid, coalesce(rx.n, 0) AS rx_fills,
       CAST(coalesce(rx.paid, 0) AS DECIMAL(19,2)) AS rx_paid, coalesce(pa.n, 0) AS authorizations
FROM hist h LEFT JOIN med ON med."Member_ID" = h."Member_ID" LEFT JOIN rx ON rx."Member_ID" = h."Member_ID"
LEFT JOIN pa ON pa."Member_ID" = h."Member_ID"
WHERE h.is_current"""

PMPM_COST_BY_AID_CATEGORY_SQL = f"""WITH {_CLAIMS}, {_MEMBER_HISTORY},
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
mm AS (SELECT month, "Aid_Category", count(DISTINCT "Member_ID") AS member_months
       FROM months JOIN hist ON effective_date <= month AND (end_date IS NULL OR month < end_date)
       WHERE "Eligibility_Status" = 'A' GROUP BY ALL),
paid AS (SELECT CAST(date_trunc('month', c."From_DOS") AS DATE) AS month, h."Aid_Category", sum(c."Paid_Amount") AS paid
         FROM claims c JOIN hist h ON h."Member_ID" = c."Member_ID" AND h.effective_date <= c."From_DOS"
           AND (h.end_date IS NULL OR c."From_DOS" < h.end_date)
         WHERE c."Claim_Status" = 'P' AND c."From_DOS" IS NOT NULL
           AND date_trunc('month', c."From_DOS") BETWEEN DATE '2024-02-01' AND DATE '2024-12-01'
         GROUP BY ALL)
SELECT coalesce(mm.month, paid.month) AS month, coalesce(mm."Aid_Category", paid."Aid_Category") AS "Aid_Category",
       coalesce(mm.member_months, 0) AS member_months, CAST(coalesce(paid.paid, 0) AS DECIMAL(21,2)) AS paid,
       CASE WHEN coalesce(mm.member_months, 0) > 0 THEN CAST(coalesce(paid.paid, 0) AS DOUBLE) / mm.member_months END AS pmpm
FROM mm FULL JOIN paid ON mm.month = paid.month AND mm."Aid_Category" = paid."Aid_Category\""""

BILLED_AMOUNT_OUTLIERS_SQL = f"""WITH {_CLAIMS},
c AS (SELECT * FROM claims WHERE "Billed_Amount" IS NOT NULL AND rtrim("Principal_Procedure_Code", ' ') <> ''),
med AS (SELECT "Principal_Procedure_Code" AS code, median(CAST("Billed_Amount" AS DOUBLE)) AS m, count(*) AS n FROM c GROUP BY 1)
SELECT c."Claim_ID", c."Principal_Procedure_Code", c."Billed_Amount", med.m AS median_billed,
       CAST(c."Billed_Amount" AS DOUBLE) / med.m AS ratio
FROM c JOIN med ON med.code = c."Principal_Procedure_Code"
WHERE med.n >= 20 AND med.m > 0 AND CAST(c."Billed_Amount" AS DOUBLE) > 3 * med.m"""

APPROX_MEMBERS_PER_PROVIDER_SQL = f"""WITH {_CLAIMS}
SELECT "Billing_Provider_ID", count(DISTINCT "Member_ID") AS approx_members, count(*) AS claims
FROM claims WHERE rtrim("Member_ID", ' ') <> '' GROUP BY 1"""

FREQUENT_UTILIZERS_APPROX_SQL = f"""WITH {_CLAIMS}
SELECT "Member_ID", count(*) AS approx_claims FROM claims WHERE rtrim("Member_ID", ' ') <> ''
GROUP BY 1 ORDER BY approx_claims DESC, "Member_ID" LIMIT 100"""

CLAIM_LAG_PERCENTILES_SQL = f"""WITH {_CLAIMS},
lags AS (SELECT "Claim_Type", "Received_Date" - "From_DOS" AS lag FROM claims
         WHERE "From_DOS" IS NOT NULL AND "Received_Date" IS NOT NULL),
ranked AS (SELECT "Claim_Type", lag, row_number() OVER (PARTITION BY "Claim_Type" ORDER BY lag) AS pos,
                  count(*) OVER (PARTITION BY "Claim_Type") AS n FROM lags)
SELECT "Claim_Type", max(n) AS claims,
       CAST(min(lag) FILTER (WHERE pos * 100 >= n * 50) AS DOUBLE) AS p50,
       CAST(min(lag) FILTER (WHERE pos * 100 >= n * 90) AS DOUBLE) AS p90,
       CAST(min(lag) FILTER (WHERE pos * 100 >= n * 99) AS DOUBLE) AS p99
FROM ranked GROUP BY 1"""

INPATIENT_READMISSIONS_SQL = f"""
WITH c AS (
  SELECT * FROM ({duck_sql.latest_sql(DOMAINS["MEDICAL_CLAIMS"])})
  WHERE "Claim_Status" = 'P' AND trim("Member_ID", ' ') <> '' AND "Admission_Date" <= "Discharge_Date"
), firsts AS (
  SELECT DISTINCT "Member_ID", "Admission_Date" AS admitted FROM c
  WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o."Member_ID" = c."Member_ID"
                    AND o."Admission_Date" < c."Admission_Date" AND o."Discharge_Date" >= c."Admission_Date")
), spans AS (
  SELECT *, lead(admitted) OVER (PARTITION BY "Member_ID" ORDER BY admitted) AS next_admitted FROM firsts
), stays AS (
  SELECT s."Member_ID", s.admitted, max(c."Discharge_Date") AS discharged, count(*) AS claims,
         coalesce(sum(c."Paid_Amount"), 0) AS paid, s.next_admitted
  FROM spans s JOIN c ON c."Member_ID" = s."Member_ID" AND c."Admission_Date" >= s.admitted
                     AND (s.next_admitted IS NULL OR c."Admission_Date" < s.next_admitted)
  GROUP BY ALL
)
SELECT *, coalesce(next_admitted - discharged <= 30, false) AS readmitted FROM stays"""

_CLAIM = DOMAINS["MEDICAL_CLAIMS"]
MEMBER_HISTORY_AS_OF_JOIN_COVERAGE_SQL = f"""
WITH h AS ({duck_sql.history_sql(DOMAINS["MEMBER"])}),
ranked AS (
  SELECT date_trunc('month', timezone('UTC', file_modification_time))::DATE AS landing_month,
         {duck_sql.decode_sql(_CLAIM.field("Member_ID"))} AS m, {duck_sql.decode_sql(_CLAIM.field("From_DOS"))} AS dos,
         row_number() OVER (PARTITION BY {duck_sql.decode_sql(_CLAIM.field("Claim_ID"))}
           ORDER BY file_modification_time DESC, {duck_sql.decode_sql(_CLAIM.field("Last_Update_Date"))} DESC NULLS LAST,
                    source_file DESC, value DESC) AS rn
  FROM ({duck_sql.keyed_lines_sql(_CLAIM)})
), covered AS (
  SELECT landing_month,
         EXISTS (SELECT 1 FROM h WHERE "Member_ID" = m AND effective_date <= dos AND (end_date IS NULL OR dos < end_date)) AS ok,
         coalesce(dos < (SELECT min(effective_date) FROM h WHERE "Member_ID" = m), false) AS early
  FROM ranked WHERE rn = 1
)
SELECT landing_month, count(*) AS claims, count(*) FILTER (WHERE NOT ok) AS uncovered_claims,
       count(*) FILTER (WHERE NOT ok AND early) AS before_first_version,
       count(*) FILTER (WHERE NOT ok) / count(*) AS uncovered_share
FROM covered GROUP BY landing_month"""
