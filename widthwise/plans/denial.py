"""Claim denial scoring: learn from adjudicated claims, score newer ones.

Training claims are paid or denied claims processed before a cutoff; newer
ones are scored.  Features come only from what is known when a claim arrives:
the claim's own coding, amounts and timing (never its outcome fields), whether
its member was eligible and its provider enrolled on the service date, and
whether its codes exist and require authorization in the code tables.  The
model is Spark ML gradient-boosted trees, trained and applied on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank
from ..tables import shared_root
from .curation import curated, current_rows

CUTOFF = dt.date(2024, 10, 1)

# Claim columns that reveal the outcome and must never be features.
OUTCOME_COLUMNS = (
    "Claim_Status", "Claim_Status_Date", "Allowed_Amount", "Paid_Amount", "Patient_Responsibility_Amount",
    "TPL_Amount", "Adjustment_Reason_Code", "EOB_Code", "Paid_Date", "Check_EFT_Number", "Last_Update_Date",
)

CATEGORICAL = ["Claim_Type", "Place_Of_Service", "Claim_Frequency_Code", "Modifier_1", "COB_Indicator", "diag_chapter"]
NUMERIC = [
    "billed", "units", "receipt_lag", "service_days", "has_auth", "member_found", "member_eligible",
    "provider_found", "provider_enrolled", "diag_known", "proc_known", "proc_needs_auth", "auth_missing",
    "diag_count",
]


def claim_features(spark: SparkSession, lines_dir: str) -> DataFrame:
    """One row per paid or denied claim: label, scoring split flag, and feature columns."""
    c = curated(spark, lines_dir, "MEDICAL_CLAIMS").filter(F.col("Claim_Status").isin("P", "D"))
    c = c.drop(*[x for x in OUTCOME_COLUMNS if x != "Claim_Status"])
    members = current_rows(spark, lines_dir, "MEMBER").select(
        F.col("Member_ID").alias("_m"), "Eligibility_Start", "Eligibility_End"
    )
    providers = current_rows(spark, lines_dir, "PROVIDER").select(
        F.col("Provider_ID").alias("_p"), "Enrollment_Date", "Termination_Date"
    )
    codes = curated(spark, lines_dir, "REFERENCE").select("Reference_Table_ID", "Code_Value", "Prior_Auth_Required_Indicator")
    diag = codes.filter(F.col("Reference_Table_ID") == "DIAG").select(F.col("Code_Value").alias("_d"), F.lit(1.0).alias("diag_known"))
    proc = codes.filter(F.col("Reference_Table_ID") == "PROC").select(
        F.col("Code_Value").alias("_pc"),
        F.lit(1.0).alias("proc_known"),
        (F.col("Prior_Auth_Required_Indicator") == "Y").cast("double").alias("proc_needs_auth"),
    )
    j = (
        c.join(members, F.col("Member_ID") == F.col("_m"), "left")
        .join(providers, F.col("Billing_Provider_ID") == F.col("_p"), "left")
        .join(diag, F.col("Principal_Diagnosis_Code") == F.col("_d"), "left")
        .join(proc, F.col("Principal_Procedure_Code") == F.col("_pc"), "left")
    )
    dos = F.col("From_DOS")
    eligible = (F.col("Eligibility_Start") <= dos) & (F.col("Eligibility_End").isNull() | (dos <= F.col("Eligibility_End")))
    enrolled = (F.col("Enrollment_Date") <= dos) & (F.col("Termination_Date").isNull() | (dos <= F.col("Termination_Date")))
    has_auth = (~is_blank(F.col("Prior_Auth_Number"))).cast("double")
    diag_count = sum(
        (~is_blank(F.col(x))).cast("double")
        for x in ("Principal_Diagnosis_Code", "Diagnosis_Code_2", "Diagnosis_Code_3", "Diagnosis_Code_4")
    )
    return j.select(
        "Claim_ID",
        (F.col("Claim_Status") == "D").cast("double").alias("label"),
        (F.col("Processed_Date") >= F.lit(CUTOFF)).alias("scoring"),
        F.col("Processed_Date").isNull().alias("_no_processed"),
        *[F.coalesce(F.col(x), F.lit("")).alias(x) for x in CATEGORICAL[:5]],
        F.substring("Principal_Diagnosis_Code", 1, 1).alias("diag_chapter"),
        F.log1p(F.coalesce(F.col("Billed_Amount").cast("double"), F.lit(0.0))).alias("billed"),
        F.coalesce(F.col("Units").cast("double"), F.lit(0.0)).alias("units"),
        F.coalesce(F.datediff("Received_Date", "From_DOS").cast("double"), F.lit(-1.0)).alias("receipt_lag"),
        F.coalesce(F.datediff("To_DOS", "From_DOS").cast("double"), F.lit(-1.0)).alias("service_days"),
        has_auth.alias("has_auth"),
        F.col("_m").isNotNull().cast("double").alias("member_found"),
        F.coalesce(eligible.cast("double"), F.lit(0.0)).alias("member_eligible"),
        F.col("_p").isNotNull().cast("double").alias("provider_found"),
        F.coalesce(enrolled.cast("double"), F.lit(0.0)).alias("provider_enrolled"),
        F.coalesce("diag_known", F.lit(0.0)).alias("diag_known"),
        F.coalesce("proc_known", F.lit(0.0)).alias("proc_known"),
        F.coalesce("proc_needs_auth", F.lit(0.0)).alias("proc_needs_auth"),
        (F.coalesce("proc_needs_auth", F.lit(0.0)) * (1.0 - has_auth)).alias("auth_missing"),
        diag_count.alias("diag_count"),
    ).filter(~F.col("_no_processed"))


def claim_denial_model(spark: SparkSession, lines_dir: str, seed: int = 7) -> DataFrame:
    """Denial likelihood in [0, 1] for every claim processed on or after the cutoff."""
    feats = claim_features(spark, lines_dir)
    train = feats.filter(~F.col("scoring"))
    score = feats.filter(F.col("scoring"))
    shared_root(spark)
    train = train.checkpoint(eager=True)
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep").fit(train)
    bins = max(32, *(len(labels) + 1 for labels in indexer.labelsArray))
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, maxBins=bins, seed=seed)
    model = Pipeline(stages=[indexer, assembler, gbt]).fit(train)
    scored = model.transform(score)
    return scored.select("Claim_ID", vector_to_array("probability")[1].alias("denial_score"))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``denial_score`` against ``label`` (both keyed by Claim_ID)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scored.join(labels, "Claim_ID")
    ev = BinaryClassificationEvaluator(rawPredictionCol="denial_score", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(j))
