"""Records handed out: claims for research without identities, and members' own records."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Workspace
from .curation import CURATED_CODE_TABLES_SQL, CURATED_HISTORY_SQL, CURATED_LATEST_SQL, curated, current_rows

LEAST_GROUP = 11
RELEASE_YEAR = 2024


def tokens(secret: bytes):
    """A function from an id column to tokens that only the holder of ``secret`` can derive (keyed SHA-256).

    The secret stays inside the function, out of query plans and event logs.
    """

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token


def _age_band(born: Column) -> Column:
    tens = F.floor((F.lit(RELEASE_YEAR) - F.year(born)) / 10).cast("int")
    band = F.when(tens >= 9, F.lit("90+")).otherwise(F.concat_ws("-", tens * 10, tens * 10 + 9))
    return F.when(born.isNull() | (F.year(born) > RELEASE_YEAR), F.lit("UNKNOWN")).otherwise(band)


def _hidden(members: DataFrame, least: int) -> DataFrame:
    """Members of groups that are large enough, by a coarser area if need be."""
    traits = ["age_band", "Gender", "zip3"]
    sized = lambda df: df.join(df.groupBy(*traits).agg(F.count(F.lit(1)).alias("size")), traits)
    coarse = sized(members).withColumn("zip3", F.when(F.col("size") < least, F.lit("000")).otherwise(F.col("zip3"))).drop("size")
    return sized(coarse).filter(F.col("size") >= least).drop("size")


def deidentified_claims_release(spark: SparkSession, lines_dir: str, secret: bytes | None = None, least_group: int = LEAST_GROUP) -> DataFrame:
    """Claims of known members with tokens for ids and coarse traits, in groups of ``least_group`` members or more.

    Releases made with the same ``secret`` share their tokens; without one, each gets its own.
    """
    token = tokens(secret or secrets.token_bytes(32))
    claims = curated(spark, lines_dir, "MEDICAL_CLAIMS")
    area = F.substring("Zip", 1, 3)
    people = current_rows(spark, lines_dir, "MEMBER").select(
        "Member_ID", _age_band(F.col("DOB")).alias("age_band"), "Gender", F.when(area.rlike("^[0-9]{3}$"), area).otherwise("000").alias("zip3")
    )
    members = _hidden(people.join(claims.select("Member_ID"), "Member_ID", "left_semi"), least_group)
    return claims.join(members, "Member_ID").select(
        token("Claim_ID").alias("claim_token"),
        token("Member_ID").alias("member_token"),
        "age_band",
        "Gender",
        "zip3",
        F.year("From_DOS").alias("service_year"),
        "Claim_Type",
        F.substring("Principal_Diagnosis_Code", 1, 3).alias("diagnosis_group"),
        "Paid_Amount",
    )


# What a member's record lists: its name, the record type, the date that orders it, the record's id, and more fields.
LISTS = {
    "claims": ("MEDICAL_CLAIMS", "From_DOS", "Claim_ID", "Billing_Provider_ID provider_name Principal_Diagnosis_Code diagnosis Claim_Status Paid_Amount"),
    "fills": ("PHARMACY_CLAIMS", "Fill_Date", "Rx_Claim_ID", "NDC_Code Drug_Name Days_Supply Claim_Status Paid_Amount"),
    "authorizations": ("PRIOR_AUTH", "Requested_Date", "PA_ID", "Service_Type Decision_Status Approved_Units"),
    "coverages": ("TPL", "Effective_Date", "TPL_ID", "Term_Date Carrier_Name Coverage_Type"),
}


def member_access_records(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Each current member's claims, fills, authorizations and other coverage as one nested record, also written as JSON documents."""
    names = current_rows(spark, lines_dir, "PROVIDER").select(F.col("Provider_ID").alias("Billing_Provider_ID"), F.col("Provider_Name").alias("provider_name"))
    codes = curated(spark, lines_dir, "REFERENCE").filter("Reference_Table_ID = 'DIAG'")
    codes = codes.select(F.col("Code_Value").alias("Principal_Diagnosis_Code"), F.col("Short_Description").alias("diagnosis"))
    records = current_rows(spark, lines_dir, "MEMBER").select("Member_ID")
    for name, (domain, date, key, more) in LISTS.items():
        rows = curated(spark, lines_dir, domain)
        if name == "claims":
            rows = rows.join(names, "Billing_Provider_ID", "left").join(codes, "Principal_Diagnosis_Code", "left")
        entry = F.struct(F.col(date).alias("_date"), F.col(key).alias("_key"), F.struct(key, date, *more.split()).alias("row"))
        listed = rows.groupBy("Member_ID").agg(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["row"]).alias(name))
        records = records.join(listed, "Member_ID", "left").withColumn(name, F.coalesce(name, F.array().cast(listed.schema[name].dataType)))
    ws = Workspace(spark)
    records.write.parquet(ws.path("records"))
    records = spark.read.parquet(ws.path("records"))
    records.write.json(ws.path("documents"))
    return records


_CLAIMS, _MEMBERS = CURATED_LATEST_SQL["MEDICAL_CLAIMS"], f"SELECT * FROM ({CURATED_HISTORY_SQL['MEMBER']}) WHERE is_current"

# The release without its tokens.
DEIDENTIFIED_CLAIMS_SQL = f"""
WITH claims AS ({_CLAIMS}),
m0 AS (
  SELECT "Member_ID", "Gender",
         CASE WHEN "DOB" IS NULL OR year("DOB") > 2024 THEN 'UNKNOWN' WHEN 2024 - year("DOB") >= 90 THEN '90+'
              ELSE ((2024 - year("DOB")) // 10 * 10) || '-' || ((2024 - year("DOB")) // 10 * 10 + 9) END AS age_band,
         CASE WHEN regexp_full_match(left("Zip", 3), '[0-9]{{3}}') THEN left("Zip", 3) ELSE '000' END AS zip3
  FROM ({_MEMBERS}) WHERE "Member_ID" IN (SELECT "Member_ID" FROM claims)
),
m1 AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_band, "Gender", zip3) < 11 THEN '000' ELSE zip3 END AS zip3) FROM m0),
m2 AS (SELECT * FROM m1 QUALIFY count(*) OVER (PARTITION BY age_band, "Gender", zip3) >= 11)
SELECT age_band, m2."Gender", zip3, CAST(year("From_DOS") AS INTEGER) AS service_year, "Claim_Type", left("Principal_Diagnosis_Code", 3) AS diagnosis_group, "Paid_Amount"
FROM claims JOIN m2 USING ("Member_ID")"""

# The number of entries and the first and last id of each member's lists.
MEMBER_ACCESS_LISTS_SQL = f"""SELECT m."Member_ID", {", ".join(f'coalesce({n}.n, 0) AS {n}, {n}.ids AS {n}_ids' for n in LISTS)} FROM ({_MEMBERS}) m """ + "".join(
    f"""LEFT JOIN (SELECT "Member_ID", count(*) AS n, string_agg("{key}", ',' ORDER BY "{date}" NULLS FIRST, "{key}") AS ids FROM ({CURATED_LATEST_SQL[domain]}) GROUP BY 1) {n} ON {n}."Member_ID" = m."Member_ID" """
    for n, (domain, date, key, _) in LISTS.items()
)

# The looked-up names of claims.
MEMBER_ACCESS_CLAIMS_SQL = f"""
SELECT c."Claim_ID", p."Provider_Name" AS provider_name, d."Short_Description" AS diagnosis
FROM ({_CLAIMS}) c SEMI JOIN ({_MEMBERS}) m USING ("Member_ID")
LEFT JOIN (SELECT * FROM ({CURATED_HISTORY_SQL['PROVIDER']}) WHERE is_current) p ON p."Provider_ID" = c."Billing_Provider_ID"
LEFT JOIN (SELECT * FROM ({CURATED_CODE_TABLES_SQL}) WHERE "Reference_Table_ID" = 'DIAG') d ON d."Code_Value" = c."Principal_Diagnosis_Code" """
