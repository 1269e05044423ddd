"""What services already rendered will finally cost, from how payments developed before (chain ladder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .curation import CURATED_LATEST_SQL, curated

FIRST_MONTH, MONTHS = dt.date(2023, 7, 1), 18


def incurred_claims_estimate(spark: SparkSession, lines_dir: str, first_month: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Paid, development factor and estimated final cost of each claim type's services in each of ``months`` months.

    Claims are first summed by type, service month and months until payment, so all that
    follows handles at most ``months`` squared sums for each type.
    """
    start = F.lit(first_month)

    def month(date: str) -> Column:
        return ((F.year(date) - F.year(start)) * 12 + F.month(date) - F.month(start)).cast("int")

    last = months - 1
    claims = curated(spark, lines_dir, "MEDICAL_CLAIMS").filter("Claim_Status = 'P'")
    dated = claims.select("Claim_Type", "Paid_Amount", month("From_DOS").alias("s"), month("Paid_Date").alias("p"))
    sums = dated.filter(F.col("s").between(0, last) & F.col("p").between(F.col("s"), last)).groupBy("Claim_Type", "s", (F.col("p") - F.col("s")).alias("k")).agg(
        F.coalesce(F.sum("Paid_Amount"), F.lit(0)).alias("paid")
    )
    grid = sums.select("Claim_Type").distinct().select("Claim_Type", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("s"))
    grid = grid.select("Claim_Type", "s", F.explode(F.sequence(F.lit(0), last - F.col("s"))).alias("k"))
    by_month = Window.partitionBy("Claim_Type", "s").orderBy("k")
    known = grid.join(sums, ["Claim_Type", "s", "k"], "left").select(
        "Claim_Type", "s", "k", F.sum(F.coalesce("paid", F.lit(0))).over(by_month).cast("decimal(21,2)").alias("paid")
    )
    steps = known.withColumn("next", F.lead("paid").over(by_month)).filter("next is not null")
    factor = F.when(F.sum("paid") == 0, 1.0).otherwise(F.sum("next").cast("double") / F.sum("paid").cast("double"))
    factors = steps.groupBy("Claim_Type", "k").agg(factor.alias("f")).groupBy("Claim_Type").agg(F.array_sort(F.collect_list(F.struct("k", "f"))).alias("fs"))
    development = F.aggregate(F.filter("fs", lambda x: x["k"] >= F.col("k")), F.lit(1.0), lambda product, x: product * x["f"])
    newest = known.filter(F.col("k") == last - F.col("s")).join(factors, "Claim_Type", "left")
    return newest.select(
        "Claim_Type", F.add_months(start, F.col("s")).alias("service_month"), "paid", F.coalesce(development, F.lit(1.0)).alias("development")
    ).withColumn("ultimate", F.col("paid").cast("double") * F.col("development"))


INCURRED_CLAIMS_SQL = f"""
WITH c AS (
  SELECT "Claim_Type" AS t, "Paid_Amount" AS amount, date_diff('month', DATE '2023-07-01', "From_DOS") AS s, date_diff('month', DATE '2023-07-01', "Paid_Date") AS p
  FROM ({CURATED_LATEST_SQL["MEDICAL_CLAIMS"]})
  WHERE "Claim_Status" = 'P' AND "From_DOS" BETWEEN DATE '2023-07-01' AND DATE '2024-12-31' AND "Paid_Date" <= DATE '2024-12-31'
), d AS (SELECT * FROM c WHERE p >= s),
grid AS (SELECT t, s, k FROM (SELECT DISTINCT t FROM d), range(18) a(s), range(18) b(k) WHERE s + k <= 17),
cum AS (SELECT t, s, k, coalesce((SELECT sum(amount) FROM d WHERE d.t = grid.t AND d.s = grid.s AND d.p - d.s <= grid.k), 0) AS paid FROM grid),
f AS (
  SELECT a.t, a.k, CASE WHEN sum(a.paid) = 0 THEN 1 ELSE CAST(sum(b.paid) AS DOUBLE) / CAST(sum(a.paid) AS DOUBLE) END AS f
  FROM cum a JOIN cum b ON a.t = b.t AND a.s = b.s AND b.k = a.k + 1 GROUP BY 1, 2
), dev AS (SELECT cum.t, cum.s, paid, coalesce((SELECT product(f.f) FROM f WHERE f.t = cum.t AND f.k >= cum.k), 1) AS development FROM cum WHERE s + k = 17)
SELECT t AS "Claim_Type", CAST(DATE '2023-07-01' + to_months(CAST(s AS INTEGER)) AS DATE) AS service_month, CAST(paid AS DECIMAL(21,2)) AS paid, development, CAST(paid AS DOUBLE) * development AS ultimate
FROM dev"""
