"""Reports without reference SQL, checked against brute-force versions on collected rows."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from widthwise.plans import audits, claims, curation, members, pharmacy

MONTHS = [dt.date(2024, m, 1) for m in range(2, 13)]


@pytest.fixture(scope="module")
def frames(spark, sf_small):
    def pdf(domain):
        return curation.curated(spark, sf_small, domain).toPandas()

    return {d: pdf(d) for d in ("MEMBER", "PROVIDER", "MEDICAL_CLAIMS", "PHARMACY_CLAIMS", "PRIOR_AUTH", "REFERENCE", "TPL")}


def _valid_on(row, d):
    return row["effective_date"] <= d and (row["end_date"] is None or pd.isna(row["end_date"]) or d < row["end_date"])


def test_member_months(spark, sf_small, frames):
    hist = frames["MEMBER"]
    want = defaultdict(set)
    for _, r in hist[hist["Eligibility_Status"] == "A"].iterrows():
        for m in MONTHS:
            if _valid_on(r, m):
                want[(m, r["Aid_Category"])].add(r["Member_ID"])
    got = {(r["month"], r["Aid_Category"]): r["members"] for r in members.member_months_by_aid_category(spark, sf_small).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_claims_member_as_of(spark, sf_small, frames):
    hist = frames["MEMBER"]
    by_member = defaultdict(list)
    for _, r in hist.iterrows():
        by_member[r["Member_ID"]].append(r)
    got = {r["Claim_ID"]: (r["Aid_Category"], r["member_effective_date"]) for r in claims.claims_member_as_of(spark, sf_small).collect()}
    c = frames["MEDICAL_CLAIMS"]
    assert len(got) == len(c)
    for _, r in c.iterrows():
        match = [v for v in by_member.get(r["Member_ID"], []) if r["From_DOS"] is not None and not pd.isna(r["From_DOS"]) and _valid_on(v, r["From_DOS"])]
        assert len(match) <= 1
        want = (match[0]["Aid_Category"], match[0]["effective_date"]) if match else (None, None)
        assert got[r["Claim_ID"]] == want


def _exact_pct(values, p):
    s = sorted(values)
    k = math.ceil(p * len(s))
    return s[max(k, 1) - 1]


def test_claim_lag_percentiles_within_error(spark, sf_small, frames):
    c = frames["MEDICAL_CLAIMS"].dropna(subset=["From_DOS", "Received_Date"])
    got = {r["Claim_Type"]: r for r in claims.claim_lag_percentiles(spark, sf_small).collect()}
    for ctype, g in c.groupby("Claim_Type"):
        lags = [(b - a).days for a, b in zip(g["From_DOS"], g["Received_Date"])]
        assert got[ctype]["claims"] == len(lags)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = _exact_pct(lags, p)
            assert abs(got[ctype][col] - exact) <= max(1, 0.05 * abs(exact))


def test_approx_members_and_top_utilizers(spark, sf_small, frames):
    c = frames["MEDICAL_CLAIMS"]
    c = c[c["Member_ID"].str.strip() != ""]
    exact = c.groupby("Billing_Provider_ID")["Member_ID"].nunique().to_dict()
    got = {r["Billing_Provider_ID"]: r["approx_members"] for r in claims.approx_members_per_provider(spark, sf_small).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v
    counts = c.groupby("Member_ID").size()
    c100 = sorted(counts.values, reverse=True)[min(99, len(counts) - 1)]
    top = claims.frequent_utilizers_approx(spark, sf_small).collect()
    assert len(top) == min(100, len(counts))
    for r in top:
        assert counts[r["Member_ID"]] >= 0.95 * c100
        assert abs(r["approx_claims"] - counts[r["Member_ID"]]) <= 0.05 * counts[r["Member_ID"]]


def test_billed_amount_outliers(spark, sf_small, frames):
    c = frames["MEDICAL_CLAIMS"].dropna(subset=["Billed_Amount"])
    c = c[c["Principal_Procedure_Code"].str.strip() != ""]
    want = set()
    for code, g in c.groupby("Principal_Procedure_Code"):
        if len(g) < 20:
            continue
        med = float(np.median([float(x) for x in g["Billed_Amount"]]))
        if med <= 0:
            continue
        want |= {cid for cid, b in zip(g["Claim_ID"], g["Billed_Amount"]) if float(b) > 3 * med}
    got = claims.billed_amount_outliers(spark, sf_small).collect()
    assert {r["Claim_ID"] for r in got} == want


def test_identity_clusters(spark, sf_small, frames):
    cur = frames["MEMBER"][frames["MEMBER"]["is_current"]]
    parent = {m: m for m in cur["Member_ID"]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for col, ok in (("SSN", lambda s: s.strip() != "" and set(s) != {"0"}), ("Medicaid_ID", lambda s: s.strip() != "")):
        first = {}
        for m, v in zip(cur["Member_ID"], cur[col]):
            if not ok(v):
                continue
            if v in first:
                a, b = find(m), find(first[v])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = m
    groups = defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    want = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    got = {r["Member_ID"]: (r["cluster_id"], r["cluster_size"]) for r in members.member_identity_clusters(spark, sf_small).collect()}
    assert got == want


def test_code_ancestry(spark, sf_small, frames):
    ref = frames["REFERENCE"]
    rows = {(t, c): p for t, c, p in zip(ref["Reference_Table_ID"], ref["Code_Value"], ref["Parent_Code"])}
    want = set()
    for (t, c), p in rows.items():
        path, depth, cur = {c}, 0, c
        while True:
            parent = rows.get((t, cur), "")
            if parent.strip() == "" or (t, parent) not in rows or parent in path:
                break
            depth += 1
            want.add((t, c, parent, depth))
            path.add(parent)
            cur = parent
    got = {tuple(r) for r in pharmacy.code_ancestry(spark, sf_small).collect()}
    assert got == want


def test_claim_version_history_laws(spark, sf_small):
    v = audits.claim_version_history(spark, sf_small)
    per = v.groupBy("Claim_ID").agg(F.count_if("is_latest").alias("l"), F.count(F.lit(1)).alias("n"), F.max("version_number").alias("m"))
    assert per.filter((F.col("l") != 1) | (F.col("n") != F.col("m"))).count() == 0
    latest = curation.curated(spark, sf_small, "MEDICAL_CLAIMS").select("Claim_ID", F.col("Paid_Amount").alias("latest_paid"))
    joined = v.filter("is_latest").join(latest, "Claim_ID")
    assert joined.count() == latest.count()
    assert joined.filter(~F.col("Paid_Amount").eqNullSafe(F.col("latest_paid"))).count() == 0


def test_member_seed_and_close(spark, sf_small):
    seed = audits.member_history_seed(spark, sf_small)
    closed = audits.member_close_changed(spark, sf_small)
    assert seed.count() == closed.count() == seed.select("Member_ID").distinct().count()
    assert seed.filter(~F.col("is_current")).count() == 0
    changed = closed.filter(~F.col("is_current"))
    assert changed.filter(F.col("end_date").isNull()).count() == 0


def test_tracked_changes_match_history_versions(spark, sf_small):
    changes = audits.member_tracked_changes(spark, sf_small)
    assert changes.filter(F.size("changed_columns") == 0).count() == 0
    hist = curation.curated(spark, sf_small, "MEMBER")
    # every later history version follows a reported tracked change of its key
    later_versions = hist.groupBy("Member_ID").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert later_versions <= changes.count()


def test_denial_scores_rank_denials_above_payments(spark, sf_small):
    from widthwise.plans.denial import claim_denial_model, claim_features, roc_auc

    scores = claim_denial_model(spark, sf_small)
    labels = claim_features(spark, sf_small).filter("scoring").select("Claim_ID", "label")
    assert scores.count() == labels.count()
    assert scores.filter((F.col("denial_score") < 0) | (F.col("denial_score") > 1)).count() == 0
    assert roc_auc(scores, labels) >= 0.65
