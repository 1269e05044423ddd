"""Spark queries against the independent DuckDB reference SQL kept beside them."""

import pytest

from widthwise.plans import audits, claims, curation, guarded_loads, members, pharmacy

from compare import assert_same_rows, data_dir, duck_connection

CASES = [
    ("curate_medical_claims_latest", curation.curate_medical_claims_latest, curation.CURATED_LATEST_SQL["MEDICAL_CLAIMS"]),
    ("curate_pharmacy_claims_latest", curation.curate_pharmacy_claims_latest, curation.CURATED_LATEST_SQL["PHARMACY_CLAIMS"]),
    ("curate_finance_latest", curation.curate_finance_latest, curation.CURATED_LATEST_SQL["FINANCE"]),
    ("curate_prior_auth_latest", curation.curate_prior_auth_latest, curation.CURATED_LATEST_SQL["PRIOR_AUTH"]),
    ("curate_tpl_latest", curation.curate_tpl_latest, curation.CURATED_LATEST_SQL["TPL"]),
    ("curate_drug_rebate_latest", curation.curate_drug_rebate_latest, curation.CURATED_LATEST_SQL["DRUG_REBATE"]),
    ("curate_code_tables_latest", curation.curate_code_tables_latest, curation.CURATED_CODE_TABLES_SQL),
    ("curate_member_history", curation.curate_member_history, curation.CURATED_HISTORY_SQL["MEMBER"]),
    ("curate_provider_history", curation.curate_provider_history, curation.CURATED_HISTORY_SQL["PROVIDER"]),
    ("member_snapshot_as_of", members.member_snapshot_as_of, members.MEMBER_SNAPSHOT_AS_OF_SQL),
    ("member_months_by_aid_category", members.member_months_by_aid_category, members.MEMBER_MONTHS_BY_AID_CATEGORY_SQL),
    ("pcp_panel_load", members.pcp_panel_load, members.PCP_PANEL_LOAD_SQL),
    ("claims_member_as_of", claims.claims_member_as_of, claims.CLAIMS_MEMBER_AS_OF_SQL),
    ("claims_provider_as_of", claims.claims_provider_as_of, claims.CLAIMS_PROVIDER_AS_OF_SQL),
    ("claims_eligibility_check", claims.claims_eligibility_check, claims.CLAIMS_ELIGIBILITY_CHECK_SQL),
    ("claims_provider_enrollment_check", claims.claims_provider_enrollment_check, claims.CLAIMS_PROVIDER_ENROLLMENT_CHECK_SQL),
    ("member_utilization_summary", claims.member_utilization_summary, claims.MEMBER_UTILIZATION_SUMMARY_SQL),
    ("pmpm_cost_by_aid_category", claims.pmpm_cost_by_aid_category, claims.PMPM_COST_BY_AID_CATEGORY_SQL),
    ("curate_all_domains", curation.curate_all_domains, curation.CURATE_ALL_DOMAINS_SQL),
    ("member_history_seed", audits.member_history_seed, audits.MEMBER_HISTORY_SEED_SQL),
    ("member_close_changed", audits.member_close_changed, audits.MEMBER_CLOSE_CHANGED_SQL),
    ("member_tracked_changes", audits.member_tracked_changes, audits.MEMBER_TRACKED_CHANGES_SQL),
    ("claim_version_history", audits.claim_version_history, audits.CLAIM_VERSION_HISTORY_SQL),
    ("billed_amount_outliers", claims.billed_amount_outliers, claims.BILLED_AMOUNT_OUTLIERS_SQL),
    ("approx_members_per_provider", claims.approx_members_per_provider, claims.APPROX_MEMBERS_PER_PROVIDER_SQL),
    ("frequent_utilizers_approx", claims.frequent_utilizers_approx, claims.FREQUENT_UTILIZERS_APPROX_SQL),
    ("code_ancestry", pharmacy.code_ancestry, pharmacy.CODE_ANCESTRY_SQL),
    ("provider_group_rollup", members.provider_group_rollup, members.PROVIDER_GROUP_ROLLUP_SQL),
    ("member_identity_clusters", members.member_identity_clusters, members.MEMBER_IDENTITY_CLUSTERS_SQL),
    ("claim_lag_percentiles", claims.claim_lag_percentiles, claims.CLAIM_LAG_PERCENTILES_SQL),
    ("pa_decision_turnaround", pharmacy.pa_decision_turnaround, pharmacy.PA_DECISION_TURNAROUND_SQL),
    ("record_length_audit", audits.record_length_audit, audits.RECORD_LENGTH_AUDIT_SQL),
    ("reject_quarantine_all", audits.reject_quarantine_all, audits.REJECT_QUARANTINE_ALL_SQL),
    ("required_key_check", audits.required_key_check, audits.REQUIRED_KEY_CHECK_SQL),
    ("resent_record_detection", audits.resent_record_detection, audits.RESENT_RECORD_DETECTION_SQL),
    ("late_drop_detection", audits.late_drop_detection, audits.LATE_DROP_DETECTION_SQL),
    ("decode_field_audit", audits.decode_field_audit, audits.DECODE_FIELD_AUDIT_SQL),
    ("provider_paid_by_month", claims.provider_paid_by_month, claims.PROVIDER_PAID_BY_MONTH_SQL),
    ("duplicate_claim_detection", claims.duplicate_claim_detection, claims.DUPLICATE_CLAIM_DETECTION_SQL),
    ("claim_payment_reconciliation", claims.claim_payment_reconciliation, claims.CLAIM_PAYMENT_RECONCILIATION_SQL),
    ("prior_auth_unit_usage", claims.prior_auth_unit_usage, claims.PRIOR_AUTH_UNIT_USAGE_SQL),
    ("claim_code_validation", claims.claim_code_validation, claims.CLAIM_CODE_VALIDATION_SQL),
    ("tpl_coordination_check", claims.tpl_coordination_check, claims.TPL_COORDINATION_CHECK_SQL),
    ("rebate_utilization_reconciliation", pharmacy.rebate_utilization_reconciliation, pharmacy.REBATE_UTILIZATION_RECONCILIATION_SQL),
    ("top_drugs_by_paid", pharmacy.top_drugs_by_paid, pharmacy.TOP_DRUGS_BY_PAID_SQL),
    ("fiscal_period_ledger", pharmacy.fiscal_period_ledger, pharmacy.FISCAL_PERIOD_LEDGER_SQL),
    ("rebate_dispute_aging", pharmacy.rebate_dispute_aging, pharmacy.REBATE_DISPUTE_AGING_SQL),
    ("pharmacy_prior_auth_match", pharmacy.pharmacy_prior_auth_match, pharmacy.PHARMACY_PRIOR_AUTH_MATCH_SQL),
    ("tpl_coverage_overlaps", pharmacy.tpl_coverage_overlaps, pharmacy.TPL_COVERAGE_OVERLAPS_SQL),
    ("pharmacy_refill_gaps", pharmacy.pharmacy_refill_gaps, pharmacy.PHARMACY_REFILL_GAPS_SQL),
    ("load_with_key_guard", guarded_loads.load_with_key_guard, guarded_loads.LOAD_WITH_KEY_GUARD_SQL),
    ("reprocess_trimmed_rejects", guarded_loads.reprocess_trimmed_rejects, guarded_loads.REPROCESS_TRIMMED_REJECTS_SQL),
    ("dangling_reference_audit", audits.dangling_reference_audit, audits.DANGLING_REFERENCE_AUDIT_SQL),
    ("inpatient_readmissions", claims.inpatient_readmissions, claims.INPATIENT_READMISSIONS_SQL),
    ("member_history_as_of_join_coverage", claims.member_history_as_of_join_coverage, claims.MEMBER_HISTORY_AS_OF_JOIN_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query, sql):
    lines_dir = data_dir(folder)
    assert_same_rows(query(spark, lines_dir), duck_connection(lines_dir), sql)
