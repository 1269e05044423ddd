"""Reports on a few curated rows each, made up for the test, with the expected rows written out."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from widthwise.domains import DOMAINS
from widthwise.plans import claims, members, pharmacy
from widthwise.plans.curation import CuratedTables, curated_schema


def day(month, d, year=2024):
    return dt.date(year, month, d)


HISTORY = {"effective_date": day(1, 1), "is_current": True}


@pytest.fixture
def report(spark, tmp_path):
    """Runs a report over curated rows; a text field that is not given is empty, any other NULL."""

    def run(query, **rows_by_type):
        tables = CuratedTables(str(tmp_path))
        for domain, rows in rows_by_type.items():
            schema = curated_schema(DOMAINS[domain])
            full = [tuple(r.get(f.name, "" if f.dataType == T.StringType() else HISTORY.get(f.name)) for f in schema) for r in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.parquet(tables.path(domain))
        found = [tuple(r) for r in query(spark, tables).collect()]
        assert len(found) == len(set(found))
        return set(found)

    return run


def records(names, *rows):
    return [dict(zip(names.split(), r)) for r in rows]


def test_paid_claims_count_in_their_month_of_payment(report):
    rows = records(
        "Claim_ID Billing_Provider_ID Claim_Status Paid_Date Paid_Amount Billed_Amount",
        ("C1", "A", "P", day(1, 31), D(10), D(20)),
        ("C2", "A", "P", day(1, 1), D(5), None),
        ("C3", "A", "P", day(2, 1), D(7), D(7)),
        ("C4", "A", "P", None, D(9), D(9)),
        ("C5", "A", "D", day(1, 15), D(3), D(3)),
    )
    assert report(claims.provider_paid_by_month, MEDICAL_CLAIMS=rows) == {("A", day(1, 1), 2, 15, 20), ("A", day(2, 1), 1, 7, 7)}


@pytest.mark.parametrize(
    "query,domain,claim_field,fields,inside,outside,missing",
    [
        (claims.claims_eligibility_check, "MEMBER", "Member_ID", "Member_ID Eligibility_Start Eligibility_End is_current",
         "ELIGIBLE", "NOT_ELIGIBLE", "NO_MEMBER"),
        (claims.claims_provider_enrollment_check, "PROVIDER", "Billing_Provider_ID", "Provider_ID Enrollment_Date Termination_Date is_current",
         "ENROLLED", "NOT_ENROLLED", "NO_PROVIDER"),
    ],
)
def test_first_and_last_day_of_a_span_count(report, query, domain, claim_field, fields, inside, outside, missing):
    spans = records(
        fields, ("X1", day(1, 10), day(1, 20), True), ("X1", day(1, 1), None, False), ("X2", None, None, True), ("X3", day(1, 10), None, True)
    )
    want = {
        ("C1", "X1", day(1, 10), inside),
        ("C2", "X1", day(1, 20), inside),
        ("C3", "X1", day(1, 21), outside),
        ("C4", "X3", day(1, 9), outside),
        ("C5", "X3", day(12, 31), inside),
        ("C6", "X2", day(1, 10), "UNKNOWN"),
        ("C7", "X3", None, "UNKNOWN"),
        ("C8", "", day(1, 10), missing),
    }
    rows = records(f"Claim_ID {claim_field} From_DOS", *[w[:3] for w in want])
    assert report(query, **{domain: spans, "MEDICAL_CLAIMS": rows}) == want


def test_provider_attributes_change_on_the_day_a_version_starts(report):
    versions = records(
        "Provider_ID Provider_Name effective_date end_date is_current",
        ("P1", "Old", day(1, 5), day(1, 15), False),
        ("P1", "New", day(1, 15), None, True),
    )
    rows = records(
        "Claim_ID Billing_Provider_ID From_DOS", ("C1", "P1", day(1, 14)), ("C2", "P1", day(1, 15)), ("C3", "P1", day(1, 4)), ("C4", "P1", None)
    )
    found = report(claims.claims_provider_as_of, PROVIDER=versions, MEDICAL_CLAIMS=rows)
    assert {(r[0], r[3], r[7]) for r in found} == {
        ("C1", "Old", day(1, 5)), ("C2", "New", day(1, 15)), ("C3", None, None), ("C4", None, None)
    }


def test_codes_are_checked_in_their_own_table_and_dates(report):
    codes = records(
        "Reference_Table_ID Code_Value Effective_Date Termination_Date", ("DIAG", "A", day(1, 5), day(1, 10)), ("PROC", "B", None, None)
    )
    rows = records(
        "Claim_ID From_DOS Principal_Diagnosis_Code Principal_Procedure_Code Diagnosis_Code_2",
        ("C1", day(1, 5), "A", "B", ""),
        ("C2", day(1, 11), "A", "B", ""),
        ("C3", None, "A", "", "Z"),
        ("C4", day(1, 10), "A", "A", ""),
    )
    assert report(claims.claim_code_validation, REFERENCE=codes, MEDICAL_CLAIMS=rows) == {
        ("C2", "Principal_Diagnosis_Code", "A", "NOT_EFFECTIVE"),
        ("C3", "Principal_Diagnosis_Code", "A", "NO_DATE"),
        ("C3", "Diagnosis_Code_2", "Z", "UNKNOWN_CODE"),
        ("C4", "Principal_Procedure_Code", "A", "UNKNOWN_CODE"),
    }


def test_reversed_and_incomplete_claims_are_no_duplicates(report):
    same = ("M1", "B1", day(1, 1), "P1", D(10))
    rows = records(
        "Claim_ID Claim_Status Claim_Frequency_Code Member_ID Billing_Provider_ID From_DOS Principal_Procedure_Code Billed_Amount",
        ("C1", "P", "1", *same),
        ("C2", "D", "7", *same),
        ("C3", "R", "1", *same),
        ("C4", "P", "8", *same),
        ("C5", "P", "1", *same[:4], D("10.01")),
        *[(c, "P", "1", "", *same[1:]) for c in ("C6", "C7")],
        *[(c, "P", "1", *same[:4], None) for c in ("C8", "C9")],
    )
    assert report(claims.duplicate_claim_detection, MEDICAL_CLAIMS=rows) == {(c, *same, 2, "C1") for c in ("C1", "C2")}


def test_claims_and_transactions_without_the_other_are_reported(report):
    rows = records("Claim_ID Claim_Status Paid_Amount", ("C1", "P", D(10)), ("C2", "P", D(10)), ("C3", "D", None), ("C4", "D", D(1)))
    posted = records(
        "Transaction_ID Claim_ID Void_Indicator Amount",
        ("T1", "C1", "N", D(12)),
        ("T2", "C1", "", D(-2)),
        ("T3", "C2", "Y", D(10)),
        ("T4", "C3", "N", D(5)),
        ("T5", "C9", "N", D(3)),
        ("T6", "", "N", D(3)),
    )
    assert report(claims.claim_payment_reconciliation, MEDICAL_CLAIMS=rows, FINANCE=posted) == {
        ("C1", 10, 10, 0, "MATCH"),
        ("C2", 10, None, -10, "CLAIM_ONLY"),
        ("C3", None, 5, 5, "MISMATCH"),
        ("C9", None, 3, 3, "FINANCE_ONLY"),
    }


def test_only_verified_medical_coverage_of_the_day_should_have_paid(report):
    coverages = records(
        "TPL_ID Member_ID Coverage_Type Verification_Status Carrier_Code Effective_Date Term_Date",
        ("T1", "M1", "MD", "V", "K", day(1, 5), day(1, 10)),
        ("T2", "M1", "MD", "P", "K", day(1, 5), None),
        ("T3", "M1", "DN", "V", "K", day(1, 5), None),
        ("T4", "M1", "MD", "V", "K", None, None),
    )
    rows = records(
        "Claim_ID Claim_Status Member_ID From_DOS TPL_Amount Paid_Amount",
        ("C1", "P", "M1", day(1, 5), None, D(3)),
        ("C2", "P", "M1", day(1, 10), D(0), D(4)),
        ("C3", "P", "M1", day(1, 11), None, D(3)),
        ("C4", "P", "M1", day(1, 6), D(1), D(3)),
        ("C5", "D", "M1", day(1, 6), None, D(3)),
        ("C6", "P", "M1", None, None, D(3)),
    )
    assert report(claims.tpl_coordination_check, TPL=coverages, MEDICAL_CLAIMS=rows) == {
        ("C1", "T1", "M1", day(1, 5), "K", 3), ("C2", "T1", "M1", day(1, 10), "K", 4)
    }


def test_units_used_up_exactly_are_not_over_used(report):
    auths = records(
        "PA_ID Member_ID Decision_Status Approved_Units", ("A1", "M1", "A", 5), ("A2", "M1", "M", None), ("A3", "M1", "A", 6), ("A4", "M1", "D", 6)
    )
    rows = records(
        "Claim_ID Claim_Status Prior_Auth_Number Units",
        ("C1", "P", "A1", 3), ("C2", "P", "A1", 3), ("C3", "P", "A3", 6), ("C4", "P", "A3", None), ("C5", "D", "A3", 9), ("C6", "P", "A4", 9),
    )
    assert report(claims.prior_auth_unit_usage, PRIOR_AUTH=auths, MEDICAL_CLAIMS=rows) == {
        ("A1", "M1", 5, 2, 6, True), ("A2", "M1", None, 0, 0, None), ("A3", "M1", 6, 2, 6, False)
    }


def test_members_without_services_have_zeros(report):
    found = report(
        claims.member_utilization_summary,
        MEMBER=records("Member_ID Aid_Category is_current", ("M1", "X", True), ("M2", "Y", True), ("M1", "Z", False), ("M3", "X", False)),
        MEDICAL_CLAIMS=records("Claim_ID Member_ID Claim_Status Paid_Amount", ("C1", "M1", "P", D(10)), ("C2", "M1", "P", None), ("C3", "M1", "D", D(1))),
        PHARMACY_CLAIMS=records("Rx_Claim_ID Member_ID Claim_Status Reversal_Indicator Paid_Amount", ("R1", "M1", "P", "N", D(4)), ("R2", "M1", "P", "Y", D(4))),
        PRIOR_AUTH=records("PA_ID Member_ID", ("A1", "M1")),
    )
    assert found == {("M1", "X", 2, 10, 1, 4, 1), ("M2", "Y", 0, 0, 0, 0, 0)}


def test_costs_follow_the_category_of_the_service_date(report):
    history = records(
        "Member_ID Aid_Category Eligibility_Status effective_date end_date is_current",
        ("M1", "X", "A", day(1, 1), day(3, 1), False),
        ("M1", "Y", "A", day(3, 1), None, True),
    )
    rows = records(
        "Claim_ID Member_ID Claim_Status From_DOS Paid_Amount",
        ("C1", "M1", "P", day(2, 29), D(10)), ("C2", "M1", "P", day(3, 1), D(8)), ("C3", "M1", "P", day(1, 31), D(5)), ("C4", "M1", "D", day(2, 2), D(5)),
    )
    assert report(claims.pmpm_cost_by_aid_category, MEMBER=history, MEDICAL_CLAIMS=rows) == {
        (day(2, 1), "X", 1, 10, 10.0), (day(3, 1), "Y", 1, 8, 8.0), *[(day(m, 1), "Y", 1, 0, 0.0) for m in range(4, 13)]
    }


def test_drugs_of_equal_cost_rank_by_code_and_unknown_cost_last(report):
    fills = records(
        "Rx_Claim_ID NDC_Code Claim_Status Reversal_Indicator Paid_Amount",
        ("R1", "N2", "P", "N", D(10)), ("R2", "N1", "P", "", D(10)), ("R3", "N1", "P", "N", None),
        ("R4", "N0", "P", "N", None), ("R5", "N2", "P", "Y", D(99)), ("R6", "N2", "D", "N", D(99)),
    )
    assert report(pharmacy.top_drugs_by_paid, PHARMACY_CLAIMS=fills) == {(1, "N1", 2, 10), (2, "N2", 1, 10), (3, "N0", 1, None)}


def test_voided_transactions_are_not_in_the_ledger(report):
    rows = records(
        "Transaction_ID Void_Indicator Fiscal_Year Fiscal_Period Fund_Code Transaction_Type Amount Federal_Share_Amount",
        ("T1", "N", 2024, 1, "F", "PY", D(10), D(2)), ("T2", "", 2024, 1, "F", "PY", D(-15), None), ("T3", "Y", 2024, 1, "F", "PY", D(1), D(1)),
    )
    assert report(pharmacy.fiscal_period_ledger, FINANCE=rows) == {(2024, 1, "F", "PY", 2, -5, 2, None)}


def test_a_gap_of_thirty_days_is_allowed(report):
    fill = lambda rx, member, when, status="P": (rx, member, "G", status, "N", when, 30)
    fills = records(
        "Rx_Claim_ID Member_ID GCN_Sequence_Number Claim_Status Reversal_Indicator Fill_Date Days_Supply",
        fill("R1", "M1", day(1, 1)), fill("R2", "M1", day(3, 1)),
        fill("R3", "M2", day(1, 1)), fill("R4", "M2", day(2, 1), "D"), fill("R5", "M2", day(3, 2)),
    )
    assert report(pharmacy.pharmacy_refill_gaps, PHARMACY_CLAIMS=fills) == {("M2", "G", "R5", "R3", day(3, 2), 31)}


def test_every_reason_why_an_authorization_does_not_cover_a_fill(report):
    auths = records(
        "PA_ID Member_ID Decision_Status Start_Date End_Date", ("A1", "M1", "A", day(1, 5), day(1, 10)), ("A2", "M1", "D", None, None), ("A3", "M1", "M", None, None)
    )
    want = {
        ("R1", "A1", "M1", day(1, 5), "OK"),
        ("R2", "A1", "M1", day(1, 10), "OK"),
        ("R3", "A1", "M1", day(1, 11), "OUT_OF_DATES"),
        ("R4", "A3", "M1", None, "OUT_OF_DATES"),
        ("R5", "A1", "M2", day(1, 5), "OTHER_MEMBER"),
        ("R6", "A2", "M1", day(1, 5), "NOT_APPROVED"),
        ("R7", "A9", "M1", day(1, 5), "NO_AUTH"),
    }
    fills = records("Rx_Claim_ID Prior_Auth_Number Member_ID Fill_Date", *[w[:4] for w in want], ("R8", "", "M1", day(1, 5)))
    assert report(pharmacy.pharmacy_prior_auth_match, PHARMACY_CLAIMS=fills, PRIOR_AUTH=auths) == want


def test_dispensed_and_invoiced_quarters_meet(report):
    fills = records(
        "Rx_Claim_ID NDC_Code Claim_Status Reversal_Indicator Fill_Date Quantity_Dispensed",
        ("R1", "N1", "P", "N", day(3, 31), D(2)), ("R2", "N1", "P", "N", day(4, 1), D(3)), ("R3", "N1", "P", "N", None, D(3)),
    )
    invoices = records(
        "Rebate_Record_ID NDC_Code Rebate_Year Rebate_Quarter Units_Reimbursed Number_Of_Prescriptions",
        ("I1", "N1", 2024, "1", D(5), 2), ("I2", "N1", 2024, "X", D(1), 1),
    )
    assert report(pharmacy.rebate_utilization_reconciliation, PHARMACY_CLAIMS=fills, DRUG_REBATE=invoices) == {
        ("N1", 2024, 1, 1, 2, 5, 2), ("N1", 2024, 2, 1, 3, None, None), ("N1", 2024, None, None, None, 1, 1)
    }


def test_rebates_age_by_days_past_due(report):
    rows = records(
        "Rebate_Record_ID Labeler_Code Payment_Due_Date Payment_Received_Date Dispute_Indicator Rebate_Amount_Invoiced Rebate_Amount_Collected",
        ("I1", "L", day(1, 1, 2025), None, "N", D(10), None),
        ("I2", "L", day(12, 2), None, "N", D(10), D(4)),
        ("I3", "L", day(12, 31), day(12, 31), "Y", D(5), D(5)),
        ("I4", "L", day(12, 1), None, "", None, None),
        ("I5", "L", None, None, "N", D(1), None),
        ("I6", "L", day(6, 1), day(6, 1), "N", D(9), D(1)),
    )
    assert report(pharmacy.rebate_dispute_aging, DRUG_REBATE=rows) == {
        ("L", "NOT_DUE", 1, 0, 10), ("L", "1-30", 2, 1, 6), ("L", "31-60", 1, 0, 0), ("L", "UNKNOWN", 1, 0, 1)
    }


def test_coverages_that_share_one_day_overlap(report):
    rows = records(
        "TPL_ID Member_ID Coverage_Type Effective_Date Term_Date",
        ("T1", "M1", "MD", day(1, 1), day(1, 10)), ("T2", "M1", "MD", day(1, 10), None), ("T3", "M1", "MD", day(1, 11), day(1, 12)),
        ("T4", "M1", "DN", day(1, 1), None), ("T5", "M1", "MD", day(1, 9), day(1, 8)), ("T6", "M1", "MD", None, None),
    )
    assert report(pharmacy.tpl_coverage_overlaps, TPL=rows) == {
        ("M1", "MD", "T1", "T2", day(1, 10), day(1, 10)), ("M1", "MD", "T2", "T3", day(1, 11), day(1, 12))
    }


def test_undecided_authorizations_have_no_turnaround(report):
    rows = records(
        "PA_ID Urgency_Indicator Service_Type Requested_Date Decision_Date",
        ("A1", "U", "S", day(1, 1), day(1, 1)), ("A2", "U", "S", day(1, 1), day(1, 11)), ("A3", "U", "S", day(1, 1), None), ("A4", "N", "S", None, day(1, 1)),
    )
    assert report(pharmacy.pa_decision_turnaround, PRIOR_AUTH=rows) == {("U", "S", 2, 5.0, 10.0)}


def test_panels_count_active_members_of_known_and_unknown_providers(report):
    patients = records(
        "Member_ID PCP_Provider_ID Eligibility_Status",
        ("M1", "P1", "A"), ("M2", "P1", "A"), ("M3", "P1", "I"), ("M4", "P2", "A"), ("M5", "P9", "A"), ("M6", "", "A"), ("M7", "P3", "A"),
    )
    panels = records("Provider_ID Panel_Capacity", ("P1", 1), ("P2", 1), ("P3", None))
    assert report(members.pcp_panel_load, MEMBER=patients, PROVIDER=panels) == {
        ("P1", 2, True, 1, True), ("P2", 1, True, 1, False), ("P3", 1, True, None, None), ("P9", 1, False, None, None)
    }
