"""The nine record types of the health-coverage extracts.

Each record type ("domain") has a fixed record length, a field layout, a natural
key, and a curation rule: type-2 history (``SCD2``) for people and providers,
latest state per key (``LATEST``) for transactional records, and latest state on
a two-part key (``LATEST_COMPOSITE``) for code tables.
"""

from __future__ import annotations

from .layouts import Layout, parse_spec

# Field layouts, as Name:width:kind from character 1 (kinds in widthwise.layouts).
MEMBER_SPEC = """
Member_ID:10:t Medicaid_ID:12:t Case_Number:10:t SSN:9:d Last_Name:20:t First_Name:15:t Middle_Name:15:t
Name_Suffix:4:t DOB:8:D Gender:1:t Race_Code:2:t Ethnicity_Code:1:t Marital_Status:1:t Address_Line1:30:t
Address_Line2:20:t City:20:t State:2:t Zip:9:d County_Code:3:t Home_Phone:10:d Cell_Phone:10:d Email:40:t
Preferred_Language:3:t Citizenship_Code:1:t Immigration_Status:2:t Aid_Category:3:t Eligibility_Status:1:t
Eligibility_Start:8:D Eligibility_End:8:D RE_Code:4:t MCO_Plan_ID:8:t PCP_Provider_ID:10:t LOC_Code:2:t
Spenddown_Amount:9:n9,2 Medicare_ID:12:t Medicare_Part_A_Ind:1:t Medicare_Part_B_Ind:1:t Medicare_Part_D_Ind:1:t
Dual_Eligible_Code:2:t Institutional_Status:1:t Waiver_Program_Code:3:t Caseworker_ID:8:t Household_Size:2:i
FPL_Percent:3:i Deceased_Indicator:1:t Death_Date:8:D Last_Update_Date:8:D Source_System_Code:3:t FILLER:15:f
"""

PROVIDER_SPEC = """
Provider_ID:10:t NPI:10:d Legacy_Provider_ID:10:t Provider_Name:35:t DBA_Name:35:t Provider_Type:2:t
Provider_Category:3:t Specialty_Code_1:4:t Specialty_Code_2:4:t Taxonomy_Code:10:t Tax_ID:9:d SSN:9:d
License_Number:15:t License_State:2:t DEA_Number:9:t Address_Line1:30:t Address_Line2:20:t City:20:t State:2:t
Zip:9:d County_Code:3:t Phone:10:d Fax:10:d Email:40:t Billing_NPI:10:d Group_Affiliation_ID:10:t
Enrollment_Date:8:D Revalidation_Date:8:D Termination_Date:8:D Status:1:t Medicaid_Participation_Ind:1:t
Medicare_Participation_Ind:1:t Ownership_Type:2:t Accreditation_Code:4:t Site_Of_Service_Code:2:t
Panel_Capacity:4:i Language_Spoken:3:t Last_Update_Date:8:D Source_System_Code:3:t FILLER:16:f
"""

MEDICAL_CLAIMS_SPEC = """
Claim_ID:13:t ICN:15:t Member_ID:10:t Medicaid_ID:12:t Billing_Provider_ID:10:t Rendering_Provider_ID:10:t
Referring_Provider_ID:10:t Claim_Type:2:t Claim_Frequency_Code:1:t Place_Of_Service:2:t Type_Of_Bill:3:t
From_DOS:8:D To_DOS:8:D Admission_Date:8:D Discharge_Date:8:D Admission_Type:1:t Admission_Source:1:t
Discharge_Status:2:t Principal_Diagnosis_Code:7:t Diagnosis_Code_2:7:t Diagnosis_Code_3:7:t Diagnosis_Code_4:7:t
Principal_Procedure_Code:5:t Procedure_Code_2:5:t Modifier_1:2:t Modifier_2:2:t Revenue_Code:4:t DRG_Code:3:t
Units:5:i Billed_Amount:11:n11,2 Allowed_Amount:11:n11,2 Paid_Amount:11:n11,2 Patient_Responsibility_Amount:9:n9,2
TPL_Amount:9:n9,2 Claim_Status:1:t Claim_Status_Date:8:D Adjustment_Reason_Code:4:t EOB_Code:4:t Received_Date:8:D
Processed_Date:8:D Paid_Date:8:D Check_EFT_Number:10:t COB_Indicator:1:t Prior_Auth_Number:12:t
Last_Update_Date:8:D Source_System_Code:3:t FILLER:16:f
"""

PHARMACY_CLAIMS_SPEC = """
Rx_Claim_ID:12:t Member_ID:10:t Medicaid_ID:12:t Pharmacy_NPI:10:d Pharmacy_NCPDP_ID:7:t Prescriber_NPI:10:d
Prescriber_DEA:9:t NDC_Code:11:t Drug_Name:30:t Drug_Strength:10:t Dosage_Form_Code:2:t GCN_Sequence_Number:6:t
Therapeutic_Class_Code:6:t Fill_Date:8:D Rx_Number:12:t Refill_Number:2:i Days_Supply:3:i Quantity_Dispensed:8:n8,3
Ingredient_Cost:9:n9,2 Dispensing_Fee:7:n7,2 Sales_Tax:6:n6,2 Incentive_Fee:6:n6,2 Copay_Amount:6:n6,2
TPL_Amount:7:n7,2 Paid_Amount:9:n9,2 DAW_Code:1:t Compound_Code:1:t Prior_Auth_Number:12:t Claim_Status:1:t
Reversal_Indicator:1:t Received_Date:8:D Paid_Date:8:D Last_Update_Date:8:D Source_System_Code:3:t FILLER:9:f
"""

FINANCE_SPEC = """
Transaction_ID:14:t Claim_ID:13:t Member_ID:10:t Provider_ID:10:t Payee_ID:10:t Transaction_Type:2:t
Transaction_Subtype:3:t Transaction_Date:8:D Posting_Date:8:D Amount:12:s11,2 Payment_Method_Code:2:t
Check_EFT_Number:12:t Check_Date:8:D Void_Indicator:1:t Void_Date:8:D GL_Code:8:t Cost_Center:6:t Fund_Code:4:t
Fiscal_Year:4:i Fiscal_Period:2:i Batch_Number:10:t Warrant_Number:10:t Vendor_ID:10:t
Federal_Share_Amount:11:n11,2 State_Share_Amount:11:n11,2 Recoupment_Reason_Code:4:t Last_Update_Date:8:D
Source_System_Code:3:t FILLER:8:f
"""

PRIOR_AUTH_SPEC = """
PA_ID:12:t Member_ID:10:t Medicaid_ID:12:t Requesting_Provider_ID:10:t Servicing_Provider_ID:10:t Service_Type:3:t
PA_Type:2:t Diagnosis_Code_1:7:t Diagnosis_Code_2:7:t Procedure_Code:5:t Modifier:2:t Revenue_Code:4:t
NDC_Code:11:t Requested_Units:5:i Approved_Units:5:i Requested_Date:8:D Decision_Date:8:D Decision_Status:1:t
Denial_Reason_Code:4:t Review_Type:2:t Urgency_Indicator:1:t Start_Date:8:D End_Date:8:D Extension_Indicator:1:t
Peer_Review_Indicator:1:t Reviewer_ID:8:t Last_Update_Date:8:D Source_System_Code:3:t FILLER:14:f
"""

TPL_SPEC = """
TPL_ID:10:t Member_ID:10:t Medicaid_ID:12:t Carrier_Name:30:t Carrier_Code:6:t Carrier_Address:30:t
Carrier_City:20:t Carrier_State:2:t Carrier_Zip:9:d Carrier_Phone:10:d Policy_Number:15:t Group_Number:12:t
Subscriber_ID:12:t Relationship_Code:2:t Coverage_Type:2:t Plan_Type:3:t Effective_Date:8:D Term_Date:8:D
COB_Indicator:1:t Verification_Date:8:D Verification_Source:3:t Verification_Status:1:t Last_Update_Date:8:D
Source_System_Code:3:t FILLER:5:f
"""

DRUG_REBATE_SPEC = """
Rebate_Record_ID:14:t NDC_Code:11:t Drug_Name:30:t Labeler_Code:5:t Manufacturer_Name:30:t Rebate_Quarter:1:t
Rebate_Year:4:i Units_Reimbursed:12:n12,3 Number_Of_Prescriptions:7:i Total_Amount_Reimbursed:11:n11,2
Ingredient_Cost_Paid:11:n11,2 Dispensing_Fees_Paid:11:n11,2 AMP_Amount:9:n9,4 Best_Price_Amount:9:n9,4
URA_Amount:9:n9,4 CPI_Penalty_Amount:9:n9,2 Rebate_Amount_Invoiced:11:n11,2 Rebate_Amount_Collected:11:n11,2
Dispute_Indicator:1:t Dispute_Reason_Code:4:t Invoice_Date:8:D Payment_Due_Date:8:D Payment_Received_Date:8:D
Drug_Category_Code:1:t Unit_Of_Measure:2:t State_Code:2:t Last_Update_Date:8:D Source_System_Code:3:t FILLER:10:f
"""

REFERENCE_SPEC = """
Reference_Table_ID:6:t Code_Value:10:t Short_Description:30:t Long_Description:60:t Code_Category:4:t
Parent_Code:10:t Effective_Date:8:D Termination_Date:8:D Active_Indicator:1:t Federal_Code_Indicator:1:t
State_Specific_Indicator:1:t Reimbursable_Indicator:1:t Prior_Auth_Required_Indicator:1:t Age_Restriction_Min:3:i
Age_Restriction_Max:3:i Gender_Restriction:1:t Rate_Amount:9:n9,2 Unit_Of_Measure:2:t Sort_Order:4:i
Last_Update_Date:8:D Source_System_Code:3:t FILLER:6:f
"""

# Columns whose change opens a new type-2 version.
MEMBER_TRACKED = (
    "Address_Line1", "City", "State", "Zip", "County_Code", "Aid_Category", "Eligibility_Status",
    "MCO_Plan_ID", "PCP_Provider_ID", "Dual_Eligible_Code", "Institutional_Status",
)
PROVIDER_TRACKED = (
    "Provider_Name", "Address_Line1", "City", "State", "Zip", "Specialty_Code_1", "Status",
    "Group_Affiliation_ID",
)

SCD2 = "SCD2"
LATEST = "LATEST"
LATEST_COMPOSITE = "LATEST_COMPOSITE"


def _layout(domain, length, spec, key, rule=LATEST, tracked=(), required=None):
    return Layout(
        domain=domain,
        record_length=length,
        fields=parse_spec(spec),
        key=tuple(key),
        required_key=required or key[-1],
        tracked=tuple(tracked),
        rule=rule,
        file=f"{domain}.txt",
    )


MEMBER = _layout("MEMBER", 380, MEMBER_SPEC, ["Member_ID"], SCD2, MEMBER_TRACKED)
PROVIDER = _layout("PROVIDER", 400, PROVIDER_SPEC, ["Provider_ID"], SCD2, PROVIDER_TRACKED)
MEDICAL_CLAIMS = _layout("MEDICAL_CLAIMS", 320, MEDICAL_CLAIMS_SPEC, ["Claim_ID"])
PHARMACY_CLAIMS = _layout("PHARMACY_CLAIMS", 270, PHARMACY_CLAIMS_SPEC, ["Rx_Claim_ID"])
FINANCE = _layout("FINANCE", 220, FINANCE_SPEC, ["Transaction_ID"])
PRIOR_AUTH = _layout("PRIOR_AUTH", 180, PRIOR_AUTH_SPEC, ["PA_ID"])
TPL = _layout("TPL", 230, TPL_SPEC, ["TPL_ID"])
DRUG_REBATE = _layout("DRUG_REBATE", 260, DRUG_REBATE_SPEC, ["Rebate_Record_ID"])
REFERENCE = _layout(
    "REFERENCE", 180, REFERENCE_SPEC, ["Reference_Table_ID", "Code_Value"], LATEST_COMPOSITE, required="Code_Value"
)

# All record types, in the order reports list them.
DOMAINS: dict[str, Layout] = {
    lay.domain: lay
    for lay in (MEMBER, PROVIDER, MEDICAL_CLAIMS, PHARMACY_CLAIMS, FINANCE, PRIOR_AUTH, TPL, DRUG_REBATE, REFERENCE)
}

# Name of the landed-lines table that holds each record type.
LINE_TABLES: dict[str, str] = {
    "MEMBER": "member_extract",
    "PROVIDER": "provider_extract",
    "MEDICAL_CLAIMS": "medical_claim_extract",
    "PHARMACY_CLAIMS": "pharmacy_claim_extract",
    "FINANCE": "finance_extract",
    "PRIOR_AUTH": "prior_auth_extract",
    "TPL": "tpl_extract",
    "DRUG_REBATE": "drug_rebate_extract",
    "REFERENCE": "code_table_extract",
}


def resolve(domain: str) -> list[Layout]:
    """Layouts for a domain named in any letter case, or all of them for ``ALL``.

    An unknown name raises ``KeyError`` before anything runs.
    """
    name = domain.strip().upper()
    if name == "ALL":
        return list(DOMAINS.values())
    if name not in DOMAINS:
        raise KeyError(f"unknown record type {domain!r}; expected ALL or one of {sorted(DOMAINS)}")
    return [DOMAINS[name]]
