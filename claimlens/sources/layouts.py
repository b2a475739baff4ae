"""Declared layouts of the four raw tables of the claims warehouse.

Column order follows the delivered files; position 0 is the patient.  Dates
arrive as ``yyyyMMdd`` text and money as ``decimal(12,2)``.  The same layouts
read Parquet and headerless comma-separated text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DecimalType(12, 2)
_TS = T.TimestampType()

CHRONIC_CONDITIONS = (
    "cc_alzheimer",
    "cc_heart_failure",
    "cc_kidney",
    "cc_cancer",
    "cc_copd",
    "cc_depression",
    "cc_diabetes",
    "cc_ischemic_heart",
    "cc_osteoporosis",
    "cc_arthritis",
    "cc_stroke",
)
DIAGNOSIS_SLOTS = tuple(f"diagnosis_{i}" for i in range(1, 11))
PROCEDURE_SLOTS = tuple(f"procedure_{i}" for i in range(1, 7))


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BENEFICIARY_SUMMARY = _struct(
    [
        ("patient_id", _S),
        ("birth_date", _S),
        ("death_date", _S),
        ("sex_code", _S),
        ("race_code", _S),
        ("esrd_flag", _S),
        ("state_code", _S),
        ("county_code", _S),
        ("part_a_months", _I),
        ("part_b_months", _I),
        ("hmo_months", _I),
        ("plan_months", _I),
        *[(name, _S) for name in CHRONIC_CONDITIONS],
        *[
            (f"{setting}_{what}", _D)
            for setting in ("ip", "op", "car")
            for what in ("amount", "patient_amount", "payer_amount")
        ],
        ("summary_year", T.ShortType()),
    ]
)

INPATIENT_CLAIMS = _struct(
    [
        ("patient_id", _S),
        ("claim_id", _S),
        ("segment", _S),
        ("start_date", _S),
        ("end_date", _S),
        ("provider_institution", _S),
        ("payment_amount", _D),
        ("primary_payer_amount", _D),
        ("attending_npi", _S),
        ("operating_npi", _S),
        ("other_npi", _S),
        ("admission_date", _S),
        ("admit_code", _S),
        ("per_diem_amount", _D),
        ("deductible_amount", _D),
        ("coinsurance_amount", _D),
        ("blood_deductible_amount", _D),
        ("utilization_days", _I),
        ("discharge_date", _S),
        ("drg_code", _S),
        *[(name, _S) for name in DIAGNOSIS_SLOTS],
        *[(name, _S) for name in PROCEDURE_SLOTS],
        ("loaded_at", _TS),
    ]
)

OUTPATIENT_CLAIMS = _struct(
    [
        ("patient_id", _S),
        ("claim_id", _S),
        ("segment", _S),
        ("start_date", _S),
        ("end_date", _S),
        ("provider_institution", _S),
        ("payment_amount", _D),
        ("primary_payer_amount", _D),
        ("attending_npi", _S),
        ("operating_npi", _S),
        ("other_npi", _S),
        ("blood_deductible_amount", _D),
        *[(name, _S) for name in DIAGNOSIS_SLOTS],
        *[(name, _S) for name in PROCEDURE_SLOTS],
        ("part_b_deductible_amount", _D),
        ("part_b_coinsurance_amount", _D),
        ("admit_code", _S),
        ("hcpcs_codes", T.ArrayType(_S)),
        ("loaded_at", _TS),
    ]
)

DRUG_EVENTS = _struct(
    [
        ("patient_id", _S),
        ("event_id", T.LongType()),
        ("fill_date", _S),
        ("product_id", _S),
        ("quantity", T.DoubleType()),
        ("days_supply", _I),
        ("patient_pay_amount", _D),
        ("cost", _D),
        ("loaded_at", _TS),
    ]
)

RAW_LAYOUTS = {
    "beneficiary_summary": BENEFICIARY_SUMMARY,
    "inpatient_claims": INPATIENT_CLAIMS,
    "outpatient_claims": OUTPATIENT_CLAIMS,
    "drug_events": DRUG_EVENTS,
}

PROVIDERS = _struct([("npi", _S), ("specialty", _S)])

# All tables of a delivery: the claims data and the provider reference list.
DELIVERED_LAYOUTS = {**RAW_LAYOUTS, "providers": PROVIDERS}

# Columns whose equality makes two raw rows copies of one another.
ROW_KEYS = {
    "beneficiary_summary": ("patient_id", "summary_year"),
    "inpatient_claims": ("claim_id", "segment"),
    "outpatient_claims": ("claim_id", "segment"),
    "drug_events": ("event_id",),
}
