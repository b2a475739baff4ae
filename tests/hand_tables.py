"""Small raw tables written for the tests: three patients, ten claims, seven
fills.  All rows are made up; each one exercises a rule of the jobs."""

from __future__ import annotations

import datetime

from claimlens.sources.layouts import RAW_LAYOUTS

LOADED = datetime.datetime(2011, 3, 1, 12, 0, 0)

BENEFICIARIES = [
    dict(patient_id="A", birth_date="19400601", death_date=None, summary_year=2008),
    dict(patient_id="A", birth_date="19400601", death_date=None, summary_year=2008),  # exact repeat
    dict(patient_id="B", birth_date="19300101", death_date=None, summary_year=2008),
    dict(patient_id="B", birth_date="19300101", death_date="20090301", summary_year=2009),
    dict(patient_id="C", birth_date="19500315", death_date="20101101", summary_year=2010),
]

# (claim, patient, setting, end date, attending NPI, {diagnosis slot: code})
CLAIMS = [
    ("c1", "A", "inpatient", "20080515", "N1", {1: "41401", 2: "V5861", 10: "4019"}),
    ("c2", "A", "outpatient", "20080520", "N1", {1: "25000", 2: "OTHER"}),
    ("c3", "A", "outpatient", "20080528", "N1", {1: "25002", 2: "OTHER"}),
    ("c4", "A", "outpatient", "20080701", "N2", {1: "E8889", 2: "0389"}),
    ("c5", "B", "inpatient", "20080630", "N3", {1: "4019", 2: "4280"}),
    ("c6", "B", "inpatient", "20081231", "N3", {1: "4011", 2: "41400"}),
    ("c7", "C", "outpatient", "20100630", "N4", {1: "311"}),
    ("c8", "C", "outpatient", "20100701", "N4", {1: "78650"}),
    ("c9", "C", "outpatient", None, "N4", {1: "53081"}),
    ("c10", "Z", "inpatient", "20080101", "N5", {1: "4019"}),
]

FILLS = [
    ("A", 1, "20080110", "D1", "10.00"),
    ("A", 2, "20080210", "D1", "20.00"),
    ("A", 3, "20080630", "D2", "30.00"),
    ("B", 4, "20080801", "D1", "12.00"),
    ("B", 5, "20090105", "D3", "6.00"),
    ("C", 6, "20100701", "D1", "99.00"),
    ("Z", 7, "20080101", "D1", "6.00"),
]


def _frame(spark, table: str, rows: list[dict]):
    layout = RAW_LAYOUTS[table]
    full = [tuple(r.get(f.name) for f in layout.fields) for r in rows]
    return spark.createDataFrame(full, layout)


def write_hand_tables(spark, folder: str) -> str:
    """Write the four raw tables as Parquet under ``folder``."""
    import decimal

    bene = _frame(spark, "beneficiary_summary", BENEFICIARIES)
    claim_rows = {"inpatient": [], "outpatient": []}
    for claim, patient, setting, end, npi, codes in CLAIMS:
        row = dict(patient_id=patient, claim_id=claim, segment="1", end_date=end,
                   attending_npi=npi, loaded_at=LOADED)
        if setting == "inpatient":
            row.update(admission_date=end, discharge_date=end)
        else:
            row["hcpcs_codes"] = []
        for slot, code in codes.items():
            row[f"diagnosis_{slot}"] = code
        claim_rows[setting].append(row)
    fills = [
        dict(patient_id=p, event_id=e, fill_date=d, product_id=prod, cost=decimal.Decimal(c), loaded_at=LOADED)
        for p, e, d, prod, c in FILLS
    ]
    frames = {
        "beneficiary_summary": bene,
        "inpatient_claims": _frame(spark, "inpatient_claims", claim_rows["inpatient"]),
        "outpatient_claims": _frame(spark, "outpatient_claims", claim_rows["outpatient"]),
        "drug_events": _frame(spark, "drug_events", fills),
    }
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
