"""Inpatient rows made up to use every code slot, with stay dates that differ from the claim's."""

import datetime

from claimlens.plans import cohorts, rules
from claimlens.sources.layouts import RAW_LAYOUTS

ROW = dict(
    patient_id="A", claim_id="1", segment="1", start_date="20100101", end_date="20100930", admission_date="20100102",
    discharge_date="20100315", admit_code="78650", loaded_at=datetime.datetime(2011, 1, 1),
    **{f"diagnosis_{k}": f"{100 + k}0" for k in range(1, 11)}, **{f"procedure_{k}": f"{200 + k}9" for k in range(1, 7)},
)
UNDATED = ROW | dict(claim_id="2", discharge_date="20100230", admit_code="", diagnosis_2=None)


def folder_of(spark, tmp_path, *rows):
    layout = RAW_LAYOUTS["inpatient_claims"]
    table = spark.createDataFrame([tuple(row.get(f.name) for f in layout) for row in rows], layout)
    table.write.parquet(f"{tmp_path}/inpatient_claims.parquet")
    return str(tmp_path)


def test_each_filled_slot_is_an_event_between_admission_and_discharge(spark, tmp_path):
    found = cohorts.code_events(spark, folder_of(spark, tmp_path, ROW, ROW, UNDATED)).collect()
    codes = ["786", *(str(100 + k) for k in range(1, 11)), *(str(200 + k) for k in range(1, 7))]
    first = [row for row in found if row.claim_id == "1"]
    assert sorted(row.code for row in first) == sorted(codes)
    assert {(row.start_stamp[:8], row.end_stamp[:8]) for row in first} == {("20100102", "20100315")}
    second = [row for row in found if row.claim_id == "2"]
    assert sorted(row.code for row in second) == sorted(set(codes) - {"786", "102"})
    assert {row.end_stamp for row in second} == {None}


def test_baskets_follow_the_discharge_month(spark, tmp_path):
    found = rules.code_baskets(spark, folder_of(spark, tmp_path, ROW, UNDATED)).collect()
    assert sorted(row.window for row in found) == [1, 2, 3]
    assert all(len(row["items"]) == 17 for row in found)
