"""Hand-worked expectations on the small made-up tables of hand_tables."""

import decimal
import tempfile

import pytest

from claimlens.plans import cohorts, contacts, model_table
from tests.hand_tables import write_hand_tables


@pytest.fixture(scope="module")
def hand(spark):
    return write_hand_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is None, v) for v in t])


def test_provider_month_table(spark, hand):
    got = rows(contacts.provider_month_table(spark, hand), "patient_id", "month", "claim_count", "death_date")
    assert got == [("A", 200805, 3, None)]


def test_model_table_joins_blocks_on_diagnosis_rows(spark, hand):
    df = model_table.model_table(spark, hand)
    got = {(r.patient_id, r.period): r for r in df.collect()}
    assert set(got) == {("A", 1), ("A", 2), ("C", 5)}
    a1 = got[("A", 1)]
    assert (a1.provider_count, a1.n_products, a1.cost, a1.monthly_cost) == (3, 2, decimal.Decimal("60.00"), 10.0)
    for key in [("A", 2), ("C", 5)]:
        r = got[key]
        assert (r.provider_count, r.n_products, r.cost, r.monthly_cost) == (None, None, None, None)
    assert len(df.columns) == 28


def test_code_mortality_contrast(spark, hand):
    got = {r.code: r.difference for r in cohorts.code_mortality_contrast(spark, hand).collect()}
    assert set(got) == {"401", "414"}
    assert got["401"] == pytest.approx(1 / 2 - 1 / 3)
    assert got["414"] == pytest.approx(1 / 4 - 1 / 3)


def test_condition_flags(spark, hand):
    got = rows(cohorts.condition_flag_table(spark, hand), "patient_id", "flag_414", "flag_786",
               "flag_530", "flag_401", "flag_311", "ever_died")
    assert got == [("A", 1, 0, 0, 1, 0, 0), ("B", 1, 0, 0, 1, 0, 1)]


def test_cohort_rates_sum_to_one(spark, hand):
    df = cohorts.cohort_code_rates(spark, hand)
    sums = {r.ever_died: r.s for r in df.groupBy("ever_died").agg({"rate": "sum"}).withColumnRenamed("sum(rate)", "s").collect()}
    assert sums[0] == pytest.approx(1.0) and sums[1] == pytest.approx(1.0)


def test_monthly_claim_counts(spark, hand):
    from claimlens.plans.contacts import monthly_claim_counts

    assert rows(monthly_claim_counts(spark, hand), "setting", "patient_id", "month", "n_claims") == [
        ("inpatient", "A", 200805, 1), ("inpatient", "B", 200806, 1), ("inpatient", "B", 200812, 1), ("inpatient", "Z", 200801, 1),
        ("outpatient", "A", 200805, 2), ("outpatient", "A", 200807, 1), ("outpatient", "C", 201006, 1), ("outpatient", "C", 201007, 1),
    ]


def test_patient_extract_keeps_every_summary_row(spark, hand):
    from claimlens.plans.loading import patient_extract

    assert rows(patient_extract(spark, hand), "patient_id", "birth_date", "death_date") == [
        ("A", "19400601", None), ("A", "19400601", None), ("B", "19300101", "20090301"), ("B", "19300101", None), ("C", "19500315", "20101101"),
    ]


def test_chapter_contrast_and_labels(spark, hand):
    found = rows(cohorts.chapter_mortality_contrast(spark, hand), "chapter", "dead_rate", "alive_rate")
    assert found == [(8, 1.0, pytest.approx(2 / 3))]
    balance = rows(model_table.label_balance_by_period(spark, hand), "period", "n_rows", "n_died")
    assert balance == [(1, 1, 0), (2, 1, 0), (5, 1, 1)]
