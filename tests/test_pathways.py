"""Stays, survival, drug cover, handoffs, matched pairs and risk groups, worked out by hand on made-up rows."""

import datetime

import pytest

from claimlens.operators import pathways

D = datetime.date


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is None, v) for v in t])


def test_transfers_continue_a_stay_and_a_later_admission_is_a_readmission(spark):
    claims = [
        ("p", "a", D(2009, 1, 1), D(2009, 1, 20)), ("p", "b", D(2009, 1, 3), D(2009, 1, 5)),
        ("p", "c", D(2009, 1, 20), D(2009, 1, 25)), ("p", "c", D(2009, 1, 20), D(2009, 1, 25)),
        ("p", "d", D(2009, 2, 24), D(2009, 2, 26)), ("p", "e", D(2009, 2, 27), D(2009, 2, 27)),
        ("p", "f", D(2009, 5, 2), D(2009, 5, 1)), ("q", "g", None, D(2009, 1, 1)), ("r", "h", D(2009, 1, 1), D(2009, 1, 1)),
    ]
    claims = spark.createDataFrame(claims, "patient_id string, claim_id string, admission_date date, discharge_date date")
    register = spark.createDataFrame([("p", D(2009, 3, 29))], "patient_id string, death_date date")
    found = pathways.hospital_readmissions(claims, register)
    assert rows(found, "patient_id", "admission_date", "discharge_date", "n_claims", "next_admission_date", "readmitted", "died") == [
        ("p", D(2009, 1, 1), D(2009, 1, 25), 3, D(2009, 2, 24), 1, 0),
        ("p", D(2009, 2, 24), D(2009, 2, 26), 1, D(2009, 2, 27), 1, 0),
        ("p", D(2009, 2, 27), D(2009, 2, 27), 1, None, 0, 1),
        ("r", D(2009, 1, 1), D(2009, 1, 1), 1, None, 0, None),
    ]


def test_survival_by_month(spark):
    claims = [("a", D(2010, 10, 5)), ("b", D(2010, 10, 1)), ("c", D(2010, 11, 1)), ("d", D(2010, 12, 1)), ("a", D(2010, 12, 1)), ("e", D(2010, 10, 1))]
    claims = spark.createDataFrame([(*c, ["4019", None]) for c in claims], "patient_id string, end_date date, diagnoses array<string>")
    deaths = [("a", D(2010, 10, 9)), ("b", D(2011, 1, 1)), ("c", D(2010, 12, 31)), ("d", D(2010, 11, 30))]
    register = spark.createDataFrame(deaths, "patient_id string, death_date date")
    # Three enter: a dies at once, c in the month after, b lives on; d died before the diagnosis, e is not registered.
    assert rows(pathways.survival_after_diagnosis(claims, register), "chapter", "month", "n_at_risk", "n_deaths", "survival") == [
        (8, 0, 3, 1, pytest.approx(2 / 3)), (8, 1, 2, 1, pytest.approx(1 / 3)), (8, 2, 1, 0, pytest.approx(1 / 3)),
    ]


def test_overlapping_fills_count_once_and_periods_part_a_supply(spark):
    fills = [("p", D(2009, 3, 1), "x", 30), ("p", D(2009, 3, 21), "x", 30), ("q", D(2007, 12, 31), "x", 3), ("q", D(2008, 6, 30), "y", 2),
             ("q", D(2010, 6, 30), "z", 10), ("r", D(2009, 1, 1), None, 5), ("r", D(2009, 1, 1), "x", 0)]
    fills += [("s", D(2009, 1, 1 + k), f"d{k}", 10) for k in range(6)]
    found = pathways.polypharmacy_features(spark.createDataFrame(fills, "patient_id string, fill_date date, product_id string, days_supply int"))
    assert rows(found, "patient_id", "period", "covered_days", "polypharmacy_days", "max_products") == [
        ("p", 3, 50, 0, 1), ("q", 1, 3, 0, 1), ("q", 2, 1, 0, 1), ("q", 5, 1, 0, 1), ("s", 3, 15, 7, 6),
    ]


def test_handoffs_in_both_directions(spark):
    seen = [("p", "A", D(2009, 5, 1)), ("p", "B", D(2009, 5, 10)), ("p", "A", D(2009, 5, 20)), ("q", "A", D(2009, 5, 1)), ("q", "B", D(2009, 5, 31)),
            ("r", "A", D(2009, 5, 1)), ("r", "B", D(2009, 6, 1)), ("r", "C", D(2009, 5, 1)), ("s", "", D(2009, 5, 1)), ("s", "B", D(2009, 5, 2))]
    found = pathways.provider_handoffs(spark.createDataFrame(seen, "patient_id string, attending_npi string, end_date date"))
    assert rows(found, "from_npi", "to_npi", "n_patients") == [("A", "B", 2), ("B", "A", 1)]


def test_risk_groups_are_near_equal_and_fall(spark):
    scores = [(f"p{k:02}", int(k < 3), 1 - k / 100) for k in range(23)] + [("none", 1, None)]
    found = pathways.risk_group_report(spark.createDataFrame(scores, "patient_id string, died int, score double"))
    assert rows(found, "risk_group", "n_rows", "n_died") == [(g, 3 if g <= 3 else 2, 3 if g == 1 else 0) for g in range(1, 11)]
    first = found.where("risk_group = 1").first()
    assert (first.mean_score, first.lift) == (pytest.approx(0.99), pytest.approx(23 / 3))
    alive = spark.createDataFrame([("a", 0, 0.5)], "patient_id string, died int, score double")
    assert rows(pathways.risk_group_report(alive), "risk_group", "n_rows", "lift") == [(1, 1, None)]
