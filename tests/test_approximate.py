"""Approximate screens stay within their stated error bounds at sf0.01."""

import pytest
from pyspark.sql import functions as F

from claimlens.functions import category, filled
from claimlens.operators.claims import diagnosis_slots
from claimlens.operators.features import study_fills
from claimlens.plans import approximate as ap
from claimlens.plans import models as pm
from claimlens.sources import Warehouse


def test_distinct_products_within_five_percent(spark, sf001):
    fills = study_fills(Warehouse(spark, sf001).fills)
    exact = {r.period: (r.n, r.d) for r in fills.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(filled("product_id"), F.col("product_id"))).alias("d")).collect()}
    got = {r.period: r for r in ap.approx_distinct_products(spark, sf001).collect()}
    assert set(got) == set(exact)
    for p, (n, d) in exact.items():
        assert got[p].n_fills == n
        assert abs(got[p].approx_products - d) <= 0.05 * d


def test_patients_per_product_within_five_percent(spark, sf001):
    fills = study_fills(Warehouse(spark, sf001).fills).where(filled("product_id"))
    exact = fills.groupBy("product_id", "period").agg(F.count_distinct("patient_id").alias("d"))
    got = ap.approx_patients_per_product(spark, sf001).join(exact, ["product_id", "period"], "full")
    bad = got.where(F.col("d").isNull() | F.col("approx_patients").isNull()
                    | (F.abs(F.col("approx_patients") - F.col("d")) > 0.05 * F.col("d")))
    assert bad.count() == 0


def test_cost_quantiles_rank_condition(spark, sf001):
    fills = study_fills(Warehouse(spark, sf001).fills).where(F.col("cost").isNotNull())
    costs = {}
    for r in fills.select("period", F.col("cost").cast("double").alias("c")).collect():
        costs.setdefault(r.period, []).append(r.c)
    for r in ap.approx_drug_cost_quantiles(spark, sf001).collect():
        values = sorted(costs[r.period])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.cost_p50), (0.9, r.cost_p90), (0.99, r.cost_p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be a cost present in the period"
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n


def test_frequent_codes_threshold(spark, sf001):
    slots = diagnosis_slots(Warehouse(spark, sf001).claims).select(category("code").alias("code"))
    counts = {r.code: r["count"] for r in slots.groupBy("code").count().collect()}
    n = sum(counts.values())
    got = {r.code: r.approx_count for r in ap.approx_frequent_codes(spark, sf001).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got and abs(got[code] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert code not in got


def test_feature_auc_within_bound(spark, sf001):
    exact = {r.feature: r.auc for r in pm.feature_auc_screen(spark, sf001).collect()}
    approx = {r.feature: r.approx_auc for r in ap.approx_feature_auc(spark, sf001).collect()}
    assert set(exact) == set(approx) and len(exact) == 25
    for f in exact:
        assert approx[f] == pytest.approx(exact[f], abs=0.01)
