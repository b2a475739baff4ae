"""Folds, AUC, scaling and the models against direct numpy computations."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators import models as ml
from claimlens.operators.ordering import pair_auc, rank_in_group


def test_fold_sizes_seven_rows_one_class(spark):
    df = spark.createDataFrame([(f"p{i}", 1, 0) for i in range(7)], "patient_id string, period int, died int")
    folds = [r.fold for r in ml.stratified_folds(df).orderBy("patient_id").collect()]
    assert folds == [1, 1, 2, 2, 3, 4, 5]


def test_folds_equal_ntile_per_class(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{rng.integers(0, 10**6):07d}", int(p), int(rng.random() < 0.2)) for p in range(1, 6) for _ in range(60)]
    df = spark.createDataFrame(rows, "patient_id string, period int, died int").dropDuplicates(["patient_id", "period"])
    w = Window.partitionBy("died").orderBy("patient_id", "period")
    expected = {(r.patient_id, r.period): r.nt for r in df.withColumn("nt", F.ntile(5).over(w)).collect()}
    got = {(r.patient_id, r.period): r.fold for r in ml.stratified_folds(df).collect()}
    assert got == expected


def test_ranks_follow_the_order_within_each_group(spark):
    numbers = [(i * 37 % 101, i % 3) for i in range(101)]
    ranked = rank_in_group(spark.createDataFrame(numbers, "at int, kind int"), ["kind"], ["at"]).collect()
    for kind in range(3):
        in_order = sorted((r["at"], r["rank"]) for r in ranked if r["kind"] == kind)
        assert [rank for _, rank in in_order] == list(range(1, len(in_order) + 1))


def test_pair_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0.1, 0), (1, 0.4, 0), (1, 0.4, 1), (1, 0.8, 1), (2, 0.0, 0), (2, 0.0, 1),
                                (3, 0.5, 1)], "g int, s double, y int")
    got = {r.g: r.auc for r in pair_auc(df, "g", "s", "y").collect()}
    assert got[1] == pytest.approx(0.875) and got[2] == pytest.approx(0.5) and got[3] is None


def test_standardised_population_deviation(spark):
    df = spark.createDataFrame([(f"p{i}", 1, 0, float(x)) for i, x in enumerate([-1, 0, 1, 2])],
                               "patient_id string, period int, died int, x double")
    got = sorted(r.value for r in ml.standardized_long(df, ["x"]).collect())
    sd = math.sqrt(1.25)
    assert got == pytest.approx([(-1 - 0.5) / sd, (0 - 0.5) / sd, (1 - 0.5) / sd, (2 - 0.5) / sd])


def synthetic(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    y = (rng.random(n) < 0.3).astype(int)
    x1 = rng.normal(y * 1.5, 1.0)
    x2 = rng.normal(0, 2.0, n) + 0.5 * y
    x3 = np.round(rng.exponential(3.0, n))
    rows = [(f"p{i:05d}", 1, int(y[i]), float(x1[i]), float(x2[i]), float(x3[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "patient_id string, period int, died int, x1 double, x2 double, x3 double")
    return ml.stratified_folds(df), np.c_[x1, x2, x3], y


def numpy_nb(Xtr, ytr, Xte):
    eps = 1e-9 * Xtr.var(axis=0).max()
    ll = []
    for c in (0, 1):
        Xc = Xtr[ytr == c]
        mu, var = Xc.mean(0), Xc.var(0) + eps
        ll.append(math.log(len(Xc) / len(Xtr)) - 0.5 * np.log(2 * np.pi * var).sum()
                  - (((Xte - mu) ** 2) / (2 * var)).sum(1))
    return 1 / (1 + np.exp(ll[0] - ll[1]))


def numpy_logistic(Xtr, ytr, Xte, lam):
    mu, sd = Xtr.mean(0), Xtr.std(0)
    Z = np.c_[(Xtr - mu) / sd, np.ones(len(Xtr))]
    reg = np.r_[lam / sd**2, 0.0]
    w = np.zeros(Z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-Z @ w))
        g = Z.T @ (p - ytr) / len(ytr) + reg * w
        H = (Z.T * (p * (1 - p))) @ Z / len(ytr) + np.diag(reg)
        w -= np.linalg.solve(H, g)
    Zte = np.c_[(Xte - mu) / sd, np.ones(len(Xte))]
    return 1 / (1 + np.exp(-Zte @ w))


@pytest.mark.parametrize("kind", ["naive_bayes", "logistic"])
def test_scores_match_direct_fit(spark, kind):
    rows, X, y = synthetic(spark)
    pdf = rows.toPandas().sort_values("patient_id")
    order = pdf.patient_id.str[1:].astype(int).to_numpy()
    fold = pdf.fold.to_numpy()
    Xs, ys = X[order], y[order]
    expected = np.zeros(len(ys))
    for f in range(1, 6):
        tr, te = fold != f, fold == f
        expected[te] = numpy_nb(Xs[tr], ys[tr], Xs[te]) if kind == "naive_bayes" else numpy_logistic(Xs[tr], ys[tr], Xs[te], 1e-4)
    got = ml.model_scores(rows, ["x1", "x2", "x3"], kind, False).toPandas().sort_values("patient_id")
    tol = 1e-6 if kind == "naive_bayes" else 1e-3
    assert np.abs(got.score.to_numpy() - expected).max() < tol


def test_report_has_five_runs_and_a_planted_signal(spark):
    rows, _, _ = synthetic(spark)
    report = {(r.model, r.scaled): r for r in ml.cross_validated_report(rows, ["x1", "x2", "x3"]).collect()}
    assert set(report) == set(ml.MODEL_RUNS)
    for r in report.values():
        assert r.mean_baseline == 0.5 and r.mean_auc > 0.7


def test_rfe_keeps_requested_count(spark):
    rows, _, _ = synthetic(spark)
    got = ml.recursive_feature_elimination(rows, ["x1", "x2", "x3"], keep=1).collect()
    ranks = {r.feature: (r.selected, r.rank) for r in got}
    assert sum(s for s, _ in ranks.values()) == 1
    assert ranks["x1"] == (True, 1)
    assert sorted(r for _, r in ranks.values()) == [1, 2, 3]


def test_importances_sum_to_one(spark):
    rows, _, _ = synthetic(spark)
    total = sum(r.importance for r in ml.forest_importances(rows, ["x1", "x2", "x3"]).collect())
    assert total == pytest.approx(1.0)


def test_newton_logistic_matches_direct_solution(spark):
    rows, X, y = synthetic(spark)
    w = ml.newton_logistic(rows, ["x1", "x2", "x3"], 1.0)
    pdf = rows.toPandas().sort_values("patient_id")
    order = pdf.patient_id.str[1:].astype(int).to_numpy()
    Xs, ys = X[order], y[order]
    mu, sd = Xs.mean(0), Xs.std(0)
    Z = np.c_[(Xs - mu) / sd, np.ones(len(Xs))]
    pen = np.r_[1.0 / sd**2, 0.0]
    v = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ v))
        v -= np.linalg.solve((Z.T * (p * (1 - p))) @ Z + np.diag(pen), Z.T @ (p - ys) + pen * v)
    expected = np.r_[v[:3] / sd, v[3]]
    assert np.allclose(w, expected, rtol=1e-6, atol=1e-9)
    again = ml.newton_logistic(rows, ["x1", "x2", "x3"], 1.0, start=np.array([0.5, -0.5, 0.1, 1.0]))
    assert np.allclose(again, expected, rtol=1e-6, atol=1e-9)


def test_auc_of_classes_whose_product_exceeds_a_long(spark):
    from claimlens.operators.ordering import share_of_pairs

    sizes = spark.createDataFrame([(2.0**79, 2**40, 2**40), (0.0, 0, 5)], "wins double, p long, n long")
    assert [row[0] for row in sizes.select(share_of_pairs("wins", "p", "n")).collect()] == [0.5, None]


def test_patient_folds_keep_patients_whole_and_even(spark):
    from claimlens.operators.models import patient_folds

    rows = [(f"p{k:02}", period, int(k % 3 == 0 and period == 2)) for k in range(21) for period in range(1, 2 + k % 4)]
    found = patient_folds(spark.createDataFrame(rows, "patient_id string, period int, died int")).collect()
    assert sorted((r.patient_id, r.period, r.died) for r in found) == sorted(rows)
    classes = {p: max(d for q, _, d in rows if q == p) for p, _, _ in rows}
    for label in (0, 1):
        patients = sorted(p for p in classes if classes[p] == label)
        big, rest = divmod(len(patients), 5)
        expected, at = {}, 0
        for fold in range(1, 6):
            size = big + (fold <= rest)
            expected |= dict.fromkeys(patients[at : at + size], fold)
            at += size
        assert {(r.patient_id, r.fold) for r in found if classes[r.patient_id] == label} == set(expected.items())


def test_risk_model_scores_equal_a_direct_fit(spark):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    from claimlens.operators.models import risk_pipeline

    random = np.random.default_rng(2)
    x = random.normal(3, 2, (300, 2))
    y = (x[:, 0] + random.normal(0, 2, 300) > 4).astype(int)
    rows = spark.createDataFrame([(*map(float, a), 5.0, int(b)) for a, b in zip(x, y)], "a double, b double, c double, died int")
    model = risk_pipeline(rows, ["a", "b", "c"])
    got = np.array([r[0] for r in model.transform(rows).select(vector_to_array("probability")[1]).collect()])
    z, w = np.c_[(x - x.mean(0)) / x.std(0), np.ones(300)], np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        penalty = np.diag([1e-4, 1e-4, 0])
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z / 300 + penalty, z.T @ (p - y) / 300 + penalty @ w)
    assert np.allclose(got, 1 / (1 + np.exp(-z @ w)), rtol=1e-3)
    assert risk_pipeline(rows.where("died = 1"), ["a", "b"]) is None


def test_auc_of_many_slices_equals_all_pairs(spark):
    """Ties reach over batches and partitions; null ranks lowest and NaN highest."""
    rng = np.random.default_rng(8)
    odd = [None, float("nan"), float("inf"), float("-inf"), -0.0, 0.0]
    rows = [(int(rng.integers(0, 3)), odd[k % 6] if k % 9 == 0 else float(rng.integers(-4, 5)), int(rng.random() < 0.3))
            for k in range(600)] + [(None, 1.0, 1), (None, 0.0, 0), (1, 2.0, None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.createDataFrame(rows, "g int, s double, y int").repartition(4)
        got = {r.g: r.auc for r in pair_auc(df, "g", "s", "y").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    place = lambda s: -math.inf if s is None else math.inf if math.isnan(s) else s
    for g in (0, 1, 2, None):
        scores = {y: [place(s) for h, s, z in rows if h == g and z == y] for y in (0, 1)}
        wins = sum((p > n) + (p == n) / 2 for p in scores[1] for n in scores[0])
        assert got[g] == pytest.approx(wins / len(scores[0]) / len(scores[1]))


def test_scaled_and_plain_models_of_all_folds_share_their_passes(spark, monkeypatch):
    rows, X, y = synthetic(spark)
    rows = rows.withColumn("same", F.lit(4.0))
    features, passes, terms = ["x1", "x2", "x3", "same"], [], ml._newton_terms
    monkeypatch.setattr(ml, "_newton_terms", lambda *a: passes.append(len(a[-1])) or terms(*a))
    stats = ml.fold_stats(rows, features)
    weights = ml.logistic_weights(rows, features, stats, (False, True))
    assert passes[0] == 10 and len(passes) < 15
    pdf = rows.toPandas().sort_values("patient_id")
    fold, Xs, ys = pdf.fold.to_numpy(), pdf[["x1", "x2", "x3"]].to_numpy(), pdf.died.to_numpy()
    for own in ("train", "own"):
        got = ml.logistic_scores(rows, features, True, stats, weights[True], own).toPandas().sort_values("patient_id")
        for f in range(1, 6):
            train, test = Xs[fold != f], Xs[fold == f]
            by = train if own == "train" else test
            z, z_test = (train - train.mean(0)) / train.std(0), (test - by.mean(0)) / by.std(0)
            expected = numpy_logistic(z, ys[fold != f], z_test, 1e-4)
            assert np.abs(got.score.to_numpy()[fold == f] - expected).max() < 1e-6


def test_training_rows_of_one_class_give_that_class(spark):
    rows = spark.createDataFrame([(f"p{k}", 1, int(k == 3), 1 + (k == 3), float(k)) for k in range(8)],
                                 "patient_id string, period int, died int, fold int, x double")
    got = {r.patient_id: r.score for r in ml.logistic_scores(rows, ["x"]).collect()}
    assert got == {f"p{k}": 0.0 if k == 3 else 1.0 for k in range(8)}
