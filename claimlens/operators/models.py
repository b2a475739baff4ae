"""Cross-validated mortality models on the feature table.

Rows stay on the executors: folds and AUC are DataFrame plans, naive Bayes is
fitted from per-(fold, class) moments gathered in one aggregation, and the
logistic models of all folds take their Newton steps in shared passes over the
rows, and forests are ``pyspark.ml`` fits.  Only model parameters and their
sums (a few numbers per fold and pair of features) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.ordering import pair_auc, rank_in_group
from claimlens.operators.sums import summed

N_FOLDS = 5
LOGISTIC_L2 = 1e-4
VAR_SMOOTHING = 1e-9
FOREST_TREES = 10
FOREST_DEPTH = 15
SEED = 42
KEYS = ("patient_id", "period")


# -- rows and folds -----------------------------------------------------------------


def model_rows(table: DataFrame, features: list[str], label: str = "died") -> DataFrame:
    """Labelled rows with every feature as a double and null read as 0."""
    return table.where(F.col(label).isNotNull()).select(
        *KEYS,
        F.col(label).cast("int").alias("died"),
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features],
    )


def fold_of_rank(rank: Column, n: Column, k: int = N_FOLDS) -> Column:
    """Block 1..k of the ``rank``-th of ``n`` rows cut into k contiguous blocks,
    the first ``n mod k`` holding one row more."""
    big = F.floor(n / k) + 1
    extra = n % k
    in_big = rank <= extra * big
    return F.when(in_big, F.ceil(rank / big)).otherwise(
        extra + F.ceil((rank - extra * big) / F.floor(n / k))
    ).cast("int")


def stratified_folds(rows: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Adds ``fold``: within each label, rows in (patient_id, period) order cut
    into k contiguous near-equal blocks, without shuffling."""
    ranked = rank_in_group(rows, ["died"], list(KEYS))
    return _fold_by_rank(ranked, "died", k)


def _fold_by_rank(ranked: DataFrame, group_col: str, k: int) -> DataFrame:
    """Replaces ``rank`` by ``fold``; the group sizes come from the stored ranked rows."""
    sizes = ranked.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    return (
        ranked.join(F.broadcast(sizes), group_col)
        .withColumn("fold", fold_of_rank(F.col("rank"), F.col("_n"), k))
        .drop("rank", "_n")
    )


def patient_folds(rows: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """(patient, period, died, fold) with all rows of a patient in one fold.

    A patient's class is 1 if any row has ``died`` 1; within each class the
    patients in id order are cut into k contiguous near-equal blocks.
    """
    patients = rows.groupBy("patient_id").agg(F.max("died").alias("class"))
    folds = _fold_by_rank(rank_in_group(patients, ["class"], ["patient_id"]), "class", k)
    return rows.join(folds, "patient_id").select(*KEYS, "died", "fold")


# -- moments --------------------------------------------------------------------------


@dataclass
class Moments:
    """Count, mean and sum of squared deviations per feature."""

    n: float
    mean: np.ndarray
    m2: np.ndarray

    @staticmethod
    def combine(parts: list["Moments"]) -> "Moments":
        parts = [p for p in parts if p.n > 0]
        n = sum(p.n for p in parts)
        if n == 0:
            return Moments(0.0, np.zeros(0), np.zeros(0))
        mean = sum(p.n * p.mean for p in parts) / n
        m2 = sum(p.m2 + p.n * (p.mean - mean) ** 2 for p in parts)
        return Moments(n, mean, m2)

    @property
    def var(self) -> np.ndarray:
        return self.m2 / self.n

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(self.var)


def block_moments(rows: DataFrame, features: list[str], by: list[str]) -> dict[tuple, Moments]:
    """Moments per group of ``by``, from one aggregation (stable per-group
    variance from Spark, combined on the driver with the parallel formula)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"_m{i}"), F.var_pop(f).alias(f"_v{i}")]
    out = {}
    for r in rows.groupBy(*by).agg(*aggs).collect():
        n = float(r["_n"])
        mean = np.array([r[f"_m{i}"] for i in range(len(features))], dtype=float)
        var = np.array([r[f"_v{i}"] for i in range(len(features))], dtype=float)
        out[tuple(r[b] for b in by)] = Moments(n, mean, var * n)
    return out


@dataclass
class FoldStats:
    """Training moments of one fold (all rows and per class) and test moments."""

    train: Moments
    by_class: dict[int, Moments]
    test: Moments


def fold_stats(rows: DataFrame, features: list[str], k: int = N_FOLDS) -> dict[int, FoldStats]:
    blocks = block_moments(rows, features, ["fold", "died"])
    stats = {}
    for f in range(1, k + 1):
        train_blocks = {key: m for key, m in blocks.items() if key[0] != f}
        by_class = {
            c: Moments.combine([m for (g, d), m in train_blocks.items() if d == c]) for c in (0, 1)
        }
        stats[f] = FoldStats(
            train=Moments.combine(list(train_blocks.values())),
            by_class=by_class,
            test=Moments.combine([m for (g, d), m in blocks.items() if g == f]),
        )
    return stats


def scaling(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation; a constant feature gets deviation 0."""
    return m.mean, m.std


def scaled_columns(features: list[str], mean, std) -> list[Column]:
    """(x - mean) / std per feature, 0 for a constant feature, keeping names."""
    return [c.alias(f) for c, f in zip(standardised(features, mean, std), features)]


# -- naive Bayes ------------------------------------------------------------------------


def nb_params(by_class: dict[int, Moments], train: Moments, mean=None, std=None) -> dict:
    """Per class: log prior, feature means and smoothed variances.

    Variances are population variances plus 1e-9 times the largest training
    variance of any feature.  With ``mean``/``std`` the parameters are those
    of the model fitted on standardised features (0 for a constant feature),
    derived from the raw moments.
    """
    def transform(m: Moments) -> tuple[np.ndarray, np.ndarray]:
        if mean is None:
            return m.mean, m.var
        safe = np.where(std > 0, std, 1.0)
        return (np.where(std > 0, (m.mean - mean) / safe, 0.0),
                np.where(std > 0, m.var / safe**2, 0.0))

    _, all_var = transform(train)
    epsilon = VAR_SMOOTHING * float(np.max(all_var))
    total = by_class[0].n + by_class[1].n
    params = {}
    for c in (0, 1):
        mu, var = transform(by_class[c])
        params[c] = (math.log(by_class[c].n / total), mu, var + epsilon)
    return params


def nb_log_odds(xs: list[Column], params: dict) -> Column:
    """Log posterior odds of class 1, features independent and normal per class."""
    terms = {}
    for c in (0, 1):
        log_prior, mu, var = params[c]
        expr = F.lit(log_prior)
        for x, m, v in zip(xs, mu, var):
            expr = expr - 0.5 * math.log(2 * math.pi * v) - (x - float(m)) ** 2 / (2 * v)
        terms[c] = expr
    return terms[1] - terms[0]


def standardised(features: list[str], mean, std) -> list[Column]:
    return [((F.col(f) - float(m)) / float(s)) if s > 0 else F.lit(0.0)
            for f, m, s in zip(features, mean, std)]


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def naive_bayes_scores(rows: DataFrame, features: list[str], scaled: bool = False,
                       stats: dict[int, FoldStats] | None = None, test_scaling: str = "train") -> DataFrame:
    """Score of each row from the naive Bayes model of the other folds.

    ``scaled`` fits on features standardised with the training statistics;
    the test fold is scaled with those (``test_scaling='train'``) or with its
    own statistics (``'own'``).
    """
    stats = stats or fold_stats(rows, features)
    score = None
    for f, st in stats.items():
        if min(st.by_class[0].n, st.by_class[1].n) == 0:
            fold_score = F.lit(None).cast("double")
        elif not scaled:
            fold_score = sigmoid(nb_log_odds([F.col(c) for c in features], nb_params(st.by_class, st.train)))
        else:
            mean, std = scaling(st.train)
            tmean, tstd = (mean, std) if test_scaling == "train" else scaling(st.test)
            params = nb_params(st.by_class, st.train, mean, std)
            fold_score = sigmoid(nb_log_odds(standardised(features, tmean, tstd), params))
        score = (F.when(F.col("fold") == f, fold_score) if score is None
                 else score.when(F.col("fold") == f, fold_score))
    return rows.select(*KEYS, "fold", "died", score.cast("double").alias("score"))


# -- pyspark.ml models -------------------------------------------------------------------


def _vectorised(rows: DataFrame, feature_cols: list[Column]) -> DataFrame:
    return rows.select(
        *KEYS, "fold", "died", F.col("died").cast("double").alias("label"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )


def logistic(reg: float = LOGISTIC_L2) -> LogisticRegression:
    """L2-penalised logistic regression on the original feature scale."""
    return LogisticRegression(
        regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=1000, tol=1e-9, featuresCol="features", labelCol="label",
    )


def forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, featureSubsetStrategy="sqrt",
        seed=SEED, featuresCol="features", labelCol="label",
    )


def fit_converged(estimator, rows: DataFrame):
    """The fitted model; an iterative fit that stops at its limit is an error."""
    model = estimator.fit(rows)
    if isinstance(estimator, LogisticRegression) and model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(f"the logistic fit did not converge in {estimator.getMaxIter()} iterations")
    return model


def forest_scores(rows: DataFrame, features: list[str]) -> DataFrame:
    """Scores of each fold's rows under a random forest of the other folds; the fits run side by side."""
    inputs = _vectorised(rows, [F.col(c) for c in features])
    folds = range(1, N_FOLDS + 1)
    with ThreadPool(N_FOLDS) as pool:
        forests = pool.map(lambda fold: forest().fit(inputs.where(F.col("fold") != fold)), folds)
    parts = [
        model.transform(inputs.where(F.col("fold") == fold)).select(
            *KEYS, "fold", "died", vector_to_array("probability")[1].alias("score")
        )
        for fold, model in zip(folds, forests)
    ]
    return reduce(DataFrame.unionByName, parts)


# -- logistic models of all folds ---------------------------------------------------------


def logistic_weights(
    rows: DataFrame, features: list[str], stats: dict[int, FoldStats], scalings: tuple[bool, ...] = (False,)
) -> dict[bool, dict[int, np.ndarray]]:
    """For each scaling and fold, the weights and intercept of the model trained on the other folds.

    All models are fitted in the same passes over the rows.  The penalty
    ``LOGISTIC_L2`` is on the weights of the features as they are, or as
    standardised with the training rows' statistics; either way the weights
    returned are those of the features as they are, the intercept that at
    their means over all rows.  Training rows of one class have no minimiser:
    the intercept is then infinite, which gives every row that class.
    """
    everything = Moments.combine([st.test for st in stats.values()])
    fits, penalties = [], []
    weights: dict[bool, dict[int, np.ndarray]] = {scaled: {} for scaled in scalings}
    for scaled in scalings:
        for fold, st in stats.items():
            classes = [c for c in (0, 1) if st.by_class[c].n]
            if len(classes) == 2:
                own = np.where(st.train.std > 0, st.train.var, 1.0) if scaled else np.ones(len(features))
                fits.append((scaled, fold))
                penalties.append(LOGISTIC_L2 * st.train.n * own)
            else:
                one_class = np.inf if classes == [1] else -np.inf
                weights[scaled][fold] = np.append(np.zeros(len(features)), one_class)
    if fits:
        found = newton_fits(rows, features, np.array(penalties), [fold for _, fold in fits], everything)
        for (scaled, fold), own in zip(fits, found):
            weights[scaled][fold] = own
    return weights


def logistic_scores(rows: DataFrame, features: list[str], scaled: bool = False,
                    stats: dict[int, FoldStats] | None = None, weights: dict[int, np.ndarray] | None = None,
                    test_scaling: str = "train") -> DataFrame:
    """Score of each row from the logistic model of the other folds.

    ``weights`` are those of ``logistic_weights`` if they are known already.
    For ``test_scaling='own'`` a model trained on standardised features gets
    test rows that are standardised with their own statistics.
    """
    stats = stats or fold_stats(rows, features)
    weights = weights or logistic_weights(rows, features, stats, (scaled,))[scaled]
    centre = Moments.combine([st.test for st in stats.values()]).mean
    score = F.lit(None).cast("double")
    for fold, own in weights.items():
        inputs = [F.col(c) for c in features]
        if test_scaling == "own":
            # Where a row would lie among the training rows, had it the same standardised value there.
            (mean, std), (to_mean, to_std) = scaling(stats[fold].test), scaling(stats[fold].train)
            inputs = [x * float(s) + float(m) for x, s, m in zip(standardised(features, mean, std), to_std, to_mean)]
        terms = [(x - float(m)) * float(w) for x, m, w in zip(inputs, centre, own)]
        score = F.when(F.col("fold") == fold, sigmoid(sum(terms, F.lit(float(own[-1]))))).otherwise(score)
    return rows.select(*KEYS, "fold", "died", score.alias("score"))


# -- evaluation -----------------------------------------------------------------------------


def fold_auc(scores: DataFrame) -> DataFrame:
    """AUC per fold, and the all-zero baseline (0.5 with both classes, else null)."""
    auc = pair_auc(scores, "fold", "score", "died")
    return auc.select(
        F.col("fold").cast("int").alias("fold"),
        "auc",
        F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0), F.lit(0.5))
        .cast("double")
        .alias("baseline_auc"),
    )


def mean_aucs(scores: list[DataFrame]) -> DataFrame:
    """(place, mean_auc, mean_baseline) for each set of scores: unweighted means over its folds.

    All sets go through one AUC computation.
    """
    placed = [
        s.select((F.lit(place * (N_FOLDS + 1)) + F.col("fold")).alias("cell"), "died", "score")
        for place, s in enumerate(scores)
    ]
    aucs = fold_auc(reduce(DataFrame.unionByName, placed).withColumnRenamed("cell", "fold"))
    place = F.floor(F.col("fold") / (N_FOLDS + 1)).cast("int")
    means = aucs.groupBy(place.alias("place")).agg(
        F.avg("auc").alias("mean_auc"), F.avg("baseline_auc").alias("mean_baseline")
    )
    every = scores[0].sparkSession.range(len(scores)).select(F.col("id").cast("int").alias("place"))
    return every.join(means, "place", "left")


MODEL_RUNS = (("naive_bayes", False), ("naive_bayes", True), ("logistic", False),
              ("logistic", True), ("random_forest", False))


def model_scores(rows: DataFrame, features: list[str], model: str, scaled: bool, stats=None, weights=None) -> DataFrame:
    if model == "naive_bayes":
        return naive_bayes_scores(rows, features, scaled, stats)
    if model == "logistic":
        return logistic_scores(rows, features, scaled, stats, weights and weights[scaled])
    if model == "random_forest":
        return forest_scores(rows, features)
    raise ValueError(f"unknown model {model!r}")


def cross_validated_report(rows: DataFrame, features: list[str], runs=MODEL_RUNS) -> DataFrame:
    """One row per (model, scaled): mean fold AUC, mean baseline and gain."""
    stats = fold_stats(rows, features)
    scalings = tuple(scaled for model, scaled in runs if model == "logistic")
    weights = logistic_weights(rows, features, stats, scalings) if scalings else None
    means = mean_aucs([model_scores(rows, features, *run, stats, weights) for run in runs])
    names = rows.sparkSession.createDataFrame(
        [(place, *run) for place, run in enumerate(runs)], "place int, model string, scaled boolean"
    )
    return names.join(means, "place").select(
        "model", "scaled", "mean_auc", "mean_baseline", (F.col("mean_auc") - F.col("mean_baseline")).alias("gain")
    )


def standardized_long(rows: DataFrame, features: list[str]) -> DataFrame:
    """(patient, period, feature, value) with each feature standardised over all rows."""
    stats = block_moments(rows.withColumn("_all", F.lit(1)), features, ["_all"])[(1,)]
    mean, std = scaling(stats)
    wide = rows.select(*KEYS, *scaled_columns(features, mean, std))
    return wide.unpivot(list(KEYS), features, "feature", "value")


def feature_auc(rows: DataFrame, features: list[str]) -> DataFrame:
    """Exact AUC of each feature used alone as the score, over all rows."""
    long = rows.unpivot([*KEYS, "died"], features, "feature", "value")
    auc = pair_auc(long, "feature", "value", "died")
    return auc.select("feature", "auc", (F.col("n_positive") + F.col("n_negative")).alias("n_rows"))


def risk_pipeline(train: DataFrame, features: list[str]) -> PipelineModel | None:
    """Scaling by the training rows' mean and deviation and a logistic model, as one pipeline.

    None unless the rows hold both classes.
    """
    stats = block_moments(train, features, ["died"])
    if len(stats) < 2:
        return None
    mean, std = scaling(Moments.combine(list(stats.values())))
    scaled = [
        f"(`{f}` - {float(m)!r}D) / {float(s)!r}D AS `scaled_{f}`" if s > 0 else f"0D AS `scaled_{f}`"
        for f, m, s in zip(features, mean, std)
    ]
    scale = SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"scaled_{f}" for f in features], outputCol="features")
    ready = assemble.transform(scale.transform(train)).withColumn("label", F.col("died").cast("double"))
    return PipelineModel([scale, assemble, fit_converged(logistic(), ready)])


def forest_importances(rows: DataFrame, features: list[str]) -> DataFrame:
    """Feature importances of the forest trained for the last fold."""
    train = _vectorised(rows.where(F.col("fold") != N_FOLDS), [F.col(c) for c in features])
    importances = forest().fit(train).featureImportances.toArray()
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(f, float(v)) for f, v in zip(features, importances)], "feature string, importance double"
    )


def _newton_terms(rows: DataFrame, features: list[str], mean, std, weights: np.ndarray, held_out: list[int | None]):
    """Summed loss, gradient and Hessian of the log loss of each model at its weights (no penalty).

    One pass over the rows serves all models; each leaves out the rows of its
    ``held_out`` fold, None for none.  Only (d + 1)^2 numbers a model come back.
    """
    n_models, d = weights.shape

    def partial(batch: pa.RecordBatch) -> np.ndarray:
        z = np.stack([batch.column(f).to_numpy() for f in features] + [np.ones(len(batch))], axis=1)
        z[:, :-1] = (z[:, :-1] - mean) / std
        y = batch.column("died").to_numpy().astype(float)
        eta = z @ weights.T
        prob = 1.0 / (1.0 + np.exp(-eta))
        total = np.zeros((n_models, 1 + d + d * d))
        for at, fold in enumerate(held_out):
            used = np.ones(len(y)) if fold is None else (batch.column("fold").to_numpy() != fold).astype(float)
            p, own = prob[:, at], eta[:, at]
            total[at, 0] = used @ (np.logaddexp(0.0, own) - y * own)
            total[at, 1 : 1 + d] = z.T @ (used * (p - y))
            total[at, 1 + d :] = ((z.T * (used * p * (1.0 - p))) @ z).ravel()
        return total.ravel()

    fold = ["fold"] if any(f is not None for f in held_out) else []
    sums = summed(rows.select("died", *fold, *features), partial, n_models * (1 + d + d * d))
    sums = sums.reshape(n_models, 1 + d + d * d)
    return sums[:, 0], sums[:, 1 : 1 + d], sums[:, 1 + d :].reshape(n_models, d, d)


def newton_fits(rows: DataFrame, features: list[str], penalties: np.ndarray, held_out: list[int | None],
                stats: Moments, start: np.ndarray | None = None, max_passes: int = 200, tol: float = 1e-6) -> np.ndarray:
    """A row of weights for each row of ``penalties``, and last its unpenalised intercept at the features' means.

    Each minimises the summed log loss over the rows outside its ``held_out``
    fold plus half the sum of penalty times squared weight, by damped Newton
    steps from ``start`` (such weights, else zero).  Every pass over the rows
    moves all models that are not done: one whose step was too long tries half
    of it, the others take their next step.  ``stats`` centre and scale the
    features inside for conditioning; a constant feature gets weight 0.
    """
    mean, std = scaling(stats)
    live = np.flatnonzero(std > 0)
    names, m, s = [features[i] for i in live], mean[live], std[live]
    penalty = np.c_[penalties[:, live] / s**2, np.zeros(len(penalties))]
    trial = np.zeros_like(penalty) if start is None else np.c_[start[:, live] * s, start[:, -1]]
    reached, value = trial.copy(), np.full(len(trial), np.inf)
    step, slope, length = np.zeros_like(trial), np.zeros(len(trial)), np.ones(len(trial))
    todo = list(range(len(trial)))
    for _ in range(max_passes):
        sums = _newton_terms(rows, names, m, s, trial[todo], [held_out[k] for k in todo])
        for k, loss, gradient, hessian in zip(list(todo), *sums):
            now = loss + 0.5 * float(penalty[k] @ trial[k] ** 2)
            rounding = 1e-12 * abs(now)
            if now <= value[k] + 1e-4 * length[k] * slope[k] + rounding or length[k] < 1e-6:
                gradient = gradient + penalty[k] * trial[k]
                step[k] = np.linalg.solve(hessian + np.diag(penalty[k]), gradient)
                slope[k] = -float(gradient @ step[k])
                reached[k], value[k], length[k] = trial[k], now, 1.0
                if np.max(np.abs(step[k])) < tol:  # the error after a step is about its square
                    reached[k] -= step[k]
                    todo.remove(k)
            else:
                length[k] /= 2
            trial[k] = reached[k] - length[k] * step[k]
        if not todo:
            weights = np.zeros((len(trial), len(features) + 1))
            weights[:, live], weights[:, -1] = reached[:, :-1] / s, reached[:, -1]
            return weights
    raise RuntimeError(f"the logistic fits did not converge in {max_passes} passes")


def newton_logistic(rows: DataFrame, features: list[str], l2: float, stats: Moments | None = None,
                    start: np.ndarray | None = None) -> np.ndarray:
    """Weights and intercept of one model of all rows, with the same penalty on every weight."""
    stats = stats or block_moments(rows.withColumn("_all", F.lit(1)), features, ["_all"])[(1,)]
    return newton_fits(rows, features, np.full((1, len(features)), l2), [None], stats, None if start is None else start[None])[0]


def recursive_feature_elimination(rows: DataFrame, features: list[str], keep: int = 10) -> DataFrame:
    """Drop the feature with the smallest absolute logistic weight until ``keep``
    remain; ties drop the later column.  Each fit minimises the summed log loss
    plus 1/2 |w|^2 (intercept unpenalised) on all rows, unscaled, starting from
    the weights of the fit before."""
    data = rows.select("died", *features).persist()
    try:
        stats = block_moments(data.withColumn("_all", F.lit(1)), features, ["_all"])[(1,)]
        remaining = list(range(len(features)))
        removed, weights = [], None
        while len(remaining) > keep:
            sub = Moments(stats.n, stats.mean[remaining], stats.m2[remaining])
            names = [features[i] for i in remaining]
            weights = newton_logistic(data, names, 1.0, sub, weights)
            weakest = min(range(len(remaining)), key=lambda i: (abs(weights[i]), -i))
            removed.append(features[remaining.pop(weakest)])
            weights = np.delete(weights, weakest)
    finally:
        data.unpersist()
    ranks = {features[i]: 1 for i in remaining}
    for position, f in enumerate(reversed(removed)):
        ranks[f] = position + 2
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(f, ranks[f] == 1, ranks[f]) for f in features], "feature string, selected boolean, rank int"
    )
