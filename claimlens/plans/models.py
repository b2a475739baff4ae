"""Mortality models on the model table: folds, scores, AUC reports, feature ranks.

The labelled, folded model rows are written once per job as Parquet under the
shared folder named by ``spark.checkpoint.dir``, so the many fits and
evaluations that follow read them without recomputing the feature pipeline,
and a lost executor recovers them from storage rather than from the lineage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import models as ml
from claimlens.operators.features import (
    DIAGNOSIS_FEATURE_COLUMNS,
    DRUG_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
)
from claimlens.operators.features import model_table as join_blocks
from claimlens.plans import diagnoses, drugs
from claimlens.plans.model_table import model_table, provider_block
from claimlens.session import materialize, new_work_dir
from claimlens.sources import Warehouse

FEATURES = list(FEATURE_COLUMNS)


def folded_rows(table: DataFrame, features: list[str]) -> DataFrame:
    """Labelled rows with their fold, stored under the shared work folder."""
    return materialize(ml.stratified_folds(ml.model_rows(table, features)), "folded-rows")


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return folded_rows(model_table(spark, source_dir), FEATURES)


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and labels of the model rows, which the diagnosis block alone decides."""
    return ml.model_rows(diagnoses.outpatient_diagnosis_features(spark, source_dir), [])


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled model row's fold, stratified by label, in key order."""
    rows = ml.stratified_folds(_labels(spark, source_dir))
    return rows.select("patient_id", "period", "died", "fold")


def patient_level_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled model row's fold, with all half-years of a patient in one fold."""
    return ml.patient_folds(_labels(spark, source_dir))


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature standardised to mean 0 and population variance 1 over all rows."""
    rows = materialize(ml.model_rows(model_table(spark, source_dir), FEATURES), "model-rows")
    return ml.standardized_long(rows, FEATURES)


def naive_bayes_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold Gaussian naive Bayes scores of every labelled model row."""
    return ml.naive_bayes_scores(_model_rows(spark, source_dir), FEATURES)


def naive_bayes_cv_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive Bayes test-fold AUC per fold, next to the all-zero baseline."""
    return ml.fold_auc(naive_bayes_scores(spark, source_dir))


def logistic_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold scores of the L2-penalised logistic model, unscaled features."""
    return ml.logistic_scores(_model_rows(spark, source_dir), FEATURES)


def logistic_cv_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic test-fold AUC per fold, next to the all-zero baseline."""
    return ml.fold_auc(logistic_scores(spark, source_dir))


def forest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold scores of a seeded random forest (10 trees, depth up to 15)."""
    return ml.forest_scores(_model_rows(spark, source_dir), FEATURES)


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of each feature in the forest trained for the last fold."""
    return ml.forest_importances(_model_rows(spark, source_dir), FEATURES)


def recursive_feature_elimination(spark: SparkSession, source_dir: str, keep: int = 10) -> DataFrame:
    """The ten features kept by repeatedly dropping the weakest logistic weight."""
    rows = ml.model_rows(model_table(spark, source_dir), FEATURES)
    return ml.recursive_feature_elimination(rows, FEATURES, keep)


def mortality_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive Bayes, logistic and forest compared by five-fold AUC against zero."""
    return ml.cross_validated_report(_model_rows(spark, source_dir), FEATURES)


def model_report_by_feature_block(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model comparison on the diagnosis block, the drug block and the full table."""
    # Stored, as the full table is joined from the same blocks.
    diagnosis = materialize(diagnoses.outpatient_diagnosis_features(spark, source_dir), "diagnosis-block")
    drug = materialize(drugs.drug_features(spark, source_dir), "drug-block")
    full = join_blocks(diagnosis, provider_block(Warehouse(spark, source_dir)), drug)
    blocks = {
        "diagnosis": (diagnosis, list(DIAGNOSIS_FEATURE_COLUMNS)),
        "drug": (drug, list(DRUG_FEATURE_COLUMNS)),
        "full": (full, FEATURES),
    }
    parts = []
    for name, (table, features) in blocks.items():
        report = ml.cross_validated_report(folded_rows(table, features), features)
        parts.append(report.select(F.lit(name).alias("block"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_split_scaling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean AUC with test folds scaled by training statistics versus their own."""
    rows = _model_rows(spark, source_dir)
    stats = ml.fold_stats(rows, FEATURES)
    weights = ml.logistic_weights(rows, FEATURES, stats, (True,))[True]
    choices = ("train", "own")
    scores = [ml.naive_bayes_scores(rows, FEATURES, True, stats, choice) for choice in choices]
    scores += [ml.logistic_scores(rows, FEATURES, True, stats, weights, choice) for choice in choices]
    model = F.when(F.col("place") < 2, "naive_bayes").otherwise("logistic")
    mean_of = lambda choice: F.max(F.when(F.col("place") % 2 == choices.index(choice), F.col("mean_auc")))
    means = ml.mean_aucs(scores).groupBy(model.alias("model"))
    means = means.agg(*[mean_of(choice).alias(f"mean_auc_{choice}_stats") for choice in choices])
    return means.withColumn("difference", F.col("mean_auc_own_stats") - F.col("mean_auc_train_stats"))


def feature_auc_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact AUC of each feature alone as the mortality score, over all rows."""
    rows = materialize(ml.model_rows(model_table(spark, source_dir), FEATURES), "model-rows")
    return ml.feature_auc(rows, FEATURES)


LAST_PERIOD = 5


def train_risk_model(spark: SparkSession, source_dir: str, path: str) -> bool:
    """Fit the mortality model on the half-years before the last and store it at ``path``.

    False, with nothing stored, where those rows lack one of the classes.
    """
    rows = materialize(_living_rows(spark, source_dir).where(F.col("period") < LAST_PERIOD), "training-rows")
    model = ml.risk_pipeline(rows, FEATURES)
    if model:
        model.save(path)
    return model is not None


def mortality_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk of death in the next half-year for the patients alive after the last one."""
    path = new_work_dir(spark, "risk-model")
    is_fitted = train_risk_model(spark, source_dir, path)
    rows = _living_rows(spark, source_dir).where(F.col("period") == LAST_PERIOD)
    if not is_fitted:
        return rows.select("patient_id", "period", "died", F.lit(None).cast("double").alias("score"))
    scored = PipelineModel.load(path).transform(rows)
    return scored.select("patient_id", "period", "died", vector_to_array("probability")[1].alias("score"))


def _living_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows of patients who are alive at the end of the row's half-year."""
    rows = ml.model_rows(model_table(spark, source_dir), FEATURES)
    deaths = Warehouse(spark, source_dir).register.select("patient_id", "death_period")
    alive = (F.col("death_period") == 0) | (F.col("death_period") > F.col("period"))
    return rows.join(deaths, "patient_id").where(alive).drop("death_period")
