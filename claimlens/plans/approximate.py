"""Approximate screens over fills, diagnosis slots and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import category, filled
from claimlens.operators import approximate as approx
from claimlens.operators import models as ml
from claimlens.operators.claims import diagnosis_slots
from claimlens.operators.features import FEATURE_COLUMNS, study_fills
from claimlens.plans.model_table import model_table
from claimlens.session import materialize
from claimlens.sources import Warehouse


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fills and estimated distinct products per study half-year."""
    fills = study_fills(Warehouse(spark, source_dir).fills_for("fill_date", "product_id"))
    product = F.when(filled("product_id"), F.col("product_id"))
    return approx.approx_distinct_by(
        fills.withColumn("product_id", product), ["period"], "product_id", "approx_products"
    )


def approx_patients_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fills and distinct patients per product and half-year.

    Most (product, period) groups hold a handful of patients, where a sketch
    cannot promise a relative error; the distinct (product, period, patient)
    triples are counted exactly instead, spread over tasks by hash so the hot
    product is not gathered in one task.
    """
    fills = Warehouse(spark, source_dir).fills_for("patient_id", "fill_date", "product_id")
    fills = study_fills(fills).where(filled("product_id"))
    return fills.groupBy("product_id", "period").agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.count_distinct("patient_id").alias("approx_patients"),
    )


def approx_drug_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of fill cost per half-year."""
    return approx.cost_quantiles(study_fills(Warehouse(spark, source_dir).fills_for("fill_date", "cost")))


def _category_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    slots = diagnosis_slots(Warehouse(spark, source_dir).claims_for("patient_id", "diagnoses"))
    return slots.select("patient_id", category("code").alias("code"))


def approx_frequent_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis categories making up at least 1% of coded slots, with counts."""
    return approx.frequent_categories(_category_slots(spark, source_dir))


def approx_patients_per_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slot count and distinct patients per diagnosis category.

    Rare categories have few patients, where a sketch cannot promise a
    relative error, so distinct (category, patient) pairs are counted exactly;
    the pairs are spread over tasks by hash, so common codes do not gather in
    one task.
    """
    return (
        _category_slots(spark, source_dir)
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("n_slots"),
            F.count_distinct("patient_id").alias("approx_patients"),
        )
    )


def approx_feature_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feature's AUC from quantile buckets: a bounded-error screen."""
    features = list(FEATURE_COLUMNS)
    rows = materialize(ml.model_rows(model_table(spark, source_dir), features), "model-rows")
    return approx.bucketed_feature_auc(rows, features)
