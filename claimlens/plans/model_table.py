"""The 28-column mortality training table, from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators import claims as claim_ops
from claimlens.operators import features, quality
from claimlens.sources import DelimitedWarehouse, Warehouse
from claimlens.sources.text import parse_tuple_lines

MODEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        *[T.StructField(f"chapter_{n}", T.LongType()) for n in range(1, 20)],
        T.StructField("total_codes", T.LongType()),
        T.StructField("provider_count", T.LongType()),
        T.StructField("n_products", T.LongType()),
        T.StructField("cost", T.DecimalType(22, 2)),
        T.StructField("monthly_cost", T.DoubleType()),
        T.StructField("died", T.IntegerType()),
    ]
)


def build_model_table(wh: Warehouse, setting: str = "outpatient") -> DataFrame:
    """Diagnosis block of ``setting`` joined with provider and drug blocks."""
    claims = wh.claims_for("patient_id", "end_date", "diagnoses").where(F.col("setting") == setting)
    diagnosis = features.diagnosis_features(claim_ops.claim_age_rows(claims, wh.register), setting)
    drugs = features.drug_period_aggregates(wh.fills_for("patient_id", "fill_date", "product_id", "cost"))
    return features.model_table(diagnosis, provider_block(wh), drugs)


def provider_block(wh: Warehouse) -> DataFrame:
    """Provider contacts per patient and half-year."""
    months = features.provider_month_table(wh.claims_for("patient_id", "end_date"), wh.register)
    return features.provider_period_counts(months)


def model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training table on outpatient diagnoses, provider contacts and drug use."""
    return build_model_table(Warehouse(spark, source_dir), "outpatient")


def model_table_from_delimited_files(
    spark: SparkSession, source_dir: str, quarantine_dir: str, line_breaks: bool = True
) -> DataFrame:
    """The training table from headerless comma-separated files, one subfolder for each raw table.

    Records that don't fit their table are written to ``quarantine_dir`` with its name.
    Large files are split over tasks if ``line_breaks=False`` says that no field holds one.
    """
    warehouse = DelimitedWarehouse(spark, source_dir, line_breaks)
    warehouse.malformed_records().write.mode("errorifexists").parquet(quarantine_dir)
    return build_model_table(warehouse, "outpatient")


def inpatient_model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training table on inpatient diagnoses, provider contacts and drug use."""
    return build_model_table(Warehouse(spark, source_dir), "inpatient")


def write_model_table(
    spark: SparkSession, source_dir: str, path: str, setting: str = "outpatient"
) -> DataFrame:
    """Write the model table as Parquet and return the stored table.

    The write replaces the whole output through Spark's commit protocol, so
    a rerun after a stop, or on unchanged input, leaves exactly one copy of
    every (patient, period) row.
    """
    build_model_table(Warehouse(spark, source_dir), setting).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_balance_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, positives and unlabelled rows per half-year of the model table."""
    return quality.label_balance_by_period(model_table(spark, source_dir))


def import_tuple_text(lines: DataFrame) -> DataFrame:
    """Model-table rows from lines written as parenthesised comma-separated tuples."""
    return parse_tuple_lines(lines, MODEL_TABLE_SCHEMA)
