"""Monthly claim counts and the provider-contact block of the mortality model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import features
from claimlens.sources import Warehouse, table_path
from claimlens.sources.text import write_headerless_csv


def monthly_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim segments per setting, patient and end-date month."""
    claims = Warehouse(spark, source_dir).claims_for("patient_id", "end_date")
    return features.monthly_claim_counts(claims)


def provider_month_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments per registered patient-month with both settings, with death date."""
    wh = Warehouse(spark, source_dir)
    return features.provider_month_table(wh.claims_for("patient_id", "end_date"), wh.register)


def write_provider_month_export(spark: SparkSession, source_dir: str, output_dir: str) -> None:
    """Headerless comma-separated export sorted by patient and month."""
    rows = provider_month_table(spark, source_dir).orderBy("patient_id", "month")
    write_headerless_csv(rows, output_dir)


def provider_month_table_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments per registered patient-month with any dated claim, split by setting."""
    wh = Warehouse(spark, source_dir)
    return features.provider_month_table_full(wh.claims_for("patient_id", "end_date"), wh.register)


def distinct_provider_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct attending providers per setting, summed, in months with both settings."""
    wh = Warehouse(spark, source_dir)
    claims = wh.claims_for("patient_id", "end_date", "attending_npi")
    return features.distinct_provider_months(claims, wh.register)


def provider_period_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly contacts summed into the half-year provider feature."""
    wh = Warehouse(spark, source_dir)
    return features.provider_period_counts(
        features.provider_month_table(wh.claims_for("patient_id", "end_date"), wh.register)
    )


def provider_load_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and distinct patients per attending provider and half-year."""
    return features.provider_load_by_period(
        Warehouse(spark, source_dir).claims_for("patient_id", "end_date", "attending_npi")
    )


def provider_specialty_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-year provider contacts by specialty of the attending provider."""
    wh = Warehouse(spark, source_dir)
    providers = spark.read.schema("npi string, specialty string").parquet(table_path(source_dir, "providers"))
    claims = wh.claims_for("patient_id", "end_date", "attending_npi")
    return features.provider_specialty_counts(claims, wh.register, providers)
