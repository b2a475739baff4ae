"""The patient register, period labels, and checks of claims against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import patients
from claimlens.sources import Warehouse


def patient_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per patient: earliest valid birth and death dates, flag, death period."""
    return Warehouse(spark, source_dir).register


def patient_period_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each register patient in study periods 1-5, labelled died-by-next-half-year."""
    return patients.patient_period_labels(Warehouse(spark, source_dir).register)


def unknown_patient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients found in claims or fills with no beneficiary row, with row counts."""
    wh = Warehouse(spark, source_dir)

    def once(table: str, key: list[str]) -> DataFrame:
        # Copies share their row key, so the key and the patient identify a row.
        return wh.raw(table).select("patient_id", *key).distinct()

    return patients.unknown_patient_rows(
        {
            "inpatient": once("inpatient_claims", ["claim_id", "segment"]),
            "outpatient": once("outpatient_claims", ["claim_id", "segment"]),
            "drug": once("drug_events", ["event_id"]),
        },
        wh.raw("beneficiary_summary"),
    )


def claims_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim segments and fills dated after the patient's recorded death."""
    wh = Warehouse(spark, source_dir)

    def claim_rows(claims: DataFrame, source: str) -> DataFrame:
        return claims.select(
            F.lit(source).alias("source"),
            F.concat_ws("/", "claim_id", "segment").alias("record_id"),
            "patient_id",
            F.col("end_date").alias("service_date"),
        )

    rows = (
        claim_rows(wh.inpatient, "inpatient")
        .unionByName(claim_rows(wh.outpatient, "outpatient"))
        .unionByName(
            wh.fills.select(
                F.lit("drug").alias("source"),
                F.col("event_id").cast("string").alias("record_id"),
                "patient_id",
                F.col("fill_date").alias("service_date"),
            )
        )
    )
    return patients.records_after_death(rows, wh.register)
