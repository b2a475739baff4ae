"""Jobs on what happens to patients over time, over one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import pathways
from claimlens.plans.models import mortality_risk_scores
from claimlens.sources import Warehouse


def hospital_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital stays and whether a readmission or death followed within 30 days."""
    wh = Warehouse(spark, source_dir)
    return pathways.hospital_readmissions(wh.coded_inpatient, wh.register)


def survival_after_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of patients alive each month after their first diagnosis, by ICD-9 chapter."""
    wh = Warehouse(spark, source_dir)
    return pathways.survival_after_diagnosis(wh.claims_for("patient_id", "end_date", "diagnoses"), wh.register)


def polypharmacy_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with drugs at hand, and with five or more at once, by patient and half-year."""
    return pathways.polypharmacy_features(
        Warehouse(spark, source_dir).fills_for("patient_id", "fill_date", "product_id", "days_supply")
    )


def provider_handoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of providers of which patients see the second within 30 days after the first."""
    return pathways.provider_handoffs(Warehouse(spark, source_dir).claims_for("patient_id", "end_date", "attending_npi"))


def matched_code_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis categories that precede death, against survivors of the same sex and birth year."""
    wh = Warehouse(spark, source_dir)
    claims = wh.claims_for("patient_id", "end_date", "diagnoses")
    return pathways.matched_code_odds(claims, wh.register, wh.raw("beneficiary_summary"))


def risk_group_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the mortality model's risk scores single out the patients who die, by tenths."""
    return pathways.risk_group_report(mortality_risk_scores(spark, source_dir))
