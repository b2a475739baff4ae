"""Inpatient code events and the died-versus-survived comparisons built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import claims as claim_ops
from claimlens.operators import cohorts
from claimlens.sources import Warehouse
from claimlens.sources.text import write_headerless_csv


def code_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One event per filled code slot of each distinct inpatient claim segment."""
    return claim_ops.code_events(Warehouse(spark, source_dir).coded_inpatient)


def _events_and_register(spark: SparkSession, source_dir: str):
    wh = Warehouse(spark, source_dir)
    return claim_ops.code_events(wh.coded_inpatient), wh.register


def code_mortality_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient code categories by dead-minus-alive occurrence share."""
    return cohorts.code_mortality_contrast(*_events_and_register(spark, source_dir))


def write_code_mortality_contrast(spark: SparkSession, source_dir: str, path: str) -> None:
    """Comma-separated export ordered by difference descending, then code."""
    contrast = code_mortality_contrast(spark, source_dir)
    write_headerless_csv(cohorts.order_by_difference(contrast), path)


def cohort_code_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrence count and share of each code within each cohort."""
    return cohorts.cohort_code_rates(*_events_and_register(spark, source_dir))


def chapter_mortality_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICD-9 chapter shares of code events, died versus survived."""
    return cohorts.chapter_mortality_contrast(*_events_and_register(spark, source_dir))


def condition_flag_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watched-code flags and mortality per registered inpatient patient."""
    return cohorts.condition_flag_table(*_events_and_register(spark, source_dir))


def write_condition_flags(spark: SparkSession, source_dir: str, path: str) -> None:
    """The patient flag table as comma-separated text."""
    write_headerless_csv(condition_flag_table(spark, source_dir), path)
