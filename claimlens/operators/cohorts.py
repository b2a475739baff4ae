"""Code rates among patients who died versus those who did not.

Rates are shares of code occurrences within a cohort, not shares of patients.
Events are counted per (patient, code) before they meet the register, so the
join carries one row per pair instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import WATCHED_CATEGORIES, chapter


def events_by_cohort(events: DataFrame, register: DataFrame, key: str = "code") -> DataFrame:
    """Event counts per (ever_died, key) for registered patients."""
    per_patient = events.groupBy("patient_id", key).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_patient.join(register.select("patient_id", "ever_died"), "patient_id")
        .groupBy("ever_died", key)
        .agg(F.sum("n").alias("n"))
    )


def cohort_rates(counts: DataFrame, key: str = "code") -> DataFrame:
    """Adds each cohort's total and the share ``rate = n / total``.

    The input has one row per (cohort, key) and the key space is the set of
    three-character categories, so the per-cohort window runs on a small table.
    """
    total = F.sum("n").over(Window.partitionBy("ever_died"))
    return counts.withColumn("total", total.cast("bigint")).select(
        "ever_died",
        key,
        F.col("n").cast("bigint").alias("n"),
        "total",
        (F.col("n") / F.col("total")).cast("double").alias("rate"),
    )


def cohort_code_rates(events: DataFrame, register: DataFrame) -> DataFrame:
    """Occurrence count and share of each code within the died and survived cohorts."""
    return cohort_rates(events_by_cohort(events, register))


def rate_contrast(rates: DataFrame, key: str) -> DataFrame:
    """Dead rate, alive rate and their difference for keys seen in both cohorts."""
    return (
        rates.groupBy(key)
        .agg(
            F.max(F.when(F.col("ever_died") == 1, F.col("rate"))).alias("dead_rate"),
            F.max(F.when(F.col("ever_died") == 0, F.col("rate"))).alias("alive_rate"),
        )
        .where(F.col("dead_rate").isNotNull() & F.col("alive_rate").isNotNull())
        .withColumn("difference", F.col("dead_rate") - F.col("alive_rate"))
    )


def code_mortality_contrast(events: DataFrame, register: DataFrame) -> DataFrame:
    """Codes ranked by dead-minus-alive occurrence share."""
    return rate_contrast(cohort_code_rates(events, register), "code").select(
        "code", "dead_rate", "alive_rate", "difference"
    )


def order_by_difference(contrast: DataFrame, key: str = "code") -> DataFrame:
    """Largest difference first, ties by key, for export."""
    return contrast.orderBy(F.desc("difference"), F.asc(key))


def chapter_mortality_contrast(events: DataFrame, register: DataFrame) -> DataFrame:
    """Chapter shares of code events per cohort and their difference.

    Events without a chapter are left out of counts and totals.
    """
    with_chapter = events.withColumn("chapter", chapter("code")).where(F.col("chapter").isNotNull())
    rates = cohort_rates(events_by_cohort(with_chapter, register, "chapter"), "chapter")
    return rate_contrast(rates, "chapter").select("chapter", "dead_rate", "alive_rate", "difference")


def condition_flag_table(events: DataFrame, register: DataFrame, watched=WATCHED_CATEGORIES) -> DataFrame:
    """Per registered patient with events: whether each watched code ever occurred."""
    flags = events.groupBy("patient_id").agg(
        *[F.max((F.col("code") == c).cast("int")).alias(f"flag_{c}") for c in watched]
    )
    return flags.join(register.select("patient_id", "ever_died"), "patient_id").select(
        "patient_id", *[f"flag_{c}" for c in watched], "ever_died"
    )
