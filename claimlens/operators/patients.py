"""The patient register and the jobs that check claims against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import (
    STUDY_PERIODS,
    death_period,
    horizon_label,
    valid_date,
    year_month,
)


def patient_register(beneficiary_rows: DataFrame) -> DataFrame:
    """One row per patient of the yearly summaries.

    ``birth_date`` and ``death_date`` are the earliest valid dates among the
    patient's rows (a patient can appear in up to three yearly files, and only
    the row of the death year carries the death date).  Repeated or reordered
    rows do not change the result, so raw rows can be passed as they are.

    The register grows with the patients, so joins with it are merges: it is
    never sent whole to the driver, even if its stored columns are small.
    """
    return (
        beneficiary_rows.select(
            "patient_id",
            valid_date("birth_date").alias("birth_date"),
            valid_date("death_date").alias("death_date"),
        )
        .groupBy("patient_id")
        .agg(F.min("birth_date").alias("birth_date"), F.min("death_date").alias("death_date"))
        .select(
            "patient_id",
            "birth_date",
            "death_date",
            F.col("death_date").isNotNull().cast("int").alias("ever_died"),
            death_period(year_month("death_date")).alias("death_period"),
        )
        .hint("merge")
    )


def patient_extract(beneficiary_rows: DataFrame) -> DataFrame:
    """Patient id, birth and death date of every summary row, text as stored."""
    return beneficiary_rows.select("patient_id", "birth_date", "death_date")


def patient_period_labels(register: DataFrame) -> DataFrame:
    """Every register patient in each study half-year with its mortality label."""
    periods = F.array(*[F.lit(p) for p in STUDY_PERIODS])
    return register.select(
        "patient_id", F.explode(periods).alias("period"), "death_period"
    ).select(
        "patient_id",
        "period",
        "death_period",
        horizon_label("period", "death_period").alias("died"),
    )


def unknown_patient_rows(
    rows_by_source: dict[str, DataFrame], beneficiary_rows: DataFrame
) -> DataFrame:
    """Patients of each source table with no beneficiary row, and their row counts.

    ``rows_by_source`` maps a source label to its distinct rows.  Rows are
    counted per patient before the anti-join, so a patient with many rows
    costs one row in the join.
    """
    known = beneficiary_rows.select("patient_id").distinct()
    parts = [
        rows.groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("source", F.lit(source))
        for source, rows in rows_by_source.items()
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.join(known, "patient_id", "left_anti").select("source", "patient_id", "n_rows")


def records_after_death(service_rows: DataFrame, register: DataFrame) -> DataFrame:
    """Rows dated strictly after the patient's death.

    ``service_rows`` has ``source``, ``record_id``, ``patient_id`` and
    ``service_date``; only patients with a death date can match.
    """
    deaths = register.where(F.col("death_date").isNotNull()).select("patient_id", "death_date")
    return (
        service_rows.where(F.col("service_date").isNotNull())
        .join(deaths, "patient_id")
        .where(F.col("service_date") > F.col("death_date"))
        .select(
            "source",
            "record_id",
            "patient_id",
            "service_date",
            "death_date",
            F.datediff("service_date", "death_date").cast("int").alias("days_after"),
        )
    )
