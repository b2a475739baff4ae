"""Claim-level diagnosis tables: categories, ages, chapter counts, code events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import (
    CHAPTER_COLUMNS,
    age_in_years,
    category,
    chapter,
    with_chapter_counts,
    filled,
    midnight_stamp,
    year_month,
)
from claimlens.functions.codes import COUNTED_CHAPTERS, category_sql

CATEGORY_COLUMNS = tuple(f"category_{i}" for i in range(1, 11))


def claim_categories(claims: DataFrame) -> DataFrame:
    """Setting, patient, ``yyyyMM`` month and the ten diagnosis categories.

    ``month`` is null for a claim without a valid end date.
    """
    return claims.select(
        "setting",
        "patient_id",
        year_month("end_date").alias("month"),
        *[F.expr(f"{category_sql(f'diagnoses[{i}]')} AS {c}") for i, c in enumerate(CATEGORY_COLUMNS)],
    )


def claim_diagnoses_with_patient(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct claim category rows of registered patients, with patient facts.

    Claims alike in setting, patient, month and all ten category slots merge
    into one row.  The merge runs before the join, so the join sees each
    distinct row once; the patient columns are functions of the patient and
    cannot split a merged row.
    """
    patients = register.select("patient_id", "birth_date", "ever_died", "death_period")
    return claim_categories(claims).distinct().join(patients, "patient_id")


def claim_diagnosis_table(claims: DataFrame, register: DataFrame) -> DataFrame:
    """One row per distinct (setting, patient, month, ten categories, ever_died)."""
    return claim_diagnoses_with_patient(claims, register).select(
        "setting", "patient_id", "month", *CATEGORY_COLUMNS, "ever_died"
    )


def claim_age_rows(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Claim diagnosis rows with ``age`` at the claim month and ``death_period``."""
    return claim_diagnoses_with_patient(claims, register).withColumn(
        "age", age_in_years("month", "birth_date")
    )


def claim_age_table(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Claim diagnosis rows with the age in whole years at the claim month."""
    return claim_age_rows(claims, register).select(
        "setting", "patient_id", "month", "age", *CATEGORY_COLUMNS, "ever_died"
    )


def patient_chapter_table(age_rows: DataFrame) -> DataFrame:
    """Chapter profile per (setting, patient) over dated claim rows.

    ``month`` is the earliest claim month and ``age`` the age then; chapter
    counts sum over all the patient's rows, so input order does not matter.
    """
    counted = with_chapter_counts(
        age_rows.where(F.col("month").isNotNull()),
        list(CATEGORY_COLUMNS),
        ["setting", "patient_id", "month", "age", "ever_died"],
    )
    return counted.groupBy("setting", "patient_id").agg(
        F.min("month").alias("month"),
        F.min_by("age", "month").alias("age"),
        *[F.expr(f"sum({c}) AS {c}") for c in CHAPTER_COLUMNS],
        F.sum("total_codes").alias("total_codes"),
        F.max("ever_died").alias("ever_died"),
    ).select(
        "setting", "patient_id", "month", "age", *CHAPTER_COLUMNS, "total_codes", "ever_died"
    )


def claim_chapter_counts(claims: DataFrame) -> DataFrame:
    """Each claim segment's ten diagnosis slots counted by ICD-9 chapter."""
    cats = [F.expr(category_sql(f"diagnoses[{i}]")) for i in range(10)]
    return with_chapter_counts(claims, cats, ["setting", "claim_id", "segment"])


def diagnosis_slots(claims: DataFrame) -> DataFrame:
    """One row per filled diagnosis slot: patient and code."""
    return (
        claims.select("patient_id", F.explode("diagnoses").alias("code"))
        .where(filled("code"))
    )


def diagnosis_code_catalog(claims: DataFrame) -> DataFrame:
    """Every diagnosis code with category, chapter, slot count and patient count."""
    return (
        diagnosis_slots(claims)
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
        .withColumn("category", category("code"))
        .select("code", "category", chapter("category").alias("chapter"), "occurrences", "n_patients")
    )


def code_successions(claims: DataFrame, max_months: int = 5) -> DataFrame:
    """Pairs of categories of which patients get the second 1 to ``max_months`` months after the first.

    Counts each patient's first month of every category, so a pair's work is
    bounded by the categories of a patient, however many claims there are.
    """
    dated = claims.where(F.col("end_date").isNotNull()).select(
        "patient_id",
        (F.year("end_date") * 12 + F.month("end_date")).alias("month"),
        F.explode("diagnoses").alias("code"),
    )
    firsts = (
        dated.where(filled("code"))
        .groupBy("patient_id", category("code").alias("category"))
        .agg(F.min("month").alias("month"))
    )
    earlier = firsts.select("patient_id", F.col("category").alias("earlier"), F.col("month").alias("since"))
    later = firsts.select("patient_id", F.col("category").alias("later"), "month")
    pairs = earlier.join(later, "patient_id").where((F.col("month") - F.col("since")).between(1, max_months))
    counts = pairs.groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n_patients"))
    totals = firsts.groupBy(F.col("category").alias("earlier")).agg(F.count(F.lit(1)).alias("n_earlier"))
    return counts.join(totals, "earlier").select(
        "earlier", "later", "n_patients", "n_earlier", (F.col("n_patients") / F.col("n_earlier")).alias("confidence")
    )


def code_events(inpatient: DataFrame) -> DataFrame:
    """One event per filled code slot of an inpatient claim segment.

    The 17 slots are the admitting code, ten diagnoses and six procedures;
    diagnosis and procedure codes share one three-character space.  Repeats
    are kept.
    """
    slots = F.concat(F.array("admit_code"), "diagnoses", "procedures")
    return (
        inpatient.select(
            "claim_id",
            "patient_id",
            midnight_stamp("admission_date").alias("start_stamp"),
            midnight_stamp("discharge_date").alias("end_stamp"),
            F.explode(slots).alias("raw_code"),
        )
        .where(filled("raw_code"))
        .select(
            "claim_id",
            "patient_id",
            "start_stamp",
            "end_stamp",
            F.lit("ICD9").alias("code_system"),
            F.substring("raw_code", 1, 3).alias("code"),
        )
    )


def chapter_sums(rows: DataFrame, keys: list[str], extra_aggs: list) -> DataFrame:
    """Sum chapter counters and the V/E-free total over ``keys``."""
    total = " + ".join(f"chapter_{n}" for n in COUNTED_CHAPTERS)
    return rows.groupBy(*keys).agg(
        *extra_aggs,
        *[F.expr(f"sum({c}) AS {c}") for c in CHAPTER_COLUMNS],
    ).withColumn("total_codes", F.expr(f"CAST({total} AS BIGINT)"))
