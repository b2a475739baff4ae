"""Half-year feature blocks of the mortality model and their monthly inputs.

Every block is aggregated to its grain before it meets the register, so the
joins see one row per (patient, period) or (patient, month) rather than one
per claim or fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import (
    CHAPTER_COLUMNS,
    with_chapter_counts,
    filled,
    half_year_period,
    horizon_label,
    in_study_period,
    year_month,
)
from claimlens.operators.claims import CATEGORY_COLUMNS, chapter_sums

FEATURE_COLUMNS = (
    "age",
    *CHAPTER_COLUMNS,
    "total_codes",
    "provider_count",
    "n_products",
    "cost",
    "monthly_cost",
)
MODEL_COLUMNS = ("patient_id", "period", *FEATURE_COLUMNS, "died")
DIAGNOSIS_FEATURE_COLUMNS = ("age", *CHAPTER_COLUMNS, "total_codes")
DRUG_FEATURE_COLUMNS = ("n_products", "cost", "monthly_cost")


# -- claim counts per month ---------------------------------------------------


def dated_claims(claims: DataFrame) -> DataFrame:
    """Claims with a valid end date, with its ``yyyyMM`` month."""
    return claims.withColumn("month", year_month("end_date")).where(F.col("month").isNotNull())


def monthly_claim_counts(claims: DataFrame) -> DataFrame:
    """Claim segments per (setting, patient, month of the end date)."""
    return (
        dated_claims(claims)
        .groupBy("setting", "patient_id", "month")
        .agg(F.count(F.lit(1)).alias("n_claims"))
    )


def monthly_setting_counts(claims: DataFrame) -> DataFrame:
    """Inpatient and outpatient segment counts per (patient, month), one pass.

    Counting both settings in one aggregation replaces a join of two monthly
    tables.
    """
    return (
        dated_claims(claims)
        .groupBy("patient_id", "month")
        .agg(
            F.count_if(F.col("setting") == "inpatient").alias("inpatient_claims"),
            F.count_if(F.col("setting") == "outpatient").alias("outpatient_claims"),
        )
        .withColumn("claim_count", F.col("inpatient_claims") + F.col("outpatient_claims"))
    )


def _with_death_date(rows: DataFrame, register: DataFrame) -> DataFrame:
    return rows.join(register.select("patient_id", "death_date"), "patient_id")


def provider_month_table_full(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Per registered patient and month with any dated claim, counts by setting."""
    return _with_death_date(monthly_setting_counts(claims), register).select(
        "patient_id", "month", "inpatient_claims", "outpatient_claims", "claim_count", "death_date"
    )


def provider_month_table(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Months with claims in both settings: summed segment count and death date."""
    both = monthly_setting_counts(claims).where(
        (F.col("inpatient_claims") > 0) & (F.col("outpatient_claims") > 0)
    )
    return _with_death_date(both, register).select("patient_id", "month", "claim_count", "death_date")


def distinct_provider_months(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct attending providers per setting, summed, in months with both settings.

    A provider seen in both settings counts twice: counting distinct
    (setting, provider) pairs gives the per-setting sum in a single distinct
    aggregate.
    """
    monthly = (
        dated_claims(claims)
        .groupBy("patient_id", "month")
        .agg(
            F.count_distinct("setting", "attending_npi").alias("provider_count"),
            F.count_if(F.col("setting") == "inpatient").alias("_inp"),
            F.count_if(F.col("setting") == "outpatient").alias("_out"),
        )
        .where((F.col("_inp") > 0) & (F.col("_out") > 0))
    )
    return _with_death_date(monthly, register).select(
        "patient_id", "month", "provider_count", "death_date"
    )


def provider_period_counts(provider_months: DataFrame) -> DataFrame:
    """Half-year provider feature: monthly contact counts summed per study period."""
    return (
        provider_months.withColumn("period", half_year_period("month"))
        .where(in_study_period("period"))
        .groupBy("patient_id", "period")
        .agg(F.sum("claim_count").alias("provider_count"))
    )


def provider_specialty_counts(claims: DataFrame, register: DataFrame, providers: DataFrame) -> DataFrame:
    """The half-year provider contacts split by specialty of the attending provider.

    Contacts are counted per provider before they meet the provider list; a
    provider that is missing there, or has no specialty, is ``unknown``.
    """
    months = provider_month_table(claims, register).select("patient_id", "month")
    contacts = (
        dated_claims(claims)
        .groupBy("patient_id", "month", "attending_npi")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(months, ["patient_id", "month"])
        .withColumn("period", half_year_period("month"))
        .where(in_study_period("period"))
        .groupBy("patient_id", "period", "attending_npi")
        .agg(F.sum("n").alias("n"))
    )
    named = providers.groupBy(F.col("npi").alias("attending_npi")).agg(
        F.max(F.when(filled("specialty"), F.col("specialty"))).alias("specialty")
    )
    # Contacts without a provider get a key of their own each, which no provider has, so that they spread over tasks.
    spread = F.coalesce("attending_npi", F.concat(F.lit("none "), "patient_id"))
    return (
        contacts.withColumn("attending_npi", spread)
        .join(named, "attending_npi", "left")
        .groupBy("patient_id", "period", F.coalesce("specialty", F.lit("unknown")).alias("specialty"))
        .agg(F.sum("n").alias("n_contacts"))
    )


def provider_load_by_period(claims: DataFrame) -> DataFrame:
    """Claim segments and distinct patients per attending provider and half-year."""
    return (
        dated_claims(claims)
        .where(F.col("attending_npi").isNotNull())
        .withColumn("period", half_year_period("month"))
        .where(in_study_period("period"))
        .groupBy("attending_npi", "period")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
    )


# -- drug use -------------------------------------------------------------------


def study_fills(fills: DataFrame) -> DataFrame:
    """Typed fills in study periods 1-5, with their ``period``."""
    return fills.withColumn("period", half_year_period(year_month("fill_date"))).where(
        in_study_period("period")
    )


def drug_period_aggregates(fills: DataFrame) -> DataFrame:
    """Distinct products, total cost and monthly cost per (patient, period).

    ``monthly_cost`` divides by six however many months had fills.
    """
    product = F.when(filled("product_id"), F.col("product_id"))
    return (
        study_fills(fills)
        .groupBy("patient_id", "period")
        .agg(
            F.count_distinct(product).alias("n_products"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("monthly_cost", F.col("cost").cast("double") / 6.0)
    )


def drug_features(fills: DataFrame, register: DataFrame) -> DataFrame:
    """Labelled half-year drug block; ``died`` is null for unregistered patients."""
    return (
        drug_period_aggregates(fills)
        .join(register.select("patient_id", "death_period"), "patient_id", "left")
        .select(
            "patient_id",
            "period",
            *DRUG_FEATURE_COLUMNS,
            horizon_label("period", "death_period").alias("died"),
        )
    )


def product_period_costs(fills: DataFrame) -> DataFrame:
    """Fills, distinct patients and total cost per product and half-year.

    The hot product is combined map-side before the shuffle; the distinct
    patient count is planned on (product, period, patient), which spreads it.
    """
    return (
        study_fills(fills)
        .where(filled("product_id"))
        .groupBy("product_id", "period")
        .agg(
            F.count(F.lit(1)).alias("n_fills"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.sum("cost").alias("total_cost"),
        )
    )


# -- diagnoses --------------------------------------------------------------------


def diagnosis_features(age_rows: DataFrame, setting: str) -> DataFrame:
    """Labelled half-year chapter counts of one setting.

    ``age_rows`` are claim age rows carrying ``death_period``.  Rows outside
    study periods 1-5 (including undated ones) are left out.
    """
    rows = with_chapter_counts(
        age_rows.where(F.col("setting") == setting)
        .withColumn("period", half_year_period("month"))
        .where(in_study_period("period")),
        list(CATEGORY_COLUMNS),
        ["patient_id", "period", "age", "death_period"],
    )
    summed = chapter_sums(
        rows,
        ["patient_id", "period"],
        [F.max("age").alias("age"), F.max("death_period").alias("death_period")],
    )
    return summed.select(
        "patient_id",
        "period",
        "age",
        *CHAPTER_COLUMNS,
        "total_codes",
        horizon_label("period", "death_period").alias("died"),
    )


def patient_grain_diagnosis_features(
    chapter_table: DataFrame, register: DataFrame, setting: str
) -> DataFrame:
    """One chapter profile per patient, placed in the half-year of the first claim."""
    rows = (
        chapter_table.where(F.col("setting") == setting)
        .withColumn("period", half_year_period("month"))
        .where(in_study_period("period"))
    )
    return rows.join(register.select("patient_id", "death_period"), "patient_id").select(
        "patient_id",
        "period",
        "age",
        *CHAPTER_COLUMNS,
        "total_codes",
        horizon_label("period", "death_period").alias("died"),
    )


# -- the model table ----------------------------------------------------------------


def model_table(diagnosis: DataFrame, providers: DataFrame, drugs: DataFrame) -> DataFrame:
    """The 28-column training table: the diagnosis block supplies rows and label.

    Provider and drug blocks are matched on (patient, period) with left joins;
    all three blocks are already one row per key.
    """
    drug_block = drugs.select("patient_id", "period", *DRUG_FEATURE_COLUMNS)
    return (
        diagnosis.join(providers, ["patient_id", "period"], "left")
        .join(drug_block, ["patient_id", "period"], "left")
        .select(*MODEL_COLUMNS)
    )
