"""Validity and arrival checks over the raw tables, run before the feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import filled, utc_date, valid_date, year_month
from claimlens.sources.layouts import DIAGNOSIS_SLOTS, ROW_KEYS

LATE_AFTER_DAYS = 180


def _invalid(date_text) -> F.Column:
    return valid_date(date_text).isNull()


def _unknown_patient_rows(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Raw rows whose patient has no beneficiary row, counted per patient first."""
    per_patient = raw.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.join(known, "patient_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unknown_patient")
    )


def _table_checks(name: str, raw: DataFrame, checks: dict, known: DataFrame | None) -> DataFrame:
    """One row per check of one table, from a single pass plus the patient check."""
    key = [F.col(k) for k in ROW_KEYS[name]]
    counted = raw.agg(
        (F.count(F.lit(1)) - F.count_distinct(*key)).cast("bigint").alias("exact_repeat"),
        *[F.count_if(cond).cast("bigint").alias(check) for check, cond in checks.items()],
    )
    rows = counted.unpivot([], ["exact_repeat", *checks], "check", "failing_rows")
    if known is not None:
        unknown = _unknown_patient_rows(raw, known)
        rows = rows.unionByName(
            unknown.unpivot([], ["unknown_patient"], "check", "failing_rows")
        )
    return rows.select(F.lit(name).alias("table_name"), "check", F.col("failing_rows").cast("bigint"))


def input_quality_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Failing row counts per (table, check), repeats included; zeros are reported."""
    bene = raw_tables["beneficiary_summary"]
    known = bene.select("patient_id").distinct()
    any_blank_diagnosis = F.greatest(*[(F.col(s) == "") for s in DIAGNOSIS_SLOTS])
    claim_checks = {
        "missing_end_date": _invalid("end_date"),
        "blank_diagnosis": F.coalesce(any_blank_diagnosis, F.lit(False)),
    }
    parts = [
        _table_checks(
            "beneficiary_summary",
            bene,
            {
                "invalid_birth_date": _invalid("birth_date"),
                "invalid_death_date": F.col("death_date").isNotNull() & _invalid("death_date"),
            },
            None,
        ),
        _table_checks("inpatient_claims", raw_tables["inpatient_claims"], claim_checks, known),
        _table_checks("outpatient_claims", raw_tables["outpatient_claims"], claim_checks, known),
        _table_checks(
            "drug_events",
            raw_tables["drug_events"],
            {
                "invalid_fill_date": _invalid("fill_date"),
                "missing_product": ~filled("product_id"),
                "missing_cost": F.col("cost").isNull(),
            },
            known,
        ),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def arrival_delays(rows: DataFrame, table_name: str, service_date: str) -> DataFrame:
    """Days from service date to the UTC date of arrival, for valid service dates."""
    return (
        rows.select(F.col(service_date).alias("service_date"), "loaded_at")
        .where(F.col("service_date").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            year_month("service_date").alias("service_month"),
            F.datediff(utc_date("loaded_at"), "service_date").alias("delay"),
        )
    )


def late_arrival_report(delays: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows and the longest delay per (table, service month)."""
    return delays.groupBy("table_name", "service_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > late_after_days).cast("bigint").alias("n_late"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def label_balance_by_period(model_rows: DataFrame) -> DataFrame:
    """Rows, positives and unlabelled rows per half-year, and the positive share."""
    return (
        model_rows.groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("died") == 1).cast("bigint").alias("n_died"),
            F.count_if(F.col("died").isNull()).cast("bigint").alias("n_unlabelled"),
        )
        .withColumn(
            "died_share",
            F.try_divide(F.col("n_died"), F.col("n_rows") - F.col("n_unlabelled")).cast("double"),
        )
    )
