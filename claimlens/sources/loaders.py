"""Typed tables from the raw layouts.

Each loader keeps every source row once, turns ``yyyyMMdd`` text into dates
(null when not a real date), and, where a date is required, splits the
failing rows off into a quarantine table with the reason.

Rows equal in the table's row key are whole-row copies, so repeats are
removed with a hash-based ``distinct`` over the typed projection (which
includes the row key).  That reads only the columns the table keeps and
needs no sort, unlike keeping one row per key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import valid_date
from claimlens.sources.layouts import DIAGNOSIS_SLOTS, PROCEDURE_SLOTS, ROW_KEYS


class Loaded(NamedTuple):
    """A typed table and the rows it refused, with a ``reason`` column."""

    table: DataFrame
    quarantine: DataFrame


def _once(typed: DataFrame, name: str) -> DataFrame:
    missing = set(ROW_KEYS[name]) - set(typed.columns)
    if missing:
        raise ValueError(f"row key columns {sorted(missing)} must be kept to remove repeats")
    return typed.distinct()


def _code_array(slots) -> F.Column:
    """Slots in order as one array; a null or '' slot is a null element."""
    return F.expr("array(" + ", ".join(f"nullif(`{s}`, '')" for s in slots) + ")")


BENEFICIARY_COLUMNS = (
    "patient_id birth_date death_date sex_code race_code esrd_flag state_code county_code "
    "part_a_months part_b_months hmo_months plan_months cc_alzheimer cc_heart_failure "
    "cc_kidney cc_cancer cc_copd cc_depression cc_diabetes cc_ischemic_heart "
    "cc_osteoporosis cc_arthritis cc_stroke ip_amount ip_patient_amount ip_payer_amount "
    "op_amount op_patient_amount op_payer_amount car_amount car_patient_amount "
    "car_payer_amount summary_year"
).split()


def load_beneficiary_summary(raw: DataFrame) -> Loaded:
    """Yearly beneficiary summaries with date-typed birth and death dates.

    Rows without a valid birth date go to quarantine (reason
    ``invalid_birth_date``); an invalid death date becomes null.
    """
    rows = _once(raw.select(*BENEFICIARY_COLUMNS), "beneficiary_summary").withColumn(
        "_birth", valid_date("birth_date")
    )
    table = rows.where(F.col("_birth").isNotNull()).select(
        *[
            F.col("_birth").alias(c)
            if c == "birth_date"
            else valid_date("death_date").alias(c)
            if c == "death_date"
            else F.col(c)
            for c in BENEFICIARY_COLUMNS
        ]
    )
    quarantine = rows.where(F.col("_birth").isNull()).drop("_birth").withColumn(
        "reason", F.lit("invalid_birth_date")
    )
    return Loaded(table, quarantine)


DRUG_EVENT_COLUMNS = (
    "patient_id event_id fill_date product_id quantity days_supply "
    "patient_pay_amount cost loaded_at"
).split()


def typed_drug_events(raw: DataFrame) -> DataFrame:
    """Fills typed (invalid fill date null, '' product null), repeats not removed."""
    return raw.select(
        *[
            valid_date("fill_date").alias(c)
            if c == "fill_date"
            else F.nullif(F.col(c), F.lit("")).alias(c)
            if c == "product_id"
            else F.col(c)
            for c in DRUG_EVENT_COLUMNS
        ]
    )


def load_drug_events(raw: DataFrame) -> Loaded:
    """Prescription fills with a date-typed fill date; '' product becomes null.

    Fills without a valid fill date go to quarantine (``invalid_fill_date``).
    """
    rows = _once(raw.select(*DRUG_EVENT_COLUMNS), "drug_events").withColumn("_fill", valid_date("fill_date"))
    table = rows.where(F.col("_fill").isNotNull()).select(
        *[
            F.col("_fill").alias(c)
            if c == "fill_date"
            else F.nullif(F.col(c), F.lit("")).alias(c)
            if c == "product_id"
            else F.col(c)
            for c in DRUG_EVENT_COLUMNS
        ]
    )
    quarantine = rows.where(F.col("_fill").isNull()).drop("_fill").withColumn(
        "reason", F.lit("invalid_fill_date")
    )
    return Loaded(table, quarantine)


def typed_inpatient_claims(raw: DataFrame) -> DataFrame:
    """Inpatient rows typed, repeats not yet removed."""
    return raw.select(
        "claim_id",
        "segment",
        "patient_id",
        valid_date("start_date").alias("start_date"),
        valid_date("end_date").alias("end_date"),
        valid_date("admission_date").alias("admission_date"),
        valid_date("discharge_date").alias("discharge_date"),
        "attending_npi",
        "operating_npi",
        "other_npi",
        "admit_code",
        _code_array(DIAGNOSIS_SLOTS).alias("diagnoses"),
        _code_array(PROCEDURE_SLOTS).alias("procedures"),
        "payment_amount",
        "loaded_at",
    )


def load_inpatient_claims(raw: DataFrame) -> DataFrame:
    """Inpatient claim segments with dates, diagnosis and procedure arrays.

    ``diagnoses`` always has 10 elements and ``procedures`` 6.  No row is
    dropped for a bad date; the date becomes null.
    """
    return _once(typed_inpatient_claims(raw), "inpatient_claims")


def typed_outpatient_claims(raw: DataFrame) -> DataFrame:
    """Outpatient rows typed, repeats not yet removed."""
    return raw.select(
        "claim_id",
        "segment",
        "patient_id",
        valid_date("start_date").alias("start_date"),
        valid_date("end_date").alias("end_date"),
        "attending_npi",
        "operating_npi",
        "other_npi",
        "admit_code",
        _code_array(DIAGNOSIS_SLOTS).alias("diagnoses"),
        _code_array(PROCEDURE_SLOTS).alias("procedures"),
        "payment_amount",
        "loaded_at",
        "hcpcs_codes",
    )


def load_outpatient_claims(raw: DataFrame) -> DataFrame:
    """Outpatient claim segments with dates, code arrays and HCPCS codes."""
    return _once(typed_outpatient_claims(raw), "outpatient_claims")


CLAIM_COLUMNS = (
    "setting",
    "claim_id",
    "segment",
    "patient_id",
    "end_date",
    "admission_date",
    "discharge_date",
    "attending_npi",
    "admit_code",
    "diagnoses",
    "procedures",
    "loaded_at",
)


def all_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Both typed claim tables in one shape, tagged with ``setting``.

    Outpatient claims carry no admission or discharge date.  Repeats in the
    inputs stay; ``claims_once`` removes them over this narrower shape.
    """
    inp = inpatient.withColumn("setting", F.lit("inpatient"))
    out = (
        outpatient.withColumn("setting", F.lit("outpatient"))
        .withColumn("admission_date", F.lit(None).cast("date"))
        .withColumn("discharge_date", F.lit(None).cast("date"))
    )
    return inp.select(*CLAIM_COLUMNS).unionByName(out.select(*CLAIM_COLUMNS))


def claims_once(inpatient_raw: DataFrame, outpatient_raw: DataFrame) -> DataFrame:
    """Both settings in one shape, each segment once.

    Repeats are removed after the projection to the shared columns, so the
    shuffle carries those columns only (not, say, the HCPCS array).
    """
    typed = all_claims(typed_inpatient_claims(inpatient_raw), typed_outpatient_claims(outpatient_raw))
    return typed.distinct()
