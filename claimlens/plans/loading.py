"""Typed loads of the raw tables, the input gate, and the patient export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import patients, quality
from claimlens.sources import (
    Warehouse,
    column_profile,
    import_delivery,
    load_beneficiary_summary as _load_bene,
    load_drug_events as _load_fills,
)
from claimlens.sources.layouts import RAW_LAYOUTS
from claimlens.sources.text import write_headerless_csv


def load_beneficiary_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed yearly beneficiary summaries, each source row once, valid birth dates only."""
    return _load_bene(Warehouse(spark, source_dir).raw("beneficiary_summary")).table


def load_drug_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed prescription fills, each event once, valid fill dates only."""
    return _load_fills(Warehouse(spark, source_dir).raw("drug_events")).table


def load_inpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed inpatient claim segments with diagnosis and procedure arrays."""
    return Warehouse(spark, source_dir).inpatient


def load_outpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed outpatient claim segments with diagnosis, procedure and HCPCS arrays."""
    return Warehouse(spark, source_dir).outpatient


def write_typed_tables(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Write the four typed tables and the two quarantine tables as Parquet.

    Each output is overwritten as a whole through Spark's commit protocol, so a
    rerun after a stop leaves one complete copy.
    """
    wh = Warehouse(spark, source_dir)
    bene = _load_bene(wh.raw("beneficiary_summary"))
    fills = _load_fills(wh.raw("drug_events"))
    outputs = {
        "beneficiary_summary": bene.table,
        "beneficiary_summary_quarantine": bene.quarantine,
        "inpatient_claims": wh.inpatient,
        "outpatient_claims": wh.outpatient,
        "drug_events": fills.table,
        "drug_events_quarantine": fills.quarantine,
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing raw rows per table and check: the gate before the feature jobs."""
    wh = Warehouse(spark, source_dir)
    return quality.input_quality_report({name: wh.raw(name) for name in RAW_LAYOUTS})


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late claims and fills reach the landing area, per table and service month."""
    wh = Warehouse(spark, source_dir)
    claims = wh.claims_for("end_date", "loaded_at")
    delays = (
        quality.arrival_delays(claims.where(F.col("setting") == "inpatient"), "inpatient_claims", "end_date")
        .unionByName(
            quality.arrival_delays(claims.where(F.col("setting") == "outpatient"), "outpatient_claims", "end_date")
        )
        .unionByName(quality.arrival_delays(wh.fills_for("fill_date", "loaded_at"), "drug_events", "fill_date"))
    )
    return quality.late_arrival_report(delays)


def patient_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient id, birth and death date of every summary row, as stored."""
    return patients.patient_extract(Warehouse(spark, source_dir).raw("beneficiary_summary"))


def write_patient_extract(spark: SparkSession, source_dir: str, output_dir: str) -> None:
    """The patient extract as headerless comma-separated text."""
    write_headerless_csv(patient_extract(spark, source_dir), output_dir)


def claims_delivery_import(spark: SparkSession, delivery_dir: str, warehouse_dir: str, quarantine_dir: str) -> DataFrame:
    """Store a delivery of comma-separated files as a warehouse folder and profile its columns."""
    import_delivery(spark, delivery_dir, warehouse_dir, quarantine_dir)
    return column_profile(spark, warehouse_dir)
