"""Raw table layouts, typed loaders, and text readers and writers."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.delivery import column_profile, import_delivery
from claimlens.sources.layouts import RAW_LAYOUTS, ROW_KEYS
from claimlens.sources.loaders import (
    Loaded,
    all_claims,
    claims_once,
    load_beneficiary_summary,
    load_drug_events,
    load_inpatient_claims,
    load_outpatient_claims,
    typed_drug_events,
    typed_inpatient_claims,
    typed_outpatient_claims,
)
from claimlens.sources.raw import (
    by_patient,
    load_delimited,
    read_delimited,
    read_positional,
    read_raw,
    table_bytes,
    table_path,
)

PATIENT_TABLES = ("beneficiary_summary", "inpatient_claims", "outpatient_claims", "drug_events")


class Warehouse:
    """The raw and typed tables of one warehouse folder, built lazily.

    Nothing is read until an action runs; every property is a DataFrame plan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def beneficiaries(self) -> DataFrame:
        """Typed beneficiary rows with a valid birth date."""
        return load_beneficiary_summary(self.raw("beneficiary_summary")).table

    @cached_property
    def inpatient(self) -> DataFrame:
        return load_inpatient_claims(self.raw("inpatient_claims"))

    @cached_property
    def coded_inpatient(self) -> DataFrame:
        """Inpatient segments with their codes and stay dates only, each once."""
        return typed_inpatient_claims(self.raw("inpatient_claims")).select(
            "claim_id", "segment", "patient_id", "admission_date", "discharge_date",
            "admit_code", "diagnoses", "procedures",
        ).distinct()

    @cached_property
    def outpatient(self) -> DataFrame:
        return load_outpatient_claims(self.raw("outpatient_claims"))

    @cached_property
    def claims(self) -> DataFrame:
        """Both settings in one shape, each segment once."""
        return claims_once(self.raw("inpatient_claims"), self.raw("outpatient_claims"))

    @cached_property
    def fills(self) -> DataFrame:
        """Typed fills with a valid fill date, each event once."""
        return load_drug_events(self.raw("drug_events")).table

    def claims_for(self, *columns: str) -> DataFrame:
        """Claims of both settings reduced to ``columns``, each segment once.

        Repeats are removed over these columns plus the row key, so a job
        reads and shuffles only what it uses.  With ``patient_id`` among them
        the rows are dealt by patient, as those of ``fills_for``.
        """
        keep = list(dict.fromkeys(["setting", "claim_id", "segment", *columns]))
        typed = all_claims(
            typed_inpatient_claims(self.raw("inpatient_claims")),
            typed_outpatient_claims(self.raw("outpatient_claims")),
        )
        return self._once_by_patient(typed.select(*keep))

    def fills_for(self, *columns: str) -> DataFrame:
        """Fills with a valid fill date reduced to ``columns``, each event once.

        With ``patient_id`` among them the rows are dealt by patient, which
        serves both the removal of repeats and a later grouping by patient.
        """
        keep = list(dict.fromkeys(["event_id", *columns]))
        rows = (
            typed_drug_events(self.raw("drug_events"))
            .select(*keep)
            .where(F.col("fill_date").isNotNull())
        )
        return self._once_by_patient(rows)

    @cached_property
    def _bytes(self) -> int:
        return sum(table_bytes(self.spark, self.path(name)) for name in PATIENT_TABLES)

    def _by_patient(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt by patient, alike for all tables, so that joins by patient need no further shuffle."""
        return by_patient(rows, self._bytes)

    def _once_by_patient(self, rows: DataFrame) -> DataFrame:
        return (self._by_patient(rows) if "patient_id" in rows.columns else rows).distinct()

    @cached_property
    def register(self) -> DataFrame:
        """One row per patient: birth, death, ever_died, death_period."""
        from claimlens.operators.patients import patient_register

        return patient_register(self._by_patient(self.raw("beneficiary_summary")))


class DelimitedWarehouse(Warehouse):
    """A warehouse folder with a subfolder of headerless comma-separated files for each raw table.

    The files have the columns of the raw layouts up to service codes and
    arrival times, which they lack.  Records with another number of fields are
    left out of the tables; ``malformed_records`` has them.  ``line_breaks=False``
    says that no field holds a line break, so that large files can be split.
    """

    def __init__(self, spark: SparkSession, source_dir: str, line_breaks: bool = True):
        super().__init__(spark, source_dir)
        self.line_breaks = line_breaks

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}"

    def _loaded(self, name: str) -> Loaded:
        layout = T.StructType([f for f in RAW_LAYOUTS[name] if f.name not in UNDELIVERED])
        return load_delimited(self.spark, self.path(name), layout, line_breaks=self.line_breaks)

    def raw(self, name: str) -> DataFrame:
        missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_LAYOUTS[name] if f.name in UNDELIVERED}
        return self._loaded(name).table.withColumns(missing)

    def malformed_records(self) -> DataFrame:
        """(table, record, first_field) of every record that does not fit its table."""
        parts = [self._loaded(name).quarantine.select(F.lit(name).alias("table"), "*") for name in RAW_LAYOUTS]
        return reduce(DataFrame.unionByName, parts)


UNDELIVERED = ("hcpcs_codes", "loaded_at")

__all__ = [
    "DelimitedWarehouse",
    "Loaded",
    "RAW_LAYOUTS",
    "ROW_KEYS",
    "Warehouse",
    "all_claims",
    "claims_once",
    "column_profile",
    "import_delivery",
    "load_beneficiary_summary",
    "load_drug_events",
    "load_inpatient_claims",
    "load_outpatient_claims",
    "read_delimited",
    "read_positional",
    "read_raw",
    "table_path",
]
