"""Structured Streaming versions of the ingest and feature jobs.

Raw rows arrive as Parquet files in landing folders (one per raw table, in
the raw layout).  Every job de-duplicates on the table's row key in the state
store, so a copy of a row counts once whether it arrives in the same batch or
months later, and every job keeps its progress in a checkpoint folder, so a
stopped job restarted on the same folder neither loses nor repeats rows.

* Append-only results (typed claims, code events) go to Spark's file sink,
  which commits each batch exactly once.
* Aggregated results (drug features, monthly counts, baskets) are kept in the
  state store; each batch appends the new version of the rows that it changed,
  and ``incremental.read_table`` gives the latest version of each key.  A batch
  replayed after a failure appends the same rows under the same version.

All jobs take ``files_per_trigger``, which bounds the files of one batch; by
default a batch takes all that has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions import (
    filled,
    half_year_period,
    horizon_label,
    in_study_period,
    utc_date,
    valid_date,
    year_month,
)
from claimlens.operators import claims as claim_ops
from claimlens.operators.features import DRUG_FEATURE_COLUMNS
from claimlens.operators.mining import windowed_codes
from claimlens.sources.layouts import RAW_LAYOUTS
from claimlens.sources.layouts import ROW_KEYS
from claimlens.sources.loaders import (
    all_claims,
    typed_inpatient_claims,
    typed_outpatient_claims,
)
from claimlens.streaming.incremental import append_version


def landing_stream(spark: SparkSession, landing_dir: str, table: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of ``table`` as they land, read with the declared layout."""
    reader = spark.readStream.schema(RAW_LAYOUTS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def new_rows(spark: SparkSession, landing_dir: str, table: str,
             files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows whose row key has not been seen before.

    Streaming de-duplication keeps only the row key in its state, so a copy
    that lands in the same batch or months later is dropped.
    """
    return landing_stream(spark, landing_dir, table, files_per_trigger).dropDuplicates(list(ROW_KEYS[table]))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _claim_stream(
    spark: SparkSession, inpatient_landing: str, outpatient_landing: str, files_per_trigger: int | None
) -> DataFrame:
    """Typed claims of both settings in one shape, each segment once."""
    inpatient = new_rows(spark, inpatient_landing, "inpatient_claims", files_per_trigger)
    outpatient = new_rows(spark, outpatient_landing, "outpatient_claims", files_per_trigger)
    return all_claims(typed_inpatient_claims(inpatient), typed_outpatient_claims(outpatient))


def ingest_claims(spark: SparkSession, inpatient_landing: str, outpatient_landing: str,
                  output_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Append arriving claim segments of both settings to one typed table,
    exactly once; runs until the landed files are consumed."""
    claims = _claim_stream(spark, inpatient_landing, outpatient_landing, files_per_trigger).select(
        "setting", "claim_id", "segment", "patient_id", "end_date", "attending_npi",
        "diagnoses", "procedures", "loaded_at",
    )
    _run(
        claims.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def append_code_events(spark: SparkSession, inpatient_landing: str, output_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Append the code events of each newly arrived inpatient segment."""
    inpatient = typed_inpatient_claims(new_rows(spark, inpatient_landing, "inpatient_claims", files_per_trigger))
    _run(
        claim_ops.code_events(inpatient)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _append_changes(result: DataFrame, output_dir: str, checkpoint_dir: str, finish) -> None:
    """Keep the aggregated result in state; each batch appends the rows that it changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_version(finish(batch), output_dir, batch_id + 1)

    _run(
        result.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def maintain_code_baskets(spark: SparkSession, inpatient_landing: str, output_dir: str,
                          checkpoint_dir: str, year: int = 2010, files_per_trigger: int | None = None) -> None:
    """Keep each patient's sliding-window code sets of ``year`` up to date; a
    late claim updates every window its discharge month falls in."""
    inpatient = typed_inpatient_claims(new_rows(spark, inpatient_landing, "inpatient_claims", files_per_trigger))
    windowed = windowed_codes(claim_ops.code_events(inpatient), year)
    baskets = windowed.groupBy("patient_id", "window").agg(F.collect_set("code").alias("items"))
    _append_changes(
        baskets, output_dir, checkpoint_dir,
        lambda b: b.select("patient_id", "window", F.array_sort("items").alias("items")),
    )


def maintain_drug_features(spark: SparkSession, fills_landing: str, register: DataFrame,
                           output_dir: str, checkpoint_dir: str,
                           max_lateness_days: int | None = None,
                           files_per_trigger: int | None = None) -> None:
    """Keep labelled half-year drug features up to date as fills arrive.

    Late fills update their own half-year however late they are, unless
    ``max_lateness_days`` is given: then a fill whose arrival date is later
    than that many days after its fill date is ignored.
    """
    raw = new_rows(spark, fills_landing, "drug_events", files_per_trigger)
    fills = raw.withColumn("fill_date", valid_date("fill_date")).where(F.col("fill_date").isNotNull())
    if max_lateness_days is not None:
        fills = fills.where(utc_date("loaded_at") <= F.date_add("fill_date", max_lateness_days))
    product = F.when(filled("product_id"), F.col("product_id"))
    per_period = (
        fills.withColumn("period", half_year_period(year_month("fill_date")))
        .where(in_study_period("period"))
        .groupBy("patient_id", "period")
        .agg(F.collect_set(product).alias("_products"), F.sum("cost").alias("cost"))
    )
    deaths = register.select("patient_id", "death_period")

    def finish(batch: DataFrame) -> DataFrame:
        return (
            batch.select(
                "patient_id", "period",
                F.size("_products").cast("bigint").alias("n_products"),
                "cost",
                (F.col("cost").cast("double") / 6.0).alias("monthly_cost"),
            )
            .join(deaths, "patient_id", "left")
            .select("patient_id", "period", *DRUG_FEATURE_COLUMNS,
                    horizon_label("period", "death_period").alias("died"))
        )

    _append_changes(per_period, output_dir, checkpoint_dir, finish)


def maintain_monthly_counts(spark: SparkSession, inpatient_landing: str, outpatient_landing: str,
                            register: DataFrame, output_dir: str, checkpoint_dir: str,
                            files_per_trigger: int | None = None) -> None:
    """Keep per patient-month claim counts by setting up to date, with death date."""
    claims = _claim_stream(spark, inpatient_landing, outpatient_landing, files_per_trigger)
    monthly = (
        claims.withColumn("month", year_month("end_date"))
        .where(F.col("month").isNotNull())
        .groupBy("patient_id", "month")
        .agg(
            F.count_if(F.col("setting") == "inpatient").cast("bigint").alias("inpatient_claims"),
            F.count_if(F.col("setting") == "outpatient").cast("bigint").alias("outpatient_claims"),
        )
    )
    deaths = register.select("patient_id", "death_date")

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(deaths, "patient_id").select(
            "patient_id", "month", "inpatient_claims", "outpatient_claims",
            (F.col("inpatient_claims") + F.col("outpatient_claims")).alias("claim_count"),
            "death_date",
        )

    _append_changes(monthly, output_dir, checkpoint_dir, finish)
