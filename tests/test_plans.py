"""How joins and partitions grow with the tables, on small rows made up for the test."""

import pytest

from claimlens.functions import with_chapter_counts
from claimlens.operators import cohorts, mining
from claimlens.operators.claims import claim_age_rows
from claimlens.operators.patients import patient_register
from claimlens.sources import Warehouse, raw
from tests.hand_tables import write_hand_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_baskets_are_merged_with_the_candidates(spark):
    baskets = spark.sql("SELECT array('140', '401') AS items, 1L AS n")
    candidates = spark.sql("SELECT array('401') AS antecedent")
    counts = mining._basket_counts(baskets, candidates)
    assert "SortMergeJoin" in plan(counts)
    assert [tuple(row) for row in counts.collect()] == [(["401"], 1)]


@pytest.mark.parametrize("compare", [cohorts.code_mortality_contrast, cohorts.cohort_code_rates])
def test_the_register_is_not_broadcast(spark, compare):
    events = spark.sql("SELECT * FROM VALUES ('p', '401'), ('q', '401') AS t(patient_id, code)")
    people = "VALUES ('p', '19300101', ''), ('q', '19300101', '20090101') AS t(patient_id, birth_date, death_date)"
    register = patient_register(spark.sql(f"SELECT * FROM {people}"))
    assert "Broadcast" not in plan(compare(events, register))


@pytest.mark.parametrize("read, columns", [
    ("fills_for", ["patient_id", "fill_date", "product_id", "days_supply"]),
    ("fills_for", ["patient_id", "fill_date", "product_id", "cost"]),
    ("claims_for", ["patient_id", "end_date", "diagnoses"]),
])
def test_larger_tables_are_dealt_to_more_partitions(spark, tmp_path, monkeypatch, read, columns):
    folder = write_hand_tables(spark, str(tmp_path))
    monkeypatch.setattr(raw, "PARTITION_BYTES", 100)
    rows = getattr(Warehouse(spark, folder), read)(*columns)
    assert rows.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism


def test_claims_and_register_are_joined_as_dealt(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw, "PARTITION_BYTES", 100)
    tables = Warehouse(spark, write_hand_tables(spark, str(tmp_path)))
    joined = plan(claim_age_rows(tables.claims_for("patient_id", "end_date", "diagnoses"), tables.register))
    assert "REPARTITION_BY_NUM" in joined and "ENSURE_REQUIREMENTS" not in joined


def test_chapter_counting_is_short_enough_to_be_compiled(spark, tmp_path):
    columns = [f"code_{i}" for i in range(10)]
    spark.createDataFrame([["401"] * 10], columns).write.parquet(f"{tmp_path}/codes")
    counted = with_chapter_counts(spark.read.parquet(f"{tmp_path}/codes"), columns, [])
    stages = counted._jdf.queryExecution().debug().codegenToSeq()
    longest = max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
    assert longest < 8000  # bytes; the JVM only interprets longer methods
