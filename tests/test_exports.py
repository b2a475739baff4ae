"""Text exports hold the rows of their jobs, in the promised order; odd records go to quarantine."""

import pytest
from pyspark.sql import functions as F

from claimlens.plans.catalog import EXPORTS, JOBS
from claimlens.plans.model_table import model_table, model_table_from_delimited_files
from claimlens.sources import Warehouse
from claimlens.sources.text import malformed_tuple_lines
from tests.compare import diff_rows, spark_rows
from tests.hand_tables import write_hand_tables


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    return write_hand_tables(spark, str(tmp_path_factory.mktemp("tables")))


def lines(folder):
    return [line for part in sorted(folder.rglob("part-*")) for line in part.read_text().splitlines()]


@pytest.mark.parametrize("name", sorted(EXPORTS))
def test_export_has_a_line_for_each_row(spark, hand, tmp_path, name):
    EXPORTS[name](spark, hand, str(tmp_path / "out"))
    assert len(lines(tmp_path / "out")) == JOBS[name](spark, hand).count()


def test_order_of_exports(spark, hand, tmp_path):
    EXPORTS["provider_month_table"](spark, hand, str(tmp_path / "months"))
    assert lines(tmp_path / "months") == ["A,200805,3,"]
    EXPORTS["code_mortality_contrast"](spark, hand, str(tmp_path / "contrast"))
    found = lines(tmp_path / "contrast")
    ordered = JOBS["code_mortality_contrast"](spark, hand).orderBy(F.desc("difference"), "code")
    assert [line.split(",")[0] for line in found] == [row.code for row in ordered.collect()]


def test_lines_that_are_no_tuples_are_kept_apart(spark):
    texts = spark.createDataFrame([("(a,b)",), (" (c)",), ("(open",), ("",), (None,)], "value string")
    assert [tuple(row) for row in malformed_tuple_lines(texts).collect()] == [(v, "not_a_tuple") for v in ("(open", "", None)]


def test_model_table_from_delimited_files(spark, hand, tmp_path):
    for name in ("beneficiary_summary", "inpatient_claims", "outpatient_claims", "drug_events"):
        rows = Warehouse(spark, hand).raw(name).drop("hcpcs_codes", "loaded_at")
        rows.write.option("escape", '"').csv(f"{tmp_path}/{name}")
        (tmp_path / name / "more.csv").write_text("damaged\n")
    got = model_table_from_delimited_files(spark, str(tmp_path), f"{tmp_path}/quarantine")
    assert diff_rows(spark_rows(got), spark_rows(model_table(spark, hand))) == ""
    odd = spark.read.parquet(f"{tmp_path}/quarantine").select("table", "record").collect()
    assert sorted(map(tuple, odd)) == [
        (name, "damaged") for name in ("beneficiary_summary", "drug_events", "inpatient_claims", "outpatient_claims")
    ]


def test_quotes_and_empty_fields_come_back(spark, tmp_path):
    from claimlens.sources import read_delimited

    (tmp_path / "a.csv").write_text('"",, x ,"a ""b"", c\\\nd"\n')
    rows = read_delimited(spark, str(tmp_path), spark.createDataFrame([], "a string, b string, c string, d string").schema)
    assert [tuple(row) for row in rows.collect()] == [("", None, " x ", 'a "b", c\\\nd')]


def test_a_large_file_without_line_breaks_in_fields_is_split(spark, tmp_path):
    from claimlens.sources import read_delimited

    (tmp_path / "a.csv").write_text("".join(f'{k},"a, ""{k}"""\n' for k in range(20_000)) + "damaged\n")
    layout = spark.createDataFrame([], "a int, b string").schema
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_delimited(spark, str(tmp_path), layout, line_breaks=False)
        assert rows.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, rows.collect())) == [(k, f'a, "{k}"') for k in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rules_are_written_from_the_highest_confidence_down(spark, tmp_path):
    from claimlens.operators.mining import order_rules
    from claimlens.sources.text import write_rules_tsv

    rules = [(["b"], 0.5), (["a", "c"], 0.5), (["z"], 0.9), (["a"], 0.4)]
    table = spark.createDataFrame(rules, "antecedent array<string>, confidence double").selectExpr("antecedent", "'140' consequent", "confidence")
    write_rules_tsv(order_rules(table.repartition(3)), str(tmp_path / "rules"))
    assert lines(tmp_path / "rules") == ["z\t140\t0.9", "a,c\t140\t0.5", "b\t140\t0.5", "a\t140\t0.4"]


@pytest.fixture()
def delivery(spark, hand, tmp_path):
    """The hand-made tables as delimited files with all their columns, and one damaged record each."""
    providers = spark.createDataFrame([("N1", 'Heart, "acute"'), ("N2", ""), ("N3", None), ("N3", None)], "npi string, specialty string")
    providers.write.mode("overwrite").parquet(f"{hand}/providers.parquet")
    for name in ("beneficiary_summary", "inpatient_claims", "outpatient_claims", "drug_events", "providers"):
        rows = spark.read.parquet(f"{hand}/{name}.parquet")
        if "loaded_at" in rows.columns:
            rows = rows.withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        if "hcpcs_codes" in rows.columns:
            rows = rows.withColumn("hcpcs_codes", F.to_json("hcpcs_codes"))
        rows.write.option("escape", '"').csv(f"{tmp_path}/delivery/{name}")
        (tmp_path / "delivery" / name / "more.csv").write_text("damaged\n")
    return f"{tmp_path}/delivery"


def test_delivery_becomes_the_same_tables(spark, hand, delivery, tmp_path):
    from claimlens.plans.loading import claims_delivery_import

    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in
               claims_delivery_import(spark, delivery, f"{tmp_path}/warehouse", f"{tmp_path}/damaged").collect()}
    for name in ("beneficiary_summary", "inpatient_claims", "outpatient_claims", "drug_events", "providers"):
        got, expected = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (f"{tmp_path}/warehouse", hand))
        assert got.dtypes == expected.dtypes
        assert diff_rows(spark_rows(got), spark_rows(expected)) == ""
        values = [row.asDict() for row in expected.collect()]
        for column in expected.columns:
            own = [row[column] for row in values]
            different = len({str(v) for v in own if v is not None})
            assert profile[name, column] == (len(own), own.count(None), own.count(""), different)
    assert len(profile) == sum(len(spark.read.parquet(f"{hand}/{n}.parquet").columns) for n in
                               ("beneficiary_summary", "inpatient_claims", "outpatient_claims", "drug_events", "providers"))
    assert [row.record for row in spark.read.parquet(f"{tmp_path}/damaged").collect()] == ["damaged"] * 5
