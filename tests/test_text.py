"""Text exports and the tuple-line reader round-trip exactly."""

import datetime
import decimal
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources import read_delimited, read_positional
from claimlens.sources.text import parse_tuple_lines, rule_lines, write_headerless_csv

SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("cost", T.DecimalType(22, 2)),
    T.StructField("monthly_cost", T.DoubleType()),
    T.StructField("died", T.IntegerType()),
])


def test_tuple_lines_with_any_offset(spark):
    lines = spark.createDataFrame(
        [("(A,1,60.00,10.0,0)",), (" (B,2,,,1)",), ("  (C,3,0.10,0.016666666666666666,)",), ("garbage",)], "value string"
    )
    got = sorted(tuple(r) for r in parse_tuple_lines(lines, SCHEMA).collect())
    assert got == [
        ("A", 1, decimal.Decimal("60.00"), 10.0, 0),
        ("B", 2, None, None, 1),
        ("C", 3, decimal.Decimal("0.10"), 0.016666666666666666, None),
    ]


def test_headerless_csv_round_trip_keeps_blanks_and_zeros(spark):
    # Made-up rows: leading zeros, V/E codes and nulls must survive.
    rows = [("0389", "V5861", None), ("E8889", None, "00012"), ("", "x", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_headerless_csv(df, path)
    layout = T.StructType([T.StructField(n, T.StringType()) for n in "abc"])
    back = sorted((tuple(r) for r in read_delimited(spark, path, layout).collect()), key=str)
    expected = sorted([("0389", "V5861", None), ("E8889", None, "00012"), (None, "x", "y")], key=str)
    assert back == expected


def test_positional_reader_takes_chosen_fields(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines.txt"
    with open(path, "w") as f:
        f.write("P1,x,20080110,D1,,,,10.50\nP2,y,,D2\n")
    df = read_positional(spark, path, {0: ("patient_id", "string"), 2: ("fill_date", "string"),
                                       3: ("product_id", "string"), 7: ("cost", "decimal(12,2)")})
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("P1", "20080110", "D1", decimal.Decimal("10.50")), ("P2", None, "D2", None)]


def test_rule_lines(spark):
    rules = spark.createDataFrame([(["305", "401"], "140", 0.5)], "antecedent array<string>, consequent string, confidence double")
    assert [r.value for r in rule_lines(rules).collect()] == ["305,401\t140\t0.5"]
