import datetime

from pyspark.sql import functions as F

from claimlens.functions import (
    age_in_years,
    chapter,
    death_period,
    half_year_period,
    horizon_label,
    valid_date,
    year_month,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_valid_date_accepts_only_real_calendar_dates(spark):
    values = ["20080515", "20090229", "20101332", "00000000", "", None, "2008051", "2008-05-15", "20080229"]
    got = one_column(spark, values, valid_date)
    assert got == [
        datetime.date(2008, 5, 15), None, None, None, None, None, None, None, datetime.date(2008, 2, 29)
    ]


def test_half_year_period_with_catch_all(spark):
    months = [200712, 200801, 200806, 200807, 201006, 201007, None]
    assert one_column(spark, months, half_year_period, "int") == [6, 1, 1, 2, 5, 6, None]


def test_death_period_and_label(spark):
    assert one_column(spark, [None, 200903, 201011], death_period, "int") == [0, 3, 6]
    rows = [(1, 0), (1, 3), (2, 3), (3, 3), (5, 3), (4, 6), (5, 6), (1, None)]
    df = spark.createDataFrame(rows, "p int, dp int")
    got = [r[0] for r in df.select(horizon_label("p", "dp")).collect()]
    assert got == [0, 0, 1, 1, 1, 0, 1, None]


def test_chapters_of_categories(spark):
    cats = ["001", "139", "140", "359", "360", "999", "V58", "E88", "000", "OTH", "XYZ", "", None, "12"]
    assert one_column(spark, cats, lambda _: chapter("x")) == [1, 1, 2, 6, 7, 18, 19, 19, None, None, None, None, None, None]


def test_every_numeric_category_lands_in_its_range(spark):
    from claimlens.functions.codes import ICD9_CHAPTER_RANGES

    cats = [f"{v:03d}" for v in range(1, 1000)]
    got = one_column(spark, cats, lambda _: chapter("x"))
    expected = [next(n for n, lo, hi in ICD9_CHAPTER_RANGES if lo <= v <= hi) for v in range(1, 1000)]
    assert got == expected


def test_age_in_whole_years_ignores_days(spark):
    df = spark.createDataFrame(
        [(200805, datetime.date(1940, 6, 1)), (200806, datetime.date(1940, 6, 30)),
         (None, datetime.date(1940, 6, 1)), (200805, None)],
        "m int, b date",
    )
    got = [r[0] for r in df.select(age_in_years("m", "b")).collect()]
    assert got == [67, 68, 999, None]


def test_year_month(spark):
    df = spark.createDataFrame([(datetime.date(2010, 12, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(year_month("d")).collect()] == [201012, None]
