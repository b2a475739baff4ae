"""Delimited text exports and the reader for parenthesised tuple lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


TUPLE_LINE = r"^\s*\(.*\)\s*$"


def write_headerless_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headerless delimited part files; null and '' are both an empty field.

    Row order is that of ``df``: a globally sorted DataFrame is written as
    range-partitioned part files in key order.
    """
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyyMMdd")
        .csv(path)
    )


def rule_lines(rules: DataFrame) -> DataFrame:
    """Rules as text: antecedent joined by ',', tab, consequent, tab, confidence."""
    return rules.select(
        F.concat_ws(
            "\t",
            F.array_join("antecedent", ","),
            F.col("consequent"),
            F.col("confidence").cast("string"),
        ).alias("value")
    )


def write_rules_tsv(ordered_rules: DataFrame, path: str) -> None:
    """Write ordered rules as tab-separated lines, keeping their order."""
    rule_lines(ordered_rules).write.mode("overwrite").text(path)


def parse_tuple_lines(lines: DataFrame, schema: T.StructType, column: str = "value") -> DataFrame:
    """Rows from lines like ``  (a,b,,c)``, typed by position with ``schema``.

    Leading spaces and the parentheses are removed wherever the wrapper
    starts; an empty field is null, and a field that does not parse as its
    type is null.  ``malformed_tuple_lines`` gives the lines of another form.
    """
    body = F.regexp_extract(F.col(column), r"^\s*\((.*)\)\s*$", 1)
    fields = F.split(body, ",", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.nullif(F.get(fields, i), F.lit(""))
        value = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return lines.where(F.col(column).rlike(TUPLE_LINE)).select(*cols)


def malformed_tuple_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines that are no tuples, for quarantine; null lines too."""
    return lines.where(~F.coalesce(F.col(column).rlike(TUPLE_LINE), F.lit(False))).select(
        column, F.lit("not_a_tuple").alias("reason")
    )
