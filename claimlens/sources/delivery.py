"""Import of a whole delivery of headerless comma-separated files as a warehouse folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.layouts import DELIVERED_LAYOUTS
from claimlens.sources.raw import load_delimited, table_path


def import_delivery(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    quarantine_dir: str,
    line_breaks: bool = True,
    missing: tuple[str, ...] = (),
) -> None:
    """Write the typed tables of a delivery, so that every job can run on ``warehouse_dir``.

    The delivery has a subfolder of files for each table, with the columns of
    its declared layout by position.  Times are UTC text and lists are JSON.
    Columns named in ``missing`` are in none of the files; they are stored as
    null.  Records with another number of fields go to ``quarantine_dir`` alone,
    with the name of their table.  ``line_breaks=False`` says that no field
    holds one, so that large files can be split.
    """
    damaged = []
    for name, layout in DELIVERED_LAYOUTS.items():
        fields = [field for field in layout if field.name not in missing]
        as_text = [T.StructField(f.name, T.StringType()) if _is_text(f) else f for f in fields]
        loaded = load_delimited(spark, f"{delivery_dir}/{name}", T.StructType(as_text), line_breaks=line_breaks)
        given = {field.name for field in fields}
        columns = [_typed(f) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in layout]
        loaded.table.select(*columns).write.mode("errorifexists").parquet(table_path(warehouse_dir, name))
        damaged.append(loaded.quarantine.select(F.lit(name).alias("table"), "*"))
    reduce(DataFrame.unionByName, damaged).write.mode("errorifexists").parquet(quarantine_dir)


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.TimestampType, T.ArrayType))


def _typed(field: T.StructField):
    column = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        column = F.concat(column, F.lit("+00:00")).cast("timestamp")
    elif isinstance(field.dataType, T.ArrayType):
        column = F.from_json(column, field.dataType)
    return column.alias(field.name)


def column_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows, nulls, empty texts and different values of every column of the stored tables, counted exactly.

    Equal values are counted together before they are shuffled, so a value
    that most rows share costs no more than a rare one.
    """
    parts = []
    for name, layout in DELIVERED_LAYOUTS.items():
        table = spark.read.schema(layout).parquet(table_path(warehouse_dir, name))
        texts = [F.to_json(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name).cast("string").alias(f.name)
                 for f in layout]
        values = table.select(*texts).unpivot([], layout.names, "column_name", "value")
        counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        profile = counts.groupBy("column_name").agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
            F.sum(F.when(F.col("value") == "", F.col("n"))).alias("n_empty"),
            F.count("value").alias("n_distinct"),
        )
        columns = spark.createDataFrame([(name, column) for column in layout.names], "table_name string, column_name string")
        parts.append(columns.join(profile, "column_name", "left").select("table_name", "column_name", *profile.columns[1:]))
    return reduce(DataFrame.unionByName, parts).na.fill(0)
