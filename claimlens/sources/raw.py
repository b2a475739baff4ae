"""Reading the raw tables of a warehouse folder by their declared layouts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.layouts import RAW_LAYOUTS
from claimlens.sources.loaders import Loaded

PARTITION_BYTES = 8_000_000  # of stored files, for each partition of rows that are dealt by patient


def table_path(source_dir: str, name: str) -> str:
    """Where table ``name`` of a warehouse folder lives (one Parquet dataset each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_bytes(spark: SparkSession, path: str) -> int:
    """The size of the files of a stored table, or 0 if there are none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(folder).getLength() if files.exists(folder) else 0


def by_patient(rows: DataFrame, n_bytes: int) -> DataFrame:
    """``rows``, read from files of ``n_bytes``, dealt by patient.

    Large tables get more partitions rather than larger ones, so the memory
    of a task does not grow with them.
    """
    n = math.ceil(n_bytes / PARTITION_BYTES)
    is_large = n > rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n, "patient_id") if is_large else rows.repartition("patient_id")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table read with its declared layout (no inference, no renaming)."""
    return spark.read.schema(RAW_LAYOUTS[name]).parquet(table_path(source_dir, name))


EMPTY = "\x01empty"  # what the reader puts for a quoted empty field, to tell it from a missing one


def load_delimited(
    spark: SparkSession, path: str, layout: T.StructType, sep: str = ",", line_breaks: bool = True
) -> Loaded:
    """Headerless delimited text by position, and its records with another number of fields.

    An empty field is null and a pair of quotes ''.  Quoted fields may hold
    separators, line breaks and doubled quotes; backslashes are ordinary
    characters.  The quarantine holds the record's text and its first field.

    A file whose fields may hold line breaks is read whole by one task.  Where
    none does, ``line_breaks=False`` lets Spark split large files over tasks.
    """
    rows = (
        spark.read.schema(T.StructType([*layout, T.StructField("_record", T.StringType())]))
        .option("columnNameOfCorruptRecord", "_record")
        .option("columnPruning", "false")
        .option("multiLine", line_breaks)
        .option("sep", sep)
        .option("escape", '"')
        .option("emptyValue", EMPTY)
        .csv(path)
    )
    texts = [f.name for f in layout if isinstance(f.dataType, T.StringType)]
    whole = {name: F.when(F.col(name) == EMPTY, "").otherwise(F.col(name)) for name in texts}
    table = rows.where(F.col("_record").isNull()).drop("_record").withColumns(whole)
    first = F.col(layout[0].name).cast("string").alias("first_field")
    return Loaded(table, rows.where(F.col("_record").isNotNull()).select(F.col("_record").alias("record"), first))


def read_delimited(
    spark: SparkSession, path: str, layout: T.StructType, sep: str = ",", line_breaks: bool = True
) -> DataFrame:
    """The well-formed rows of ``load_delimited``."""
    return load_delimited(spark, path, layout, sep, line_breaks).table


def read_positional(
    spark: SparkSession,
    path: str,
    positions: dict[int, tuple[str, str]],
    sep: str = ",",
) -> DataFrame:
    """Chosen fields of delimited lines of any width, by 0-based position.

    ``positions`` maps a position to ``(name, spark type)``.  A missing or empty
    field is null; a field that does not parse as its type is null.
    """
    fields = F.split(F.col("value"), sep, -1)
    cols = []
    for pos, (name, dtype) in sorted(positions.items()):
        raw = F.nullif(F.get(fields, pos), F.lit(""))
        cols.append((raw if dtype == "string" else raw.try_cast(dtype)).alias(name))
    return spark.read.text(path).select(*cols)
