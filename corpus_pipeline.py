"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, source folder) and returns a DataFrame; its
result is stored before the next stage reads it.  All stages but the last
return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import credentials, decontamination, packing, simhash
from claimlens.llm.compression import text_quality
from claimlens.session import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose words and compression ratios are those of prose."""
    return docs.where(text_quality(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without passages of the benchmark items in the source folder."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with their secrets cut out and ``n_chars`` counted anew."""
    changed = docs.withColumn("text", credentials.redacted(F.col("text")))
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 1024 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source)
