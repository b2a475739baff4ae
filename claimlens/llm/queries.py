"""The operators applied to the tables of one source folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    archives,
    credentials,
    decontamination,
    filter_audit,
    language,
    lexical_search,
    mixing,
    packing,
    quality_model,
    simhash,
)
from claimlens.llm.compression import text_quality
from claimlens.llm.url_templates import Rule, judge
from claimlens.session import materialize, new_work_dir

# The longest rule that fits a URL decides it.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _joined_sha256(items: Column) -> Column:
    return F.sha2(F.concat_ws(",", items), 256)


def _remainder(n: int) -> Column:
    """A number below ``n`` that stays with a document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """All pages stored in web archives, as the archives' records say."""
    pages = table(spark, source, "pages")
    captures = pages.select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    packages = archives.write_packages(
        archives.with_revisits(captures),
        new_work_dir(spark, "web-archive"),
        datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    return archives.read_packages(packages, payloads=False).select(
        archives.capture_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        archives.capture_number("refers_to").alias("refers_to"),
    )


def compression_quality(spark: SparkSession, source: str) -> DataFrame:
    """Word counts, compression ratios and verdict of every document."""
    docs = table(spark, source, "documents")
    return docs.select("doc_id", text_quality(F.col("text")).alias("found")).select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, source, "documents"))
    shown = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return found.select("doc_id", shown.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return judge(table(spark, source, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts by kind and their places."""
    docs = table(spark, source, "documents")
    found = docs.select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    as_text = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    of_kind = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in credentials.KINDS],
        _joined_sha256(F.transform(F.filter("found", lambda s: s["kind"] != "random"), as_text)).alias("base_sha256"),
        F.concat_ws(",", F.transform("found", as_text)).alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document; a third of them takes no part in training."""
    docs = table(spark, source, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = language.learn(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.predict(spark, F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    found = decontamination.contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark"), {"doc_id": F.col("doc_id")}
    )
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _joined_sha256(items).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's token pieces with a checksum and their place in sequences of 1024 tokens."""
    docs = table(spark, source, "documents")
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", packing.token_checksum()).drop("ids")
    return packing.pack(pieces, packing.shard_count(docs))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Probability of good quality for every document; a quarter of them takes no part in training."""
    docs = table(spark, source, "documents")
    described = materialize(
        docs.select("doc_id", quality_model.text_statistics(F.col("text")).alias("statistics")), "statistics"
    )
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    labels = table(spark, source, "labels").select("doc_id", "quality")
    # Stored, as every pass of the fit reads the joined rows.
    model = quality_model.learn(materialize(described.where(~held_out).join(labels, "doc_id"), "labelled-statistics"))
    scored = described.select(
        "doc_id", held_out.alias("held_out"), quality_model.score(F.col("statistics"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What five filters remove from each source of documents, in every order."""
    return filter_audit.audit(table(spark, source, "documents"), table(spark, source, "labels"))


def benchmark_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(table(spark, source, "documents"), table(spark, source, "benchmark"))


def weighted_mixture(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mixture takes that gives each source its share."""
    return mixing.mixture(table(spark, source, "documents"))
