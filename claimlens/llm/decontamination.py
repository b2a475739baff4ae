"""Find and remove documents that hold passages of benchmark items.

Each benchmark item is cut into windows of consecutive words.  The windows are
broadcast as a hash table; every window of a document's words is looked up in
it, and a match counts once the words themselves agree.  All steps are built-in
functions, so the lookup runs inside one generated stage over the documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import materialize

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null.  Other alphabets stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def benchmark_windows(items: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """(n, words, items): each different window with its length and the ids of all items that hold it."""
    words = items.select(F.col(id_col).alias("item"), normal_words(F.col(text_col)).alias("all")).where("size(all) > 0")
    sized = words.withColumn("n", F.least(F.size("all"), F.lit(window_words)))
    starts = sized.select("item", "all", "n", F.explode(F.expr("sequence(1, size(all) - n + 1)")).alias("at"))
    windows = starts.select("item", "n", F.slice("all", F.col("at"), F.col("n")).alias("words"))
    return windows.groupBy("n", "words").agg(F.collect_set("item").alias("items"))


def contamination(
    docs: DataFrame,
    items: DataFrame,
    keys: dict[str, Column],
    window_words: int = 10,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """(keys..., n_words, n_hit, items) for each document; ``keys`` names the columns that tell documents apart.

    A document word is hit when it lies in an occurrence of an item's window;
    ``items`` holds the ids of the items with such windows.  An item shorter
    than a window is one window; one without words matches nothing.  A null
    text has no words.  Rows with equal keys are merged.

    Windows of more than ``max_broadcast_bytes`` together are broadcast in
    several parts, each looked up in all documents.
    """
    windows = benchmark_windows(items, window_words, item_id, item_text)
    # A window's words, the ids of its items and 100 bytes for the row itself.
    size = F.octet_length(F.concat_ws(" ", "words")) + 20 * F.size("items") + 100
    lengths = {row["n"]: row["bytes"] for row in windows.groupBy("n").agg(F.sum(size).alias("bytes")).collect()}
    parts = max(1, -(-sum(lengths.values()) // max_broadcast_bytes))
    hashed = windows.select(
        F.xxhash64("n", *[F.get("words", F.lit(k)) for k in range(window_words)]).alias("window"),
        F.col("words").alias("found"),
        "items",
    )
    words = docs.select(*[column.alias(name) for name, column in keys.items()], normal_words(F.col(text_col)).alias("words"))
    placed = words.select("*", F.posexplode_outer("words").alias("at", "word"))
    looked_up = [
        F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + k) for k in range(n)]) for n in sorted(lengths)
    ]
    key = F.explode(F.array(*looked_up)) if len(looked_up) > 1 else (looked_up or [F.lit(0).cast("bigint")])[0]
    placed = placed.select(*keys, "words", "at", key.alias("window"))
    same = "slice(words, at + 1, size(found)) = found"
    rows = None
    for part in range(parts):
        block = F.broadcast(hashed.where(F.pmod("window", F.lit(parts)) == part))
        met = placed.join(block, (placed.window == block.window) & F.expr(same), "left")
        # The first word's row stays for documents without a hit.
        met = met.where("found is not null or coalesce(at, 0) = 0").select(
            *keys, F.size("words").alias("n_words"), "at", F.size("found").alias("n"), "items"
        )
        rows = met if rows is None else rows.unionByName(met)
    hits = F.collect_list(F.when(F.col("items").isNotNull(), F.struct("at", (F.col("at") + F.col("n")).alias("to"))))
    merged = rows.groupBy(*keys).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(hits).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return merged.select(*keys, F.col("n_words").cast("bigint"), _covered("hits").alias("n_hit"), "items")


def _covered(spans: str) -> Column:
    """How many positions the ordered spans cover together."""
    return F.expr(
        f"""aggregate({spans}, struct(0L as covered, 0 as until),
            (sum, span) -> struct(
                sum.covered + greatest(0, span.to - greatest(span.at, sum.until)) as covered,
                greatest(sum.until, span.to) as until),
            sum -> sum.covered)"""
    )


def without_benchmarks(docs: DataFrame, items: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns.

    Documents are told apart by two hashes of their text, so copies share one
    verdict and ids don't matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = {"mark_a": F.xxhash64(text), "mark_b": F.xxhash64(F.lit(1), text)}
    found = contamination(docs, items, marks, text_col=text_col, **settings).where("n_hit > 0")
    # Stored, so that Spark knows its size and broadcasts it when it is small.
    found = materialize(found.select(*marks), "contaminated")
    same = [column == found[name] for name, column in marks.items()]
    return docs.join(found, same, "left_anti")
