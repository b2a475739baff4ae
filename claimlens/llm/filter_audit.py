"""How document filters overlap, and what each one removes at every place in their order.

Whether a filter removes much depends on the filters before it.  Each text is
measured once; which filters it fails is then all that matters, so every
order of the filters is worked out from a small table of counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlens.session import materialize

WHITE_SPACE = b" \t\n\x0b\f\r"

# States of the transducer, and the marks that a byte can make in a state.
OUTSIDE, INSIDE = 0, 1
CHARACTER, CAPITAL, SYMBOL, WORD_START, WORD_END = 1, 2, 4, 8, 16
_MARKS = np.array([CHARACTER, CAPITAL, SYMBOL, WORD_START])
_BLOCK = 1 << 20

COUNTS_TYPE = "struct<n_chars:bigint,n_capitals:bigint,n_symbols:bigint,n_words:bigint,n_distinct_words:bigint>"
_COUNT_NAMES = ("n_chars", "n_capitals", "n_symbols", "n_words", "n_distinct_words")


def transducer(symbols: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(next state for each byte, marks for each state and byte) over UTF-8 text.

    The bytes that continue a character make no mark of their own and, as all
    bytes beyond ASCII, belong to words.
    """
    byte = np.arange(256)
    blank = np.isin(byte, list(WHITE_SPACE))
    marks = np.where(byte & 0xC0 != 0x80, CHARACTER, 0)
    marks += np.where((byte >= ord("A")) & (byte <= ord("Z")), CAPITAL, 0)
    marks += np.where(np.isin(byte, list(symbols)), SYMBOL, 0)
    outside, inside = marks + np.where(blank, 0, WORD_START), marks + np.where(blank, WORD_END, 0)
    return np.where(blank, OUTSIDE, INSIDE).astype(np.uint8), np.stack([outside, inside]).astype(np.uint8)


def measure(body: bytes, tables: tuple[np.ndarray, np.ndarray]) -> tuple[int, ...]:
    """Characters, capitals, symbols, words and different words of one UTF-8 text, in one pass.

    The bytes go through the transducer a block at a time.  Words enter a hash
    table by the span that their marks enclose; a set of bytes compares the
    words themselves wherever hashes agree.
    """
    following, marks = tables
    seen: set[bytes] = set()
    made = np.zeros(32, np.int64)
    state, begun = OUTSIDE, []
    for at in range(0, len(body), _BLOCK):
        block = np.frombuffer(body, np.uint8, min(_BLOCK, len(body) - at), at)
        states = following[block]
        before = np.empty_like(states)
        before[0], before[1:] = state, states[:-1]
        marked = marks[before, block]
        made += np.bincount(marked, minlength=32)
        starts = begun + (np.flatnonzero(marked & WORD_START) + at).tolist()
        ends = (np.flatnonzero(marked & WORD_END) + at).tolist()
        seen.update(map(body.__getitem__, map(slice, starts, ends)))
        state, begun = states[-1], starts[len(ends) :]
    if begun:
        seen.add(body[begun[0] :])
    counts = [int(made[np.arange(32) & mark > 0].sum()) for mark in _MARKS]
    return *counts, len(seen)


def text_counts(text: Column, symbols: str = "#$%&*|") -> Column:
    """Counts of each text as a struct; a null text counts as an empty one.

    Words are parted by ASCII white space and differ by case; capitals are A to Z.
    """

    @arrow_udf(COUNTS_TYPE)
    def counted(texts: pa.Array) -> pa.Array:
        tables = transducer(symbols.encode())
        rows = [measure(t.as_py() or b"", tables) for t in texts]
        columns = zip(*rows) if rows else [()] * len(_COUNT_NAMES)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _COUNT_NAMES)

    return counted(text.cast("binary"))


def with_later_copies(docs: DataFrame, digest_col: str, id_col: str) -> DataFrame:
    """Adds ``is_copy``: whether a row with a smaller id has the same digest.

    Rows that share the smallest id of their text are no copies, and neither
    are rows without an id.
    """
    firsts = docs.groupBy(digest_col).agg(F.min(id_col).alias("first_id"), F.count("*").alias("rows")).where("rows > 1")
    # Stored, so that Spark broadcasts the list when it is small, or else splits a text that many rows share.
    firsts = materialize(firsts.select(digest_col, "first_id"), "repeated-texts")
    is_copy = F.coalesce(F.col(id_col) > F.col("first_id"), F.lit(False))
    return docs.join(firsts, digest_col, "left").withColumn("is_copy", is_copy).drop("first_id")


def order_effects(
    rows: DataFrame, fails: dict[str, Column], part: Column, losses: dict[str, Column] | None = None
) -> DataFrame:
    """What each filter does at its place in every order of the filters, for each part of the rows.

    ``fails`` names the filters by one letter each and says which rows fail
    them (null: not failed); ``losses`` names kinds of rows whose removal is
    counted.  Returns (part, filter_order, step, kept, removed, redundant,
    unique_fails, <losses>, shapley) with zeros included:

    * kept: rows that pass this filter and all before it
    * removed: rows that fail it and were still there
    * redundant: rows that fail it but were removed before
    * unique_fails: rows that fail no other filter
    * shapley: rows that the filter removes, summed over all orders

    k filters have k! orders of k steps, so this is for about six at most.
    """
    letters, losses = "".join(fails), losses or {}
    failed = sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(fails.values())), F.lit(0))
    kinds = [F.coalesce(test, F.lit(False)).alias(name) for name, test in losses.items()]
    counts = rows.groupBy(part.alias("part"), failed.alias("failed"), *kinds).agg(F.count("*").alias("n"))
    steps = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            steps.append(f"struct('{''.join(order)}', {step}, {bit}, {before})")
            before |= bit
    placed = counts.select("*", F.expr(f"inline(array({', '.join(steps)})) as (filter_order, step, own, before)"))
    fails_it, still_there = F.expr("failed & own > 0"), F.expr("failed & before = 0")
    total = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    # Of the filters that a row fails, each is the first one in an equal share of the orders.
    first_in = F.when(fails_it, F.col("n") * F.try_divide(F.lit(factorial(len(letters))), F.bit_count("failed")))
    return placed.groupBy("part", "filter_order", "step").agg(
        total(still_there & ~fails_it).alias("kept"),
        total(still_there & fails_it).alias("removed"),
        total(~still_there & fails_it).alias("redundant"),
        total(F.expr("failed = own")).alias("unique_fails"),
        *[total(still_there & fails_it & F.col(name)).alias(name) for name in losses],
        F.coalesce(F.sum(first_in), F.lit(0)).cast("bigint").alias("shapley"),
    )


def audit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """``order_effects`` of five filters on documents, with the good and toxic ones lost.

    A: under 200 words.  B: under half of the words are different.  C: more
    than 2 % of the characters are capitals.  D: holds one of ``#$%&*|``.
    E: repeats the text of a smaller id.  A null text is empty, a null part an
    empty string.  ``labels`` has (id, quality, toxic); a document without a
    label is neither good nor toxic, one with several is what any of them says.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text_counts(text).alias("counts"),
    )
    flags = measured.select(
        "id",
        "part",
        "digest",
        (F.col("counts.n_words") < 200).alias("a"),
        (100 * F.col("counts.n_distinct_words") < 50 * F.col("counts.n_words")).alias("b"),
        (100 * F.col("counts.n_capitals") > 2 * F.col("counts.n_chars")).alias("c"),
        (F.col("counts.n_symbols") > 0).alias("d"),
    )
    flagged = with_later_copies(materialize(flags, "filter-flags"), "digest", "id")
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    fails = {"A": F.col("a"), "B": F.col("b"), "C": F.col("c"), "D": F.col("d"), "E": F.col("is_copy")}
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return order_effects(flagged.join(known, "id", "left"), fails, F.col("part"), losses)
