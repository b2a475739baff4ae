"""Documents chosen so that each source has a given share of all words.

Every source gets a budget of words.  Documents of the same length are alike to
a budget, so it is enough to decide how many of each length are taken: most of
the budget is spread evenly over the lengths, and the rest is filled exactly,
where that is possible, by a bounded knapsack over the documents left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimlens.operators.ordering import rank_in_group
from claimlens.session import materialize


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cyclic_weight(position: int) -> float:
    """1, 2, 3, 1, 2, 3, ... for the first source, the second and so on."""
    return float(position % 3 + 1)


def shared_budget(sizes: list[int], weights: list[float], max_copies: int) -> list[float]:
    """The sum of the sizes, shared by weight; no share exceeds ``max_copies`` times its size.

    What a source can't take is shared among the others, again by weight.
    """
    budget, capped = float(sum(sizes)), [False] * len(sizes)
    while True:
        left = budget - sum(max_copies * size for size, full in zip(sizes, capped) if full)
        open_weight = sum(weight for weight, full in zip(weights, capped) if not full)
        targets = [
            float(max_copies * size) if full else left * weight / open_weight
            for size, weight, full in zip(sizes, weights, capped)
        ]
        above = [not full and target > max_copies * size for target, size, full in zip(targets, sizes, capped)]
        if not any(above):
            return targets
        capped = [full or now for full, now in zip(capped, above)]


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = 1 << 16) -> np.ndarray:
    """How many documents of each size to take for a sum as near to the budget as can be found.

    All but about ``exact_words`` of the budget goes evenly to all sizes, then
    to the longest documents left that fit.  What remains is a subset-sum
    problem with few words, solved exactly for the documents left.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    share = max(0, budget - exact_words) / max(1, total)
    taken += np.floor(counts * share).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    for at in np.argsort(-sizes, kind="stable"):
        if sizes[at] and left > exact_words:
            more = min(int(counts[at] - taken[at]), (left - exact_words) // int(sizes[at]))
            taken[at] += more
            left -= more * int(sizes[at])
    return taken + _nearest_subset(sizes, counts - taken, left)


def _nearest_subset(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """The documents whose sizes add up to the budget, or else to the number nearest to it.

    ``last[s]`` is the group of documents that first reached the sum ``s``.
    The groups of a size hold 1, 2, 4, ... documents, so that any number of
    them up to its count can be put together.
    """
    usable = np.flatnonzero((sizes > 0) & (counts > 0))
    if not len(usable):
        return np.zeros(len(sizes), np.int64)
    # No sum beyond these is the nearest: 0 is as near, or the sum less one of its documents.
    last = np.full(budget + min(budget, int(sizes[usable].max())) + 1, -1, np.int32)
    last[0] = 0
    groups = [(0, 0)]
    for at in usable:
        size, step = int(sizes[at]), 1
        remaining = min(int(counts[at]), (len(last) - 1) // size)
        while remaining and last[budget] < 0:
            n = min(step, remaining)
            before, after = last[: len(last) - n * size] >= 0, last[n * size :]
            after[before & (after < 0)] = len(groups)
            groups.append((at, n))
            remaining, step = remaining - n, 2 * step
    reached = np.flatnonzero(last >= 0)
    total = int(reached[np.argmin(np.abs(reached - budget))])
    chosen = np.zeros(len(sizes), np.int64)
    while total:
        at, n = groups[last[total]]
        chosen[at] += n
        total -= n * int(sizes[at])
    return chosen


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight_of: Callable[[int], float] = cyclic_weight,
    max_copies: int = 3,
    seed: int = 42,
    crowded_from: int = 100_000,
) -> DataFrame:
    """(id, source, size, source_size, target, taken) for every document.

    ``size`` is the document's number of words, ``target`` the budget of its
    source, and ``taken`` the words that the mixture takes from it, which is its
    size times the number of its copies there: 0 to ``max_copies``.  Sources
    stand in the order of their code points, a null source last, and
    ``weight_of`` gives each place its weight.  Which documents of a size are
    taken depends on their ids and the seed alone.  Documents without words
    have size 0 and are never taken.  Rows that repeat an id are documents of their own.

    Documents of one source and size are ranked in one task, or over all tasks
    where there are more than ``crowded_from`` of them.
    """
    # A null source is told from an empty one by a column of its own, as joins match no nulls.
    source, cell = ["named", "source"], ["named", "source", "size"]
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).isNotNull().alias("named"),
            F.coalesce(F.col(source_col), F.lit("")).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "sizes",
    )
    lengths = materialize(sized.groupBy(*cell).agg(F.count("*").alias("n")), "lengths")
    totals = lengths.groupBy(*source).agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()  # a row for each source
    totals.sort(key=lambda row: (not row["named"], row["source"]))
    targets = shared_budget([row["total"] for row in totals], [weight_of(at) for at in range(len(totals))], max_copies)
    budgets = sized.sparkSession.createDataFrame(
        [(*row, target) for row, target in zip(totals, targets)],
        "named boolean, source string, source_size bigint, target double",
    )

    def filled(cells: pa.Table) -> pa.Table:
        """The copies of all documents of each size, and how many of them have one copy more."""
        cells = cells.sort_by("size")  # the same choice in every run
        size, n = (cells.column(name).to_numpy() for name in ("size", "n"))
        total, target = cells.column("source_size")[0].as_py(), cells.column("target")[0].as_py()
        copies = int(target // total) if total else 0
        extra = fill_budget(size, n, round(target) - copies * total)
        return cells.append_column("copies", pa.array(np.full(len(size), copies))).append_column("extra", pa.array(extra))

    # One group is a source's different sizes, whose sum is at most the source's words.
    cells = lengths.join(budgets, source)
    schema = StructType([*cells.schema.fields, StructField("copies", LongType()), StructField("extra", LongType())])
    plan = materialize(cells.groupBy(*source).applyInArrow(filled, schema), "copies")
    drawn = sized.join(plan, cell).withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    in_order = Window.partitionBy(*cell).orderBy("draw", "id")
    ranked = drawn.where(F.col("n") <= crowded_from).withColumn("rank", F.row_number().over(in_order))
    if not plan.where(F.col("n") > crowded_from).isEmpty():
        ranked = ranked.unionByName(rank_in_group(drawn.where(F.col("n") > crowded_from), cell, ["draw", "id"]))
    copies = F.col("copies") + (F.col("rank") <= F.col("extra")).cast("int")
    return ranked.select(
        F.col("id").alias(id_col),
        F.when(F.col("named"), F.col("source")).alias(source_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
    )
