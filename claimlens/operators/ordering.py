"""Ranks and ROC AUC along a global order, without a task that sees the whole order.

A window ordered over a whole class or fold runs in one task.  Here the rows
are range-partitioned on (group, order), so every partition holds a contiguous
slice of the order; each works on its slice alone, and a table of at most
partitions x groups rows holds what the slices before it add.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from claimlens.session import materialize

# The tasks get this module's functions as code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rank_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Adds ``rank``: 1-based position of each row within its group's order.

    Numbers that grow along a sorted partition give the place within it, so
    the rows are shuffled only once.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    placed = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")
    )
    placed = materialize(placed, "ranged-rows")
    slices = placed.groupBy(*group_cols, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = slices.select(
        *group_cols, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    joined = placed.join(F.broadcast(shifts), [*group_cols, "_part"])
    return joined.select(*df.columns, (F.col("_at") + F.col("_shift")).alias("rank"))


def share_of_pairs(wins: str, positives: str, negatives: str) -> Column:
    """Wins per (positive, negative) pair, null without pairs; the number of pairs may exceed a long."""
    pairs = F.col(positives).cast("double") * F.col(negatives)
    return F.when(pairs > 0, F.col(wins) / pairs).cast("double")


def pair_auc(df: DataFrame, group_col: str, score_col: str, label_col: str) -> DataFrame:
    """Exact ROC AUC per group: the share of (label 1, label 0) pairs where the
    positive row scores higher, a tie counting one half.

    Null when a group lacks either class.  A null score ranks lowest and NaN
    highest.  Rows of equal score are counted together before they are
    shuffled, once, into the order of their scores; along it every partition
    takes running sums of its own.
    """
    score = F.coalesce(F.nanvl(F.col(score_col).cast("double"), F.lit(float("inf"))), F.lit(float("-inf")))
    labelled = df.select(
        F.col(group_col).alias("group"),
        score.alias("score"),
        (F.col(label_col) == 1).cast("bigint").alias("positives"),
        (F.col(label_col) == 0).cast("bigint").alias("negatives"),
    ).na.fill(0, ["positives", "negatives"])
    group = StructField("group", df.schema[group_col].dataType)
    sums = [StructField("positives", LongType()), StructField("negatives", LongType())]
    # Stored, as finding the bounds of the ranges reads the counts once more.
    counts = materialize(
        labelled.mapInArrow(_counted, StructType([group, StructField("score", DoubleType()), *sums])), "score-counts"
    )
    in_order = counts.repartitionByRange("group", "score").sortWithinPartitions("group", "score")
    slices = in_order.mapInArrow(
        _slice_wins, StructType([group, StructField("slice", IntegerType()), StructField("wins", DoubleType()), *sums])
    )
    earlier = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("negatives").over(earlier), F.lit(0)).cast("double")
    return (
        slices.withColumn("wins", F.col("wins") + F.col("positives") * below)
        .groupBy(F.col("group").alias(group_col))
        .agg(F.sum("wins").alias("wins"), F.sum("positives").alias("n_positive"), F.sum("negatives").alias("n_negative"))
        .select(group_col, share_of_pairs("wins", "n_positive", "n_negative").alias("auc"), "n_positive", "n_negative")
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The positives and negatives of each group and score of a batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table.set_column(1, "score", pa.array(table.column("score").to_numpy() + 0.0))  # -0.0 becomes 0.0
        sums = table.group_by(["group", "score"]).aggregate([("positives", "sum"), ("negatives", "sum")])
        columns = [sums.column(name) for name in ("group", "score", "positives_sum", "negatives_sum")]
        yield from pa.table(columns, table.column_names).to_batches()


def _slice_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's wins within a sorted partition, and its positives and negatives there."""
    from pyspark import TaskContext

    settled: dict = {}  # group -> wins, positives and negatives below the last score
    last: dict = {}  # group -> last score, whose ties may go on in the next batch, with its counts
    for batch in batches:
        groups = batch.column(0).dictionary_encode().indices.fill_null(-1).to_numpy()
        columns = [column.to_numpy() for column in batch.columns[1:]]
        for rows in np.split(np.arange(len(groups)), np.flatnonzero(np.diff(groups)) + 1):
            if not len(rows):
                continue
            group = batch.column(0)[int(rows[0])].as_py()
            score, positives, negatives = (column[rows] for column in columns)
            held = last.get(group, (score[0], 0, 0))
            score, positives, negatives = (np.append(a, b) for a, b in zip(held, (score, positives, negatives)))
            firsts = np.append(0, np.flatnonzero(score[1:] != score[:-1]) + 1)
            positives, negatives = np.add.reduceat(positives, firsts), np.add.reduceat(negatives, firsts)
            last[group] = score[-1], positives[-1], negatives[-1]
            settled[group] = _with_wins(settled.get(group, (0.0, 0, 0)), positives[:-1], negatives[:-1])
    for group, (_, positives, negatives) in last.items():
        settled[group] = _with_wins(settled[group], np.array([positives]), np.array([negatives]))
    if settled:
        wins, positives, negatives = zip(*settled.values())
        part = pa.array([TaskContext.get().partitionId()] * len(settled), pa.int32())
        columns = [pa.array(list(settled), batch.column(0).type), part, pa.array(wins, pa.float64())]
        columns += [pa.array(map(int, counts), pa.int64()) for counts in (positives, negatives)]
        yield pa.RecordBatch.from_arrays(columns, ["group", "slice", "wins", "positives", "negatives"])


def _with_wins(so_far: tuple, positives: np.ndarray, negatives: np.ndarray) -> tuple:
    """Adds further scores, in rising order, to (wins, positives, negatives)."""
    wins, all_positives, all_negatives = so_far
    below = all_negatives + np.cumsum(negatives) - negatives
    gained = float((positives * (below + negatives / 2)).sum())
    return wins + gained, all_positives + positives.sum(), all_negatives + negatives.sum()
