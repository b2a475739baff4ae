"""Connected components of a link table, computed as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b``; component: its smallest node.

    Each pass ties the neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until every node hangs on the
    smallest node of its component.  The number of passes grows with the
    logarithm of the longest chain.  Links between a node and itself, repeated
    links and links with a null end add nothing.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    current, before = materialize(ends.distinct(), "links"), None
    while (now := _signature(current)) != before:
        before = now
        current = materialize(_tie_smaller(materialize(_tie_larger(current), "links")), "links")
    lows = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select("node", F.col("low").alias("component")).unionByName(lows)


def _signature(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to the smallest node around it."""
    both = links.select(F.col("node").alias("at"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("at"), F.col("node").alias("near"))
    )
    # Stored, so that Spark sees plain tables and can split a node that many links share; so below.
    lowest = materialize(both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("low")), "lowest")
    return both.where("near > at").join(lowest, "at").select(F.col("near").alias("node"), "low").distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of these."""
    lowest = materialize(links.groupBy("node").agg(F.min("low").alias("lowest")), "lowest")
    moved = links.join(lowest, "node").where("low > lowest").select(F.col("low").alias("node"), "lowest")
    return moved.unionByName(lowest).distinct().withColumnRenamed("lowest", "low")
