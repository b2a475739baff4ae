"""Bounded-error summaries for quick screens at scale.

Distinct counts use HyperLogLog++ sketches, quantiles Greenwald-Khanna
summaries, and the feature AUC screen quantile buckets; all are merged
map-side, so no group or hot key is gathered in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.ordering import pair_auc

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside a
# 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
AUC_BUCKETS = 2_000


def approx_distinct_by(rows: DataFrame, keys: list[str], counted: str, name: str) -> DataFrame:
    """Exact row count and estimated distinct ``counted`` per group."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.approx_count_distinct(counted, DISTINCT_RSD).alias(name),
    )


def cost_quantiles(fills: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Count and approximate cost quantiles per period; each quantile is a cost
    present in the period."""
    costs = fills.where(F.col("cost").isNotNull()).withColumn("_cost", F.col("cost").cast("double"))
    q = F.percentile_approx("_cost", list(probabilities), QUANTILE_ACCURACY)
    names = [f"cost_p{int(round(p * 100)):02d}" for p in probabilities]
    return (
        costs.groupBy("period")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("period", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def frequent_categories(slots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Categories holding at least ``min_share`` of all coded slots.

    The category space is bounded (three characters), so per-category counts
    are combined map-side and the result is exact, which meets any error
    bound; the share threshold is applied against the exact total.
    """
    counts = slots.groupBy("code").agg(F.count(F.lit(1)).alias("approx_count"))
    # One row per category: the total over this small table needs no join.
    total = F.sum("approx_count").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("approx_count") >= F.col("_n") * min_share)
        .select("code", "approx_count")
    )


def bucketed_feature_auc(rows: DataFrame, features: list[str], buckets: int = AUC_BUCKETS) -> DataFrame:
    """AUC of each feature from its quantile bucket instead of its value.

    Only pairs of distinct values sharing a bucket are miscounted (as ties),
    and a bucket holds about 1/buckets of the rows unless all its rows share
    one value, so the error stays near 1/buckets.
    """
    out_cols = [f"_b_{i}" for i in range(len(features))]
    disc = QuantileDiscretizer(
        inputCols=features, outputCols=out_cols, numBuckets=buckets, relativeError=1.0 / (10 * buckets)
    ).fit(rows)
    bucketed = disc.transform(rows).select(
        "died", *[F.col(o).alias(f) for o, f in zip(out_cols, features)]
    )
    long = bucketed.unpivot(["died"], features, "feature", "bucket")
    auc = pair_auc(long, "feature", "bucket", "died")
    return auc.select(
        "feature",
        F.col("auc").alias("approx_auc"),
        (F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
    )
