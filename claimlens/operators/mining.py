"""Sliding six-month code baskets, frequent code sets and association rules.

A basket is the set of code categories of one patient in one window; support
counts baskets (patient windows), so one event can count in up to six of them.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import materialize

WINDOW_MONTHS = 6
N_WINDOWS = 12 - WINDOW_MONTHS + 1  # windows Jan-Jun ... Jul-Dec of one year


def windowed_codes(events: DataFrame, year: int) -> DataFrame:
    """(patient_id, code, window) for every window that an event discharged in ``year`` lies in.

    Window ``w`` (1-7) covers months ``w`` to ``w + 5``; a month-``m`` event
    belongs to windows ``max(1, m - 5)`` .. ``min(7, m)``, so one scan places
    every event in all its windows.  Events without a discharge stamp are left out.
    """
    month = F.substring("end_stamp", 5, 2).cast("int")
    windows = F.sequence(F.greatest(F.lit(1), month - (WINDOW_MONTHS - 1)), F.least(F.lit(N_WINDOWS), month))
    in_year = events.where(F.col("end_stamp").startswith(str(year)))
    return in_year.select("patient_id", "code", F.explode(windows).alias("window"))


def code_baskets(events: DataFrame, year: int = 2010) -> DataFrame:
    """Distinct codes, in ascending order, per (patient, window) from events discharged in ``year``."""
    return windowed_codes(events, year).groupBy("patient_id", "window").agg(
        F.array_sort(F.collect_set("code")).alias("items")
    )


def min_count(min_support: float, n_baskets: int) -> int:
    """Baskets an item set must appear in: ``ceil(min_support * n_baskets)``."""
    return int(math.ceil(min_support * n_baskets))


def _fpgrowth(baskets: DataFrame, min_support: float, min_confidence: float = 0.8):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select("items")
    )


def frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Every code set contained in at least ``ceil(min_support * B)`` baskets.

    Runs Spark's parallel FP-Growth; ``items`` are sorted ascending.
    """
    model = _fpgrowth(baskets, min_support)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("freq"),
        F.size("items").alias("size"),
    )


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Single-consequent rules ``A -> c`` with confidence at least ``min_confidence``."""
    model = _fpgrowth(baskets, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("support").cast("double").alias("support"),
    )


def _basket_counts(baskets: DataFrame, candidates: DataFrame, per_slice: int = 100_000) -> DataFrame:
    """Number of baskets containing each candidate set; ``baskets`` are (items, n).

    Each candidate is paired only with the baskets holding its least frequent
    item (its anchor), and containment is checked there.  The work is the sum
    of the anchors' basket counts, never baskets times candidates.  The baskets
    of a common item are spread over slices of about ``per_slice``, each of
    which meets all candidates of that item.
    """
    by_item = baskets.select(F.explode("items").alias("item"), "items", "n")
    # One row per category.  The other sides hold whole baskets, which look small where they are stored.
    item_freq = by_item.groupBy("item").agg(
        F.sum("n").alias("item_freq"), F.ceil(F.count("*") / per_slice).alias("slices")
    )
    anchors = (
        candidates.select("antecedent", F.explode("antecedent").alias("item"))
        .join(F.broadcast(item_freq), "item")
        .groupBy("antecedent")
        .agg(F.min(F.struct("item_freq", "item", "slices")).alias("anchor"))
        .select("antecedent", "anchor.item", F.explode(F.expr("sequence(0L, anchor.slices - 1)")).alias("slice"))
    )
    sliced = by_item.join(F.broadcast(item_freq), "item").select(
        "item", F.pmod(F.xxhash64("items"), "slices").alias("slice"), F.col("items").alias("basket"), "n"
    )
    return (
        anchors.join(sliced.hint("merge"), ["item", "slice"])
        .where(F.size(F.array_except("antecedent", "basket")) == 0)
        .groupBy("antecedent")
        .agg(F.sum("n").alias("antecedent_freq"))
    )


def target_rules(
    baskets: DataFrame,
    target: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Rules ``A -> target``, mined on the target's conditional baskets.

    ``A`` ranges over the sets with ``A + {target}`` frequent, which are the
    frequent sets of the baskets holding the target (with the target removed)
    at the same absolute count.  Their antecedent counts over all baskets then
    come from an exact anchored containment count.  This gives the same rules
    as mining every basket, while never enumerating sets that cannot reach the
    target -- at low support those are astronomically many.
    """
    # Stored once, equal baskets as one row with their number.
    baskets = materialize(baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n")), "baskets")
    n_baskets = baskets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    threshold = min_count(min_support, n_baskets)
    conditional = baskets.where(F.array_contains("items", target)).select(
        F.array_remove("items", target).alias("items"), F.explode(F.expr("sequence(1L, n)"))
    )
    n_conditional = conditional.count()
    spark = baskets.sparkSession
    empty = spark.createDataFrame(
        [], "antecedent array<string>, consequent string, confidence double, support double"
    )
    if n_conditional < max(threshold, 1):
        return empty
    # ceil((threshold - 0.5) / n * n) is exactly the threshold, free of rounding.
    model = _fpgrowth(conditional, (max(threshold, 1) - 0.5) / n_conditional)
    candidates = model.freqItemsets.select(
        F.array_sort("items").alias("antecedent"), F.col("freq").alias("union_freq")
    )
    counts = _basket_counts(baskets, candidates)
    return (
        candidates.join(counts, "antecedent")
        .withColumn("confidence", (F.col("union_freq") / F.col("antecedent_freq")).cast("double"))
        .where(F.col("confidence") >= min_confidence)
        .select(
            "antecedent",
            F.lit(target).alias("consequent"),
            "confidence",
            (F.col("union_freq") / F.lit(n_baskets)).cast("double").alias("support"),
        )
    )


def rule_candidates(baskets: DataFrame, rules: DataFrame, target: str, window: int = N_WINDOWS,
                    per_slice: int = 100_000) -> DataFrame:
    """Patients without the target whose basket of ``window`` fits a rule, with the best rule.

    The best rule has the highest confidence, then the fewest codes, then the
    first codes.  A rule meets only the baskets that hold its rarest code, and
    those of a common code are spread over slices of about ``per_slice``.
    """
    with_target = baskets.where(F.array_contains("items", target)).select("patient_id").distinct()
    open_baskets = baskets.where(F.col("window") == window).join(with_target, "patient_id", "left_anti")
    by_code = open_baskets.select("patient_id", "items", F.explode("items").alias("code"))
    sizes = by_code.groupBy("code").agg(F.count("*").alias("n"), F.ceil(F.count("*") / per_slice).alias("slices"))
    sizes = materialize(sizes, "basket-codes")
    rarest = F.min(F.struct("n", "code", "slices")).alias("rarest")
    # A rule with a code that no basket has fits none.
    placed = rules.select("antecedent", "confidence", F.explode("antecedent").alias("code")).join(sizes, "code")
    placed = placed.groupBy("antecedent", "confidence").agg(rarest, F.count("*").alias("found")).where(
        F.col("found") == F.size("antecedent")
    )
    placed = placed.select("antecedent", "confidence", "rarest.code", F.explode(F.expr("sequence(0L, rarest.slices - 1)")).alias("slice"))
    sliced = by_code.join(sizes, "code").withColumn("slice", F.pmod(F.xxhash64("patient_id"), "slices"))
    fitting = sliced.join(placed, ["code", "slice"]).where(F.size(F.array_except("antecedent", "items")) == 0)
    best = F.min(F.struct((-F.col("confidence")).alias("low"), F.size("antecedent").alias("n"), "antecedent"))
    return fitting.groupBy("patient_id").agg(best.alias("best")).select(
        "patient_id", "best.antecedent", (-F.col("best.low")).alias("confidence")
    )


def order_rules(rules: DataFrame) -> DataFrame:
    """Highest confidence first, ties by antecedent text, for export."""
    return rules.orderBy(F.desc("confidence"), F.array_join("antecedent", ","))
