"""Code baskets of sliding six-month windows, frequent code sets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import claims as claim_ops
from claimlens.operators import mining
from claimlens.session import materialize
from claimlens.sources import Warehouse
from claimlens.sources.text import write_rules_tsv

# Settings of the rule-mining job: the category whose rules are reported,
# the year of the windows, support and confidence thresholds.
TARGET_CODE = "140"
RULE_YEAR = 2010
TARGET_MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.4
SET_MIN_SUPPORT = 0.01
SAMPLE_FRACTION = 0.25
SAMPLE_SEED = 17


def baskets(spark: SparkSession, source_dir: str, year: int = RULE_YEAR) -> DataFrame:
    events = claim_ops.code_events(Warehouse(spark, source_dir).coded_inpatient)
    return mining.code_baskets(events, year)


def code_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's set of inpatient code categories per sliding 2010 window."""
    return baskets(spark, source_dir)


def frequent_code_sets(
    spark: SparkSession, source_dir: str, min_support: float = SET_MIN_SUPPORT
) -> DataFrame:
    """Code sets contained in at least ``ceil(min_support * baskets)`` 2010 baskets."""
    return mining.frequent_itemsets(baskets(spark, source_dir), min_support)


def all_association_rules(
    spark: SparkSession,
    source_dir: str,
    min_support: float = SET_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Single-consequent rules among the 2010 baskets, for every consequent."""
    return mining.association_rules(baskets(spark, source_dir), min_support, min_confidence)


def target_code_rules(
    spark: SparkSession,
    source_dir: str,
    target: str = TARGET_CODE,
    min_support: float = TARGET_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules whose consequent is the target category, over the 2010 baskets."""
    rules = mining.target_rules(baskets(spark, source_dir), target, min_support, min_confidence)
    return rules.select("antecedent", "consequent", "confidence")


def target_code_candidates(
    spark: SparkSession,
    source_dir: str,
    target: str = TARGET_CODE,
    min_support: float = TARGET_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Patients whose latest codes fit a rule for the target, which they do not have yet."""
    own = materialize(baskets(spark, source_dir), "patient-baskets")
    rules = mining.target_rules(own, target, min_support, min_confidence)
    return mining.rule_candidates(own, rules, target)


def write_target_code_rules(spark: SparkSession, source_dir: str, path: str, target: str = TARGET_CODE) -> None:
    """The target rules as tab-separated lines, highest confidence first."""
    write_rules_tsv(mining.order_rules(target_code_rules(spark, source_dir, target)), path)


def target_code_rules_by_year(
    spark: SparkSession,
    source_dir: str,
    years=(2008, 2009, 2010),
    target: str = TARGET_CODE,
    min_support: float = TARGET_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Target rules mined separately over each year's seven windows."""
    events = claim_ops.code_events(Warehouse(spark, source_dir).coded_inpatient)
    parts = [
        mining.target_rules(mining.code_baskets(events, year), target, min_support, min_confidence)
        .select(F.lit(year).alias("year"), "antecedent", "consequent", "confidence")
        for year in years
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def sampled_code_rules(
    spark: SparkSession,
    source_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    target: str = TARGET_CODE,
    min_support: float = TARGET_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Target rules on a seeded random sample of the 2010 baskets.

    The sample is the point: support and confidence are estimated on a
    fraction of the baskets for a quick answer at scale.
    """
    # By hash, so that every pass over the baskets sees the same sample.
    drawn = F.pmod(F.xxhash64("patient_id", "window", F.lit(seed)), F.lit(1_000_000))
    sample = baskets(spark, source_dir).where(drawn < round(fraction * 1_000_000))
    rules = mining.target_rules(sample, target, min_support, min_confidence)
    return rules.select(
        "antecedent", "consequent", "confidence", "support", F.lit(fraction).alias("sample_fraction")
    )
