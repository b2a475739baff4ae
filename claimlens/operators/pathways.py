"""What happens to patients over time: stays, survival, drug cover, handoffs and what precedes death."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import category, chapter, filled, half_year_period, year_month
from claimlens.operators.models import fold_of_rank
from claimlens.operators.ordering import rank_in_group
from claimlens.session import materialize

STUDY_START, STUDY_END = datetime.date(2008, 1, 1), datetime.date(2010, 6, 30)  # periods 1 to 5
LAST_FOLLOW_UP = datetime.date(2010, 12, 31)


def merged_intervals(rows: DataFrame, keys: list[str], first: str, last: str, aggs: list[Column] | None = None) -> DataFrame:
    """Intervals of days that share a day with each other, as one; the days of both ends are included."""
    in_order = Window.partitionBy(*keys).orderBy(first, last)
    reached = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col(first) > reached), 1).otherwise(0)
    number = F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("_begins", begins).withColumn("_number", number)
    return (
        numbered.groupBy(*keys, "_number")
        .agg(F.min(first).alias(first), F.max(last).alias(last), *(aggs or []))
        .drop("_number")
    )


def hospital_readmissions(claims: DataFrame, register: DataFrame, within_days: int = 30) -> DataFrame:
    """Hospital stays, each with the next one and whether readmission or death followed within some days.

    A claim covers the days from admission to discharge; claims of a patient
    that share a day, directly or through others, are one stay.  ``died`` is
    null for patients outside the register.
    """
    rows = claims.select("patient_id", "claim_id", "admission_date", "discharge_date")
    rows = rows.where("discharge_date >= admission_date").distinct()
    stays = merged_intervals(
        rows, ["patient_id"], "admission_date", "discharge_date", [F.count_distinct("claim_id").alias("n_claims")]
    )
    following = F.lead("admission_date").over(Window.partitionBy("patient_id").orderBy("admission_date"))
    deaths = register.select("patient_id", "death_date", F.lit(True).alias("known"))
    soon = lambda date: F.coalesce(F.datediff(date, "discharge_date") <= within_days, F.lit(False)).cast("int")
    return (
        stays.withColumn("next_admission_date", following)
        .join(deaths, "patient_id", "left")
        .select(
            "patient_id", "admission_date", "discharge_date", "n_claims", "next_admission_date",
            soon("next_admission_date").alias("readmitted"),
            F.when(F.col("known"), soon("death_date")).alias("died"),
        )
    )


def survival_after_diagnosis(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by month since the first diagnosis, for each ICD-9 chapter.

    Patients are followed to their month of death or to December 2010.  Those
    who died before the month of the diagnosis are left out of its chapter.
    """
    month_number = lambda date: F.year(date) * 12 + F.month(date)
    coded = claims.where(F.year("end_date").between(2008, 2010)).select(
        "patient_id", month_number("end_date").alias("month"), F.explode("diagnoses").alias("code")
    )
    entries = (
        coded.where(filled("code"))
        .select("patient_id", "month", category("code").alias("category"))
        .select("patient_id", "month", chapter("category").alias("chapter"))
        .where("chapter is not null")
        .groupBy("patient_id", "chapter")
        .agg(F.min("month").alias("entry"))
    )
    died = F.coalesce(F.col("death_date") <= F.lit(LAST_FOLLOW_UP), F.lit(False))
    until = F.when(died, month_number("death_date")).otherwise(month_number(F.lit(LAST_FOLLOW_UP)))
    followed = (
        entries.join(register.select("patient_id", died.cast("int").alias("died"), until.alias("until")), "patient_id")
        .where("until >= entry")
        .groupBy("chapter", (F.col("until") - F.col("entry")).alias("month"))
        .agg(F.count("*").alias("n"), F.sum("died").alias("n_deaths"))
    )
    # From here on there are at most 36 months of 19 chapters.
    months = followed.groupBy("chapter").agg(F.max("month").alias("last"))
    months = months.select("chapter", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    every = months.join(followed, ["chapter", "month"], "left").na.fill(0, ["n", "n_deaths"])
    by_month = Window.partitionBy("chapter").orderBy("month")
    at_risk = F.sum("n").over(by_month.rowsBetween(0, Window.unboundedFollowing))
    every = every.withColumn("n_at_risk", at_risk)
    survival = F.product(1 - F.col("n_deaths") / F.col("n_at_risk")).over(by_month)
    return every.select("chapter", "month", "n_at_risk", "n_deaths", survival.alias("survival"))


def polypharmacy_features(fills: DataFrame, many: int = 5) -> DataFrame:
    """Days with drugs at hand, days with ``many`` or more of them, and the most at once, by patient and half-year.

    A fill covers its days of supply from the fill date on; fills of one
    product that overlap count once.  No row is made for a single day: the
    number of products changes only where a supply starts or ends.
    """
    last = F.date_add("fill_date", F.least("days_supply", F.lit(100_000)) - 1)
    covered = fills.where(filled("product_id") & (F.col("days_supply") >= 1)).select(
        "patient_id", "product_id",
        F.greatest("fill_date", F.lit(STUDY_START)).alias("first"), F.least(last, F.lit(STUDY_END)).alias("last"),
    )
    supplies = merged_intervals(covered.where("first <= last").distinct(), ["patient_id", "product_id"], "first", "last")
    # A supply is cut where a half-year begins, so that each part lies in one of them.
    period_of = lambda day: half_year_period(year_month(day))
    begins = F.make_date(F.lit(2008) + F.floor((F.col("period") - 1) / 2), (F.col("period") - 1) % 2 * 6 + 1, F.lit(1))
    parts = supplies.select(
        "patient_id", "first", "last", F.explode(F.sequence(period_of("first"), period_of("last"))).alias("period")
    ).select(
        "patient_id", "period",
        F.greatest("first", begins).alias("first"), F.least(F.date_add("last", 1), F.add_months(begins, 6)).alias("end"),
    )
    ends = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")),
    )
    changes = parts.select("patient_id", "period", F.inline(ends))
    changes = changes.groupBy("patient_id", "period", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("patient_id", "period").orderBy("day")
    stretches = changes.select(
        "patient_id",
        "period",
        F.sum("change").over(by_day).alias("products"),
        F.datediff(F.lead("day").over(by_day), "day").alias("days"),
    ).where("products > 0")
    return stretches.groupBy("patient_id", "period").agg(
        F.sum("days").cast("int").alias("covered_days"),
        F.coalesce(F.sum(F.when(F.col("products") >= many, F.col("days"))), F.lit(0)).cast("int").alias("polypharmacy_days"),
        F.max("products").cast("int").alias("max_products"),
    )


def provider_handoffs(claims: DataFrame, within_days: int = 30) -> DataFrame:
    """(from_npi, to_npi, n_patients): patients seen by one provider 1 to ``within_days`` days after another.

    Contacts meet only those of the same stretch of days and the next, so a
    patient's work does not grow with the square of all contacts.
    """
    contacts = claims.where(filled("attending_npi") & F.col("end_date").isNotNull()).select(
        "patient_id", F.col("attending_npi").alias("npi"), F.unix_date("end_date").alias("day")
    ).distinct()
    stretch = F.floor(F.col("day") / within_days)
    earlier = contacts.select("patient_id", F.col("npi").alias("from_npi"), F.col("day").alias("since"), stretch.alias("stretch"))
    later = contacts.select("patient_id", F.col("npi").alias("to_npi"), "day", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    met = earlier.join(later, ["patient_id", "stretch"]).where(
        (F.col("day") - F.col("since")).between(1, within_days) & (F.col("from_npi") != F.col("to_npi"))
    )
    once = met.select("from_npi", "to_npi", "patient_id").distinct()
    return once.groupBy("from_npi", "to_npi").agg(F.count("*").alias("n_patients"))


def matched_code_odds(claims: DataFrame, register: DataFrame, beneficiaries: DataFrame, within_days: int = 180) -> DataFrame:
    """How often diagnosis categories precede the death of one patient but not of a like survivor, and the reverse.

    The nth patient who died is paired with the nth survivor of the same sex
    and birth year, in id order.  Both count the categories of the days before
    that death.
    """
    sexes = beneficiaries.groupBy("patient_id").agg(F.max_by("sex_code", "summary_year").alias("sex"))
    patients = register.join(sexes, "patient_id").where(filled("sex") & F.col("birth_date").isNotNull())
    patients = patients.select("patient_id", "sex", F.year("birth_date").alias("born"), "ever_died", "death_date")
    ranked = materialize(rank_in_group(patients, ["sex", "born", "ever_died"], ["patient_id"]), "ranked-patients")
    pair = ["sex", "born", "rank"]
    cases = ranked.where("ever_died = 1").select(*pair, F.col("patient_id").alias("case"), "death_date")
    controls = ranked.where("ever_died = 0").select(*pair, F.col("patient_id").alias("control"))
    members = F.array(
        F.struct(F.col("case").alias("patient_id"), F.lit(True).alias("is_case")),
        F.struct(F.col("control").alias("patient_id"), F.lit(False).alias("is_case")),
    )
    paired = cases.join(controls, pair).select("case", "death_date", F.inline(members))
    before = F.datediff("death_date", "end_date").between(1, within_days)
    codes = claims.select("patient_id", "end_date", "diagnoses").join(paired, "patient_id").where(before)
    had = codes.select("case", "is_case", F.explode("diagnoses").alias("code")).where(filled("code"))
    by_pair = had.groupBy("case", category("code").alias("category")).agg(
        F.bool_or("is_case").alias("case_has"), F.bool_or(~F.col("is_case")).alias("control_has")
    )
    counts = by_pair.groupBy("category").agg(
        F.count_if(F.col("case_has") & F.col("control_has")).alias("n_both"),
        F.count_if(~F.col("control_has")).alias("n_case_only"),
        F.count_if(~F.col("case_has")).alias("n_control_only"),
    )
    return counts.withColumn("odds_ratio", F.try_divide("n_case_only", "n_control_only").cast("double"))


def risk_group_report(scores: DataFrame, n_groups: int = 10) -> DataFrame:
    """Deaths and mean score of near-equal groups of scored rows, from the highest scores to the lowest.

    ``lift`` compares a group's share of deaths with that of all rows.
    """
    scored = scores.where("score is not null").select("patient_id", "died", "score", (-F.col("score")).alias("low"), F.lit(1).alias("all"))
    ranked = rank_in_group(scored, ["all"], ["low", "patient_id"])
    n, died = ranked.agg(F.count("*"), F.sum("died")).first()
    groups = ranked.groupBy(fold_of_rank(F.col("rank"), F.lit(n), n_groups).alias("risk_group")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("died") == 1).alias("n_died"), F.avg("score").alias("mean_score")
    )
    lift = F.col("n_died") / F.col("n_rows") / F.lit((died or 0) / max(1, n))
    return groups.withColumn("lift", lift if died else F.lit(None).cast("double"))
