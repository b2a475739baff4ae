"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from claimlens.functions.codes import (
    CHAPTER_COLUMNS,
    CHAPTERS,
    ICD9_CHAPTER_RANGES,
    WATCHED_CATEGORIES,
    category,
    chapter,
    with_chapter_counts,
    filled,
)
from claimlens.functions.dates import (
    age_in_years,
    midnight_stamp,
    utc_date,
    valid_date,
    year_month,
)
from claimlens.functions.periods import (
    STUDY_PERIODS,
    death_period,
    half_year_period,
    horizon_label,
    in_study_period,
)

__all__ = [
    "CHAPTERS",
    "CHAPTER_COLUMNS",
    "ICD9_CHAPTER_RANGES",
    "STUDY_PERIODS",
    "WATCHED_CATEGORIES",
    "age_in_years",
    "category",
    "chapter",
    "with_chapter_counts",
    "death_period",
    "filled",
    "half_year_period",
    "horizon_label",
    "in_study_period",
    "midnight_stamp",
    "utc_date",
    "valid_date",
    "year_month",
]
