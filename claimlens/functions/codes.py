"""ICD-9 code categories and chapters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions._col import as_col

# ICD-9-CM diagnosis chapters 1-18 by the numeric value of the three-character
# category, bounds inclusive: (chapter, first category, last category).
# Chapter 19 holds every category starting with V or E (supplementary codes).
ICD9_CHAPTER_RANGES = (
    (1, 1, 139),
    (2, 140, 239),
    (3, 240, 279),
    (4, 280, 289),
    (5, 290, 319),
    (6, 320, 359),
    (7, 360, 389),
    (8, 390, 459),
    (9, 460, 519),
    (10, 520, 579),
    (11, 580, 629),
    (12, 630, 679),
    (13, 680, 709),
    (14, 710, 739),
    (15, 740, 759),
    (16, 760, 779),
    (17, 780, 799),
    (18, 800, 999),
)
SUPPLEMENTARY_CHAPTER = 19
N_CHAPTERS = 19
CHAPTERS = tuple(range(1, N_CHAPTERS + 1))
COUNTED_CHAPTERS = tuple(range(1, 19))  # chapters that enter total_codes

# Categories whose presence the condition-flag job reports.
WATCHED_CATEGORIES = ("414", "786", "530", "401", "311")


def filled(code) -> Column:
    """True for a code slot that holds a value (not null and not '')."""
    c = as_col(code)
    return c.isNotNull() & (c != "")


def category_sql(code_sql: str) -> str:
    """SQL text of the category of the code held in expression ``code_sql``."""
    return f"CASE WHEN {code_sql} IS NOT NULL AND {code_sql} <> '' THEN substring({code_sql}, 1, 3) END"


def category(code) -> Column:
    """The three-character category of a code as stored; none for null or ''."""
    if isinstance(code, str):
        return F.expr(category_sql(f"`{code}`"))
    c = as_col(code)
    return F.when(filled(c), F.substring(c, 1, 3))


def chapter_sql(name: str) -> str:
    """SQL text of the chapter, 1-19 or null, of the category held in column ``name``.

    A numeric category is looked up in a constant array of the chapters of 1 to
    999: little generated code, however many slots are classified per row.
    """
    numbers = ", ".join(f"array_repeat({n}, {high - low + 1})" for n, low, high in ICD9_CHAPTER_RANGES)
    return (
        f"CAST(CASE WHEN startswith({name}, 'V') OR startswith({name}, 'E') "
        f"THEN {SUPPLEMENTARY_CHAPTER} "
        f"WHEN {name} RLIKE '^[0-9]{{3}}$' AND {name} <> '000' "
        f"THEN flatten(array({numbers}))[CAST({name} AS INT) - 1] END AS INT)"
    )


def chapter(category_name: str) -> Column:
    """ICD-9 chapter 1-19 of the category in a named column, or null."""
    return F.expr(chapter_sql(f"`{category_name}`"))


def with_chapter_counts(df: DataFrame, categories: list, keep: list) -> DataFrame:
    """``keep`` columns plus ``chapter_1`` .. ``chapter_19`` and ``total_codes``.

    ``categories`` are category columns (or expressions) of one row; a
    repeated category counts each time and ``total_codes`` leaves out the V/E
    chapter.  Each counter filters one array of the row's chapters: comparing
    every slot with every chapter would be too much code for the JVM to compile.
    """
    cats = [f"_category_{i}" for i in range(len(categories))]
    kept = [f"`{k}`" for k in keep]
    named = df.select(*keep, *[as_col(c).alias(n) for c, n in zip(categories, cats)])
    chapters = named.selectExpr(*kept, f"array({', '.join(chapter_sql(c) for c in cats)}) AS _chapters")

    def count(condition: str) -> str:
        return f"CAST(size(filter(_chapters, c -> {condition})) AS BIGINT)"

    return chapters.selectExpr(
        *kept,
        *[f"{count(f'c = {n}')} AS chapter_{n}" for n in CHAPTERS],
        f"{count(f'c <> {SUPPLEMENTARY_CHAPTER}')} AS total_codes",
    )


CHAPTER_COLUMNS = tuple(f"chapter_{n}" for n in CHAPTERS)
