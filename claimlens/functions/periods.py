"""Study half-years and the mortality label.

The study runs from January 2008 to June 2010 in five half-years:
1 = 2008 Jan-Jun, 2 = 2008 Jul-Dec, 3 = 2009 Jan-Jun, 4 = 2009 Jul-Dec,
5 = 2010 Jan-Jun.  Every other month, earlier or later, is the catch-all
period 6.  A death period of 0 means no death date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions._col import as_col

FIRST_MONTH = 200801  # first month of period 1
LAST_MONTH = 201006  # last month of period 5
N_PERIODS = 5
CATCH_ALL_PERIOD = N_PERIODS + 1
STUDY_PERIODS = tuple(range(1, N_PERIODS + 1))


def _study_months() -> list[tuple[int, int]]:
    """(yyyyMM, period) for every month of periods 1-5."""
    months = []
    year, month = divmod(FIRST_MONTH, 100)
    index = 0
    while year * 100 + month <= LAST_MONTH:
        months.append((year * 100 + month, index // 6 + 1))
        index += 1
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


def half_year_period(month) -> Column:
    """Period 1-6 of a ``yyyyMM`` month; null stays null.

    A lookup in a literal map of the 30 study months; the month is referenced
    twice at most, so inlined date parsing stays cheap.
    """
    m = as_col(month)
    lookup = F.expr("map(" + ", ".join(f"{m}, {p}" for m, p in _study_months()) + ")")
    return F.coalesce(
        F.try_element_at(lookup, m), F.when(m.isNotNull(), F.lit(CATCH_ALL_PERIOD))
    ).cast("int")


def in_study_period(period) -> Column:
    """True for periods 1-5; not true for the catch-all or null."""
    return as_col(period).isin(*STUDY_PERIODS)


def death_period(death_month) -> Column:
    """0 without a death month, else the period of that month (1-6)."""
    return F.coalesce(half_year_period(death_month), F.lit(0)).cast("int")


def horizon_label(period, death_period_col, horizon: int = 1) -> Column:
    """1 when the patient dies by the end of ``period + horizon``.

    0 for a patient with death period 0 (alive).  A death in any earlier
    period also gives 1.  Null death period (unknown patient) gives null.
    """
    p, dp = as_col(period), as_col(death_period_col)
    return (
        F.when(dp.isNull(), F.lit(None))
        .when(dp == 0, F.lit(0))
        .otherwise((p + horizon >= dp).cast("int"))
        .cast("int")
    )
