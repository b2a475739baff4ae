"""Date columns as delivered (text ``yyyyMMdd``) and the values derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions._col import as_col


def valid_date(text) -> Column:
    """The date written as eight digits ``yyyyMMdd``, or null.

    Anything that is not a real calendar date -- null, ``''``, ``00000000``,
    ``20090229``, ``20101332`` -- becomes null instead of raising.
    """
    c = as_col(text)
    # A cast of yyyy-MM-dd takes a fraction of the time of parsing by a pattern.
    dashed = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when((F.length(c) == 8) & c.rlike("^[0-9]{8}$"), dashed.try_cast("date"))


def year_month(date) -> Column:
    """A date's month as the integer ``yyyyMM``; null stays null."""
    d = as_col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def midnight_stamp(date) -> Column:
    """A date as ``yyyyMMdd000000`` text; null stays null."""
    return F.concat(F.date_format(as_col(date), "yyyyMMdd"), F.lit("000000"))


def utc_date(timestamp) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), as_col(timestamp)))


def months_between_months(later_month, earlier_month) -> Column:
    """Whole months from one ``yyyyMM`` integer to another, days ignored."""
    a, b = as_col(later_month), as_col(earlier_month)
    return (F.floor(a / 100) * 12 + a % 100) - (F.floor(b / 100) * 12 + b % 100)


def age_in_years(month, birth_date) -> Column:
    """Whole years from the birth month to a ``yyyyMM`` month, days ignored.

    999 when the month is unknown, null when the birth date is unknown.
    """
    m = as_col(month)
    span = months_between_months(m, year_month(birth_date))
    return (
        F.when(m.isNull(), F.lit(999))
        .when(as_col(birth_date).isNotNull(), F.floor(span / 12))
        .cast("int")
    )
