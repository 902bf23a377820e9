"""Calendar arithmetic as plain Spark column expressions (codegen friendly)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def complete_months(start: Column, end: Column) -> Column:
    """Whole months from ``start`` to ``end``.

    ``12 * year difference + month difference``, less one when the month
    count is positive and the end's day of month is smaller than the
    start's (more one in the mirrored negative case). So Jan 31 to Feb 28 is
    0 and Jan 15 to Feb 15 is 1. NULL when either date is NULL.
    """
    raw = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    day_gap = F.dayofmonth(end) - F.dayofmonth(start)
    adjusted = (
        F.when((raw > 0) & (day_gap < 0), raw - 1)
        .when((raw < 0) & (day_gap > 0), raw + 1)
        .otherwise(raw)
    )
    return adjusted.cast("bigint")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``; a compact grouping key for months."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")


def year_label(d: Column) -> Column:
    """``yyyy`` text of a date."""
    return F.date_format(d, "yyyy")


def sunday_week(d: Column) -> Column:
    """Week of the year where weeks start on Sunday and week 1 holds 1 January.

    ``floor((day_of_year + w - 2) / 7) + 1`` with ``w`` the weekday of
    1 January (Sunday 1 .. Saturday 7); runs from 1 to 54.
    """
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def as_date(value: _dt.date | str | Column | None) -> Column:
    """A date column from a Python date, an ISO string, a Column or None.

    None means today's date, evaluated when the query runs.
    """
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def year_range(year: int, years_back: int = 0) -> tuple[_dt.date, _dt.date]:
    """Half-open date range [Jan 1 of year - years_back, Jan 1 of year + 1).

    Written as a date range rather than ``year(d) = y`` so that the filter
    reaches the Parquet scan and prunes row groups by their min/max stats.
    """
    return _dt.date(year - years_back, 1, 1), _dt.date(year + 1, 1, 1)


def in_years(d: Column, year: int, years_back: int = 0) -> Column:
    """``d`` lies in calendar ``year`` or the ``years_back`` years before it."""
    lo, hi = year_range(year, years_back)
    return (d >= F.lit(lo)) & (d < F.lit(hi))
