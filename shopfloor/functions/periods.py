"""Report periods relative to a report date column ``as_of``.

All periods start at midnight, so they are tests on the calendar date of the
sale. ``current(n)`` spans the n days before the report date and the report
date itself; ``previous(n)`` spans the n days before that. Every period but
``ever()`` ends before the day after the report date, so a report for a past
date never sees later sales. A NULL date belongs to ``ever()`` alone.

A sale date belongs to a period for an unbroken run of report dates. Each
period names that run, so that sums for many report dates can be kept by
adding a day's sales once when it enters the period and taking them off once
when it leaves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = "as_of"


class Period(NamedTuple):
    """Which sale dates count for a report date, and for which report dates a sale date counts."""

    holds: Column   # whether ``sale_date`` counts for ``as_of``
    enters: Column  # first report date that counts ``sale_date``
    leaves: Column  # last report date that counts ``sale_date``


def on_day(days_before: int) -> Period:
    """The calendar day ``days_before`` days before the report date."""
    d, day = F.col("sale_date"), F.date_add("sale_date", days_before)
    return Period(d == F.date_sub(F.col(AS_OF), days_before), day, day)


def current(n: int) -> Period:
    """From n days before the report date up to and including the report date."""
    d = F.col("sale_date")
    return Period((d >= F.date_sub(F.col(AS_OF), n)) & (d <= F.col(AS_OF)), d, F.date_add(d, n))


def previous(n: int) -> Period:
    """The n days before ``current(n)`` starts."""
    d = F.col("sale_date")
    return Period((d >= F.date_sub(F.col(AS_OF), 2 * n)) & (d < F.date_sub(F.col(AS_OF), n)),
                  F.date_add(d, n + 1), F.date_add(d, 2 * n))


def month_to_date() -> Period:
    """From the first day of the report date's month to the report date."""
    d = F.col("sale_date")
    return Period((d >= F.trunc(F.col(AS_OF), "month")) & (d <= F.col(AS_OF)), d, F.last_day(d))


def previous_month() -> Period:
    """The whole calendar month before the report date's month."""
    d = F.col("sale_date")
    start = F.add_months(F.trunc(F.col(AS_OF), "month"), -1)
    after = F.date_add(F.last_day(d), 1)
    return Period((d >= start) & (d < F.trunc(F.col(AS_OF), "month")), after, F.last_day(after))


def week_to_date() -> Period:
    """From the Monday on or before the report date to the report date."""
    d = F.col("sale_date")
    return Period((d >= week_start(F.col(AS_OF))) & (d <= F.col(AS_OF)), d, F.date_add(week_start(d), 6))


def ever() -> Period:
    """All sales, those without a date included.

    A report for one date counts every row that it is given; of several report
    dates, each counts the sales up to its own evening.
    """
    return Period(F.lit(True), F.coalesce(F.col("sale_date"), F.to_date(F.lit("0001-01-01"))),
                  F.to_date(F.lit("9999-12-31")))


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def is_weekend() -> Column:
    """Saturday or Sunday."""
    return F.weekday("sale_date").isin(5, 6)


def is_midweek() -> Column:
    """Tuesday, Wednesday or Thursday."""
    return F.weekday("sale_date").isin(1, 2, 3)
