"""Sums over report periods, for many report dates at once, against one date at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import periods
from shopfloor.operators.running import running_sums

FIRST, LAST = dt.date(2024, 1, 25), dt.date(2024, 3, 4)


def _rows() -> list[tuple]:
    rng = random.Random(7)
    days = [dt.date(2023, 11, 1) + dt.timedelta(days=n) for n in range(140)]
    rows = [(rng.choice(["a", "b", None]), rng.choice(days), rng.choice([None, -3, 0, 1, 5])) for _ in range(60)]
    return rows + [("a", None, 7), ("c", None, None), ("d", LAST + dt.timedelta(days=1), 4), ("e", LAST, 2), ("e", LAST, 2)]


def _month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


# How each period reads for one report date, in plain Python.
PERIODS = {
    "on_day": (lambda: periods.on_day(1), lambda d, day: day == d - dt.timedelta(days=1)),
    "current": (lambda: periods.current(7), lambda d, day: d - dt.timedelta(days=7) <= day <= d),
    "previous": (lambda: periods.previous(7), lambda d, day: d - dt.timedelta(days=14) <= day < d - dt.timedelta(days=7)),
    "month_to_date": (lambda: periods.month_to_date(), lambda d, day: _month_start(d) <= day <= d),
    "previous_month": (lambda: periods.previous_month(),
                       lambda d, day: _month_start(_month_start(d) - dt.timedelta(days=1)) <= day < _month_start(d)),
    "week_to_date": (lambda: periods.week_to_date(), lambda d, day: d - dt.timedelta(days=d.weekday()) <= day <= d),
    "ever": (lambda: periods.ever(), lambda d, day: day <= d),
}


def _expected(names: list[str], keyed: bool) -> set[tuple]:
    found = set()
    for n in range((LAST - FIRST).days + 1):
        d = FIRST + dt.timedelta(days=n)
        for key in {k for k, _, _ in _rows()} if keyed else {None}:
            held = {name: [v for k, day, v in _rows() if (not keyed or k == key)
                           and (PERIODS[name][1](d, day) if day else name == "ever")] for name in names}
            if any(held.values()):
                sums = [sum(v for v in held[name] if v is not None)
                        if any(v is not None for v in held[name]) else None for name in names]
                found.add((d, *([key] if keyed else []), *sums))
    return found


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("names", [[name] for name in PERIODS] + [["current", "previous", "ever"]], ids="+".join)
def test_running_sums_equal_one_date_at_a_time(spark, names, keyed):
    rows = spark.createDataFrame(_rows(), "k string, sale_date date, units bigint")
    got = running_sums(rows, {name: (PERIODS[name][0](), F.col("units")) for name in names},
                       ["k"] if keyed else [], FIRST, LAST).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _expected(names, keyed)


def test_no_rows_give_no_sums(spark):
    rows = spark.createDataFrame([], "k string, sale_date date, units bigint")
    assert running_sums(rows, {"u": (periods.current(7), F.col("units"))}, ["k"], FIRST, LAST).count() == 0
