"""Sums over report periods, for one report date or for many at once."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.periods import AS_OF, Period
from shopfloor.operators.ranking import fill_dates, per_date

if TYPE_CHECKING:
    from shopfloor.plans.base import ReportBase

Sums = dict[str, tuple[Period, Column]]


def period_sums(base: "ReportBase", rows: DataFrame, sums: Sums, keys: list[str] | None = None,
                defaults: dict[str, Column] | None = None) -> DataFrame:
    """Per report date and ``keys``: each value summed over the rows of its period.

    A key has a row for a report date when any of the periods holds one of its
    rows; a sum without values is NULL. Without keys every report date has one
    row, with ``defaults`` for its NULL sums.
    """
    if base.first != base.last:
        found = running_sums(rows, sums, keys or [], base.first, base.last)
        return found if keys else fill_dates(base.dates(), found, defaults or {})
    held = rows.withColumn(AS_OF, F.lit(base.first)).where(reduce(or_, [p.holds for p, _ in sums.values()]))
    aggs = [F.sum(F.when(period.holds, value)).alias(name) for name, (period, value) in sums.items()]
    return held.groupBy(AS_OF, *keys).agg(*aggs) if keys else per_date(base, held, aggs, defaults)


def running_sums(rows: DataFrame, sums: Sums, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """``period_sums`` for every report date from ``first`` to ``last``.

    A row is added on the report date on which it enters a period and taken
    off on the one after it leaves, so it counts twice at most however long
    the period is. The running total of these changes is the sum.
    """
    changes = []
    for i, (period, _) in enumerate(sums.values()):
        start, end = F.greatest(period.enters, F.lit(first)), F.least(period.leaves, F.lit(last))
        seen = period.enters.isNotNull() & (start <= end)
        changes += [
            F.when(seen, F.struct(F.lit(i).alias("sum"), F.lit(1).alias("sign"), start.alias("day"))),
            F.when(seen & (end < F.lit(last)),
                   F.struct(F.lit(i).alias("sum"), F.lit(-1).alias("sign"), F.date_add(end, 1).alias("day")))]
    moved = rows.select(*keys, *[value.alias(f"_value{i}") for i, (_, value) in enumerate(sums.values())],
                        F.explode(F.array_compact(F.array(*changes))).alias("_change")) \
        .select("*", F.col("_change.day").alias("_day"), F.col("_change.sign").alias("_sign"))
    aggs = [F.sum("_sign").alias("_rows")]
    for i in range(len(sums)):
        value, mine = F.col(f"_value{i}"), F.col("_change.sum") == i
        aggs += [F.sum(F.when(mine, F.when(F.col("_sign") > 0, value).otherwise(-value))).alias(f"_sum{i}"),
                 F.sum(F.when(mine & value.isNotNull(), F.col("_sign"))).alias(f"_count{i}")]
    per_day = moved.groupBy(*keys, "_day").agg(*aggs)
    # A key has at most one row per report date here, and so has the whole table when there are no keys.
    by_day = Window.partitionBy(*keys).orderBy("_day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select(
        *keys, "_day", F.lead("_day").over(by_day).alias("_next"),
        *[F.sum(c).over(so_far).alias(c) for c in per_day.columns if c not in (*keys, "_day")])
    until = F.coalesce(F.date_sub("_next", 1), F.lit(last))
    return totals.where(F.col("_rows") > 0).select(
        F.explode(F.sequence("_day", until)).alias(AS_OF), *keys,
        *[F.when(F.col(f"_count{i}") > 0, F.col(f"_sum{i}")).alias(name) for i, name in enumerate(sums)])
