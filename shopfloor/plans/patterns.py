"""Buying patterns: when and what people buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import hour_label, hour_range_label
from shopfloor.functions.periods import (
    AS_OF, current, ever, is_midweek, is_weekend, month_to_date, previous, previous_month)
from shopfloor.functions.selectors import category_is, matches, name_has
from shopfloor.operators.ranking import per_date, top_k
from shopfloor.operators.running import period_sums
from shopfloor.plans.base import ReportBase
from shopfloor.plans.common import joined
from shopfloor.plans.sales import rank_products


def compare_day_types(base: ReportBase, selector: Column | None, side: Column,
                      days: int | None = None, names: tuple[str, str] = ("a", "b"),
                      higher: bool = True) -> DataFrame:
    """Units per selling date on the days in ``side`` against the other days.

    A side's average is its units over the number of distinct dates with a
    matching line on that side; dates without sales are not counted. The
    verdict compares the exact fractions (by cross-multiplying) and is false
    on a tie or when a side has no dates. ``days`` limits lines to
    current(days); otherwise all history counts.
    """
    a_avg, b_avg = f"{names[0]}_avg", f"{names[1]}_avg"
    cond = joined() & matches(selector) & F.col("sale_date").isNotNull()
    aggs = [F.sum(F.when(side, F.col("units"))).alias("a_units"),
            F.count(F.when(side, 1)).alias("a_dates"),
            F.sum(F.when(~side, F.col("units"))).alias("b_units"),
            F.count(F.when(~side, 1)).alias("b_dates")]
    base.needs(days or 0)
    rows, period = (base.lines, ever()) if days is None else (base.window_lines, current(days))
    per_day = period_sums(base, rows.where(cond), {"units": (period, F.col("units"))}, ["sale_date"])
    sides = per_date(base, per_day, aggs, {"a_dates": F.lit(0), "b_dates": F.lit(0)})
    a_units, a_dates = F.col("a_units"), F.col("a_dates")
    b_units, b_dates = F.col("b_units"), F.col("b_dates")
    lhs, rhs = a_units * b_dates, b_units * a_dates
    verdict = (lhs > rhs) if higher else (lhs < rhs)
    return sides.select(
        AS_OF,
        F.when(a_dates > 0, a_units / a_dates).cast("double").alias(a_avg),
        F.when(b_dates > 0, b_units / b_dates).cast("double").alias(b_avg),
        F.coalesce((a_dates > 0) & (b_dates > 0) & verdict, F.lit(False)).alias("verdict"))


def morning_best_seller(base: ReportBase) -> DataFrame:
    return rank_products(base, hours=(8, 12))


def evening_best_seller(base: ReportBase) -> DataFrame:
    return rank_products(base, hours=(17, 24))


def milk_weekend_lift(base: ReportBase) -> DataFrame:
    sel = category_is("Dairy") & (name_has("milk") | name_has("Full Cream"))
    return compare_day_types(base, sel, is_weekend(), names=("weekend", "weekday")) \
        .withColumnRenamed("verdict", "weekend_higher")


def bread_midweek_dip(base: ReportBase) -> DataFrame:
    return compare_day_types(base, name_has("bread"), is_midweek(), names=("midweek", "other"),
                             higher=False).withColumnRenamed("verdict", "midweek_lower")


def peak_hour_units(base: ReportBase, selector: Column | None) -> DataFrame:
    """Hour of day with the most units of matching lines over all history."""
    rows = base.undated_lines.where(joined() & matches(selector) & F.col("sale_hour").isNotNull())
    per_hour = period_sums(base, rows, {"units": (ever(), F.col("units"))}, ["sale_hour"])
    best = top_k(per_hour, [F.col("units").desc(), F.col("sale_hour").asc()])
    return best.select(AS_OF, F.col("sale_hour").cast("int").alias("peak_hour"),
                       hour_label(F.col("sale_hour")).alias("label"), "units")


def eggs_peak_hour(base: ReportBase) -> DataFrame:
    return peak_hour_units(base, name_has("eggs"))


def compare_months(base: ReportBase, selector: Column | None, missing_zero: bool) -> DataFrame:
    """Units this calendar month to date against the whole previous month.

    With ``missing_zero`` a month without matching lines counts as 0;
    otherwise it is NULL and the verdict is false.
    """
    rows = base.window_lines.where(joined() & matches(selector))
    defaults = {"cur_units": F.lit(0).cast("bigint"),
                "prev_units": F.lit(0).cast("bigint")} if missing_zero else {}
    result = period_sums(base, rows, {
        "cur_units": (month_to_date(), F.col("units")),
        "prev_units": (previous_month(), F.col("units"))}, defaults=defaults)
    return result.withColumn(
        "increased", F.coalesce(F.col("cur_units") > F.col("prev_units"), F.lit(False)))


def dairy_calendar_month_change(base: ReportBase) -> DataFrame:
    return compare_months(base, category_is("Dairy"), missing_zero=False)


def bread_calendar_month_change(base: ReportBase) -> DataFrame:
    return compare_months(base, name_has("bread"), missing_zero=True)


def trending_product(base: ReportBase, days: int = 7, missing_zero: bool = False) -> DataFrame:
    """Name with the largest rise in units from previous(days) to current(days).

    Candidates sold in the last 2 × days days. A name missing one of the two
    periods has a NULL gain, which ranks first; ``missing_zero`` counts the
    missing period as 0 instead.
    """
    base.needs(2 * days)
    per_name = period_sums(base, base.window_lines.where(joined()), {
        "cur": (current(days), F.col("units")), "prev": (previous(days), F.col("units"))}, ["name_en"])
    if missing_zero:
        per_name = per_name.fillna(0, ["cur", "prev"])
    per_name = per_name.withColumn("gain", F.col("cur") - F.col("prev"))
    return top_k(per_name, [F.col("gain").desc_nulls_first(), F.col("name_en").asc()]) \
        .select(AS_OF, "name_en", "gain")


def slowest_seller(base: ReportBase) -> DataFrame:
    return rank_products(base, ascending=True, receipt_join=False)


def peak_takings_hour(base: ReportBase) -> DataFrame:
    """Hour of day with the highest receipt takings over all history."""
    per_hour = period_sums(base, base.takings.where(F.col("sale_hour").isNotNull()),
                           {"takings": (ever(), F.col("takings"))}, ["sale_hour"])
    best = top_k(per_hour, [F.col("takings").desc_nulls_last(), F.col("sale_hour").asc()])
    return best.select(AS_OF, F.col("sale_hour").cast("int").alias("peak_hour"),
                       hour_range_label(F.col("sale_hour")).alias("label"), "takings")


def weekday_hour_sales(base: ReportBase) -> DataFrame:
    """Units, revenue and selling dates per (ISO weekday, hour) over all history.

    Weekday runs from 1 (Monday) to 7 (Sunday). ``selling_days`` counts the
    dates with at least one line in that weekday and hour, so units per
    selling day is ``units / selling_days``.
    """
    rows = base.lines.where(joined() & F.col("sale_date").isNotNull())
    per_day = rows.groupBy("sale_date", "sale_hour").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return per_day.groupBy((F.weekday("sale_date") + 1).alias("weekday"), "sale_hour").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("selling_days"),
    ).select(F.col("weekday").cast("int").alias("weekday"),
             F.col("sale_hour").cast("int").alias("hour"), "units", "revenue", "selling_days")
