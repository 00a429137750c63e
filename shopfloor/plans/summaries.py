"""Business summaries: takings growth, best and worst days, shares, averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numbers import money_sum, percent_change, percent_of, ratio, round_to
from shopfloor.functions.periods import AS_OF, ever, month_to_date, on_day, week_start, week_to_date
from shopfloor.functions.selectors import category_is, matches, name_has
from shopfloor.operators.ranking import per_date, top_k
from shopfloor.operators.running import period_sums
from shopfloor.plans.base import ReportBase
from shopfloor.plans.common import joined, with_product, with_receipt
from shopfloor.plans.trends import compare_takings


def takings_growth_30d(base: ReportBase, days: int = 30) -> DataFrame:
    base.needs(2 * days)
    cmp = compare_takings(base, days)
    growth = percent_change(F.col("cur_takings"), F.col("prev_takings"), 1)
    return cmp.select(
        AS_OF, "cur_takings", "prev_takings", growth.alias("growth_pct"),
        F.when(F.col("prev_takings") == 0, F.lit("N/A (No previous data)"))
         .otherwise(F.concat(growth.cast("string"), F.lit("%"))).alias("label"))


def rank_days(base: ReportBase, lowest: bool) -> DataFrame:
    """Date of the report month (to date) with the highest or lowest takings."""
    takings = F.col("takings")
    per_day = period_sums(base, base.window_takings, {"takings": (month_to_date(), takings)}, ["sale_date"])
    order = [takings.asc_nulls_last() if lowest else takings.desc_nulls_last(),
             F.col("sale_date").asc()]
    return top_k(per_day, order).select(
        AS_OF, "sale_date", "takings", F.date_format("sale_date", "yyyy-MM-dd").alias("label"))


def best_day_this_month(base: ReportBase) -> DataFrame:
    return rank_days(base, lowest=False)


def worst_day_this_month(base: ReportBase) -> DataFrame:
    return rank_days(base, lowest=True)


def revenue_share(base: ReportBase, selector: Column) -> DataFrame:
    """Percent of all-history revenue from matching lines (no receipt join)."""
    totals = period_sums(base, base.undated_lines.where(with_product()), {
        "part": (ever(), F.when(matches(selector), F.col("revenue")).otherwise(0)),
        "whole": (ever(), F.col("revenue"))})
    share = percent_of(F.col("part"), F.col("whole"), 1)
    return totals.select(AS_OF, share.alias("share_pct"),
                         F.concat_ws("", share.cast("string"), F.lit("%")).alias("label"))


def milk_revenue_share(base: ReportBase) -> DataFrame:
    return revenue_share(base, name_has("milk") | name_has("cream"))


def eggs_revenue_share(base: ReportBase) -> DataFrame:
    return revenue_share(base, name_has("eggs"))


def average_takings(base: ReportBase, grain: str) -> DataFrame:
    """Mean takings per date (``day``) or Monday-based week (``week``) with receipts.

    Receipts without a sale time form one group of their own. A group whose
    totals are all NULL is skipped; empty dates or weeks are not filled in.
    """
    key = F.col("sale_date") if grain == "day" else week_start(F.col("sale_date"))
    per_group = period_sums(base, base.takings.withColumn("grp", key),
                            {"takings": (ever(), F.col("takings"))}, ["grp"])
    return per_date(base, per_group, [
        round_to(ratio(F.sum("takings"), F.count("takings")), 2).alias("avg_takings")])


def average_daily_takings(base: ReportBase) -> DataFrame:
    return average_takings(base, "day")


def average_weekly_takings(base: ReportBase) -> DataFrame:
    return average_takings(base, "week")


def dairy_revenue_split(base: ReportBase, category: str = "Dairy") -> DataFrame:
    """Percent of all-history revenue inside and outside a category.

    A NULL category counts only in the denominator.
    """
    inside = matches(category_is(category))
    outside = F.col("category").isNotNull() & ~inside
    totals = period_sums(base, base.undated_lines.where(with_product()), {
        "inside": (ever(), F.when(inside, F.col("revenue")).otherwise(0)),
        "outside": (ever(), F.when(outside, F.col("revenue")).otherwise(0)),
        "whole": (ever(), F.col("revenue"))})
    return totals.select(AS_OF, percent_of(F.col("inside"), F.col("whole"), 1).alias("in_pct"),
                         percent_of(F.col("outside"), F.col("whole"), 1).alias("out_pct"))


def units_this_week(base: ReportBase) -> DataFrame:
    return period_sums(base, base.window_lines.where(with_receipt()),
                       {"units": (week_to_date(), F.col("units"))},
                       defaults={"units": F.lit(0).cast("bigint")})


def today_summary(base: ReportBase) -> DataFrame:
    """'<name>: <units> units' per name sold on the report date, in name order."""
    per_name = period_sums(base, base.window_lines.where(joined()),
                           {"units": (on_day(0), F.col("units"))}, ["name_en"])
    entries = per_date(base, per_name, [F.sort_array(F.collect_list(F.struct(
        "name_en", F.concat(F.col("name_en"), F.lit(": "), F.col("units").cast("string"),
                            F.lit(" units")).alias("entry")))).alias("entries")])
    text = F.array_join(F.transform("entries", lambda e: e["entry"]), ", ")
    return entries.select(AS_OF, F.when(F.coalesce(F.size("entries"), F.lit(0)) > 0, text)
                          .otherwise(F.lit("No sales today")).alias("summary"))


def category_revenue_share(base: ReportBase) -> DataFrame:
    """Revenue and percent of all-history revenue per product category (no receipt join).

    A NULL category is a group of its own; shares are NULL when total revenue is 0.
    """
    per_category = base.lines.where(with_product()).groupBy("category") \
        .agg(money_sum(F.col("revenue")).alias("revenue"))
    # one row per category: the total over them all is a window on a handful of rows
    total = F.sum("revenue").over(Window.partitionBy())
    shares = per_category.select(
        "category", "revenue", percent_of(F.col("revenue"), total, 1).alias("share_pct"))
    return base.replicate(shares)
