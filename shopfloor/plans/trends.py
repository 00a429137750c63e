"""Period comparisons: revenue and takings now against before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import MONEY, ratio, round_to
from shopfloor.functions.periods import AS_OF, current, ever, on_day, previous
from shopfloor.functions.selectors import category_is, matches, name_has, unit_is
from shopfloor.operators.ranking import top_k
from shopfloor.operators.running import period_sums
from shopfloor.plans.base import ReportBase
from shopfloor.plans.common import joined


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def compare_revenue(base: ReportBase, selector: Column | None, days: int) -> DataFrame:
    """Revenue of matching lines in current(days) and previous(days); 0.00 if none."""
    base.needs(2 * days)
    rows = base.window_lines.where(joined() & matches(selector))
    return period_sums(base, rows, {
        "cur_revenue": (current(days), F.col("revenue")),
        "prev_revenue": (previous(days), F.col("revenue"))},
        defaults={"cur_revenue": _zero(), "prev_revenue": _zero()})


def compare_takings(base: ReportBase, days: int) -> DataFrame:
    """Receipt takings in current(days) and previous(days), exact; 0.00 if none."""
    base.needs(2 * days)
    return period_sums(base, base.window_takings, {
        "cur_takings": (current(days), F.col("takings")),
        "prev_takings": (previous(days), F.col("takings"))},
        defaults={"cur_takings": _zero(), "prev_takings": _zero()})


def compare_days(base: ReportBase, selector: Column | None) -> DataFrame:
    """Revenue of matching lines on the report date and the day before."""
    rows = base.window_lines.where(joined() & matches(selector))
    return period_sums(base, rows, {
        "today_revenue": (on_day(0), F.col("revenue")),
        "yesterday_revenue": (on_day(1), F.col("revenue"))},
        defaults={"today_revenue": _zero(), "yesterday_revenue": _zero()})


def eggs_week_over_week(base: ReportBase) -> DataFrame:
    cmp = compare_revenue(base, name_has("eggs"), 7)
    cur, prev = F.col("cur_revenue"), F.col("prev_revenue")
    return cmp.withColumn("verdict", F.when(cur > prev, "improved")
                          .when(cur < prev, "declined").otherwise("no change"))


def bread_30d_comparison(base: ReportBase) -> DataFrame:
    cmp = compare_revenue(base, name_has("bread"), 30)
    return cmp.withColumn("increasing", F.col("cur_revenue") > F.col("prev_revenue"))


def butter_day_over_day(base: ReportBase) -> DataFrame:
    return compare_days(base, name_has("butter"))


def brand_head_to_head(base: ReportBase, brand_a: str = "Pomdale",
                       brand_b: str = "Tavro", product_b: str = "milk") -> DataFrame:
    """Last-week revenue of brand A against brand B's product; a tie goes to B."""
    sel_a = matches(name_has(brand_a))
    sel_b = matches(name_has(brand_b) & name_has(product_b))
    rows = base.window_lines.where(joined() & (sel_a | sel_b))
    cmp = period_sums(base, rows, {
        "a_exact": (current(7), F.when(sel_a, F.col("revenue"))),
        "b_exact": (current(7), F.when(sel_b, F.col("revenue")))},
        defaults={"a_exact": _zero(), "b_exact": _zero()})
    return cmp.select(
        AS_OF,
        round_to(F.col("a_exact"), 0).alias("a_revenue"),
        round_to(F.col("b_exact"), 0).alias("b_revenue"),
        (F.col("a_exact") > F.col("b_exact")).alias("a_higher"))


def takings_30d_comparison(base: ReportBase) -> DataFrame:
    cmp = compare_takings(base, 30)
    return cmp.select(
        AS_OF,
        round_to(F.col("cur_takings"), 0).alias("cur_takings"),
        round_to(F.col("prev_takings"), 0).alias("prev_takings"),
        (F.col("cur_takings") > F.col("prev_takings")).alias("higher"))


def eggs_trend_direction(base: ReportBase) -> DataFrame:
    cmp = compare_revenue(base, name_has("eggs"), 7)
    cur, prev = F.col("cur_revenue"), F.col("prev_revenue")
    return cmp.select(AS_OF, F.when(cur > prev, "trending up")
                      .when(cur < prev, "trending down").otherwise("stable").alias("direction"))


def takings_week_over_week(base: ReportBase) -> DataFrame:
    cmp = compare_takings(base, 7)
    return cmp.select(AS_OF, round_to(F.col("cur_takings"), 0).alias("cur_takings"),
                      round_to(F.col("prev_takings"), 0).alias("prev_takings"))


def _name_revenue(base: ReportBase, days: int) -> DataFrame:
    """Per report date and name that ever sold: revenue in current(days) and previous(days), 0 if none."""
    base.needs(2 * days)
    revenue = F.col("revenue")
    return period_sums(base, base.lines.where(joined()), {
        "cur": (current(days), revenue), "prev": (previous(days), revenue),
        "lines": (ever(), F.col("line_count"))}, ["name_en"]).fillna(0, ["cur", "prev"])


def fastest_growing_product(base: ReportBase, days: int = 30) -> DataFrame:
    """Name with the highest revenue growth in percent; NULL growth ranks last.

    Every name that ever sold competes. A name without revenue in the
    previous period has NULL growth, so when no name has a growth figure the
    answer is simply the smallest name of all.
    """
    growth = F.col("growth")
    per_name = _name_revenue(base, days).withColumn(
        "growth", ratio((F.col("cur") - F.col("prev")) * 100, F.col("prev")))
    return top_k(per_name, [growth.desc_nulls_last(), F.col("name_en").asc()]) \
        .select(AS_OF, "name_en", round_to(growth, 1).alias("growth_pct"))


def biggest_drop_product(base: ReportBase, days: int = 7) -> DataFrame:
    """Name whose revenue fell most from previous(days) to current(days).

    Every name that ever sold competes; a name without lines in either
    period has a drop of 0.
    """
    drop = F.col("drop")
    per_name = _name_revenue(base, days).withColumn("drop", F.col("prev") - F.col("cur"))
    return top_k(per_name, [drop.desc(), F.col("name_en").asc()]) \
        .select(AS_OF, "name_en", round_to(drop, 0).alias("drop_amount"))


def milk_day_over_day(base: ReportBase) -> DataFrame:
    return compare_days(base, category_is("Dairy") & unit_is("packet"))
