"""Stock and demand: sales pace, days of cover and restock signals.

``units_30d`` is a product's units over current(30); the daily pace is
units_30d / 30 and the cover in days is current_stock × 30 / units_30d.
Thresholds are tested on exact fractions by cross-multiplying, never on a
rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import ratio, round_to
from shopfloor.functions.periods import AS_OF, current, is_weekend, week_start
from shopfloor.functions.selectors import category_is, matches, name_has, unit_is
from shopfloor.operators.keys import with_serial_ids
from shopfloor.operators.ranking import per_date, top_k
from shopfloor.operators.running import period_sums
from shopfloor.plans.base import ReportBase
from shopfloor.plans.common import joined
from shopfloor.plans.patterns import compare_day_types

NO_RECENT = "No (No recent sales)"
CRITICAL = "Yes (Critical)"


def product_pace(base: ReportBase, selector: Column | None, days: int = 30,
                 products: DataFrame | None = None) -> DataFrame:
    """Per report date and product id with a line in current(days): units and lines.

    Given ``products``, every matching product gets a row, with 0 units and
    lines when it did not sell.
    """
    base.needs(days)
    # name and stock depend on product_id alone, so grouping by them adds no groups
    keys = ["product_id", "name_en", "current_stock"]
    pace = period_sums(base, base.window_lines.where(joined() & matches(selector)), {
        "units_30d": (current(days), F.col("units")),
        "line_count": (current(days), F.col("line_count"))}, keys)
    if products is None:
        return pace
    dims = base.replicate(products.where(matches(selector)).select(*keys))
    return dims.join(pace.drop("name_en", "current_stock"), [AS_OF, "product_id"], "left") \
        .fillna(0, ["units_30d", "line_count"])


def cover_below(stock: Column, units: Column, days: int, threshold: int) -> Column:
    """stock × days / units < threshold, exactly; NULL when units is 0 or stock NULL."""
    scaled, limit = stock.cast("bigint") * days, units * threshold
    return F.when(units > 0, scaled < limit).when(units < 0, scaled > limit)


def cover_days(stock: Column, units: Column, days: int = 30) -> Column:
    """stock × days / units as a decimal fraction; NULL when units is 0 or stock NULL."""
    return F.try_divide((stock.cast("bigint") * days).cast("decimal(20,0)"),
                        units.cast("decimal(20,0)"))


def restock_alert(units: Column, stock: Column, threshold: int = 3) -> Column:
    """'No (No recent sales)', 'Yes (Critical)' below ``threshold`` days, else 'No'."""
    return F.when(units == 0, NO_RECENT) \
        .when(F.coalesce(cover_below(stock, units, 30, threshold), F.lit(False)), CRITICAL) \
        .otherwise("No")


def eggs_restock_alert(base: ReportBase, threshold: int = 3,
                       products: DataFrame | None = None) -> DataFrame:
    """Per egg product sold in current(30): is stock below ``threshold`` days of sales?

    Given ``products``, egg products that did not sell are listed too, as
    'No (No recent sales)'.
    """
    pace = product_pace(base, name_has("eggs"), products=products)
    return pace.select(AS_OF, "product_id", "name_en", "units_30d", "current_stock",
                       restock_alert(F.col("units_30d"), F.col("current_stock"),
                                     threshold).alias("alert"))


def bread_reorder_flag(base: ReportBase, products: DataFrame | None = None) -> DataFrame:
    """Stock below one and a half days of sales: stock < 1.5 × units / 30, i.e. stock × 60 < 3 × units.

    Given ``products``, bread products that did not sell are listed too.
    """
    pace = product_pace(base, name_has("bread"), products=products)
    stock, units = F.col("current_stock").cast("bigint"), F.col("units_30d")
    return pace.select(AS_OF, "product_id", "units_30d", "current_stock",
                       F.coalesce(stock * 60 < units * 3, F.lit(False)).alias("reorder"))


def butter_weekend_demand(base: ReportBase, weeks: int = 8) -> DataFrame:
    """Mean weekend units per Monday-based week with weekend sales in current(7 × weeks)."""
    base.needs(7 * weeks)
    rows = base.window_lines.where(joined() & matches(name_has("butter")) & is_weekend()) \
        .withColumn("week", week_start(F.col("sale_date")))
    per_week = period_sums(base, rows, {"units": (current(7 * weeks), F.col("units"))}, ["week"])
    return per_date(base, per_week, [
        round_to(ratio(F.sum("units"), F.count("units")), 0).cast("bigint").alias("weekend_units")])


def milk_days_of_cover(base: ReportBase) -> DataFrame:
    """Pooled days of cover of packaged milk, line-weighted and per product.

    ``cover_days_line_weighted`` adds a product's stock once per sale line,
    the way a join of stock onto lines does; ``cover_days`` adds each sold
    product's stock once.
    """
    sel = (name_has("milk") | name_has("Doodh") | category_is("Dairy")) & unit_is("packet")
    pace = product_pace(base, sel)
    stock = F.col("current_stock").cast("bigint")
    totals = per_date(base, pace, [
        F.sum("units_30d").alias("units"),
        F.sum(stock * F.col("line_count")).alias("weighted_stock"),
        F.sum(stock).alias("stock")])
    units = F.col("units")
    return totals.select(
        AS_OF,
        round_to(cover_days(F.col("weighted_stock"), units), 1).alias("cover_days_line_weighted"),
        round_to(cover_days(F.col("stock"), units), 1).alias("cover_days"))


def rank_cover(base: ReportBase, longest: bool) -> DataFrame:
    """Product id with the lowest (or highest) cover among those sold in current(30).

    An undefined cover ranks last for the lowest and first for the highest.
    """
    pace = product_pace(base, None).withColumn(
        "cover", cover_days(F.col("current_stock"), F.col("units_30d")))
    cover = F.col("cover")
    order = [cover.desc_nulls_first() if longest else cover.asc_nulls_last(),
             F.col("product_id").asc()]
    return top_k(pace, order).select(AS_OF, "product_id", "name_en",
                                     round_to(cover, 1).alias("cover_days"))


def most_urgent_restock(base: ReportBase) -> DataFrame:
    return rank_cover(base, longest=False)


def longest_lasting_stock(base: ReportBase) -> DataFrame:
    return rank_cover(base, longest=True)


def milk_weekend_lift_90d(base: ReportBase) -> DataFrame:
    return compare_day_types(base, name_has("milk"), is_weekend(), days=90,
                             names=("weekend", "weekday")) \
        .withColumnRenamed("verdict", "weekend_higher")


def units_sold(base: ReportBase, selector: Column | None, days: int) -> DataFrame:
    """Units of matching lines in current(days); 0 if none."""
    base.needs(days)
    return period_sums(base, base.window_lines.where(joined() & matches(selector)),
                       {"units": (current(days), F.col("units"))},
                       defaults={"units": F.lit(0).cast("bigint")})


def eggs_units_last_7d(base: ReportBase) -> DataFrame:
    return units_sold(base, name_has("eggs"), 7)


def demand(base: ReportBase, selector: Column | None, days: int, horizon: int,
           scale: int) -> DataFrame:
    """Units of matching lines in current(days) × horizon / days; NULL if none."""
    base.needs(days)
    totals = period_sums(base, base.window_lines.where(joined() & matches(selector)),
                         {"units": (current(days), F.col("units"))})
    value = round_to(ratio(F.col("units") * horizon, F.lit(days)), scale)
    return totals.select(AS_OF, value.alias("demand"))


def bread_daily_velocity(base: ReportBase) -> DataFrame:
    return demand(base, name_has("bread"), 30, 1, 1).withColumnRenamed("demand", "velocity")


def milk_weekly_demand(base: ReportBase) -> DataFrame:
    return demand(base, name_has("milk"), 90, 7, 0).select(
        AS_OF, F.col("demand").cast("bigint").alias("weekly_units"))


def stock_cover_by_product(base: ReportBase, products: DataFrame) -> DataFrame:
    """Every product with its last-30-days units, cover and restock alert."""
    pace = product_pace(base, None).select(AS_OF, "product_id", "units_30d")
    dims = base.replicate(products.select("product_id", "name_en", "current_stock"))
    merged = dims.join(pace, [AS_OF, "product_id"], "left") \
        .withColumn("units_30d", F.coalesce(F.col("units_30d"), F.lit(0).cast("bigint")))
    units, stock = F.col("units_30d"), F.col("current_stock")
    return merged.select(AS_OF, "product_id", "name_en", "current_stock", "units_30d",
                         round_to(cover_days(stock, units), 1).alias("cover_days"),
                         restock_alert(units, stock).alias("alert"))


def restock_list(base: ReportBase, threshold: int = 3) -> DataFrame:
    """Every product sold in current(30) whose stock covers fewer than ``threshold`` days.

    Ranked by exact cover, lowest first, ties by product id.
    """
    pace = product_pace(base, None)
    below = pace.where(F.coalesce(
        cover_below(F.col("current_stock"), F.col("units_30d"), 30, threshold), F.lit(False)))
    cover = cover_days(F.col("current_stock"), F.col("units_30d"))
    placed = with_serial_ids(below.withColumn("cover", cover), [AS_OF, "cover", "product_id"], "place")
    first = placed.groupBy(AS_OF).agg(F.min("place").alias("first"))
    rank = (F.col("place") - F.col("first") + 1).cast("int")
    return placed.join(F.broadcast(first), AS_OF).select(
        AS_OF, rank.alias("rank"), "product_id", "name_en", "current_stock", "units_30d",
        round_to(F.col("cover"), 1).alias("cover_days"))
