"""What changed in the sales: volume against price, and days that were far from normal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numbers import MONEY
from shopfloor.operators.facts import receipts_between
from shopfloor.sources.tables import RetailTables

PERIOD_DAYS = 30
SEASON_WEEKS = 8       # same weekdays before a day that say what is normal for it
MIN_WEEKS = 4
MIN_SCORE = 4.0
MAD_TO_DEVIATION = 1.4826  # median absolute deviation to standard deviation, for normally distributed values


def explain_revenue_change(tables: RetailTables, report_date: dt.date, days: int = PERIOD_DAYS) -> DataFrame:
    """Per product, how much of its change in revenue came from volume and how much from price.

    The last ``days`` days and the report date are compared with the ``days``
    days before. The volume effect is the change in units at the earlier
    average price; the rest is the price effect. Without units to compare, in
    either period, the whole change counts as volume.
    """
    start = report_date - dt.timedelta(days=days)
    heads = receipts_between(tables.receipts, start - dt.timedelta(days=days), report_date).select(
        "sale_id", (F.to_date("sale_time") >= F.lit(start)).alias("current"))
    lines = tables.sale_items.where("product_id is not null").join(heads, "sale_id")
    units, amount = F.col("quantity").cast("bigint"), F.col("quantity") * F.col("sold_price")

    def total(value: Column, current: bool, kind: str) -> Column:
        mine = F.col("current") if current else ~F.col("current")
        return F.coalesce(F.sum(F.when(mine, value)), F.lit(0)).cast(kind)

    sums = lines.groupBy("product_id").agg(
        total(units, False, "bigint").alias("prev_units"), total(units, True, "bigint").alias("cur_units"),
        total(amount, False, MONEY).alias("prev_revenue"), total(amount, True, MONEY).alias("cur_revenue"))
    # These widths leave the quotient 16 decimals, enough to round it exactly.
    moved = ((F.col("cur_units") - F.col("prev_units")) * F.col("prev_revenue")).cast("decimal(24,2)")
    change = F.col("cur_revenue") - F.col("prev_revenue")
    at_old_price = F.round(F.try_divide(moved, F.col("prev_units").cast("decimal(19,0)")), 2)
    volume = F.when((F.col("cur_units") > 0) & (F.col("prev_units") > 0), at_old_price).otherwise(change).cast(MONEY)
    return sums.join(tables.products.select("product_id"), "product_id", "left_semi") \
        .withColumn("volume_effect", volume) \
        .withColumn("price_effect", (change - F.col("volume_effect")).cast(MONEY))


def _median(values: Column) -> Column:
    """Median of an array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def _root(units: Column) -> Column:
    """Square root of a count; returns can make it negative, which counts as 0."""
    return F.sqrt(F.greatest(units.cast("double"), F.lit(0.0)))


def flag_unusual_sales(tables: RetailTables, weeks: int = SEASON_WEEKS, min_score: float = MIN_SCORE) -> DataFrame:
    """Products and days whose units were far from normal for the product, weekday and season.

    Normal is the median of the product's units on the same weekday of the
    ``weeks`` weeks before, scaled by how busy the whole shop was compared with
    those days; so a festival makes no product unusual by itself. A day without
    a sale counts as 0 units, from a product's first sale to the shop's last.
    ``score`` is the distance from normal in standard deviations of the counts'
    square roots, taken from the earlier days but never less than chance gives. Days
    with fewer than four earlier weeks are not judged.
    """
    heads = tables.receipts.where("sale_time is not null").select("sale_id", F.to_date("sale_time").alias("sale_date"))
    daily = tables.sale_items.where("product_id is not null").join(heads, "sale_id") \
        .groupBy("product_id", "sale_date").agg(F.sum(F.col("quantity").cast("bigint")).alias("units")) \
        .join(tables.products.select("product_id"), "product_id", "left_semi")
    # One row per calendar day.
    shop = daily.groupBy("sale_date").agg(F.sum("units").alias("shop_units"))
    last = shop.agg(F.max("sale_date")).first()[0]
    calendar = daily.groupBy("product_id").agg(F.min("sale_date").alias("since")) \
        .select("product_id", F.explode(F.sequence("since", F.lit(last).cast("date"))).alias("sale_date"))
    days = calendar.join(daily, ["product_id", "sale_date"], "left").join(shop, "sale_date", "left") \
        .select("product_id", "sale_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("units", "shop_units")])
    # A product has one row per week here.
    before = Window.partitionBy("product_id", F.weekday("sale_date")).orderBy("sale_date").rowsBetween(-weeks, -1)
    known = days.withColumn("past", F.collect_list("units").over(before)) \
        .withColumn("shop_past", F.collect_list("shop_units").over(before)).where(F.size("past") >= MIN_WEEKS)
    busy = F.coalesce(F.try_divide(F.col("shop_units"), _median(F.col("shop_past"))), F.lit(1.0))
    usual = known.withColumn("median", _median(F.col("past"))).withColumn("busy", busy)
    # Square roots of counts vary about equally, 0.5 by chance alone, however large the counts are.
    spread = MAD_TO_DEVIATION * _median(F.transform("past", lambda x: F.abs(_root(x) - _root(F.col("median")))))
    scored = usual.withColumn("expected", F.col("median") * F.col("busy")).withColumn(
        "score", (_root(F.col("units")) - _root(F.col("expected"))) / F.greatest(spread, F.lit(0.5)))
    return scored.where(F.abs("score") >= min_score).join(tables.products.select("product_id", "name_en"), "product_id") \
        .select("product_id", "name_en", "sale_date", "units", F.round("expected", 2).alias("expected_units"),
                F.round("score", 2).alias("score"))
