"""Approximate statistics, product affinity and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.facts import receipts_between
from shopfloor.operators.forecast import weekly_median_forecast
from shopfloor.operators.itemsets import frequent_sets, min_support_count
from shopfloor.sources.tables import RetailTables

# Relative standard deviation of the distinct-count sketch; 1 % keeps every
# daily estimate well inside a 5 % error.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000
MIN_BASKET_SHARE = 0.002
FORECAST_HISTORY_DAYS = 90


def daily_distinct_products(tables: RetailTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products per sale date (HyperLogLog++)."""
    items = tables.sale_items.where(F.col("product_id").isNotNull()).select("sale_id", "product_id")
    heads = tables.receipts.where(F.col("sale_time").isNotNull()) \
        .select("sale_id", F.to_date("sale_time").alias("sale_date"))
    return items.join(heads, "sale_id").groupBy("sale_date").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products"))


def monthly_receipt_quantiles(tables: RetailTables,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of receipt totals per calendar month."""
    rows = tables.receipts.where(F.col("sale_time").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy(F.trunc(F.to_date("sale_time"), "month").alias("month")).agg(
        q.alias("q"), F.count(F.lit(1)).alias("receipt_count")).select(
        "month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "receipt_count")


def product_baskets(tables: RetailTables) -> DataFrame:
    """One row per receipt id of sale_items: its distinct known products."""
    known = tables.products.select("product_id").distinct()
    lines = tables.sale_items.where(F.col("sale_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("sale_id", "product_id").join(known, "product_id", "left_semi")
    return lines.groupBy("sale_id").agg(F.collect_set("product_id").alias("items"))


def frequent_product_sets(tables: RetailTables, min_receipts: int | None = None,
                          share: float = MIN_BASKET_SHARE) -> DataFrame:
    """Sets of 2 or 3 products bought together on at least ``min_receipts`` receipts.

    By default the threshold is ``share`` of the non-empty baskets, rounded up.
    """
    baskets = product_baskets(tables).checkpoint()
    total = baskets.count()
    threshold = min_receipts if min_receipts is not None else min_support_count(total, share)
    return frequent_sets(baskets, threshold, total)


def demand_forecast(tables: RetailTables, report_date: dt.date) -> DataFrame:
    """Units forecast for the 7 days after the report date, per recently sold product."""
    since = report_date - dt.timedelta(days=FORECAST_HISTORY_DAYS - 1)
    heads = receipts_between(tables.receipts, since, report_date) \
        .select("sale_id", F.to_date("sale_time").alias("sale_date"))
    # Lines are summed before products are looked up, so a product on every tenth line meets that join as one row a day.
    daily = tables.sale_items.where("product_id is not null").select("sale_id", "product_id", "quantity").join(heads, "sale_id") \
        .groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units")) \
        .join(tables.products.select("product_id"), "product_id", "left_semi")
    return weekly_median_forecast(daily, report_date)
