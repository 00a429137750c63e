"""Sale-line and takings rollups, the shared base of the report questions.

Every report question reads sale lines summed by (date, hour, product) or
receipt takings summed by (date, hour). All report periods start at
midnight, so nothing is lost by summing to that grain first, and the rollups
are far smaller than the fact tables: one scan and one shuffle of the facts
serve all questions.

Lines keep two flags instead of being filtered, because the questions join
differently: most use lines whose receipt and product both exist, some skip
the product join, and some skip the receipt join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import MONEY

PRODUCT_ATTRIBUTES = ["product_id", "name_en", "category", "unit", "current_stock"]


def _day_start(day: dt.date) -> F.Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def receipts_between(receipts: DataFrame, since: dt.date | None,
                     until: dt.date | None) -> DataFrame:
    """Receipts with since 00:00 ≤ sale_time < (until + 1 day) 00:00.

    The bounds are literals on the stored column, so they reach the Parquet
    scan as pushed filters; on tables written sorted by time, whole row
    groups are skipped by their statistics.
    """
    if since is not None:
        receipts = receipts.where(F.col("sale_time") >= _day_start(since))
    if until is not None:
        receipts = receipts.where(
            F.col("sale_time") < _day_start(until + dt.timedelta(days=1)))
    return receipts


def line_facts(sale_items: DataFrame, receipts: DataFrame,
               since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Sale lines summed by (has_receipt, sale_date, sale_hour, product_id).

    Without bounds every line is kept: ``has_receipt`` says whether its
    sale_id matched a receipt, and unmatched lines carry a NULL date and
    hour. With bounds only lines of receipts in the range are kept.

    Lines with a NULL sale_id never match. They bypass the join instead of
    being shuffled to the single partition that all NULL keys hash to.
    """
    items = sale_items.select("sale_id", "product_id", "quantity", "sold_price")
    heads = receipts.select(
        F.col("sale_id").alias("receipt_id"),
        F.to_date("sale_time").alias("sale_date"),
        F.hour("sale_time").alias("sale_hour"),
    )
    if since is not None or until is not None:
        window = receipts_between(receipts, since, until).select(
            F.col("sale_id").alias("receipt_id"),
            F.to_date("sale_time").alias("sale_date"),
            F.hour("sale_time").alias("sale_hour"))
        joined = items.join(window, items.sale_id == window.receipt_id, "inner") \
            .withColumn("has_receipt", F.lit(True))
    else:
        keyed = items.where(F.col("sale_id").isNotNull()) \
            .join(heads, F.col("sale_id") == F.col("receipt_id"), "left") \
            .withColumn("has_receipt", F.col("receipt_id").isNotNull())
        unkeyed = items.where(F.col("sale_id").isNull()).select(
            "sale_id", "product_id", "quantity", "sold_price",
            F.lit(None).cast("bigint").alias("receipt_id"),
            F.lit(None).cast("date").alias("sale_date"),
            F.lit(None).cast("int").alias("sale_hour"),
            F.lit(False).alias("has_receipt"))
        joined = keyed.unionByName(unkeyed)
    return joined.groupBy("has_receipt", "sale_date", "sale_hour", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("quantity") * F.col("sold_price")).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def product_line_facts(sale_items: DataFrame) -> DataFrame:
    """Sale lines summed by product_id alone, without consulting receipts.

    Enough for questions that join lines to products only; the receipt flag,
    date and hour are NULL. Skipping the receipts join saves a shuffle of
    every sale line.
    """
    return sale_items.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("quantity") * F.col("sold_price")).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    ).select(F.lit(None).cast("boolean").alias("has_receipt"),
             F.lit(None).cast("date").alias("sale_date"),
             F.lit(None).cast("int").alias("sale_hour"),
             "product_id", "units", "revenue", "line_count")


def with_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product attributes; ``known_product`` marks a matched product_id.

    Both sides are small after the rollup: the product dimension, and facts
    at (date, hour, product) grain. Adaptive execution broadcasts whichever
    side its measured size allows and sort-merges otherwise.
    """
    dim = products.select(
        F.col("product_id").alias("dim_product_id"),
        *[c for c in PRODUCT_ATTRIBUTES if c != "product_id"])
    return facts.join(dim, facts.product_id == dim.dim_product_id, "left") \
        .withColumn("known_product", F.col("dim_product_id").isNotNull()) \
        .drop("dim_product_id")


def takings_facts(receipts: DataFrame, since: dt.date | None = None,
                  until: dt.date | None = None) -> DataFrame:
    """Receipt takings by (sale_date, sale_hour).

    ``takings`` sums the non-NULL totals (NULL when all are NULL),
    ``receipt_count`` counts receipts and ``total_count`` non-NULL totals.
    """
    return receipts_between(receipts, since, until).groupBy(
        F.to_date("sale_time").alias("sale_date"),
        F.hour("sale_time").alias("sale_hour"),
    ).agg(
        F.sum("total_amount").cast(MONEY).alias("takings"),
        F.count(F.lit(1)).alias("receipt_count"),
        F.count("total_amount").alias("total_count"),
    )
