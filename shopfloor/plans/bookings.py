"""Booking POS orders as sales: new receipts and lines that follow the stored ones.

The sales tables live in a store that grows by whole batches. Beside them it
keeps which order became which receipt, so an order that comes again, in the
same batch or years later, is never booked twice. A batch costs in proportion
to its own orders; of the stored tables only keys are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.keys import with_serial_ids
from shopfloor.plans.maintenance import line_totals
from shopfloor.session import store_once
from shopfloor.sources.batches import BatchStore
from shopfloor.sources.tables import SCHEMAS, RetailTables, with_defaults
from shopfloor.streaming.pos_feed import classify

MONEY = T.DecimalType(18, 2)
SALES_SCHEMAS = {
    "receipts": T.StructType([*SCHEMAS["receipts"].fields[:2], T.StructField("total_amount", MONEY)]),
    "sale_items": SCHEMAS["sale_items"],
    # Which receipt each booked order became.
    "order_keys": T.StructType([T.StructField("order_id", T.LongType()), T.StructField("sale_id", T.LongType())]),
    # Orders and lines that were not booked; an order as a whole has no line number.
    "quarantine": T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("line_number", T.IntegerType()),
        T.StructField("line_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("reject_reason", T.StringType())]),
}


def open_sales(store: BatchStore, tables: RetailTables) -> None:
    """Put the existing receipts and lines into a store that is still empty."""
    if not store.commits():
        store.add({"receipts": tables.receipts, "sale_items": tables.sale_items})


def checked_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The lines of ``orders`` with their place from 0 and, if they cannot be booked, a ``reject_reason``.

    A line needs a quantity and a price. It may lack a product, but one that it
    names must exist.
    """
    lines = orders.select("order_id", "sale_id", F.posexplode("lines").alias("line_number", "line")) \
        .select("order_id", "sale_id", "line_number", "line.*")
    keys = products.where("product_id is not null").select(F.col("product_id").alias("known")).distinct()
    named, unnamed = lines.where("product_id is not null"), lines.where("product_id is null")
    checked = named.join(keys, F.col("product_id") == F.col("known"), "left") \
        .unionByName(unnamed.withColumn("known", F.lit(None).cast("bigint")))
    reason = F.when(F.col("qty").isNull(), "no_quantity").when(F.col("price_unit").isNull(), "no_price") \
        .when(F.col("product_id").isNotNull() & F.col("known").isNull(), "unknown_product")
    return checked.withColumn("reject_reason", reason).drop("known")


def new_sales(orders: DataFrame, store: BatchStore, products: DataFrame) -> dict[str, DataFrame]:
    """The rows that the store's tables gain from the paid orders that are not booked yet; nothing is added here.

    Orders become receipts in the order of their ids, numbered on from the
    highest sale_id that any stored receipt or line has, so that no old line
    falls to a new receipt. A receipt's total is the sum of its booked lines.
    Orders that are not paid or have no valid time, and lines that cannot be
    booked, go to the quarantine once, with the reason.
    """
    judged = classify(orders)
    booked = store.read("order_keys")
    fresh = judged.where("reject_reason is null").select("order_id", "sale_time", "lines").dropDuplicates(["order_id"]) \
        .join(booked, "order_id", "left_anti")
    receipts, items = store.read("receipts"), store.read("sale_items")
    last_line_sale, last_item = items.agg(F.max("sale_id"), F.max("item_id")).first()
    last_receipt = receipts.agg(F.max("sale_id")).first()[0]
    top = max((key for key in (last_receipt, last_line_sale) if key is not None), default=0)
    numbered = store_once(with_serial_ids(fresh, ["order_id"], "sale_id", start=top + 1), "booked-orders")
    lines = store_once(checked_lines(numbered, products), "booked-lines")
    new_items = store_once(with_serial_ids(
        lines.where("reject_reason is null").select(
            "sale_id", "line_number", "product_id", F.col("qty").alias("quantity"), F.col("price_unit").alias("sold_price")),
        ["sale_id", "line_number"], "item_id", start=(last_item or 0) + 1), "booked-items")

    heads = with_defaults(numbered.select("sale_id", "sale_time"), "receipts")
    new_receipts = heads.join(line_totals(new_items), "sale_id", "left").select(
        "sale_id", "sale_time", F.coalesce("line_total", "total_amount").alias("total_amount"))
    no_line = [F.lit(None).cast(kind).alias(name) for name, kind in (("line_number", "int"), ("line_id", "long"), ("product_id", "long"))]
    refused = judged.where("reject_reason is not null").select("order_id", *no_line, "reject_reason").distinct() \
        .join(store.read("quarantine").where("line_number is null").select("order_id", "reject_reason"),
              ["order_id", "reject_reason"], "left_anti")
    quarantine = store_once(lines.where("reject_reason is not null").select(*SALES_SCHEMAS["quarantine"].names)
                            .unionByName(refused), "booking-quarantine")
    return {"receipts": new_receipts, "sale_items": new_items, "order_keys": numbered.select("order_id", "sale_id"), "quarantine": quarantine}


def book_orders(orders: DataFrame, store: BatchStore, products: DataFrame) -> int:
    """Add the paid orders that are not booked yet to the store (see ``new_sales``); returns their number."""
    rows = new_sales(orders, store, products)
    count = rows["order_keys"].count()
    if count or not rows["quarantine"].isEmpty():
        store.add(rows)
    return count
