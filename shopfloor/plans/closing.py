"""Closing the shop's day: sales, stock and report change together or not at all.

All tables live in one store that grows by whole batches (``sources.batches``).
The report is computed on the stored sales and the new ones before anything is
added; then one commit makes the new receipts, lines, stock and report visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.periods import AS_OF
from shopfloor.plans.bookings import SALES_SCHEMAS, new_sales, open_sales
from shopfloor.plans.report import ANSWER_COLUMNS, build_report
from shopfloor.session import scratch_location, store_once
from shopfloor.sources.batches import BatchStore
from shopfloor.sources.tables import SCHEMAS, STOCKED_PRODUCTS, RetailTables
from shopfloor.streaming.pos_feed import order_time

SHOP_SCHEMAS = {
    **SALES_SCHEMAS,
    # Each batch holds these two whole: the products with their stock, and the current report.
    "products": STOCKED_PRODUCTS,
    "report": T.StructType([
        T.StructField(AS_OF, T.DateType()), T.StructField("position", T.IntegerType()), T.StructField("question_key", T.StringType()),
        T.StructField("question", T.StringType()), T.StructField("answer", T.StringType())]),
}


def less_sold(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Products with the units of ``sale_items`` taken off their stock; an unknown stock stays unknown."""
    sold = sale_items.where("product_id is not null").groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    left = F.col("current_stock") - F.coalesce("_sold", F.lit(0))
    return products.join(sold, "product_id", "left").withColumn("current_stock", left.cast("bigint")).select(*products.columns)


def stored_shop(store: BatchStore) -> RetailTables:
    """The shop's tables after the last closed day."""
    return RetailTables(store.latest("products"), store.read("receipts"), store.read("sale_items"))


def close_day(tables: RetailTables, orders: DataFrame, store: BatchStore, report_date: dt.date) -> DataFrame:
    """Book the orders up to the end of ``report_date``, take them off the stock and store the day's report.

    A new store starts with ``tables``; later days go on from what the store
    holds. Orders of later days wait. Run again, the day books nothing twice.
    Returns the report's answers.
    """
    open_sales(store, tables)
    stock = store.latest("products")
    products = tables.products if stock is None else stock
    when = order_time(F.col("date_order"))
    due = orders.where(when.isNull() | (when < F.lit(report_date + dt.timedelta(days=1)).cast("timestamp_ntz")))
    rows = new_sales(due, store, products)
    rows["receipts"] = store_once(rows["receipts"], "closing-receipts")
    rows["products"] = store_once(less_sold(products, rows["sale_items"]), "closing-products")
    closed = RetailTables(rows["products"], store.read("receipts").unionByName(rows["receipts"]),
                          store.read("sale_items").unionByName(rows["sale_items"].select(*SCHEMAS["sale_items"].names)))
    rows["report"] = build_report(closed, scratch_location(store.spark, "closing-report"), report_date)
    store.add(rows)
    return store.latest("report").select(*ANSWER_COLUMNS)
