"""A small shop built in the tests: six products and seven receipts with known answers.

The report date is 2025-11-26, a Wednesday. Every line sells at the
product's current price, and each receipt's stored total equals its lines.
The names and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shopfloor.sources.tables import SCHEMAS, RetailTables

REPORT_DATE = dt.date(2025, 11, 26)

PRODUCTS = [
    (1, "Mother Dairy Full Cream Can", None, "Dairy", Decimal("70.00"), "packet", 18),
    (2, "Amul Valley Milk", None, "Dairy", Decimal("35.00"), "packet", 42),
    (3, "Brown Hen Eggs", None, "Poultry", Decimal("90.00"), "tray", 64),
    (4, "Amul Herb Butter", None, "Dairy", Decimal("75.00"), "tub", 12),
    (5, "Harbour Oat Bread", None, "Bakery", Decimal("38.00"), "loaf", 25),
    (6, "Loose Rice", None, None, Decimal("40.00"), "kg", None),
]

# (sale_id, sale_time, [(product_id, quantity), ...])
RECEIPTS = [
    (1, dt.datetime(2025, 10, 15, 9, 0, 0), [(3, 2), (5, 4)]),
    (2, dt.datetime(2025, 10, 27, 0, 0, 0), [(2, 3)]),
    (3, dt.datetime(2025, 11, 15, 12, 0, 0), [(3, 1), (4, 2), (2, 1)]),
    (4, dt.datetime(2025, 11, 19, 0, 0, 0), [(3, 3)]),
    (5, dt.datetime(2025, 11, 23, 17, 0, 0), [(4, 3), (1, 2)]),
    (6, dt.datetime(2025, 11, 25, 23, 59, 59), [(3, 2), (5, 1), (5, 1)]),
    (7, dt.datetime(2025, 11, 26, 8, 0, 0), [(2, 2), (6, 1)]),
]


def shop_rows(products=PRODUCTS, receipts=RECEIPTS):
    price = {p[0]: p[4] for p in products}
    heads, lines = [], []
    item = 0
    for sale_id, when, sold in receipts:
        total = Decimal("0.00")
        for product_id, qty in sold:
            item += 1
            lines.append((item, sale_id, product_id, qty, price[product_id]))
            total += price[product_id] * qty
        heads.append((sale_id, when, total))
    return products, heads, lines


def make_tables(spark: SparkSession, products=None, heads=None, lines=None) -> RetailTables:
    p, h, l_ = shop_rows()
    return RetailTables(
        products=spark.createDataFrame(p if products is None else products, SCHEMAS["products"]),
        receipts=spark.createDataFrame(h if heads is None else heads, SCHEMAS["receipts"]),
        sale_items=spark.createDataFrame(l_ if lines is None else lines, SCHEMAS["sale_items"]),
    )


def write_tables(tables: RetailTables, folder: str) -> str:
    for name in ("products", "receipts", "sale_items"):
        getattr(tables, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
