"""Booking POS orders: keys, totals, rejects, reruns and interrupted batches. All orders are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor import jobs
from shopfloor.plans.bookings import SALES_SCHEMAS
from shopfloor.sources.batches import BatchStore
from shopfloor.sources.tables import SCHEMAS
from tests.fixtures import make_tables, write_tables


def order(order_id, lines, when="2025-12-01 10:00:00", state="paid"):
    lines = [(i, product, qty, None if price is None else Decimal(price), None, None) for i, (product, qty, price) in enumerate(lines)]
    return (order_id, "LIVE/1", 1, when, "Ref-1", lines, state, Decimal("999.00"), None, None, None)


ORDERS = [
    order(50, [(3, 2, "90.00"), (None, 1, "5.50")]),
    order(50, [(3, 2, "90.00"), (None, 1, "5.50")]),        # delivered again
    order(40, [(3, None, "90.00"), (3, 1, None), (99, 1, "7.00"), (5, 3, "38.00")], "2025-12-02 09:00:00"),
    order(60, []),
    order(70, [(3, 1, "90.00")], state="draft"),
    order(71, [(3, 1, "90.00")], "01/12/2025"),
    order(72, [(3, 1, "90.00")], "2025-02-30 10:00:00"),
]


@pytest.fixture()
def shop(spark, workdir):
    tables = make_tables(spark)
    # A line whose receipt is gone: new receipts must not take its number.
    extra = spark.createDataFrame([(30, 20, 3, 1, Decimal("90.00"))], SCHEMAS["sale_items"])
    folder = write_tables(type(tables)(tables.products, tables.receipts, tables.sale_items.union(extra)), workdir)
    deliver(spark, folder, ORDERS)
    return folder


def deliver(spark, folder, orders):
    spark.createDataFrame(orders, SCHEMAS["pos_orders"]).write.mode("overwrite").parquet(f"{folder}/pos_orders.parquet")


def test_new_receipts_follow_the_old_ones(spark, shop, tmp_path):
    out = str(tmp_path / "sales")
    rows = {r.sale_id: r for r in jobs.append_pos_sales(spark, shop, output=out).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 21, 22, 23]
    assert rows[1].total_amount == Decimal("332.00")
    assert [(rows[i].sale_time, rows[i].total_amount) for i in (21, 22, 23)] == [
        (dt.datetime(2025, 12, 2, 9), Decimal("114.00")), (dt.datetime(2025, 12, 1, 10), Decimal("185.50")),
        (dt.datetime(2025, 12, 1, 10), Decimal("0.00"))]
    store = BatchStore(spark, out, SALES_SCHEMAS)
    items = store.read("sale_items").collect()
    assert len({r.item_id for r in items}) == len(items) == 15 + 3
    assert {(r.item_id, r.sale_id, r.product_id, r.quantity) for r in items if r.item_id > 30} == \
        {(31, 21, 5, 3), (32, 22, 3, 2), (33, 22, None, 1)}
    assert {(r.order_id, r.line_number, r.reject_reason) for r in store.read("quarantine").collect()} == {
        (40, 0, "no_quantity"), (40, 1, "no_price"), (40, 2, "unknown_product"),
        (70, None, "not_paid"), (71, None, "bad_date_order"), (72, None, "bad_date_order")}


def test_rerun_adds_nothing_and_later_orders_follow(spark, shop, tmp_path):
    out = str(tmp_path / "sales")
    store = BatchStore(spark, out, SALES_SCHEMAS)
    first = sorted(jobs.append_pos_sales(spark, shop, output=out).collect())
    commits = store.commits()
    assert sorted(jobs.append_pos_sales(spark, shop, output=out).collect()) == first
    assert store.commits() == commits
    # The draft is paid now; an order with a lower number arrives late.
    deliver(spark, shop, [*ORDERS, order(70, [(3, 1, "90.00")]), order(10, [(5, 1, "38.00")])])
    rows = {r.sale_id: r.total_amount for r in jobs.append_pos_sales(spark, shop, output=out).collect()}
    assert len(rows) == len(first) + 2 and (rows[24], rows[25]) == (Decimal("38.00"), Decimal("90.00"))


def test_interrupted_batch_is_not_seen(spark, shop, tmp_path, monkeypatch):
    store = BatchStore(spark, str(tmp_path / "sales"), SALES_SCHEMAS)
    tables = make_tables(spark)
    store.add({"receipts": tables.receipts, "sale_items": tables.sale_items})
    broken = tables.sale_items.selectExpr("*", "raise_error('disk full') as x").drop("sold_price").withColumnRenamed("x", "sold_price")
    with pytest.raises(Exception, match="disk full"):
        store.add({"receipts": tables.receipts, "sale_items": broken})
    assert store.read("receipts").count() == 7 and store.read("quarantine").count() == 0
