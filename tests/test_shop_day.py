"""Closing a day, live stock, unusual sales, matched items and query patterns, with values worked out by hand.

All orders, names and queries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor import jobs
from shopfloor.plans import audit, changes, closing, matching
from shopfloor.sources.batches import BatchStore
from shopfloor.sources.tables import SCHEMAS, write_retail_tables
from tests.fixtures import PRODUCTS, REPORT_DATE, make_tables, write_tables
from tests.test_bookings import deliver, order

ORDERS = [
    order(10, [(3, 4, "90.00"), (6, 2, "40.00")], "2025-11-26 23:59:59"),
    order(10, [(3, 4, "90.00"), (6, 2, "40.00")], "2025-11-26 23:59:59"),
    order(11, [(3, 60, "90.00"), (None, 5, "1.00"), (99, 1, "1.00")], "2025-11-20 10:00:00"),
    order(12, [(3, 1, "90.00")], "2025-11-27 00:00:00"),
    order(13, [(3, 1, "90.00")], "2025-11-27 00:00:00", state="draft"),
    order(14, [(3, 1, "90.00")], "yesterday"),
]


@pytest.fixture()
def shop(spark, workdir):
    folder = write_tables(make_tables(spark), workdir)
    deliver(spark, folder, ORDERS)
    return folder


def test_closing_changes_sales_stock_and_report_once(spark, shop, tmp_path):
    out = str(tmp_path / "shop")
    store = BatchStore(spark, out, closing.SHOP_SCHEMAS)
    answers = jobs.close_shop_day(spark, shop, REPORT_DATE, out).collect()
    assert len(answers) == 49 and {r.as_of for r in answers} == {REPORT_DATE}

    def stock():
        return {r.product_id: r.current_stock for r in store.latest("products").collect()}

    assert stock() == {1: 18, 2: 42, 3: 0, 4: 12, 5: 25, 6: None}
    assert store.read("receipts").count() == 7 + 2
    assert {(r.order_id, r.reject_reason) for r in store.read("quarantine").collect()} == {(11, "unknown_product"), (14, "bad_date_order")}
    # The report is the one of the tables as they are now.
    changed = str(tmp_path / "changed")
    write_retail_tables(closing.stored_shop(store), changed)
    assert jobs.build_daily_report(spark, changed, REPORT_DATE).select("as_of", "position", "question_key", "answer").collect() == answers
    # Again: the same answers, and nothing is booked or taken off twice.
    assert jobs.close_shop_day(spark, shop, REPORT_DATE, out).collect() == answers
    assert stock()[3] == 0 and store.read("receipts").count() == 9 and store.read("quarantine").count() == 2
    # The next day takes the order that waited.
    jobs.close_shop_day(spark, shop, "2025-11-27", out)
    assert stock()[3] == -1 and store.read("receipts").count() == 10


def test_failed_report_changes_nothing(spark, shop, tmp_path, monkeypatch):
    out = str(tmp_path / "shop")

    def broken(*args):
        raise RuntimeError("no report")

    monkeypatch.setattr(closing, "build_report", broken)
    with pytest.raises(RuntimeError, match="no report"):
        jobs.close_shop_day(spark, shop, REPORT_DATE, out)
    store = BatchStore(spark, out, closing.SHOP_SCHEMAS)
    assert store.read("receipts").count() == 7 and store.latest("products") is None and store.read("order_keys").isEmpty()


def test_revenue_change_is_explained_in_full(spark):
    rows = {r.product_id: tuple(r)[1:] for r in changes.explain_revenue_change(make_tables(spark), REPORT_DATE).collect()}
    # Eggs: 2 units for 180 before, 6 for 540 now. Bread: 4 for 152, then 2 for 76. Milk sold only now.
    assert rows[3] == (2, 6, Decimal("180.00"), Decimal("540.00"), Decimal("360.00"), Decimal("0.00"))
    assert rows[5] == (4, 2, Decimal("152.00"), Decimal("76.00"), Decimal("-76.00"), Decimal("0.00"))
    assert rows[2][:2] == (0, 6) and rows[2][4:] == (Decimal("210.00"), Decimal("0.00"))


def test_unusual_days(spark):
    start = dt.datetime(2025, 6, 2, 10)
    heads, lines = [], []
    for day in range(84):
        when, festival = start + dt.timedelta(days=day), day == 80
        heads.append((day, when, None))
        for product in range(1, 6):
            units = 20 * (3 if festival else 1)
            if (product, day) == (2, 70):
                units = 90
            if (product, day) != (4, 75):
                lines.append((len(lines), day, product, units, Decimal("1.00")))
    found = changes.flag_unusual_sales(make_tables(spark, None, heads, lines)).collect()
    # One day far above normal and one without a sale; the festival raised all products alike.
    assert {(r.product_id, r.sale_date, r.units) for r in found} == {
        (2, (start + dt.timedelta(days=70)).date(), 90), (4, (start + dt.timedelta(days=75)).date(), 0)}
    assert changes.flag_unusual_sales(make_tables(spark, None, None, [])).collect() == []


def test_items_named_loosely(spark):
    names = ["EGGS, brown hen hen", "Brown Hen Egs", "Amul butter", "Drill", "!?", "Loose Rice"]
    items = spark.createDataFrame([(1, i, name) for i, name in enumerate(names)], "request_id long, item_index int, name string")
    products = spark.createDataFrame([*PRODUCTS, (9, "loose  RICE", None, None, None, None, None)], SCHEMAS["products"])
    rows = {r.name: (r.product_id, r.similarity) for r in matching.match_order_items(items, products).collect()}
    assert rows["EGGS, brown hen hen"] == (3, 1.0) and rows["Loose Rice"] == (6, 1.0)
    # 14 trigrams against 15; "egs" shares "  e" and " eg" with "eggs", and "gs ".
    assert rows["Brown Hen Egs"] == (3, 13 / 16)
    assert rows["Amul butter"][0] == 4 and rows["Drill"] == rows["!?"] == (None, None)


@pytest.mark.parametrize("query, pattern", [
    ("SELECT  *\n FROM t1 WHERE a = 'it''s 5' AND b>=10.50 ;; ", "select * from t1 where a = ? and b>=?"),
    ("select '' , 'open ''end", "select ? , ?"), ("x2 2x _3 .5. ... 7,8 9", "x2 2x _3 ? ... ?,? ?"), (" ; ", "; ".strip(" ;"))])
def test_query_patterns(spark, query, pattern):
    assert spark.createDataFrame([(query,)], "q string").select(audit.query_pattern("q")).first()[0] == pattern


def test_long_quoted_text(spark):
    text = "'" + "a''" * 50_000 + "' LIMIT 5"
    assert spark.createDataFrame([(text,)], "q string").select(audit.query_pattern("q")).first()[0] == "? limit ?"
