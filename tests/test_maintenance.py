"""Loading, totals, constraint checks, cascades, POS nesting and catalog sync."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.operators.keys import with_serial_ids
from shopfloor.plans import maintenance
from shopfloor.plans.base import ReportBase
from shopfloor.plans.summaries import takings_growth_30d
from shopfloor.sources.tables import SCHEMAS, RetailTables, read_retail_tables
from tests.fixtures import make_tables, shop_rows, write_tables


def faulty_tables(spark):
    # The hand-built shop plus made-up faults: a repeated line, a line of a
    # missing receipt, a line of an unknown product, a duplicate product id
    # and an over-long unit.
    p, h, l_ = shop_rows()
    p = p + [(6, "Loose Rice Again", None, None, Decimal("41.00"), "kilogram-sack-extra-large", 1)]
    l_ = l_ + [l_[0], (200, 77, 3, 1, Decimal("84.00")), (201, 1, 99, 2, Decimal("5.00")),
               (202, None, 3, 1, Decimal("84.00"))]
    return make_tables(spark, p, h, l_)


def test_load_is_keyed_quarantined_and_idempotent(spark, tmp_path):
    t = faulty_tables(spark)
    receipts, items, quarantine = maintenance.load_sales_history(t.receipts, t.sale_items, t.products)
    reasons = {r.item_id: r.reject_reason for r in quarantine.collect()}
    assert reasons == {200: "sale_fk_missing", 201: "product_fk_missing"}
    loaded = items.collect()
    assert len(loaded) == len({r.item_id for r in loaded})
    assert 202 in {r.item_id for r in loaded}
    totals = {r.sale_id: r.total_amount for r in receipts.collect()}
    assert totals[1] == Decimal("332.00")
    folder = write_tables(t, str(tmp_path / "raw"))
    first = sorted(jobs.load_sales_history(spark, folder, output=str(tmp_path / "out")).collect())
    second = sorted(jobs.load_sales_history(spark, folder, output=str(tmp_path / "out")).collect())
    assert first == second


def test_load_reads_and_joins_the_lines_once(spark, workdir):
    t = read_retail_tables(spark, write_tables(make_tables(spark), workdir))
    _, items, _ = maintenance.load_sales_history(t.receipts, t.sale_items, t.products)
    plan = items._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[item_id", plan)) == 1
    # The ids are not gathered in hash tables, which would hold all lines of a task.
    assert "WindowGroupLimit" in plan and "keys=[item_id" not in plan


def test_load_takes_null_keys_for_no_key(spark):
    # Line 2 and 3 lack a key, and their item_id is that of a receipt and of a product; line 1 comes three times.
    lines = [(1, 1, 1, 2, Decimal("5.00"))] * 3 + [
        (2, None, 1, 1, Decimal("5.00")), (3, 1, None, 1, Decimal("5.00")), (4, None, None, 1, Decimal("5.00")),
        (5, None, 99, 1, Decimal("5.00")), (6, 77, None, 1, Decimal("5.00")), (7, 77, 99, 1, Decimal("5.00")),
        (None, 1, 1, 1, Decimal("5.00")), (None, 1, 1, 1, Decimal("5.00"))]
    t = make_tables(spark, lines=lines)
    receipts, items, quarantine = maintenance.load_sales_history(
        t.receipts.unionByName(t.receipts.where("sale_id = 2")), t.sale_items, t.products.unionByName(t.products))
    assert sorted((tuple(r) for r in items.collect()), key=str) == sorted(
        {x for x in lines if x[0] not in (5, 6, 7)}, key=str)
    assert {r.item_id: r.reject_reason for r in quarantine.collect()} == {
        5: "product_fk_missing", 6: "sale_fk_missing", 7: "sale_fk_missing"}
    totals = sorted((r.sale_id, r.total_amount) for r in receipts.where("sale_id < 3").collect())
    assert totals == [(1, Decimal("20.00")), (2, Decimal("0.00")), (2, Decimal("0.00"))]


def test_rollup_counts_repeats_and_zero_for_empty(spark):
    p, h, l_ = shop_rows()
    h = h + [(50, dt.datetime(2025, 11, 1, 10, 0), Decimal("9.99"))]
    l_ = l_ + [l_[0]]
    t = make_tables(spark, p, h, l_)
    totals = {r.sale_id: r.total_amount for r in
              maintenance.rollup_sale_totals(t.receipts, t.sale_items).collect()}
    assert totals[1] == Decimal("512.00") and totals[50] == Decimal("0.00")


def test_reconcile_ignores_repeated_copies(spark):
    p, h, l_ = shop_rows()
    h = [(s, w, tot if s != 2 else Decimal("1.00")) for s, w, tot in h] + [(60, None, None)]
    l_ = l_ + [l_[0]]
    t = make_tables(spark, p, h, l_)
    rows = {r.sale_id: r for r in maintenance.reconcile_receipt_totals(t.receipts, t.sale_items).collect()}
    assert set(rows) == {2, 60}
    assert rows[2].difference == Decimal("-104.00")
    assert rows[60].difference is None and rows[60].line_total == Decimal("0.00")


def test_constraint_report_counts_every_rule(spark):
    rows = {(r.table_name, r.rule): r.violations for r in
            maintenance.check_constraints(faulty_tables(spark)).collect()}
    assert len(rows) == 16
    assert rows[("products", "pk_duplicate")] == 2
    assert rows[("products", "unit_too_long")] == 1
    assert rows[("sale_items", "pk_duplicate")] == 2
    assert rows[("sale_items", "sale_fk_missing")] == 1
    assert rows[("sale_items", "product_fk_missing")] == 1
    assert rows[("receipts", "pk_null")] == 0


def test_constraint_report_counts_totals_out_of_range(spark, workdir):
    tables = make_tables(spark)
    wide = tables.receipts.withColumn("total_amount", F.when(F.col("sale_id") == 2, F.lit(250_000_000)).otherwise(
        F.col("total_amount")).cast("decimal(18,2)"))
    folder = write_tables(RetailTables(tables.products, wide, tables.sale_items), workdir)
    rows = {r.rule: r.violations for r in jobs.check_retail_constraints(spark, folder).where("table_name = 'receipts'").collect()}
    assert rows == {"pk_null": 0, "pk_duplicate": 0, "total_out_of_range": 1}


def test_cascade_keeps_orphans_and_timeless(spark):
    p, h, l_ = shop_rows()
    h = h + [(70, None, Decimal("1.00"))]
    l_ = l_ + [(300, 70, 3, 1, Decimal("84.00")), (301, None, 3, 1, Decimal("84.00"))]
    t = make_tables(spark, p, h, l_)
    receipts, items = maintenance.delete_receipts(
        t.receipts, t.sale_items, F.col("sale_time") < F.lit(dt.datetime(2025, 11, 1)))
    assert {r.sale_id for r in receipts.collect()} == {3, 4, 5, 6, 7, 70}
    kept = {r.item_id for r in items.collect()}
    assert 300 in kept and 301 in kept and 1 not in kept and 3 not in kept


def test_pos_orders_nest_lines_in_order(spark):
    t = make_tables(spark)
    orders = {r.order_id: r for r in maintenance.assemble_pos_orders(t.receipts, t.sale_items).collect()}
    six = orders[6]
    assert six.date_order == "2025-11-25 23:59:59"
    assert [line.line_id for line in six.lines] == sorted(line.line_id for line in six.lines)
    assert six.amount_total == six.amount_paid == Decimal("256.00")
    assert six.amount_tax == Decimal("0.00") and six.state == "paid"


def test_pos_orders_shuffle_plain_lines(spark):
    t = make_tables(spark)
    plan = maintenance.assemble_pos_orders(t.receipts, t.sale_items)._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first: lines are collected after they are shuffled.
    assert plan.index("partial_collect_list") < plan.index("Exchange hashpartitioning(sale_id")
    assert plan.count("Exchange") == 2


def test_pos_orders_keep_copies_and_missing_values(spark):
    price = Decimal("5.00")
    lines = [(9, 1, 1, 2, price), (9, 1, 1, 2, price), (8, 1, None, None, price), (None, 1, 1, 1, price),
             (7, 2, 1, None, price), (6, None, 1, 1, price), (5, 77, 1, 1, price)]
    t = make_tables(spark, heads=[(1, None, None), (2, dt.datetime(2025, 11, 1), None), (2, None, None), (3, None, None)], lines=lines)
    orders = maintenance.assemble_pos_orders(t.receipts, t.sale_items).collect()
    assert sorted((r.order_id, r.date_order, r.amount_total) for r in orders if r.date_order) == [(2, "2025-11-01 00:00:00", None)]
    assert sorted(r.order_id for r in orders) == [1, 2, 2]
    one = next(r for r in orders if r.order_id == 1)
    ten = Decimal("10.00")
    assert one.amount_total == Decimal("25.00")
    assert [tuple(line) for line in one.lines] == [
        (None, 1, 1, price, price, price), (8, None, None, price, None, None), (9, 1, 2, price, ten, ten), (9, 1, 2, price, ten, ten)]


def test_catalog_sync_creates_missing_only_once(spark):
    cats = spark.createDataFrame([(1, "Dairy"), (2, "Bakery"), (5, "Dairy")],
                                 SCHEMAS["pos_categories"])
    prods = spark.createDataFrame([(10, "Milk", None, 1, Decimal("50.00"), True)],
                                  SCHEMAS["pos_products"])
    feed = spark.createDataFrame([
        (1, "Milk", "Doodh", "Dairy", Decimal("55.00")),
        (2, "Tea", None, "Beverages", Decimal("120.00")),
        (3, "milk", None, "Dairy", Decimal("51.00")),
        (4, "Tea", None, "Grocery", Decimal("99.00")),
        (5, "Jam", None, None, None),
    ], SCHEMAS["catalog_feed"])
    new_cats, new_prods = maintenance.sync_pos_catalog(feed, cats, prods)
    assert sorted((r.id, r.name) for r in new_cats.collect()) == \
        [(1, "Dairy"), (2, "Bakery"), (5, "Dairy"), (6, "Beverages"), (7, "Grocery")]
    made = {r.name: r for r in new_prods.collect()}
    assert made["Milk"].id == 10 and made["Milk"].list_price == Decimal("50.00")
    assert (made["Tea"].id, made["Tea"].pos_categ_id, made["Tea"].list_price) == (11, 6, Decimal("120.00"))
    assert (made["milk"].id, made["milk"].pos_categ_id) == (12, 1)
    assert (made["Jam"].id, made["Jam"].pos_categ_id) == (13, None)
    again_cats, again_prods = maintenance.sync_pos_catalog(feed, new_cats, new_prods)
    assert again_cats.count() == new_cats.count() and again_prods.count() == new_prods.count()


def test_serial_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 % 1000 AS k")
    ids = with_serial_ids(df, ["k"], "n", start=5, partitions=7).collect()
    assert sorted((r.k, r.n) for r in ids) == [(k, k + 5) for k in range(1000)]


def test_rollups_keep_null_groups(spark):
    p, h, l_ = shop_rows()
    l_ = l_ + [(400, None, None, 2, Decimal("1.00"))]
    t = make_tables(spark, p, h, l_)
    rows = maintenance.daily_product_rollup(t.receipts, t.sale_items).collect()
    nulls = [r for r in rows if r.sale_date is None]
    assert len(nulls) == 1 and nulls[0].product_id is None and nulls[0].units == 2
    assert sum(r.line_count for r in rows) == len(l_)


def test_price_lines_drop_unknown_and_unpriced(spark):
    p, h, l_ = shop_rows()
    p = [x if x[0] != 6 else x[:4] + (None,) + x[5:] for x in p]
    l_ = l_ + [(500, 1, 99, 1, Decimal("1.00")), (501, 1, None, 1, Decimal("1.00"))]
    t = RetailTables(*make_tables(spark, p, h, l_).__dict__.values())
    priced = maintenance.price_sale_lines(t.sale_items, t.products).collect()
    ids = {r.item_id for r in priced}
    assert 500 not in ids and 501 not in ids
    assert all(r.product_id != 6 for r in priced)


def test_serial_ids_stay_unique_at_size(spark):
    names = spark.range(0, 600_000, 1, 16).withColumnRenamed("id", "k").repartition(64)
    ids = with_serial_ids(names, ["k"], "n", partitions=64)
    assert ids.where("n = k").count() == 600_000


def test_questions_refuse_more_history_than_their_base_holds(spark):
    base = ReportBase(dt.date(2025, 11, 26), dt.date(2025, 11, 26), spark.range(0), spark.range(0))
    with pytest.raises(ValueError, match="120 days"):
        takings_growth_30d(base, days=60)
