"""Laws that hold between questions, across settings, and in every plan."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor.operators.keys import assign_serial_ids
from shopfloor.plans import questions, stock
from shopfloor.plans.base import ReportBase
from shopfloor.plans.catalog import QUESTIONS
from shopfloor.sources.tables import SCHEMAS, read_retail_tables, with_defaults
from tests.conftest import data_dir
from tests.fixtures import REPORT_DATE, make_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


@pytest.fixture(scope="module")
def base(spark):
    return ReportBase.from_tables(read_retail_tables(spark, data_dir("sf0.01")), REPORT_DATE)


def value(df, col):
    return df.first()[col]


def test_growth_follows_takings(base):
    from shopfloor.plans import summaries, trends
    growth = summaries.takings_growth_30d(base).first()
    cmp = trends.takings_30d_comparison(base).first()
    assert cmp.higher == (growth.cur_takings > growth.prev_takings)
    expected = ((growth.cur_takings - growth.prev_takings) * 100 / growth.prev_takings)
    assert abs(growth.growth_pct - expected) <= Decimal("0.05")


def test_trend_agrees_with_week_over_week(base):
    from shopfloor.plans import trends
    verdict = value(trends.eggs_week_over_week(base), "verdict")
    direction = value(trends.eggs_trend_direction(base), "direction")
    assert {"improved": "trending up", "declined": "trending down",
            "no change": "stable"}[verdict] == direction


def test_results_do_not_depend_on_partitions_or_time_zone(spark):
    location = data_dir("sf0.01")
    keys = ["top_sellers", "eggs_peak_hour", "average_weekly_takings", "biggest_drop_product",
            "today_summary", "peak_takings_hour"]
    baseline = {k: sorted(getattr(questions, k)(spark, location).collect()) for k in keys}
    saved = (spark.conf.get("spark.sql.shuffle.partitions"),
             spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for k in keys:
            assert sorted(getattr(questions, k)(spark, location).collect()) == baseline[k], k
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved[0])
        spark.conf.set("spark.sql.session.timeZone", saved[1])


def test_no_python_in_question_plans(base):
    for q in QUESTIONS:
        plan = q.compute(base)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), q.key


def test_defaults_fill_only_omitted_columns(spark):
    now = dt.datetime(2025, 11, 26, 10, 30)
    rows = spark.createDataFrame([(1, None), (2, Decimal("5.00"))], "sale_id bigint, total_amount decimal(10,2)")
    got = {r.sale_id: r for r in with_defaults(rows, "receipts", now).collect()}
    assert got[1].total_amount is None and got[2].total_amount == Decimal("5.00")
    assert got[1].sale_time == now
    products = spark.createDataFrame([(7, "Tea")], "product_id bigint, name_en string")
    row = with_defaults(products, "products").first()
    assert row.current_stock == 0 and row.current_price is None
    got_types = [(f.name, f.dataType) for f in with_defaults(products, "products").schema.fields]
    assert got_types == [(f.name, f.dataType) for f in SCHEMAS["products"].fields]


def test_new_keys_follow_existing(spark):
    existing = spark.createDataFrame([(5,), (9,)], "id bigint")
    new = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, position bigint")
    got = sorted((r.position, r.id) for r in assign_serial_ids(new, existing, "id", ["position"]).collect())
    assert got == [(1, 10), (2, 11), (3, 12)]


def test_unsold_products_can_be_listed(spark):
    t = make_tables(spark)
    b = ReportBase.from_tables(t, dt.date(2026, 3, 1))
    assert stock.eggs_restock_alert(b).collect() == []
    rows = stock.eggs_restock_alert(b, products=t.products).collect()
    assert [(r.product_id, r.units_30d, r.alert) for r in rows] == [(3, 0, "No (No recent sales)")]
    flags = stock.bread_reorder_flag(b, products=t.products).collect()
    assert [(r.product_id, r.reorder) for r in flags] == [(5, False)]


def test_time_bound_and_columns_reach_the_scan(spark):
    df = questions.eggs_revenue_yesterday(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    receipts_scan = [line for line in plan.splitlines() if "receipts.parquet" in line][0]
    assert "GreaterThanOrEqual(sale_" in receipts_scan.split("PushedFilters:")[-1]
    items_schema = [line for line in plan.splitlines() if "sale_items.parquet" in line][0]
    assert "item_id" not in items_schema.split("ReadSchema:")[-1]


def test_top_k_runs_as_a_per_task_limit(spark):
    df = questions.top_sellers(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
