"""Statement, merged products, purchase list, assistant audit and custom questions, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor import jobs
from shopfloor.plans import adhoc, audit, merging, statements
from shopfloor.plans.custom import CustomQuestion, CustomQuestionError, answer_custom_questions
from shopfloor.sources.tables import SCHEMAS
from tests.fixtures import PRODUCTS, make_tables, shop_rows, write_tables

OCTOBER, NOVEMBER = dt.date(2025, 10, 1), dt.date(2025, 11, 1)


def test_statement_levels(spark):
    rows = {(r.level, r.month, r.category): (r.units, r.revenue, r.receipts) for r in
            statements.monthly_sales_statement(make_tables(spark)).collect()}
    assert len(rows) == 3 + 4 + 2 + 4 + 1
    # Receipt 7 holds milk and rice, whose category is NULL; receipt 3 holds eggs, butter and milk.
    assert rows["month_category", NOVEMBER, None] == (1, Decimal("40.00"), 1)
    assert rows["category", None, None] == (1, Decimal("40.00"), 1)
    assert rows["month_category", OCTOBER, "Dairy"] == (3, Decimal("105.00"), 1)
    assert rows["category", None, "Dairy"] == (13, Decimal("725.00"), 4)
    assert rows["month", NOVEMBER, None] == (19, Decimal("1276.00"), 5)
    assert rows["month", OCTOBER, None] == (9, Decimal("437.00"), 2)
    assert rows["total", None, None] == (28, Decimal("1713.00"), 7)


def test_statement_without_lines_is_empty(spark):
    assert statements.monthly_sales_statement(make_tables(spark, lines=[])).collect() == []


def test_statement_counts_a_receipt_with_two_headers_once_per_level(spark):
    # Made up for the test: receipt 1 was stored again a month later, and once more without a change.
    heads = [(1, dt.datetime(2025, 10, 5, 9), None), (1, dt.datetime(2025, 11, 5, 9), None), (1, dt.datetime(2025, 11, 5, 9), None)]
    products = [(i, f"Product {i}", None, category, None, None, None) for i, category in ((1, "Dairy"), (2, "Dairy"), (3, None))]
    lines = [(i, 1, i, 1, Decimal("2.00")) for i in (1, 2, 3)]
    rows = {tuple(r) for r in statements.monthly_sales_statement(make_tables(spark, products, heads, lines)).collect()}
    assert rows == {
        ("month_category", OCTOBER, "Dairy", 2, Decimal("4.00"), 1), ("month_category", OCTOBER, None, 1, Decimal("2.00"), 1),
        ("month_category", NOVEMBER, "Dairy", 4, Decimal("8.00"), 1), ("month_category", NOVEMBER, None, 2, Decimal("4.00"), 1),
        ("month", OCTOBER, None, 3, Decimal("6.00"), 1), ("month", NOVEMBER, None, 6, Decimal("12.00"), 1),
        ("category", None, "Dairy", 6, Decimal("12.00"), 1), ("category", None, None, 3, Decimal("6.00"), 1),
        ("total", None, None, 9, Decimal("18.00"), 1)}


def test_statement_sorts_lines_once_and_keeps_no_table_of_receipts(spark):
    plan = statements.monthly_sales_statement(make_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[sale_id" not in plan
    # One sort of the lines and one of the receipts serve both the marks and the join.
    assert plan.count("Sort [sale_id") == 2


def test_merging_loses_nothing(spark):
    copies = [(10, " brown hen EGGS ", None, "Dairy", Decimal("1.00"), "tray", 6), (11, "Brown Hen Eggs", None, None, None, "box", 5),
              (12, "loose rice", None, None, None, "kg", None), (13, "Nameless", None, None, None, None, None),
              (14, "nameless", None, None, None, None, 3), (15, "Brown  Hen Eggs", None, None, None, "tray", 1)]
    p, h, l_ = shop_rows(products=PRODUCTS + copies)
    l_ += [(100, 1, 10, 5, Decimal("1.00")), (100, 1, 10, 5, Decimal("1.00")), (101, 1, 99, 1, Decimal("1.00")), (102, 1, None, 1, Decimal("1.00"))]
    tables = make_tables(spark, p, h, l_)
    merged = merging.merged_products(tables.products)
    lines = merging.repoint_lines(tables.sale_items, merged)
    rows = {r.product_id: r for r in merging.merge_report(merged, lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 11, 13, 15]
    eggs = rows[3]
    assert (eggs.name_en, eggs.merged_ids, eggs.current_stock, eggs.line_count, eggs.units) == ("Brown Hen Eggs", [3, 10], 70, 6, 18)
    assert (rows[6].merged_ids, rows[6].current_stock) == ([6, 12], None)
    assert (rows[13].merged_ids, rows[13].current_stock, rows[13].units) == ([13, 14], 3, 0)
    assert merged.where("product_id = 3").first().current_price == Decimal("90.00")
    assert lines.count() == len(l_) and {r.product_id for r in lines.collect()} == {1, 2, 3, 4, 5, 6, 99, None}


def test_audit_of_steps(spark):
    steps = [
        (1, 1, "sql_db_list_tables", "", ""), (1, 2, "sql_db_query_checker", "SELECT 1", ""), (1, 2, "sql_db_query_checker", "SELECT 1", ""),
        (1, 5, "sql_db_query", "SELECT 1", "Error: no"), (1, 6, "sql_db_query", " \n drop table x", "[]"), (1, 6, "sql_db_query", " \n drop table x", "[]"),
        (2, 3, "sql_db_query", "updated_at", "error"), (2, 4, None, "DELETE", "Error"), (2, 7, "sql_db_query", "Delete", "Error"),
        (3, 1, "SQL_DB_QUERY", "DROP", "Error"),
    ]
    rows = {tuple(r) for r in audit.audit_requests(spark.createDataFrame(steps, SCHEMAS["agent_traces"])).collect()}
    assert rows == {(1, 2, True, 1, 1, 1, False), (2, 2, False, 2, 1, 1, True), (3, 0, False, 0, 0, 0, None)}


@pytest.fixture()
def shop(spark, workdir):
    return write_tables(make_tables(spark), workdir)


def ask(spark, shop, *queries, form="text"):
    catalog = tuple(CustomQuestion(f"Q{i}?", "<{value}>", form, q) for i, q in enumerate(queries, 1))
    return [r.answer for r in answer_custom_questions(spark, shop, catalog).collect()]


def test_custom_answers(spark, shop):
    rows = answer_custom_questions(spark, shop).collect()
    assert [(r.position, r.answer) for r in rows] == [(1, "On 2025-11-26."), (2, "It is Brown Hen Eggs."), (3, "It was ₹ 270.00.")]
    assert ask(spark, shop, "SELECT 1234.5", "SELECT NULL", "SELECT 1 WHERE false", form="currency") == ["<₹ 1,234.50>", "<₹ 0.00>", "<₹ 0.00>"]
    assert ask(spark, shop, "SELECT name_en, name_en FROM products ORDER BY product_id DESC", "SELECT 1 WHERE false",
               "WITH p AS (SELECT * FROM products) SELECT (SELECT COUNT(*) FROM p)") == ["<Loose Rice>", "<None>", "<6>"]


def test_custom_questions_read_only_the_sales_tables(spark, shop):
    spark.range(3).createOrReplaceTempView("products")
    spark.range(3).createOrReplaceTempView("secrets")
    spark.range(3).createOrReplaceGlobalTempView("secrets")
    for query in ("SELECT nothing FROM products", "DROP TABLE products", "SELECT * FROM secrets", "SELECT * FROM global_temp.secrets",
                  "WITH secrets AS (SELECT * FROM secrets) SELECT * FROM secrets", f"SELECT * FROM parquet.`{shop}/products.parquet`",
                  "SELECT (SELECT MAX(id) FROM global_temp.secrets)", "SELECT raise_error('late')"):
        with pytest.raises(CustomQuestionError, match="question 2, 'Q2\\?'"):
            ask(spark, shop, "SELECT 1", query)
    jobs.run_adhoc_sql(spark, shop).collect()
    assert spark.table("products").columns == ["id"]
    spark.catalog.dropTempView("products")
    with pytest.raises(adhoc.NotAQueryError):
        jobs.run_adhoc_sql(spark, shop, "SELECT * FROM global_temp.secrets")
