"""Read-only ad hoc SQL, table descriptions and assistant traces."""

from __future__ import annotations

import pytest

from shopfloor.plans import adhoc
from shopfloor.sources.tables import SCHEMAS
from tests.fixtures import make_tables


def test_query_runs_with_limit(spark):
    t = make_tables(spark)
    rows = adhoc.run_sql(t, "SELECT product_id FROM products ORDER BY product_id").collect()
    assert [r.product_id for r in rows] == [1, 2, 3, 4, 5]
    assert adhoc.run_sql(t, "SELECT * FROM sale_items", limit=2).count() == 2


@pytest.mark.parametrize("text", [
    "DROP TABLE products",
    "INSERT INTO products SELECT * FROM products",
    "SELECT 1; SELECT 2",
    "CREATE TABLE x AS SELECT 1",
])
def test_commands_are_refused(spark, text):
    with pytest.raises(adhoc.NotAQueryError):
        adhoc.run_sql(make_tables(spark), text)


def test_describe_lists_declared_columns(spark):
    rows = adhoc.describe(make_tables(spark)).collect()
    assert [(r.table_name, r.position, r.column_name) for r in rows][:2] == \
        [("products", 1, "product_id"), ("products", 2, "name_en")]
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("receipts", "sale_time")] == "timestamp_ntz"
    assert types[("sale_items", "sold_price")] == "decimal(10,2)"
    assert len(rows) == 15
    samples = adhoc.sample_rows(make_tables(spark)).collect()
    assert [r.table_name for r in samples].count("products") == 3


def test_last_query_step(spark):
    # Made-up assistant steps.
    steps = [
        (1, 1, "sql_db_list_tables", "", "products, receipts"),
        (1, 2, "sql_db_query", "SELECT 1", "[(1,)]"),
        (1, 3, "sql_db_query", "SELECT 2", "[(2,)]"),
        (1, 3, "sql_db_query", "SELECT 2", "[(2,)]"),
        (1, 4, "SQL_DB_QUERY", "SELECT 3", "[(3,)]"),
        (2, 1, None, "x", ""),
        (2, 2, " sql_db_query", "SELECT 9", "error"),
    ]
    df = spark.createDataFrame(steps, SCHEMAS["agent_traces"])
    got = {r.request_id: (r.sql_query, r.sql_result) for r in adhoc.last_query(df).collect()}
    assert got == {1: ("SELECT 2", "[(2,)]"), 2: (None, None)}
