"""Lines stored by month: reads open one month, additions leave other months alone."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from shopfloor.plans import months
from tests.fixtures import make_tables


def files(path: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_one_day_reads_one_month(spark, tmp_path):
    tables, path = make_tables(spark), str(tmp_path / "lines")
    months.add_lines(months.timed_lines(tables.sale_items, tables.receipts), path, replace=True)
    day = dt.date(2025, 10, 27)
    one = months.read_lines(spark, path, day, day)
    assert [(r.product_id, r.quantity, r.sale_month) for r in one.collect()] == [(2, 3, dt.date(2025, 10, 1))]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan
    assert months.read_lines(spark, path).count() == tables.sale_items.count()


def test_later_sales_leave_other_months_alone(spark, tmp_path):
    tables, path = make_tables(spark), str(tmp_path / "lines")
    months.add_lines(months.timed_lines(tables.sale_items, tables.receipts), path, replace=True)
    before = files(path)
    new = spark.createDataFrame([(90, 7, 3, 1, Decimal("90.00")), (91, None, 3, 2, Decimal("90.00"))], tables.sale_items.schema)
    months.add_lines(months.timed_lines(new, tables.receipts), path)
    after = files(path)
    assert before.items() <= after.items()
    assert {f.split("sale_month=")[1].split("/")[0] for f in after.keys() - before.keys()} == {"2025-11-01", "__HIVE_DEFAULT_PARTITION__"}
    assert months.read_lines(spark, path).where("sale_month is null").count() == 1
