"""Typed readers and writers of the shop's tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopfloor.sources.tables import (
    SCHEMAS, RetailTables, read_retail_tables, read_table, write_retail_tables)
from tests.fixtures import make_tables


def test_readers_cast_to_declared_types(spark, tmp_path):
    t = make_tables(spark)
    # a file with wider types and an extra column still reads as declared
    wide = t.products.withColumn("current_stock", F.col("current_stock").cast("bigint")) \
        .withColumn("extra", F.lit(1))
    wide.write.parquet(str(tmp_path / "products.parquet"))
    got = read_table(spark, str(tmp_path), "products")
    assert [(f.name, f.dataType) for f in got.schema.fields] == \
        [(f.name, f.dataType) for f in SCHEMAS["products"].fields]


def test_text_formats_use_the_declared_schema(spark, tmp_path):
    t = make_tables(spark)
    t.sale_items.write.option("header", "true").csv(str(tmp_path / "sale_items.csv"))
    t.sale_items.write.json(str(tmp_path / "sale_items.json"))
    for fmt in ("csv", "json"):
        got = read_table(spark, str(tmp_path), "sale_items", fmt)
        assert [(f.name, f.dataType) for f in got.schema.fields] == \
            [(f.name, f.dataType) for f in SCHEMAS["sale_items"].fields]
        assert sorted(got.collect()) == sorted(t.sale_items.collect())


def test_written_tables_read_back_whole_and_partitioned(spark, tmp_path):
    t = make_tables(spark)
    write_retail_tables(t, str(tmp_path))
    months = sorted(d for d in os.listdir(tmp_path / "receipts.parquet") if d.startswith("sale_month="))
    assert months == ["sale_month=2025-10", "sale_month=2025-11"]
    back = read_retail_tables(spark, str(tmp_path))
    assert isinstance(back, RetailTables)
    assert sorted(back.receipts.collect()) == sorted(t.receipts.collect())
    assert back.receipts.columns == ["sale_id", "sale_time", "total_amount"]
