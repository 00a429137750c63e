"""Approximate statistics within their bounds, exact itemsets, forecast quality."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.itemsets import frequent_sets, min_support_count
from shopfloor.plans import insights
from shopfloor.sources.tables import read_retail_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return read_retail_tables(spark, data_dir("sf0.01"))


def test_distinct_products_within_five_percent(tables):
    approx = {r.sale_date: r.distinct_products for r in
              insights.daily_distinct_products(tables).collect()}
    exact_df = tables.sale_items.where(F.col("product_id").isNotNull()) \
        .join(tables.receipts.where(F.col("sale_time").isNotNull()), "sale_id") \
        .groupBy(F.to_date("sale_time").alias("d")).agg(F.countDistinct("product_id").alias("n"))
    exact = {r.d: r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_bound(tables):
    got = {r.month: r for r in insights.monthly_receipt_quantiles(tables).collect()}
    totals = tables.receipts.where(F.col("sale_time").isNotNull() & F.col("total_amount").isNotNull()) \
        .select(F.trunc(F.to_date("sale_time"), "month").alias("m"),
                F.col("total_amount").cast("double").alias("v")).collect()
    by_month: dict = {}
    for r in totals:
        by_month.setdefault(r.m, []).append(r.v)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].receipt_count == n
        for q, value in ((0.5, got[month].p50), (0.9, got[month].p90)):
            lo = next(i for i, v in enumerate(values) if v == value)
            hi = max(i for i, v in enumerate(values) if v == value)
            # some rank holding the value lies within 0.01 n of the exact rank
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def brute_force_sets(baskets, min_count):
    counts: Counter = Counter()
    for items in baskets:
        items = sorted(set(items))
        for size in (2, 3):
            counts.update(itertools.combinations(items, size))
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_sets_match_brute_force(spark, tables):
    baskets = [r.items for r in insights.product_baskets(tables).collect()]
    threshold = min_support_count(len(baskets), 0.002)
    got = {tuple(r.items): r.receipts for r in insights.frequent_product_sets(tables).collect()}
    assert got == brute_force_sets(baskets, threshold)


def test_frequent_sets_small_baskets(spark):
    # Made-up baskets; one product sits in every basket.
    rows = [([1, 2, 3],), ([1, 2],), ([1, 3],), ([1],), ([1, 2, 3, 4],)]
    df = spark.createDataFrame(rows, "items array<bigint>")
    got = {tuple(r.items): r.receipts for r in frequent_sets(df, 2, 5).collect()}
    assert got == brute_force_sets([r[0] for r in rows], 2)


def test_threshold_rounds_up():
    assert min_support_count(36000, 0.002) == 72
    assert min_support_count(36001, 0.002) == 73
    assert min_support_count(10, 0.002) == 1


def test_forecast_beats_naive(spark, tables):
    report_date = dt.date(2025, 10, 29)
    forecast = insights.demand_forecast(tables, report_date)
    lines = tables.sale_items.join(tables.receipts, "sale_id") \
        .join(tables.products.select("product_id"), "product_id")
    day = F.to_date("sale_time")
    after = lines.where((day > F.lit(report_date)) & (day <= F.lit(report_date + dt.timedelta(days=7))))
    actual = after.groupBy("product_id").agg(F.sum("quantity").alias("actual"))
    before = lines.where((day >= F.lit(report_date - dt.timedelta(days=27))) & (day <= F.lit(report_date)))
    naive = before.groupBy("product_id").agg((F.sum("quantity") / 4).alias("naive"))
    joined = forecast.join(actual, "product_id", "left").join(naive, "product_id", "left") \
        .fillna(0, ["actual", "naive"])
    errors = joined.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual"))).alias("model"),
                        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive")).first()
    assert errors.model <= errors.naive
    assert joined.where(F.col("forecast_units") < 0).count() == 0
    recent = lines.where((day > F.lit(report_date - dt.timedelta(days=90))) & (day <= F.lit(report_date)))
    assert {r.product_id for r in forecast.collect()} == \
        {r.product_id for r in recent.select("product_id").distinct().collect()}
