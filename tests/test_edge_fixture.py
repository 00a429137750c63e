"""Report questions on a hand-built shop whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.selectors import name_has
from shopfloor.plans import patterns, sales, stock, summaries, trends
from shopfloor.plans.base import ReportBase
from shopfloor.plans.catalog import BY_KEY
from tests.fixtures import REPORT_DATE, make_tables, shop_rows


def one(df):
    rows = df.drop("as_of").collect()
    assert len(rows) == 1, rows
    return rows[0]


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(spark)


@pytest.fixture(scope="module", params=["history", "windowed"])
def base(request, tables):
    # Windowed questions must agree whether the base holds all history or
    # only the look-back; history questions always get the full base.
    history = request.param == "history"
    return ReportBase.from_tables(tables, REPORT_DATE, history=history)


@pytest.fixture(scope="module")
def full(tables):
    return ReportBase.from_tables(tables, REPORT_DATE)


def test_short_base_refuses_longer_periods(tables):
    short = ReportBase.from_tables(tables, REPORT_DATE, lookback=30, history=False)
    assert stock.units_sold(short, None, 30).count() == 1
    with pytest.raises(ValueError, match="holds 30"):
        stock.units_sold(short, None, 60)
    with pytest.raises(ValueError, match="holds 30"):
        stock.milk_weekend_lift_90d(short)


def test_restock_ranks_run_over_several_tasks(spark):
    days = [REPORT_DATE - dt.timedelta(days=1), REPORT_DATE]
    # Product i has a stock of i % 7 and sold 100 units, odd ones on the first date and even ones on the second.
    rows = [(True, True, days[1 - i % 2], i, f"p{i}", i % 7, 100, 1) for i in range(40)]
    lines = spark.createDataFrame(rows, "has_receipt boolean, known_product boolean, sale_date date, "
                                  "product_id long, name_en string, current_stock int, units long, line_count long")
    ranked = stock.restock_list(ReportBase(*days, lines, lines))
    got = {(r.as_of, r.rank): r.product_id for r in ranked.collect()}
    want = {}
    for day in days:
        ids = sorted((r[3] for r in rows if r[2] <= day), key=lambda i: (i % 7, i))
        want |= {(day, rank): i for rank, i in enumerate(ids, 1)}
    assert got == want
    one_date = stock.restock_list(ReportBase(days[1], days[1], lines, lines))
    assert one_date.select(F.spark_partition_id()).distinct().count() > 1


def test_day_bounds_and_empty_sum(base):
    assert one(sales.eggs_revenue_yesterday(base)).revenue == Decimal("180.00")
    assert one(sales.butter_revenue_yesterday(base)).revenue == Decimal("0.00")
    assert one(sales.total_revenue_yesterday(base)).revenue == Decimal("256.00")


def test_tie_goes_to_smaller_name(base):
    row = one(sales.best_seller_yesterday(base))
    assert (row.name_en, row.units) == ("Brown Hen Eggs", 2)


def test_week_starts_seven_days_back(base):
    row = one(trends.eggs_week_over_week(base))
    assert (row.cur_revenue, row.prev_revenue, row.verdict) == (
        Decimal("450.00"), Decimal("90.00"), "improved")
    assert one(trends.eggs_trend_direction(base)).direction == "trending up"


def test_takings_and_growth(base):
    row = one(trends.takings_30d_comparison(base))
    assert (row.cur_takings, row.prev_takings, row.higher) == (Decimal("1381"), Decimal("332"), True)
    growth = one(summaries.takings_growth_30d(base))
    assert growth.growth_pct == Decimal("316.0") and growth.label == "316.0%"


def test_null_growth_ranks_last(full):
    row = one(trends.fastest_growing_product(full))
    assert (row.name_en, row.growth_pct) == ("Brown Hen Eggs", Decimal("200.0"))


def test_hour_bounds(full):
    assert one(patterns.morning_best_seller(full)).name_en == "Harbour Oat Bread"
    assert one(patterns.evening_best_seller(full)).name_en == "Amul Herb Butter"


def test_missing_week_wins_unless_counted_as_zero(base):
    assert one(patterns.trending_product(base)).name_en == "Harbour Oat Bread"
    row = one(patterns.trending_product(base, missing_zero=True))
    assert (row.name_en, row.gain) == ("Brown Hen Eggs", 4)


def test_midnight_hour_label(full):
    row = one(patterns.peak_takings_hour(full))
    assert (row.label, row.takings) == ("12 AM - 01 AM", Decimal("375.00"))


def test_half_rounds_up(base):
    assert one(stock.butter_weekend_demand(base)).weekend_units == 3


def test_line_weighted_cover(base):
    row = one(stock.milk_days_of_cover(base))
    assert (row.cover_days_line_weighted, row.cover_days) == (Decimal("540.0"), Decimal("225.0"))


def test_cover_null_order(base):
    assert one(stock.most_urgent_restock(base)).name_en == "Amul Herb Butter"
    assert one(stock.longest_lasting_stock(base)).name_en == "Loose Rice"


def test_only_active_days_and_weeks(full):
    assert one(summaries.average_daily_takings(full)).avg_takings == Decimal("244.71")
    assert one(summaries.average_weekly_takings(full)).avg_takings == Decimal("342.60")


def test_null_category_only_in_denominator(full):
    row = one(summaries.dairy_revenue_split(full))
    assert (row.in_pct, row.out_pct) == (Decimal("42.3"), Decimal("55.3"))


def test_week_starts_on_monday(base):
    assert one(summaries.units_this_week(base)).units == 7


@pytest.mark.parametrize(("packets", "higher"), [(2, False), (1, True)])
def test_brand_tie_goes_to_b(spark, packets, higher):
    # One can of full cream at 70.00 against milk packets at 35.00 each.
    p, h, l_ = shop_rows(receipts=[(1, dt.datetime(2025, 11, 20, 10, 0), [(1, 1), (2, packets)])])
    base = ReportBase.from_tables(make_tables(spark, p, h, l_), REPORT_DATE)
    row = one(trends.brand_head_to_head(base, "Mother Dairy", "Amul", "milk"))
    assert (row.a_revenue, row.b_revenue, row.a_higher) == (Decimal("70"), Decimal(35 * packets), higher)


def test_today_summary_lists_names_in_order(base):
    assert one(summaries.today_summary(base)).summary == \
        "Amul Valley Milk: 2 units, Loose Rice: 1 units"


def test_biggest_drop_when_every_name_grew(full):
    # prev − cur per name: eggs −360, butter −75, Amul milk −35, full cream −140,
    # bread −76, rice −40. Every name sold in the window, so the least loss wins.
    row = one(trends.biggest_drop_product(full))
    assert (row.name_en, row.drop_amount) == ("Amul Valley Milk", Decimal("-35"))


def test_biggest_drop_unsold_name_has_zero_drop(spark):
    # A name sold only long ago has a drop of 0, which beats every loss.
    from tests.fixtures import PRODUCTS, RECEIPTS
    products = PRODUCTS + [(7, "Zesty Tea", None, "Beverages", Decimal("10.00"), "box", 5),
                           (8, "Aged Tea", None, "Beverages", Decimal("12.00"), "box", 5)]
    receipts = RECEIPTS + [(9, dt.datetime(2025, 9, 1, 10, 0), [(7, 1), (8, 1)])]
    p, h, l_ = shop_rows(products, receipts)
    b = ReportBase.from_tables(make_tables(spark, p, h, l_), REPORT_DATE)
    row = one(trends.biggest_drop_product(b))
    assert (row.name_en, row.drop_amount) == ("Aged Tea", Decimal("0"))


def test_exact_threshold_is_not_critical(spark):
    # Stock 2 and 20 units in 30 days is exactly 3 days of cover: not below.
    from tests.fixtures import PRODUCTS
    products = [p if p[0] != 3 else p[:6] + (2,) for p in PRODUCTS]
    receipts = [(1, dt.datetime(2025, 11, 20, 10, 0), [(3, 20)])]
    p, h, l_ = shop_rows(products, receipts)
    t = make_tables(spark, p, h, l_)
    b = ReportBase.from_tables(t, REPORT_DATE)
    rows = stock.eggs_restock_alert(b, threshold=3).collect()
    assert [(r.product_id, r.alert) for r in rows] == [(3, "No")]


def test_no_recent_sale_gives_no_alert_row(spark):
    p, h, l_ = shop_rows(receipts=[(1, dt.datetime(2025, 9, 1, 10, 0), [(3, 2)])])
    b = ReportBase.from_tables(make_tables(spark, p, h, l_), REPORT_DATE)
    assert stock.eggs_restock_alert(b).collect() == []


def test_empty_facts(spark):
    from tests.fixtures import PRODUCTS
    t = make_tables(spark, PRODUCTS, [], [])
    b = ReportBase.from_tables(t, REPORT_DATE)
    assert one(sales.eggs_revenue_yesterday(b)).revenue == Decimal("0.00")
    assert sales.best_seller_yesterday(b).collect() == []
    assert one(stock.bread_daily_velocity(b)).velocity is None
    assert one(summaries.today_summary(b)).summary == "No sales today"
    assert trends.biggest_drop_product(b).collect() == []
    assert trends.fastest_growing_product(b).collect() == []


def test_odd_rows_follow_each_join(spark):
    # A line without receipt, a line of an unknown product, a repeated line and
    # a receipt without a time, added to the shop.
    p, h, l_ = shop_rows()
    h = h + [(8, None, Decimal("84.00"))]
    l_ = l_ + [(100, None, 3, 5, Decimal("84.00")),
               (101, 6, 99, 1, Decimal("10.00")),
               (102, 8, 3, 1, Decimal("84.00")),
               l_[0]]
    b = ReportBase.from_tables(make_tables(spark, p, h, l_), REPORT_DATE)
    # the unknown product counts only without the product join
    assert one(sales.total_revenue_yesterday(b)).revenue == Decimal("266.00")
    assert one(sales.eggs_revenue_yesterday(b)).revenue == Decimal("180.00")
    top = {r.name_en: r.units for r in sales.top_sellers(b).collect()}
    # eggs: 2 + 1 + 3 + 2 seeded, + 1 from the timeless receipt, + 2 repeated
    assert top["Brown Hen Eggs"] == 11
    slow = {r.name_en: r.units for r in
            sales.rank_products(b, k=10, ascending=True, receipt_join=False).collect()}
    assert slow["Brown Hen Eggs"] == 16
    # hour 9 holds the repeated line twice (4 units); the timeless receipt has no hour
    row = one(patterns.eggs_peak_hour(b))
    assert (row.peak_hour, row.label, row.units) == (9, "09 AM", 4)


def test_catalog_has_49_questions_in_order():
    keys = list(BY_KEY)
    assert len(keys) == 49
    assert keys[0] == "eggs_revenue_yesterday" and keys[-1] == "today_summary"
    assert keys[8] == "top_sellers" and keys[9] == "eggs_week_over_week"


def test_selectors_are_literal(spark):
    df = spark.createDataFrame([("100% Juice",), ("100x Juice",)], "name_en string")
    assert [r.name_en for r in df.where(name_has("100%")).collect()] == ["100% Juice"]
