"""Report questions as jobs over a folder of tables.

Each function reads the sales tables under ``location`` and answers one
report question for ``report_date`` with the columns the question defines.
Windowed questions read only the receipts inside their look-back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans.base import DEFAULT_REPORT_DATE, ReportBase, as_date, product_only_base
from shopfloor.plans.catalog import BY_KEY
from shopfloor.sources.tables import read_retail_tables


def answer_question(spark: SparkSession, location: str, key: str,
                    report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Answer report question ``key`` for one report date."""
    q = BY_KEY[key]
    tables = read_retail_tables(spark, location)
    if not q.receipts:
        base = product_only_base(tables, as_date(report_date))
    else:
        base = ReportBase.from_tables(tables, as_date(report_date), lookback=q.lookback or 0,
                                      history=q.history or q.lookback is None)
    result = q.compute(base).select(*q.columns)
    return result.orderBy(*q.order) if q.order else result


def eggs_revenue_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How much revenue did eggs bring in yesterday?"""
    return answer_question(spark, location, "eggs_revenue_yesterday", report_date)


def bread_revenue_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How much revenue did bread bring in yesterday?"""
    return answer_question(spark, location, "bread_revenue_yesterday", report_date)


def butter_revenue_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How much revenue did butter bring in yesterday?"""
    return answer_question(spark, location, "butter_revenue_yesterday", report_date)


def brand_revenue_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How much revenue did the Pomdale brand bring in yesterday?"""
    return answer_question(spark, location, "brand_revenue_yesterday", report_date)


def product_revenue_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How much revenue did Tavro Toned Milk bring in yesterday?"""
    return answer_question(spark, location, "product_revenue_yesterday", report_date)


def total_revenue_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What was the total revenue yesterday?"""
    return answer_question(spark, location, "total_revenue_yesterday", report_date)


def best_seller_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product sold the most units yesterday?"""
    return answer_question(spark, location, "best_seller_yesterday", report_date)


def worst_seller_yesterday(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product sold the fewest units yesterday?"""
    return answer_question(spark, location, "worst_seller_yesterday", report_date)


def top_sellers(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which five products have sold the most units overall?"""
    return answer_question(spark, location, "top_sellers", report_date)


def eggs_week_over_week(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How did egg revenue this week compare with last week?"""
    return answer_question(spark, location, "eggs_week_over_week", report_date)


def bread_30d_comparison(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Is bread revenue over the last 30 days higher than the 30 before?"""
    return answer_question(spark, location, "bread_30d_comparison", report_date)


def butter_day_over_day(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What was butter revenue today and yesterday?"""
    return answer_question(spark, location, "butter_day_over_day", report_date)


def brand_head_to_head(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Did Pomdale outsell Tavro milk over the last week?"""
    return answer_question(spark, location, "brand_head_to_head", report_date)


def takings_30d_comparison(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Are takings over the last 30 days higher than the 30 before?"""
    return answer_question(spark, location, "takings_30d_comparison", report_date)


def eggs_trend_direction(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which way is egg revenue trending?"""
    return answer_question(spark, location, "eggs_trend_direction", report_date)


def takings_week_over_week(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What were the takings this week and last week?"""
    return answer_question(spark, location, "takings_week_over_week", report_date)


def fastest_growing_product(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product's revenue grew fastest over the last 30 days?"""
    return answer_question(spark, location, "fastest_growing_product", report_date)


def biggest_drop_product(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product's revenue fell the most since last week?"""
    return answer_question(spark, location, "biggest_drop_product", report_date)


def milk_day_over_day(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What was packaged dairy revenue today and yesterday?"""
    return answer_question(spark, location, "milk_day_over_day", report_date)


def morning_best_seller(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product sells the most in the morning?"""
    return answer_question(spark, location, "morning_best_seller", report_date)


def evening_best_seller(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product sells the most in the evening?"""
    return answer_question(spark, location, "evening_best_seller", report_date)


def milk_weekend_lift(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Does milk sell more per day at weekends?"""
    return answer_question(spark, location, "milk_weekend_lift", report_date)


def bread_midweek_dip(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Does bread sell less per day midweek?"""
    return answer_question(spark, location, "bread_midweek_dip", report_date)


def eggs_peak_hour(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """At what hour do eggs sell the most?"""
    return answer_question(spark, location, "eggs_peak_hour", report_date)


def dairy_calendar_month_change(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Have dairy units this month already beaten last month?"""
    return answer_question(spark, location, "dairy_calendar_month_change", report_date)


def bread_calendar_month_change(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Have bread units this month already beaten last month?"""
    return answer_question(spark, location, "bread_calendar_month_change", report_date)


def trending_product(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product is trending up this week?"""
    return answer_question(spark, location, "trending_product", report_date)


def slowest_seller(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product sells the fewest units overall?"""
    return answer_question(spark, location, "slowest_seller", report_date)


def peak_takings_hour(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """In which hour of the day are takings highest?"""
    return answer_question(spark, location, "peak_takings_hour", report_date)


def eggs_restock_alert(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Do eggs need restocking?"""
    return answer_question(spark, location, "eggs_restock_alert", report_date)


def bread_reorder_flag(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Should bread be reordered?"""
    return answer_question(spark, location, "bread_reorder_flag", report_date)


def butter_weekend_demand(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many butter units sell on an average weekend?"""
    return answer_question(spark, location, "butter_weekend_demand", report_date)


def milk_days_of_cover(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many days will the packaged milk stock last?"""
    return answer_question(spark, location, "milk_days_of_cover", report_date)


def most_urgent_restock(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product will run out first?"""
    return answer_question(spark, location, "most_urgent_restock", report_date)


def longest_lasting_stock(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which product's stock will last the longest?"""
    return answer_question(spark, location, "longest_lasting_stock", report_date)


def milk_weekend_lift_90d(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Over the last 90 days, does milk sell more per day at weekends?"""
    return answer_question(spark, location, "milk_weekend_lift_90d", report_date)


def eggs_units_last_7d(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many egg units were used up in the last seven days?"""
    return answer_question(spark, location, "eggs_units_last_7d", report_date)


def bread_daily_velocity(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many bread units sell per day?"""
    return answer_question(spark, location, "bread_daily_velocity", report_date)


def milk_weekly_demand(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many milk units should be stocked for a week?"""
    return answer_question(spark, location, "milk_weekly_demand", report_date)


def takings_growth_30d(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """By how much did takings grow over the last 30 days?"""
    return answer_question(spark, location, "takings_growth_30d", report_date)


def best_day_this_month(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which day this month had the highest takings?"""
    return answer_question(spark, location, "best_day_this_month", report_date)


def worst_day_this_month(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which day this month had the lowest takings?"""
    return answer_question(spark, location, "worst_day_this_month", report_date)


def milk_revenue_share(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What share of revenue comes from milk and cream?"""
    return answer_question(spark, location, "milk_revenue_share", report_date)


def eggs_revenue_share(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What share of revenue comes from eggs?"""
    return answer_question(spark, location, "eggs_revenue_share", report_date)


def average_daily_takings(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What are the average takings per trading day?"""
    return answer_question(spark, location, "average_daily_takings", report_date)


def average_weekly_takings(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What are the average takings per trading week?"""
    return answer_question(spark, location, "average_weekly_takings", report_date)


def dairy_revenue_split(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How is revenue split between dairy and everything else?"""
    return answer_question(spark, location, "dairy_revenue_split", report_date)


def units_this_week(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many units have sold so far this week?"""
    return answer_question(spark, location, "units_this_week", report_date)


def today_summary(spark: SparkSession, location: str,
        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """What has sold today?"""
    return answer_question(spark, location, "today_summary", report_date)
