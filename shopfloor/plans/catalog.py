"""The 49 report questions: order, key, wording, look-back and answer text.

Each entry names a question function of a ``ReportBase``. ``lookback`` is how
many days before the report date its periods reach (None: all history). The
answer is rendered from the function's typed output in the entry's own
``answer`` expression; a question with no row or a NULL answers 'None'.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import grouped_number, money_text
from shopfloor.plans import patterns, sales, stock, summaries, trends
from shopfloor.plans.base import ReportBase


@dataclass(frozen=True)
class Question:
    key: str
    question: str
    compute: Callable[[ReportBase], DataFrame]
    columns: tuple[str, ...]
    answer: Callable[[], Column]
    lookback: int | None = None
    history: bool = False
    order: tuple[str, ...] = ()
    # False when the question joins lines to products only, never to receipts
    receipts: bool = True
    # True when the first value is money, shown as '₹ 1,912.00'
    currency: bool = False


def _money() -> Column:
    return money_text(F.col("revenue"))


def _text(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).cast("string")


def _num(name: str, scale: int) -> Column:
    return grouped_number(F.col(name), scale)


def _yes_no(name: str) -> Column:
    return F.when(F.col(name), "Yes").otherwise("No")


REVENUE = ("revenue",)
NAME_UNITS = ("name_en", "units")

QUESTIONS: tuple[Question, ...] = (
    Question("eggs_revenue_yesterday", "How much revenue did eggs bring in yesterday?",
             sales.eggs_revenue_yesterday, REVENUE, _money, lookback=1, currency=True),
    Question("bread_revenue_yesterday", "How much revenue did bread bring in yesterday?",
             sales.bread_revenue_yesterday, REVENUE, _money, lookback=1, currency=True),
    Question("butter_revenue_yesterday", "How much revenue did butter bring in yesterday?",
             sales.butter_revenue_yesterday, REVENUE, _money, lookback=1, currency=True),
    Question("brand_revenue_yesterday", "How much revenue did the Pomdale brand bring in yesterday?",
             sales.brand_revenue_yesterday, REVENUE, _money, lookback=1, currency=True),
    Question("product_revenue_yesterday", "How much revenue did Tavro Toned Milk bring in yesterday?",
             sales.product_revenue_yesterday, REVENUE, _money, lookback=1, currency=True),
    Question("total_revenue_yesterday", "What was the total revenue yesterday?",
             sales.total_revenue_yesterday, REVENUE, _money, lookback=1, currency=True),
    Question("best_seller_yesterday", "Which product sold the most units yesterday?",
             sales.best_seller_yesterday, NAME_UNITS, _text("name_en"), lookback=1),
    Question("worst_seller_yesterday", "Which product sold the fewest units yesterday?",
             sales.worst_seller_yesterday, NAME_UNITS, _text("name_en"), lookback=1),
    Question("top_sellers", "Which five products have sold the most units overall?",
             sales.top_sellers, ("rank", "name_en", "units"), _text("name_en"),
             history=True, order=("rank",)),
    Question("eggs_week_over_week", "How did egg revenue this week compare with last week?",
             trends.eggs_week_over_week, ("cur_revenue", "prev_revenue", "verdict"),
             lambda: F.when(F.col("verdict") == "no change", F.lit("no change")).otherwise(
                 F.concat(F.col("verdict"), F.lit(": "), _num("cur_revenue", 2),
                          F.lit(" this week against "), _num("prev_revenue", 2), F.lit(" last week"))),
             lookback=14),
    Question("bread_30d_comparison", "Is bread revenue over the last 30 days higher than the 30 before?",
             trends.bread_30d_comparison, ("cur_revenue", "prev_revenue", "increasing"),
             lambda: F.concat(F.when(F.col("increasing"), "increasing").otherwise("not increasing"),
                              F.lit(": "), _num("cur_revenue", 2), F.lit(" against "),
                              _num("prev_revenue", 2)),
             lookback=60),
    Question("butter_day_over_day", "What was butter revenue today and yesterday?",
             trends.butter_day_over_day, ("today_revenue", "yesterday_revenue"),
             lambda: F.concat(F.lit("today "), _num("today_revenue", 2), F.lit(", yesterday "),
                              _num("yesterday_revenue", 2)),
             lookback=1),
    Question("brand_head_to_head", "Did Pomdale outsell Tavro milk over the last week?",
             trends.brand_head_to_head, ("a_revenue", "b_revenue", "a_higher"),
             lambda: F.concat(F.when(F.col("a_higher"), "Pomdale").otherwise("Tavro milk"),
                              F.lit(" leads: "), _num("a_revenue", 0), F.lit(" against "),
                              _num("b_revenue", 0)),
             lookback=7),
    Question("takings_30d_comparison", "Are takings over the last 30 days higher than the 30 before?",
             trends.takings_30d_comparison, ("cur_takings", "prev_takings", "higher"),
             lambda: F.concat(F.when(F.col("higher"), "higher").otherwise("lower"), F.lit(": "),
                              _num("cur_takings", 0), F.lit(" against "), _num("prev_takings", 0)),
             lookback=60),
    Question("eggs_trend_direction", "Which way is egg revenue trending?",
             trends.eggs_trend_direction, ("direction",), _text("direction"), lookback=14),
    Question("takings_week_over_week", "What were the takings this week and last week?",
             trends.takings_week_over_week, ("cur_takings", "prev_takings"),
             lambda: F.concat(F.lit("this week "), _num("cur_takings", 0), F.lit(", last week "),
                              _num("prev_takings", 0)),
             lookback=14),
    Question("fastest_growing_product", "Which product's revenue grew fastest over the last 30 days?",
             trends.fastest_growing_product, ("name_en", "growth_pct"),
             lambda: F.concat_ws(" ", F.col("name_en"), F.when(
                 F.col("growth_pct").isNotNull(),
                 F.concat(F.lit("("), F.col("growth_pct").cast("string"), F.lit("%)")))),
             lookback=60, history=True),
    Question("biggest_drop_product", "Which product's revenue fell the most since last week?",
             trends.biggest_drop_product, ("name_en", "drop_amount"),
             lambda: F.concat(F.col("name_en"), F.lit(" ("), _num("drop_amount", 0), F.lit(")")),
             lookback=14, history=True),
    Question("milk_day_over_day", "What was packaged dairy revenue today and yesterday?",
             trends.milk_day_over_day, ("today_revenue", "yesterday_revenue"),
             lambda: F.concat(F.lit("today "), _num("today_revenue", 2), F.lit(", yesterday "),
                              _num("yesterday_revenue", 2)),
             lookback=1),
    Question("morning_best_seller", "Which product sells the most in the morning?",
             patterns.morning_best_seller, NAME_UNITS, _text("name_en"), history=True),
    Question("evening_best_seller", "Which product sells the most in the evening?",
             patterns.evening_best_seller, NAME_UNITS, _text("name_en"), history=True),
    Question("milk_weekend_lift", "Does milk sell more per day at weekends?",
             patterns.milk_weekend_lift, ("weekend_avg", "weekday_avg", "weekend_higher"),
             lambda: _yes_no("weekend_higher"), history=True),
    Question("bread_midweek_dip", "Does bread sell less per day midweek?",
             patterns.bread_midweek_dip, ("midweek_avg", "other_avg", "midweek_lower"),
             lambda: _yes_no("midweek_lower"), history=True),
    Question("eggs_peak_hour", "At what hour do eggs sell the most?",
             patterns.eggs_peak_hour, ("peak_hour", "label", "units"), _text("label"),
             history=True),
    Question("dairy_calendar_month_change", "Have dairy units this month already beaten last month?",
             patterns.dairy_calendar_month_change, ("cur_units", "prev_units", "increased"),
             lambda: _yes_no("increased"), lookback=62),
    Question("bread_calendar_month_change", "Have bread units this month already beaten last month?",
             patterns.bread_calendar_month_change, ("cur_units", "prev_units", "increased"),
             lambda: _yes_no("increased"), lookback=62),
    Question("trending_product", "Which product is trending up this week?",
             patterns.trending_product, ("name_en", "gain"), _text("name_en"), lookback=14),
    Question("slowest_seller", "Which product sells the fewest units overall?",
             patterns.slowest_seller, NAME_UNITS, _text("name_en"), history=True,
             receipts=False),
    Question("peak_takings_hour", "In which hour of the day are takings highest?",
             patterns.peak_takings_hour, ("peak_hour", "label", "takings"), _text("label"),
             history=True),
    Question("eggs_restock_alert", "Do eggs need restocking?",
             stock.eggs_restock_alert,
             ("product_id", "name_en", "units_30d", "current_stock", "alert"),
             lambda: F.concat(F.col("name_en"), F.lit(": "), F.col("alert")),
             lookback=30, order=("product_id",)),
    Question("bread_reorder_flag", "Should bread be reordered?",
             stock.bread_reorder_flag, ("product_id", "units_30d", "current_stock", "reorder"),
             lambda: F.concat(F.col("product_id").cast("string"), F.lit(": "), _yes_no("reorder")),
             lookback=30, order=("product_id",)),
    Question("butter_weekend_demand", "How many butter units sell on an average weekend?",
             stock.butter_weekend_demand, ("weekend_units",), _text("weekend_units"), lookback=56),
    Question("milk_days_of_cover", "How many days will the packaged milk stock last?",
             stock.milk_days_of_cover, ("cover_days_line_weighted", "cover_days"),
             _text("cover_days"), lookback=30),
    Question("most_urgent_restock", "Which product will run out first?",
             stock.most_urgent_restock, ("product_id", "name_en", "cover_days"),
             _text("name_en"), lookback=30),
    Question("longest_lasting_stock", "Which product's stock will last the longest?",
             stock.longest_lasting_stock, ("product_id", "name_en", "cover_days"),
             _text("name_en"), lookback=30),
    Question("milk_weekend_lift_90d", "Over the last 90 days, does milk sell more per day at weekends?",
             stock.milk_weekend_lift_90d, ("weekend_avg", "weekday_avg", "weekend_higher"),
             lambda: _yes_no("weekend_higher"), lookback=90),
    Question("eggs_units_last_7d", "How many egg units were used up in the last seven days?",
             stock.eggs_units_last_7d, ("units",), _text("units"), lookback=7),
    Question("bread_daily_velocity", "How many bread units sell per day?",
             stock.bread_daily_velocity, ("velocity",), _text("velocity"), lookback=30),
    Question("milk_weekly_demand", "How many milk units should be stocked for a week?",
             stock.milk_weekly_demand, ("weekly_units",), _text("weekly_units"), lookback=90),
    Question("takings_growth_30d", "By how much did takings grow over the last 30 days?",
             summaries.takings_growth_30d,
             ("cur_takings", "prev_takings", "growth_pct", "label"), _text("label"), lookback=60),
    Question("best_day_this_month", "Which day this month had the highest takings?",
             summaries.best_day_this_month, ("sale_date", "takings", "label"), _text("label"),
             lookback=31),
    Question("worst_day_this_month", "Which day this month had the lowest takings?",
             summaries.worst_day_this_month, ("sale_date", "takings", "label"), _text("label"),
             lookback=31),
    Question("milk_revenue_share", "What share of revenue comes from milk and cream?",
             summaries.milk_revenue_share, ("share_pct", "label"), _text("label"), history=True,
             receipts=False),
    Question("eggs_revenue_share", "What share of revenue comes from eggs?",
             summaries.eggs_revenue_share, ("share_pct", "label"), _text("label"), history=True,
             receipts=False),
    Question("average_daily_takings", "What are the average takings per trading day?",
             summaries.average_daily_takings, ("avg_takings",),
             lambda: money_text(F.col("avg_takings")), history=True, currency=True),
    Question("average_weekly_takings", "What are the average takings per trading week?",
             summaries.average_weekly_takings, ("avg_takings",),
             lambda: money_text(F.col("avg_takings")), history=True, currency=True),
    Question("dairy_revenue_split", "How is revenue split between dairy and everything else?",
             summaries.dairy_revenue_split, ("in_pct", "out_pct"),
             lambda: F.concat(F.lit("dairy "), F.col("in_pct").cast("string"),
                              F.lit("%, other "), F.col("out_pct").cast("string"), F.lit("%")),
             history=True, receipts=False),
    Question("units_this_week", "How many units have sold so far this week?",
             summaries.units_this_week, ("units",), _text("units"), lookback=6),
    Question("today_summary", "What has sold today?",
             summaries.today_summary, ("summary",), _text("summary"), lookback=0),
)

BY_KEY: dict[str, Question] = {q.key: q for q in QUESTIONS}
