"""Sales and best sellers: revenue on a day and product rankings by units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import MONEY
from shopfloor.functions.periods import ever, on_day
from shopfloor.functions.selectors import matches, name_has
from shopfloor.operators.ranking import top_k
from shopfloor.operators.running import period_sums
from shopfloor.plans.base import ReportBase
from shopfloor.plans.common import joined, with_product, with_receipt


def day_revenue(base: ReportBase, selector: Column | None, days_before: int = 1,
                product_join: bool = True) -> DataFrame:
    """Revenue of matching lines on one day; 0.00 when none.

    Without ``product_join`` the product table is not consulted, so lines
    with a NULL or unknown product count too.
    """
    cond = joined() & matches(selector) if product_join else with_receipt()
    return period_sums(base, base.window_lines.where(cond),
                       {"revenue": (on_day(days_before), F.col("revenue"))},
                       defaults={"revenue": F.lit(0).cast(MONEY)})


def rank_products(base: ReportBase, *, days_before: int | None = None,
                  hours: tuple[int, int] | None = None, k: int = 1,
                  ascending: bool = False, receipt_join: bool = True,
                  rank_col: str | None = None) -> DataFrame:
    """Product names ranked by units sold; ties go to the smaller name.

    ``days_before`` limits lines to one day before the report date, else all
    history counts. ``hours`` keeps sale hours in [start, end). Only names
    that sold compete. Without ``receipt_join`` lines whose receipt is
    missing count too.
    """
    where = joined() if receipt_join else with_product()
    if hours is not None:
        where = where & (F.col("sale_hour") >= hours[0]) & (F.col("sale_hour") < hours[1])
    units = F.col("units")
    order = [units.asc() if ascending else units.desc(), F.col("name_en").asc()]
    rows, period = (base.undated_lines, ever()) if days_before is None else (base.window_lines, on_day(days_before))
    per_name = period_sums(base, rows.where(where), {"units": (period, units)}, ["name_en"])
    return top_k(per_name, order, k, rank_col)


def eggs_revenue_yesterday(base: ReportBase) -> DataFrame:
    return day_revenue(base, name_has("eggs"))


def bread_revenue_yesterday(base: ReportBase) -> DataFrame:
    return day_revenue(base, name_has("bread"))


def butter_revenue_yesterday(base: ReportBase) -> DataFrame:
    return day_revenue(base, name_has("butter"))


def brand_revenue_yesterday(base: ReportBase, brand: str = "Pomdale") -> DataFrame:
    return day_revenue(base, name_has(brand))


def product_revenue_yesterday(base: ReportBase, product: str = "Tavro Toned Milk") -> DataFrame:
    return day_revenue(base, name_has(product))


def total_revenue_yesterday(base: ReportBase) -> DataFrame:
    return day_revenue(base, None, product_join=False)


def best_seller_yesterday(base: ReportBase) -> DataFrame:
    return rank_products(base, days_before=1)


def worst_seller_yesterday(base: ReportBase) -> DataFrame:
    return rank_products(base, days_before=1, ascending=True)


def top_sellers(base: ReportBase, k: int = 5) -> DataFrame:
    return rank_products(base, k=k, rank_col="rank") \
        .withColumn("rank", F.col("rank").cast("int"))
