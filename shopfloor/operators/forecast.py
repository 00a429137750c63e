"""Per-product demand forecasts from recent weekly sales.

The forecast for the next seven days is the median of the product's last
four 7-day totals (a missing week counts as 0). The median ignores one
unusual week, such as a festival peak or a stock-out, which a plain
four-week mean passes straight into the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 4


def weekly_median_forecast(daily: DataFrame, report_date: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Forecast units over the 7 days after ``report_date`` per product_id.

    ``daily`` holds (product_id, sale_date, units); every product in it gets
    a forecast. Only dates up to the report date are used.
    """
    age = F.datediff(F.lit(report_date), F.col("sale_date"))
    block = F.floor(age / 7)
    totals = daily.where(age >= 0).groupBy("product_id").agg(*[
        F.coalesce(F.sum(F.when(block == k, F.col("units"))), F.lit(0)).alias(f"w{k}")
        for k in range(weeks)])
    ordered = F.array_sort(F.array(*[F.col(f"w{k}").cast("double") for k in range(weeks)]))
    mid = weeks // 2
    median = (F.element_at(ordered, mid) + F.element_at(ordered, mid + 1)) / 2 \
        if weeks % 2 == 0 else F.element_at(ordered, mid + 1)
    return totals.select("product_id", F.greatest(median, F.lit(0.0)).alias("forecast_units"))
