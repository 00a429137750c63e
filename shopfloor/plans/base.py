"""The input every report question reads, for one or many report dates.

A question is answered for each report date in ``[first, last]`` at once, by
sums over its periods (``operators.running``). Windowed questions read
``window_lines`` / ``window_takings``, which hold the dates within reach of the
report dates; all-history questions read ``lines`` / ``takings``, or
``undated_lines`` if they ask for no date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.periods import AS_OF
from shopfloor.operators.facts import (
    line_facts, product_line_facts, takings_facts, with_products)
from shopfloor.sources.tables import RetailTables

# The longest look-back of any report question: the 90 days before the report
# date. Calendar-month questions reach back at most 61 days.
LOOKBACK_DAYS = 90
DEFAULT_REPORT_DATE = dt.date(2025, 11, 26)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO 'yyyy-MM-dd' string."""
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def in_reach(df: DataFrame, first: dt.date, last: dt.date, lookback: int) -> DataFrame:
    """Rows dated from ``lookback`` days before ``first`` up to ``last``."""
    d = F.col("sale_date")
    return df.where((d >= F.lit(first - dt.timedelta(days=lookback))) & (d <= F.lit(last)))


@dataclass(frozen=True)
class ReportBase:
    """Rollups for the report dates ``first`` to ``last``, windowed ones with ``lookback`` days before each."""

    first: dt.date
    last: dt.date
    window_lines: DataFrame
    window_takings: DataFrame
    history_lines: DataFrame | None = None
    history_takings: DataFrame | None = None
    lookback: int = LOOKBACK_DAYS
    # All-history lines summed over their dates. Only a base for one report date can have them.
    summed_lines: DataFrame | None = None
    _dates: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def lines(self) -> DataFrame:
        if self.history_lines is None:
            raise ValueError("this report base was built without all-history rollups")
        return self.history_lines

    @property
    def undated_lines(self) -> DataFrame:
        """Lines for questions that count all history and do not look at the date of sale."""
        return self.lines if self.summed_lines is None else self.summed_lines

    @property
    def takings(self) -> DataFrame:
        if self.history_takings is None:
            raise ValueError("this report base was built without all-history rollups")
        return self.history_takings

    def needs(self, days: int) -> None:
        """Refuse a question that looks further back than the windowed rollups reach."""
        if days > self.lookback:
            raise ValueError(f"the question needs {days} days of sales; this base holds {self.lookback}")

    def dates(self) -> DataFrame:
        """One row per report date."""
        if self._dates is None:
            spark = self.window_lines.sparkSession
            object.__setattr__(self, "_dates", spark.range(1).select(
                F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias(AS_OF)))
        return self._dates

    def replicate(self, df: DataFrame) -> DataFrame:
        """Give rows that no report date changes, such as products, every report date."""
        if self.first == self.last:
            return df.withColumn(AS_OF, F.lit(self.first))
        return df.withColumn(AS_OF, F.explode(F.sequence(F.lit(self.first), F.lit(self.last))))

    @classmethod
    def from_rollups(cls, lines: DataFrame, takings: DataFrame, first: dt.date,
                     last: dt.date | None = None, lookback: int = LOOKBACK_DAYS,
                     window_lines: DataFrame | None = None,
                     summed_lines: DataFrame | None = None) -> "ReportBase":
        """Build from all-history rollups (lines already carry product attributes).

        ``window_lines`` may supply the windowed lines precomputed
        (see ``windowed_lines``); otherwise they are derived from ``lines``.
        ``summed_lines`` may supply the lines summed over their dates.
        """
        first = as_date(first)
        last = as_date(last) if last is not None else first
        if window_lines is None:
            window_lines = in_reach(lines, first, last, lookback)
        return cls(first=first, last=last, window_lines=window_lines,
                   window_takings=in_reach(takings, first, last, lookback),
                   history_lines=lines, history_takings=takings, lookback=lookback, summed_lines=summed_lines)

    @classmethod
    def from_tables(cls, tables: RetailTables, first: dt.date | str,
                    last: dt.date | str | None = None, lookback: int = LOOKBACK_DAYS,
                    history: bool = True) -> "ReportBase":
        """Build the rollups from the three tables.

        With ``history=False`` only receipts inside the look-back are read,
        which a windowed question alone needs; the time bound reaches the
        receipts scan.
        """
        first = as_date(first)
        last = as_date(last) if last is not None else first
        if history:
            lines = with_products(line_facts(tables.sale_items, tables.receipts), tables.products)
            takings = takings_facts(tables.receipts)
            return cls.from_rollups(lines, takings, first, last, lookback)
        since = first - dt.timedelta(days=lookback)
        lines = with_products(
            line_facts(tables.sale_items, tables.receipts, since, last), tables.products)
        takings = takings_facts(tables.receipts, since, last)
        return cls(first=first, last=last,
                   window_lines=in_reach(lines, first, last, lookback),
                   window_takings=in_reach(takings, first, last, lookback), lookback=lookback)


def product_only_base(tables: RetailTables, report_date: dt.date) -> ReportBase:
    """A base for questions that join lines to products only, never to receipts.

    Its lines carry no receipt flag, date or hour, and it has no windows or
    takings: only ``with_product()`` questions may read it.
    """
    lines = with_products(product_line_facts(tables.sale_items), tables.products)
    empty = lines.where(F.lit(False))
    return ReportBase(first=report_date, last=report_date, window_lines=empty,
                      window_takings=empty, history_lines=lines, history_takings=empty, lookback=0)


def windowed_lines(lines: DataFrame, first: dt.date, last: dt.date,
                   lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Lines within reach of the report dates, summed over the hour of day.

    Windowed questions never look at the hour, so this is the smallest input
    that answers all of them.
    """
    return _summed_by(in_reach(lines, first, last, lookback), "sale_date")


def lines_without_dates(lines: DataFrame) -> DataFrame:
    """Lines summed over the date of sale: a row per product and hour, however long the history is."""
    return _summed_by(lines, "sale_hour")


def _summed_by(lines: DataFrame, time: str) -> DataFrame:
    keys = ["has_receipt", "known_product", time, "product_id",
            "name_en", "category", "unit", "current_stock"]
    return lines.groupBy(*keys).agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("line_count").alias("line_count"))
