"""Top-k and defaults per report date.

Rankings run per report date (``as_of``). Spark turns a row_number filter
into a partial per-partition limit before the shuffle, so only k rows per
task and date cross the network however many candidates there are.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.periods import AS_OF

if TYPE_CHECKING:
    from shopfloor.plans.base import ReportBase


def top_k(df: DataFrame, order: list[Column], k: int = 1,
          rank_col: str | None = None, by: str = AS_OF) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``.

    ``order`` must make the ranking total (end with a unique key) so that
    ties are broken the same way on every run.
    """
    ranked = df.withColumn("_rank", F.row_number().over(
        Window.partitionBy(by).orderBy(*order)))
    ranked = ranked.where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def fill_dates(dates: DataFrame, per_date: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """One row per report date: ``per_date`` values, or ``defaults`` where absent.

    ``dates`` holds one row per report date, so this join is bounded by the
    number of report dates, not by the data.
    """
    joined = dates.join(per_date, AS_OF, "left")
    if not defaults:
        return joined
    return joined.select(*[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults
                           else F.col(c) for c in joined.columns])


def per_date(base: "ReportBase", rows: DataFrame, aggs: list[Column],
             defaults: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate ``rows`` once per report date, with ``defaults`` for empty dates.

    For a single report date this is a global aggregate, which always yields
    exactly one row, so no join with the report dates is needed.
    """
    defaults = defaults or {}
    if base.first == base.last:
        out = rows.agg(*aggs)
        return out.select(F.lit(base.first).alias(AS_OF), *[
            F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
            for c in out.columns])
    return fill_dates(base.dates(), rows.groupBy(AS_OF).agg(*aggs), defaults)
