"""Frequent product sets with Spark's parallel FP-growth.

FP-growth finds every set of products contained in at least a minimum number
of baskets without listing the pairs inside each basket: each basket is sent
once per item group to the task mining that group (parallel FP-growth, Li et
al., RecSys 2008), so a hot product spreads no further than its group.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_support_count(baskets: int, share: float) -> int:
    """The smallest basket count that is at least ``share`` of ``baskets``."""
    return max(1, math.ceil(round(share * baskets, 9)))


def frequent_sets(baskets: DataFrame, min_count: int, total: int,
                  sizes: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Sets (sorted arrays) of ``sizes`` items found in at least ``min_count`` baskets.

    ``baskets`` has one array of distinct items per basket in column
    ``items``; ``total`` is its number of rows.
    """
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, receipts bigint")
    # FP-growth keeps sets with count ≥ ceil(minSupport × total); half a basket
    # below min_count makes that bound exactly min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total).fit(baskets)
    found = model.freqItemsets
    return found.where(F.size("items").isin(*sizes) & (F.col("freq") >= min_count)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("receipts"))
