"""Sale lines stored by month of sale, so that a day or month is found without reading all history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.tables import SCHEMAS

STORED = T.StructType([*SCHEMAS["sale_items"].fields, T.StructField("sale_time", T.TimestampNTZType()),
                       T.StructField("sale_month", T.DateType())])


def timed_lines(sale_items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every sale line as given, with the time and month of its receipt; NULL where there is none."""
    times = receipts.where("sale_id is not null").select("sale_id", "sale_time")
    timed = sale_items.where("sale_id is not null").join(times, "sale_id", "left").select(*sale_items.columns, "sale_time")
    # Lines without a receipt would all meet in one task of the join.
    loose = sale_items.where("sale_id is null").withColumn("sale_time", F.lit(None).cast("timestamp_ntz"))
    return timed.unionByName(loose).withColumn("sale_month", F.trunc("sale_time", "month"))


def add_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``lines`` into the folders of their months; with ``replace``, in place of all that is stored.

    Adding only puts new files beside the old ones, in the months that have new
    lines. Rows are cut into ranges by time, and by item within one time, so a
    month has few files and no task takes a whole month or all lines without one.
    """
    lines.repartitionByRange("sale_time", "item_id").sortWithinPartitions("sale_time").write \
        .mode("overwrite" if replace else "append").partitionBy("sale_month").parquet(path)


def read_lines(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The stored lines, or those sold from ``first`` to ``last``; then only these months are read."""
    lines = spark.read.schema(STORED).parquet(path)
    if first is not None:
        lines = lines.where((F.col("sale_month") >= F.lit(first.replace(day=1))) & (F.col("sale_time") >= F.lit(first)))
    if last is not None:
        end = last + dt.timedelta(days=1)
        lines = lines.where((F.col("sale_month") <= F.lit(last)) & (F.col("sale_time") < F.lit(end)))
    return lines
