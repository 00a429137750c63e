"""Dense, ordered row numbers without pulling a table into one task.

Rows are range-partitioned on the ordering columns, stored once with their
place in their partition, and shifted by the row counts of the partitions
before them. Only those counts (one row per partition) meet in one place.
Range boundaries come from a sample of the rows, so the partitioned rows are
stored before they are counted: a second evaluation could cut them elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import store_once

ROW_BITS = 33  # of monotonically_increasing_id: the place within a partition


def with_serial_ids(df: DataFrame, order: list[str | Column], id_col: str,
                    start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start + 1, … in ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = store_once(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()), "serial-ids")
    part = F.shiftright("_at", ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_at") - F.shiftleft("_part", ROW_BITS)
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part") \
        .withColumn(id_col, (start_col + F.col("_offset") + place).cast("bigint")) \
        .drop("_part", "_at", "_offset")


def assign_serial_ids(new: DataFrame, existing: DataFrame, key: str,
                      order: list[str]) -> DataFrame:
    """Give ``new`` rows keys after the largest ``key`` of ``existing``, in ``order``.

    Child rows can then refer to the new keys. The current maximum is one
    scalar read from ``existing``.
    """
    top = existing.agg(F.max(key)).first()[0]
    return with_serial_ids(new, order, key, start=int(top or 0) + 1)
