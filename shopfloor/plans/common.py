"""Line filters shared by the report questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined() -> Column:
    """Lines whose receipt and product both exist: the usual join of the three tables."""
    return F.col("has_receipt") & F.col("known_product")


def with_receipt() -> Column:
    """Lines whose receipt exists, whatever their product."""
    return F.col("has_receipt")


def with_product() -> Column:
    """Lines whose product exists, whatever their receipt."""
    return F.col("known_product")
