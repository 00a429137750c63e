"""Merging products that were entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import SCHEMAS


def merged_products(products: DataFrame) -> DataFrame:
    """One row for each set of equal products, with the ids it stands for and their whole stock.

    Products are equal if their names are, apart from case and outer spaces,
    and their units are, NULL like NULL. The row with the lowest product_id
    stays as it is; only its stock becomes the sum of all that are known.
    """
    others = [f for f in SCHEMAS["products"].names if f not in ("product_id", "current_stock")]
    row = F.struct("product_id", *others)
    return products.groupBy(F.lower(F.trim("name_en")).alias("_name"), F.col("unit").alias("_unit")).agg(
        F.min_by(row, "product_id").alias("kept"), F.sort_array(F.collect_list("product_id")).alias("merged_ids"),
        F.sum("current_stock").cast("bigint").alias("current_stock")).select("kept.*", "current_stock", "merged_ids")


def repoint_lines(sale_items: DataFrame, merged: DataFrame) -> DataFrame:
    """Sale lines with removed products replaced by the ones that stay; all other lines unchanged.

    Only removed products take part in the join, and lines without a product
    stay out of it.
    """
    moved = merged.select(F.col("product_id").alias("kept_id"), F.explode("merged_ids").alias("removed_id")) \
        .where("removed_id != kept_id")
    named, unnamed = sale_items.where("product_id is not null"), sale_items.where("product_id is null")
    changed = named.join(moved, F.col("product_id") == F.col("removed_id"), "left") \
        .withColumn("product_id", F.coalesce("kept_id", "product_id"))
    return changed.select(*sale_items.columns).unionByName(unnamed)


def merge_report(merged: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Each remaining product with its ids, stock, number of lines and units sold."""
    sold = sale_items.where("product_id is not null").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("units"))
    return merged.join(sold, "product_id", "left").select(
        "product_id", "name_en", "merged_ids", "current_stock", F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"))
