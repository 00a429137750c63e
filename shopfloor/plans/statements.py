"""Monthly sales statement: units, revenue and receipts with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.tables import RetailTables

# In the order of their grouping ids.
LEVELS = ["month_category", "month", "category", "total"]


def monthly_sales_statement(tables: RetailTables) -> DataFrame:
    """Sales by month and category, with a row per month, per category and for everything.

    ``level`` tells the rows apart, as a NULL category is one of its own and no
    subtotal. Only lines with a timed receipt and a known product count.
    Receipts are counted once on each level, though they may hold several
    categories. For that, one line of each receipt and one of each of its
    categories are marked before lines meet receipts. Marking needs lines
    sorted by receipt, and so does the join: a task sorts its lines once and
    holds no table of receipts. The levels are made from the few sums by month
    and category.
    """
    timed = tables.receipts.where("sale_time is not null").select(
        "sale_id", F.trunc("sale_time", "month").alias("month"))
    lines = tables.sale_items.where("sale_id is not null and product_id is not null")
    sold = lines.join(tables.products.select("product_id", "category"), "product_id").select(
        "sale_id", "category", "quantity", "sold_price")
    marked = _mark_firsts(sold, "category", "first_line").join(_mark_firsts(timed, "month", "first_header"), "sale_id")
    # Which rows to count for the receipts of each level.
    once = {"month_category": "first_of_category and first_of_month", "month": "first_line and first_of_month",
            "category": "first_of_category and first_header", "total": "first_line and first_header"}
    counts = [f"{level}_receipts" for level in LEVELS]
    sums = marked.groupBy("month", "category").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("sold_price")).alias("revenue"),
        *[F.count_if(F.expr(once[level])).alias(name) for level, name in zip(LEVELS, counts, strict=True)])
    month, category = F.col("month"), F.col("category")
    statement = sums.groupingSets([[month, category], [month], [category], []], month, category).agg(
        (F.grouping_id() + 1).cast("int").alias("place"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), *[F.sum(name).alias(name) for name in counts])
    return statement.select(F.element_at(F.array(*map(F.lit, LEVELS)), F.col("place")).alias("level"), "month", "category", "units",
                            "revenue", F.element_at(F.array(*counts), F.col("place")).alias("receipts"))


def _mark_firsts(rows: DataFrame, column: str, first: str) -> DataFrame:
    """Mark one row of each sale_id as ``first``, and one of each of its values in ``column`` as first_of_``column``."""
    by_value = Window.partitionBy("sale_id").orderBy(column)
    turn = F.row_number().over(by_value)
    return rows.withColumns({first: turn == 1, f"first_of_{column}": turn == F.rank().over(by_value)})
