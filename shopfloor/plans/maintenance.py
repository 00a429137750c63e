"""Keeping the sales and POS tables: loading, pricing, totals, checks, deletes, syncs.

Every function returns new DataFrames; the ``write_*`` helpers store them.
Tables are never overwritten while they are being read: callers write to a
different location than they read from.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.facts import line_facts
from shopfloor.operators.keys import assign_serial_ids
from shopfloor.operators.ranking import top_k
from shopfloor.sources.tables import SCHEMAS, RetailTables, conform

TOTAL = "decimal(18,2)"
SUBTOTAL = "decimal(38,2)"


def _null_safe_split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a non-NULL ``key`` and rows with a NULL one.

    A NULL key never matches in a join, and in a shuffle all NULL keys land
    in one partition; handling them apart keeps that partition from growing
    with the data.
    """
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())


def _look_up(lines: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Every line, with the row of ``known`` that its ``key`` names or else NULLs.

    A line with a NULL key names no row. It goes through the join by its item_id,
    which spreads such lines over all tasks instead of gathering them in one.
    """
    spread = F.coalesce(F.col(key), F.col("item_id"))
    return lines.join(known, (spread == F.col(known_key)) & F.col(key).isNotNull(), "left")


def line_totals(sale_items: DataFrame) -> DataFrame:
    """Σ quantity × sold_price per non-NULL sale_id."""
    return sale_items.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.sum(F.col("quantity") * F.col("sold_price")).cast(SUBTOTAL).alias("line_total"))


def rollup_sale_totals(receipts: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Every receipt with total_amount = Σ quantity × sold_price of its lines, 0.00 if none."""
    totals = line_totals(sale_items)
    return receipts.select("sale_id", "sale_time").join(totals, "sale_id", "left").select(
        "sale_id", "sale_time",
        F.coalesce(F.col("line_total"), F.lit(0)).cast(TOTAL).alias("total_amount"))


def price_sale_lines(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines priced at their product's current price; unknown or unpriced products drop out."""
    prices = products.where(F.col("current_price").isNotNull()) \
        .select("product_id", F.col("current_price").alias("price"))
    return sale_items.join(prices, "product_id", "inner").select(
        "item_id", "sale_id", "product_id", "quantity",
        F.col("price").cast("decimal(10,2)").alias("sold_price"))


def load_sales_history(receipts: DataFrame, sale_items: DataFrame, products: DataFrame,
                       staging: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keyed tables from raw headers and lines: (receipts, sale_items, quarantine).

    Each item_id is loaded once. A line whose non-NULL sale_id or product_id
    matches no receipt or product is quarantined with the reason; NULL
    foreign keys are allowed. Receipt totals are rolled up from the loaded
    lines, replacing the stored ones. With ``staging`` the checked lines are
    written there once and read back, so storing all three results reads the
    raw lines a single time.
    """
    # Rows of one item_id are copies, so any will do. Sorting them needs less memory than a hash table of all ids.
    items = top_k(sale_items, [F.col("item_id")], by="item_id")
    sale_keys = receipts.select(F.col("sale_id").alias("_sale_key")).distinct()
    product_keys = products.select(F.col("product_id").alias("_product_key")).distinct()
    checked = _look_up(_look_up(items, "sale_id", sale_keys, "_sale_key"), "product_id", product_keys, "_product_key")
    reason = F.when(F.col("sale_id").isNotNull() & F.col("_sale_key").isNull(), "sale_fk_missing") \
        .when(F.col("product_id").isNotNull() & F.col("_product_key").isNull(),
              "product_fk_missing")
    checked = checked.withColumn("reject_reason", reason)
    if staging:
        checked.write.mode("overwrite").parquet(staging)
        checked = checked.sparkSession.read.parquet(staging)
    loaded = conform(checked.where(F.col("reject_reason").isNull()), "sale_items")
    quarantine = checked.where(F.col("reject_reason").isNotNull()) \
        .select(*SCHEMAS["sale_items"].fieldNames(), "reject_reason")
    return rollup_sale_totals(receipts, loaded), loaded, quarantine


def delete_receipts(receipts: DataFrame, sale_items: DataFrame,
                    doomed: Column) -> tuple[DataFrame, DataFrame]:
    """Remove receipts where ``doomed`` holds and, by cascade, their lines.

    A NULL predicate keeps the receipt. Lines with a NULL or unmatched
    sale_id stay.
    """
    doomed = F.coalesce(doomed, F.lit(False))
    deleted = receipts.where(doomed).select(F.col("sale_id").alias("_gone"))
    keyed, unkeyed = _null_safe_split(sale_items, "sale_id")
    kept_items = keyed.join(deleted, F.col("sale_id") == F.col("_gone"), "left_anti") \
        .unionByName(unkeyed)
    return receipts.where(~doomed), kept_items


def check_constraints(tables: RetailTables) -> DataFrame:
    """Violations per (table_name, rule), zero counts included.

    Each table is scanned once for its row-level rules; duplicate keys and
    foreign keys add one aggregation or anti join each.
    """
    p, r, s = tables.products, tables.receipts, tables.sale_items

    def too_long(col: str, limit: int) -> Column:
        return F.count_if(F.char_length(F.col(col)) > limit)

    def duplicates(df: DataFrame, key: str) -> DataFrame:
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))),
                                     F.lit(0)).alias("v"))

    def anti(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull())
        return child.where(F.col(key).isNotNull()).join(
            keys, F.col(key) == F.col("_k"), "left_anti").agg(F.count(F.lit(1)).alias("v"))

    def rows(table: str, df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "rule", "violations") \
            .select(F.lit(table).alias("table_name"), "rule",
                    F.col("violations").cast("bigint").alias("violations"))

    def one(df: DataFrame, rule: str) -> DataFrame:
        return df.select(F.col("v").cast("bigint").alias(rule))

    prod = p.agg(
        F.count_if(F.col("product_id").isNull()).alias("pk_null"),
        F.count_if(F.col("name_en").isNull()).alias("name_en_null"),
        too_long("name_en", 100).alias("name_en_too_long"),
        too_long("name_local", 100).alias("name_local_too_long"),
        too_long("category", 50).alias("category_too_long"),
        too_long("unit", 20).alias("unit_too_long"))
    rec = r.agg(
        F.count_if(F.col("sale_id").isNull()).alias("pk_null"),
        F.count_if(F.abs(F.col("total_amount")) >= 100_000_000).alias("total_out_of_range"))
    items = s.agg(
        F.count_if(F.col("item_id").isNull()).alias("pk_null"),
        F.count_if(F.col("quantity").isNull()).alias("quantity_null"),
        F.count_if(F.col("sold_price").isNull()).alias("sold_price_null"))
    return functools.reduce(DataFrame.unionByName, [
        rows("products", prod), rows("products", one(duplicates(p, "product_id"), "pk_duplicate")),
        rows("receipts", rec), rows("receipts", one(duplicates(r, "sale_id"), "pk_duplicate")),
        rows("sale_items", items),
        rows("sale_items", one(duplicates(s, "item_id"), "pk_duplicate")),
        rows("sale_items", one(anti(s, "sale_id", r, "sale_id"), "sale_fk_missing")),
        rows("sale_items", one(anti(s, "product_id", p, "product_id"), "product_fk_missing")),
    ])


POS_LINE_FIELDS = ["line_id", "product_id", "qty", "price_unit", "price_subtotal",
                   "price_subtotal_incl"]


def assemble_pos_orders(receipts: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Receipts with lines as nested POS orders with subtotals and paid totals.

    Lines are ordered by line_id, then quantity, then price. Receipts without
    lines give no order.

    Lines are shuffled as they are stored and nested only then: all of them are
    kept, so nesting them first would only make the shuffle larger. The number
    of partitions is given, because nesting takes much more memory than the size
    of the shuffled lines suggests.
    """
    money = TOTAL
    partitions = int(sale_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subtotal = (F.col("sold_price") * F.col("quantity")).cast(money)
    nested = sale_items.where(F.col("sale_id").isNotNull()).repartition(partitions, "sale_id").groupBy("sale_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "quantity", "sold_price", "product_id"))).alias("lines"),
        F.sum(subtotal).cast(money).alias("amount_total"))

    def pos_line(x: Column) -> Column:
        subtotal = (x["sold_price"] * x["quantity"]).cast(money)
        return F.struct(
            x["item_id"].alias("line_id"), x["product_id"].alias("product_id"),
            x["quantity"].alias("qty"), x["sold_price"].cast(money).alias("price_unit"),
            subtotal.alias("price_subtotal"), subtotal.alias("price_subtotal_incl"))

    heads = receipts.select("sale_id", "sale_time")
    zero = F.lit(0).cast(money)
    return nested.join(heads, "sale_id", "inner").select(
        F.col("sale_id").alias("order_id"),
        F.date_format("sale_time", "yyyy-MM-dd HH:mm:ss").alias("date_order"),
        F.transform("lines", pos_line).alias("lines"),
        "amount_total", zero.alias("amount_tax"),
        F.col("amount_total").alias("amount_paid"), zero.alias("amount_return"),
        F.lit("paid").alias("state"))


def sync_pos_catalog(feed: DataFrame, categories: DataFrame,
                     products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create POS categories and products named by the feed but missing; never update.

    Names match exactly. New ids continue after the current maximum in the
    order of each name's first feed position. Returns (categories, products)
    after the sync; running it again on its own output adds nothing.
    """
    first_cat = feed.where(F.col("cat").isNotNull()).groupBy(F.col("cat").alias("name")) \
        .agg(F.min("position").alias("position"))
    new_cats = first_cat.join(categories.select("name"), "name", "left_anti")
    new_cats = assign_serial_ids(new_cats, categories, "id", ["position"])
    all_cats = categories.unionByName(new_cats.select("id", "name"))
    cat_ids = all_cats.groupBy(F.col("name").alias("cat")).agg(F.min("id").alias("pos_categ_id"))

    first_row = feed.groupBy("name").agg(
        F.min_by(F.struct("position", "local", "cat", "price"), F.col("position")).alias("r")) \
        .select("name", "r.*")
    new_products = first_row.join(products.select("name"), "name", "left_anti") \
        .join(cat_ids, "cat", "left")
    new_products = assign_serial_ids(new_products, products, "id", ["position"])
    created = new_products.select(
        "id", "name", F.col("local").alias("default_code"), "pos_categ_id",
        F.col("price").alias("list_price"), F.lit(True).alias("available_in_pos"))
    return all_cats, conform(products.unionByName(created), "pos_products")


def reconcile_receipt_totals(receipts: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Receipts whose stored total is NULL or differs from the sum of their lines.

    Repeated copies of a line (same item_id) count once.
    """
    totals = line_totals(sale_items.dropDuplicates(["item_id"]))
    joined = receipts.join(totals, "sale_id", "left").withColumn(
        "line_total", F.coalesce(F.col("line_total"), F.lit(0).cast(SUBTOTAL)))
    stored, lines = F.col("total_amount"), F.col("line_total")
    return joined.where(stored.isNull() | (stored != lines)).select(
        "sale_id", "total_amount", "line_total", (stored - lines).cast(SUBTOTAL).alias("difference"))


def reconcile_pos_orders(pos_orders: DataFrame) -> DataFrame:
    """POS orders whose header amounts disagree with their lines (each order once)."""
    orders = pos_orders.dropDuplicates(["order_id"])
    line_total = F.aggregate(
        "lines", F.lit(0).cast(SUBTOTAL),
        lambda acc, x: (acc + F.coalesce(x["price_subtotal"], F.lit(0))).cast(SUBTOTAL))
    consistent = F.forall("lines", lambda x: x["price_subtotal"].eqNullSafe(
        x["price_unit"] * x["qty"]))
    checked = orders.select("order_id", "amount_total", "amount_paid",
                            line_total.alias("line_total"),
                            F.coalesce(consistent, F.lit(True)).alias("lines_consistent"))
    bad = (~F.col("amount_total").eqNullSafe(F.col("line_total"))) \
        | (~F.col("amount_paid").eqNullSafe(F.col("amount_total"))) | ~F.col("lines_consistent")
    return checked.where(bad).select("order_id", "amount_total", "line_total", "lines_consistent")


def daily_product_rollup(receipts: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Lines by (sale_date, sale_hour, product_id): units, revenue and line count.

    Lines whose receipt is missing or has no time fall in the group with a
    NULL date and hour; a NULL product is a group of its own.
    """
    facts = line_facts(sale_items, receipts)
    return facts.groupBy("sale_date", "sale_hour", "product_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast(SUBTOTAL).alias("revenue"),
        F.sum("line_count").alias("line_count"))


def hourly_takings_rollup(receipts: DataFrame) -> DataFrame:
    """Receipt takings and counts by (sale_date, sale_hour)."""
    return receipts.groupBy(
        F.to_date("sale_time").alias("sale_date"),
        F.hour("sale_time").alias("sale_hour")).agg(
        F.sum("total_amount").cast(SUBTOTAL).alias("takings"),
        F.count(F.lit(1)).alias("receipt_count"))
