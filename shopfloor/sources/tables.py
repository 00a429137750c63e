"""Declared schemas of the shop's tables, and typed readers and writers.

Every reader projects and casts to the declared types, so a file written by
another tool with a wider or narrower type still yields the same columns.
Projection happens before anything else, which lets Spark prune the Parquet
columns that a query does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("price_unit", T.DecimalType(18, 2)),
    T.StructField("price_subtotal", T.DecimalType(18, 2)),
    T.StructField("price_subtotal_incl", T.DecimalType(18, 2)),
])

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name_en", T.StringType()),
        T.StructField("name_local", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("current_price", T.DecimalType(10, 2)),
        T.StructField("unit", T.StringType()),
        T.StructField("current_stock", T.IntegerType()),
    ]),
    "receipts": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_time", T.TimestampNTZType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
    ]),
    "sale_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sold_price", T.DecimalType(10, 2)),
    ]),
    "pos_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("date_order", T.StringType()),
        T.StructField("pos_reference", T.StringType()),
        T.StructField("lines", T.ArrayType(POS_LINE)),
        T.StructField("state", T.StringType()),
        T.StructField("amount_total", T.DecimalType(18, 2)),
        T.StructField("amount_tax", T.DecimalType(18, 2)),
        T.StructField("amount_paid", T.DecimalType(18, 2)),
        T.StructField("amount_return", T.DecimalType(18, 2)),
    ]),
    "pos_products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("default_code", T.StringType()),
        T.StructField("pos_categ_id", T.LongType()),
        T.StructField("list_price", T.DecimalType(10, 2)),
        T.StructField("available_in_pos", T.BooleanType()),
    ]),
    "pos_categories": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "catalog_feed": T.StructType([
        T.StructField("position", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("local", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]),
    "order_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("placed_at", T.TimestampNTZType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("to_email", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "agent_traces": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("tool", T.StringType()),
        T.StructField("tool_input", T.StringType()),
        T.StructField("observation", T.StringType()),
    ]),
}

# Products whose stock is kept by taking sales off it: units sold since the last delivery can outgrow an int.
STOCKED_PRODUCTS = T.StructType([
    T.StructField(f.name, T.LongType()) if f.name == "current_stock" else f for f in SCHEMAS["products"].fields])


# Column defaults applied when a column is omitted from incoming rows: stock
# starts at 0, a receipt total at 0.00 and a sale time at the load time.
COLUMN_DEFAULTS = {
    "products": {"current_stock": 0},
    "receipts": {"total_amount": "0.00", "sale_time": "now"},
}


def with_defaults(df: DataFrame, name: str, now=None) -> DataFrame:
    """Fill columns of table ``name`` that ``df`` omits, then conform to the schema.

    Only absent columns get their default; an explicit NULL stays NULL.
    Declared columns without a default are added as NULL. ``now`` is the
    time given to an omitted sale time.
    """
    present = set(df.columns)
    for field in SCHEMAS[name].fields:
        if field.name in present:
            continue
        default = COLUMN_DEFAULTS.get(name, {}).get(field.name)
        if default == "now":
            value = F.lit(now).cast(field.dataType) if now is not None else F.localtimestamp()
        elif default is not None:
            value = F.lit(default)
        else:
            value = F.lit(None)
        df = df.withColumn(field.name, value.cast(field.dataType))
    return conform(df, name)


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``name`` with their types."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, location: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one declared table from ``location`` (a folder of tables in ``fmt``).

    Text formats (csv, json) are read with the declared schema rather than
    an inferred one.
    """
    path = table_path(location, name) if fmt == "parquet" else f"{location.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.schema(SCHEMAS[name])
        if fmt == "csv":
            reader = reader.option("header", "true")
    return conform(reader.load(path), name)


def write_table(df: DataFrame, location: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet table ``name`` under ``location``; returns its path.

    ``mode`` is 'overwrite' to replace the table or 'append' to add rows.
    """
    path = table_path(location, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass(frozen=True)
class RetailTables:
    """The three sales tables: product dimension, receipt headers, receipt lines."""

    products: DataFrame
    receipts: DataFrame
    sale_items: DataFrame

    def register(self, prefix: str = "") -> None:
        """Expose the tables as temporary views for SQL."""
        self.products.createOrReplaceTempView(f"{prefix}products")
        self.receipts.createOrReplaceTempView(f"{prefix}receipts")
        self.sale_items.createOrReplaceTempView(f"{prefix}sale_items")


def read_retail_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> RetailTables:
    """Read products, receipts and sale_items with their declared types."""
    return RetailTables(
        products=read_table(spark, location, "products", fmt),
        receipts=read_table(spark, location, "receipts", fmt),
        sale_items=read_table(spark, location, "sale_items", fmt),
    )


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a declared table from a database in ``partitions`` parallel key ranges.

    ``partition_column`` should be a numeric key (product_id, sale_id,
    item_id); ``lower`` and ``upper`` span its values. Each range is one
    query and one task, so no single connection carries the whole table.
    """
    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    return conform(df, name)


def write_retail_tables(tables: RetailTables, location: str, mode: str = "overwrite") -> None:
    """Write the three tables; receipts are partitioned by month of sale.

    Receipts are range-partitioned and sorted by time before the write, so
    each task writes few months, each month few files, and Parquet row-group
    statistics let time-bounded reads skip most of a month.
    """
    write_table(tables.products, location, "products", mode)
    months = tables.receipts.repartitionByRange("sale_time").sortWithinPartitions("sale_time") \
        .withColumn("sale_month", F.date_format("sale_time", "yyyy-MM"))
    write_table(months, location, "receipts", mode, partition_by=["sale_month"])
    write_table(tables.sale_items, location, "sale_items", mode)
