"""Jobs over a folder of tables: each reads the tables it needs and returns a DataFrame.

Jobs that store tables take an ``output`` folder; without one they write to
a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import (
    adhoc, audit, bookings, changes, closing, insights, maintenance, matching, merging, months, orders,
    patterns, report, statements, stock, summaries)
from shopfloor.plans.base import DEFAULT_REPORT_DATE, ReportBase, as_date, product_only_base
from shopfloor.plans.custom import answer_custom_questions
from shopfloor.session import scratch_location, separate_session, shared_dir
from shopfloor.sources.batches import BatchStore
from shopfloor.sources.tables import (
    RetailTables, read_retail_tables, read_table, table_path, write_retail_tables,
    write_table)
from shopfloor.streaming import pos_feed
from shopfloor.streaming import stock as live_stock

DEFAULT_CUTOFF = dt.datetime(2024, 10, 1)
DEFAULT_BACKFILL = (dt.date(2025, 11, 1), dt.date(2025, 11, 30))
DEFAULT_FORECAST_DATE = dt.date(2025, 11, 26)
ADHOC_EXAMPLE = """
SELECT p.name_en, SUM(i.quantity * i.sold_price) AS revenue
FROM sale_items i JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
GROUP BY p.name_en ORDER BY revenue DESC, p.name_en
"""


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output or scratch_location(spark, name)


# Stock ----------------------------------------------------------------------

def stock_cover_by_product(spark: SparkSession, location: str,
                           report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Every product's last-30-days units, days of cover and restock alert."""
    tables = read_retail_tables(spark, location)
    base = ReportBase.from_tables(tables, as_date(report_date), lookback=30, history=False)
    return stock.stock_cover_by_product(base, tables.products).drop("as_of")


def restock_list(spark: SparkSession, location: str,
                 report_date: dt.date | str = DEFAULT_REPORT_DATE, threshold: int = 3) -> DataFrame:
    """Products whose stock covers fewer than ``threshold`` days, most urgent first."""
    tables = read_retail_tables(spark, location)
    base = ReportBase.from_tables(tables, as_date(report_date), lookback=30, history=False)
    return stock.restock_list(base, threshold).drop("as_of").orderBy("rank")


def weekday_hour_sales(spark: SparkSession, location: str) -> DataFrame:
    """Units, revenue and selling dates per weekday and hour over all history."""
    tables = read_retail_tables(spark, location)
    base = ReportBase.from_tables(tables, DEFAULT_REPORT_DATE, lookback=0)
    return patterns.weekday_hour_sales(base)


def category_revenue_share(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and percent of all-history revenue per product category."""
    tables = read_retail_tables(spark, location)
    base = product_only_base(tables, DEFAULT_REPORT_DATE)
    return summaries.category_revenue_share(base).drop("as_of")


def monthly_sales_statement(spark: SparkSession, location: str) -> DataFrame:
    """Sales by month and category with subtotals and a grand total."""
    return statements.monthly_sales_statement(read_retail_tables(spark, location))


def explain_revenue_change(spark: SparkSession, location: str,
                           report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each product's change in revenue over the last 30 days, split into volume and price."""
    return changes.explain_revenue_change(read_retail_tables(spark, location), as_date(report_date))


def flag_unusual_sales(spark: SparkSession, location: str) -> DataFrame:
    """Products and days whose sales were far from normal."""
    return changes.flag_unusual_sales(read_retail_tables(spark, location))


# Report ---------------------------------------------------------------------

def build_daily_report(spark: SparkSession, location: str,
                       report_date: dt.date | str = DEFAULT_REPORT_DATE,
                       output: str | None = None) -> DataFrame:
    """All 49 answers for a report date, stored as the current report."""
    tables = read_retail_tables(spark, location)
    stored = report.build_report(tables, _out(spark, output, "report"), report_date)
    return stored.select(*report.ANSWER_COLUMNS).orderBy("position")


def report_document(spark: SparkSession, location: str,
                    report_date: dt.date | str = DEFAULT_REPORT_DATE,
                    wrapper: str = "{report}", output: str | None = None) -> DataFrame:
    """The report as one question-and-answer text inside ``wrapper``."""
    answers = build_daily_report(spark, location, report_date, output)
    return report.report_document(answers, wrapper).select("context")


def refresh_report_snapshot(spark: SparkSession, location: str,
                            report_date: dt.date | str = DEFAULT_REPORT_DATE,
                            now: dt.datetime | None = None,
                            ttl_seconds: int = report.SNAPSHOT_TTL_SECONDS,
                            output: str | None = None) -> DataFrame:
    """The stored report for a date, recomputed only when missing or stale.

    Without ``output``, each folder of tables has one place for its reports
    under the shared folder, so the next call finds what this one stored.
    """
    tables = read_retail_tables(spark, location)
    target = output or os.path.join(shared_dir(spark), "shopfloor", "snapshots", sha256(location.encode()).hexdigest()[:16])
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    snap = report.refresh_snapshot(tables, target, report_date, now, ttl_seconds)
    return snap.select("as_of", "position", "question_key", "answer", "computed_at") \
        .orderBy("position")


def report_backfill(spark: SparkSession, location: str,
                    first: dt.date | str = DEFAULT_BACKFILL[0],
                    last: dt.date | str = DEFAULT_BACKFILL[1],
                    output: str | None = None) -> DataFrame:
    """The 49-answer report for every date of a range."""
    tables = read_retail_tables(spark, location)
    history = report.backfill_reports(tables, _out(spark, output, "backfill"), first, last)
    return history.select(F.col("as_of").cast("date").alias("as_of"), "position",
                          "question_key", "answer")


# Table maintenance ----------------------------------------------------------

def daily_product_rollup(spark: SparkSession, location: str,
                         output: str | None = None) -> DataFrame:
    """Sale lines by (date, hour, product), written as a table."""
    t = read_retail_tables(spark, location)
    path = write_table(maintenance.daily_product_rollup(t.receipts, t.sale_items),
                       _out(spark, output, "rollups"), "daily_product_rollup")
    return spark.read.parquet(path)


def hourly_takings_rollup(spark: SparkSession, location: str,
                          output: str | None = None) -> DataFrame:
    """Receipt takings by (date, hour), written as a table."""
    t = read_retail_tables(spark, location)
    path = write_table(maintenance.hourly_takings_rollup(t.receipts),
                       _out(spark, output, "rollups"), "hourly_takings_rollup")
    return spark.read.parquet(path)


def load_sales_history(spark: SparkSession, location: str,
                       output: str | None = None) -> DataFrame:
    """Load raw headers and lines into keyed tables with rolled-up totals."""
    raw = read_retail_tables(spark, location)
    target = _out(spark, output, "sales")
    receipts, items, quarantine = maintenance.load_sales_history(
        raw.receipts, raw.sale_items, raw.products, staging=os.path.join(target, "_checked"))
    write_table(quarantine, target, "quarantine")
    write_retail_tables(RetailTables(raw.products, receipts, items), target)
    return spark.read.parquet(table_path(target, "receipts")).select(
        "sale_id", "sale_time", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"))


def price_sale_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines priced at their product's current price."""
    t = read_retail_tables(spark, location)
    return maintenance.price_sale_lines(t.sale_items, t.products)


def rollup_sale_totals(spark: SparkSession, location: str) -> DataFrame:
    """Receipts with totals set to the sum of their lines."""
    t = read_retail_tables(spark, location)
    return maintenance.rollup_sale_totals(t.receipts, t.sale_items)


def check_retail_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Violation counts per table and rule.

    Tables are checked as stored: a cast to the declared types would end the
    job at the first total that is out of range, instead of counting it.
    """
    stored = (spark.read.parquet(table_path(location, name)) for name in ("products", "receipts", "sale_items"))
    return maintenance.check_constraints(RetailTables(*stored))


def delete_receipts_cascade(spark: SparkSession, location: str,
                            cutoff: dt.datetime = DEFAULT_CUTOFF,
                            output: str | None = None) -> DataFrame:
    """Delete receipts before ``cutoff`` and their lines; returns the remaining lines."""
    t = read_retail_tables(spark, location)
    doomed = F.col("sale_time") < F.lit(cutoff).cast("timestamp_ntz")
    receipts, items = maintenance.delete_receipts(t.receipts, t.sale_items, doomed)
    target = _out(spark, output, "sales")
    write_retail_tables(RetailTables(t.products, receipts, items), target)
    return read_table(spark, target, "sale_items")


def assemble_pos_orders(spark: SparkSession, location: str) -> DataFrame:
    """Receipts and their lines as nested POS orders."""
    t = read_retail_tables(spark, location)
    return maintenance.assemble_pos_orders(t.receipts, t.sale_items)


def sync_pos_catalog(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Create missing POS categories and products from the catalog feed."""
    feed = read_table(spark, location, "catalog_feed")
    cats, prods = maintenance.sync_pos_catalog(
        feed, read_table(spark, location, "pos_categories"),
        read_table(spark, location, "pos_products"))
    target = _out(spark, output, "pos")
    write_table(cats, target, "pos_categories")
    write_table(prods, target, "pos_products")
    return read_table(spark, target, "pos_products")


def reconcile_receipt_totals(spark: SparkSession, location: str) -> DataFrame:
    """Receipts whose stored total differs from their lines."""
    t = read_retail_tables(spark, location)
    return maintenance.reconcile_receipt_totals(t.receipts, t.sale_items)


def reconcile_pos_order_amounts(spark: SparkSession, location: str) -> DataFrame:
    """POS orders whose header amounts disagree with their lines."""
    return maintenance.reconcile_pos_orders(read_table(spark, location, "pos_orders"))


def append_pos_sales(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Book the paid POS orders as new sales; returns all receipts, old and new.

    ``output`` is a store of sales that grows from run to run; a new one
    starts with the existing receipts and lines.
    """
    store = BatchStore(spark, _out(spark, output, "booked-sales"), bookings.SALES_SCHEMAS)
    tables = read_retail_tables(spark, location)
    bookings.open_sales(store, tables)
    bookings.book_orders(read_table(spark, location, "pos_orders"), store, tables.products)
    return store.read("receipts")


def close_shop_day(spark: SparkSession, location: str, report_date: dt.date | str = DEFAULT_REPORT_DATE,
                   output: str | None = None) -> DataFrame:
    """Book the day's POS orders, take them off the stock and store the report; returns its answers.

    ``output`` is the store of the shop's tables that grows from day to day; a
    new one starts with the existing products, receipts and lines.
    """
    store = BatchStore(spark, _out(spark, output, "closed-days"), closing.SHOP_SCHEMAS)
    answers = closing.close_day(read_retail_tables(spark, location), read_table(spark, location, "pos_orders"), store, as_date(report_date))
    return answers.select("as_of", "position", "question_key", "answer").orderBy("position")


def store_lines_by_month(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Sale lines with their time of sale, stored by month."""
    tables, path = read_retail_tables(spark, location), os.path.join(_out(spark, output, "lines-by-month"), "lines")
    months.add_lines(months.timed_lines(tables.sale_items, tables.receipts), path, replace=True)
    return months.read_lines(spark, path)


def merge_duplicate_products(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merge products that were entered more than once and point their sale lines to the ones that stay."""
    tables, target = read_retail_tables(spark, location), _out(spark, output, "merged-products")
    merged = spark.read.parquet(write_table(merging.merged_products(tables.products), target, "products"))
    write_table(merging.repoint_lines(tables.sale_items, merged), target, "sale_items")
    return merging.merge_report(merged, read_table(spark, target, "sale_items"))


# Orders ---------------------------------------------------------------------

def _requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "order_requests")


def parse_order_items(spark: SparkSession, location: str) -> DataFrame:
    """One row per item of each order request, with lenient defaults."""
    return orders.parse_order_items(_requests(spark, location))


def validate_orders(spark: SparkSession, location: str) -> DataFrame:
    """Each order request's validity and the first rule its payload breaks."""
    return orders.validate_orders(_requests(spark, location))


def stamp_orders(spark: SparkSession, location: str) -> DataFrame:
    """Order label, customer defaults and items (or the default basket) per request."""
    return orders.stamp_orders(_requests(spark, location)).drop("placed_at")


def invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Numbered invoice lines per order request."""
    return orders.invoice_lines(orders.stamp_orders(_requests(spark, location)))


def purchase_list(spark: SparkSession, location: str) -> DataFrame:
    """Each day's order requests as one list of items to buy."""
    return orders.purchase_list(orders.stamp_orders(_requests(spark, location)), read_table(spark, location, "products"))


def match_order_items(spark: SparkSession, location: str) -> DataFrame:
    """The catalog product that each requested item means."""
    return matching.match_order_items(parse_order_items(spark, location), read_table(spark, location, "products"))


def invoice_outbox(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """One unsent invoice message per order request, written as the outbox table."""
    messages = orders.invoice_outbox(orders.stamp_orders(_requests(spark, location)))
    return spark.read.parquet(write_table(messages, _out(spark, output, "invoices"), "outbox"))


def invoice_order_requests(spark: SparkSession, location: str,
                           output: str | None = None) -> DataFrame:
    """Write validation, invoice lines, invoice summaries and outbox; return summaries."""
    target = _out(spark, output, "invoices")
    stage = os.path.join(target, "_stamped")
    for name, df in orders.invoice_requests(_requests(spark, location), staging=stage).items():
        df.write.mode("overwrite").parquet(os.path.join(target, name))
    return spark.read.parquet(os.path.join(target, "invoices"))


# Ad hoc ---------------------------------------------------------------------

def run_adhoc_sql(spark: SparkSession, location: str, text: str = ADHOC_EXAMPLE,
                  limit: int = adhoc.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Run read-only SQL over the sales tables; five rows unless told otherwise."""
    return adhoc.run_sql(read_retail_tables(separate_session(spark), location), text, limit)


def describe_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Columns and types of the three sales tables; three sample rows each are written aside."""
    tables = read_retail_tables(spark, location)
    target = _out(spark, output, "describe")
    adhoc.sample_rows(tables).write.mode("overwrite").parquet(os.path.join(target, "samples"))
    return adhoc.describe(tables)


def last_query_per_request(spark: SparkSession, location: str) -> DataFrame:
    """Input and result of each assistant request's last SQL step."""
    return adhoc.last_query(read_table(spark, location, "agent_traces"))


def audit_assistant_requests(spark: SparkSession, location: str) -> DataFrame:
    """How the queries of each assistant request kept the assistant's rules."""
    return audit.audit_requests(read_table(spark, location, "agent_traces"))


def common_assistant_queries(spark: SparkSession, location: str) -> DataFrame:
    """The assistant's query patterns with their runs, requests and failures."""
    return audit.common_queries(read_table(spark, location, "agent_traces"))


# Streaming ------------------------------------------------------------------

def _feed(spark: SparkSession, location: str) -> DataFrame:
    # A glob path streams the table whether it is one file or a folder of part files.
    return pos_feed.read_feed(spark, f"{location.rstrip('/')}/pos_orders.parque[t]")


def ingest_pos_order_stream(spark: SparkSession, location: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Ingest the POS feed into receipts and sale_items; returns the receipts."""
    target = _out(spark, output, "pos_ingest")
    checkpoint = checkpoint or os.path.join(target, "_checkpoints")
    pos_feed.ingest(_feed(spark, location), target, checkpoint).awaitTermination()
    return pos_feed.read_batches(spark, os.path.join(target, "receipts"),
                                 pos_feed.INGESTED_RECEIPTS)


def _live_rollup(spark: SparkSession, location: str, target: str,
                 rollup: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    feed, log = _feed(spark, location), os.path.join(target, "log")
    pos_feed.start_changelog(feed, rollup, log, os.path.join(target, "_checkpoint"), keys).awaitTermination()
    return pos_feed.latest_values(spark, log, keys, rollup(pos_feed.classify(feed)).schema)


def stream_hourly_takings(spark: SparkSession, location: str,
                          output: str | None = None) -> DataFrame:
    """Live takings per clock hour from the POS feed, as of the latest batch."""
    target = _out(spark, output, "pos_hourly")
    return _live_rollup(spark, location, target, pos_feed.hourly_takings, ["window_start"])


def stream_product_units_daily(spark: SparkSession, location: str,
                               output: str | None = None) -> DataFrame:
    """Live units and revenue per product and day from the POS feed."""
    target = _out(spark, output, "pos_daily")
    return _live_rollup(spark, location, target, pos_feed.product_units_daily, ["sale_date", "product_id"])


def keep_stock_current(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Take the POS feed's sales off the stock; returns every product's stock and when it ran out."""
    target, opening = _out(spark, output, "live-stock"), read_table(spark, location, "products")
    live_stock.keep_stock(_feed(spark, location), opening, target, os.path.join(target, "_checkpoint")).awaitTermination()
    return live_stock.stock_levels(spark, target, opening)


# Insights -------------------------------------------------------------------

def approx_daily_distinct_products(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct products sold per day."""
    return insights.daily_distinct_products(read_retail_tables(spark, location))


def approx_receipt_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of receipt totals per month."""
    return insights.monthly_receipt_quantiles(read_retail_tables(spark, location))


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Sets of two or three products bought together on many receipts."""
    return insights.frequent_product_sets(read_retail_tables(spark, location))


def demand_forecast(spark: SparkSession, location: str,
                    report_date: dt.date | str = DEFAULT_FORECAST_DATE) -> DataFrame:
    """Units forecast per product for the seven days after the report date."""
    return insights.demand_forecast(read_retail_tables(spark, location), as_date(report_date))
