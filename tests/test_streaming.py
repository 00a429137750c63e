"""The POS feed stream: ingestion, restarts, redeliveries and live rollups."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopfloor import jobs
from shopfloor.sources.tables import SCHEMAS
from tests.conftest import data_dir

D2 = Decimal


def order(order_id, when, lines, state="paid", total=None):
    subtotal = sum((D2(q) * p for _, _, q, p in lines), D2("0.00"))
    amount = total if total is not None else subtotal
    return (order_id, f"LIVE/{order_id:05d}", 1, when, f"Ref-{order_id:05d}",
            [(lid, pid, q, p, D2(q) * p, D2(q) * p) for lid, pid, q, p in lines],
            state, amount, D2("0.00"), amount, D2("0.00"))


# Made-up POS orders: a redelivery, a late order, a draft, bad and odd times.
FIRST = [
    order(1, "2025-10-01 09:15:00", [(11, 3, 2, D2("86.00")), (12, None, 1, D2("10.00"))]),
    order(2, "2025-10-01 09:45:00", [(21, 5, 1, D2("47.00"))]),
    order(3, "2025-10-01 10:05:00", [], state="draft"),
    order(4, "2025-10-01T10:05:00Z", [(41, 5, 1, D2("47.00"))]),
    order(5, "2025-02-30 10:00:00", [(51, 5, 1, D2("47.00"))]),
    order(6, "2025-10-01 11:00:00", []),
]
SECOND = [
    order(1, "2025-10-01 09:15:00", [(11, 3, 2, D2("86.00")), (12, None, 1, D2("10.00"))]),
    order(3, "2025-10-01 10:05:00", [], state="draft"),
    order(7, "2025-10-01 09:05:00", [(71, 3, 1, D2("86.00"))]),
    order(8, "2025-10-02 12:00:00", [(81, 3, 3, D2("86.00"))]),
]


def drop_file(spark, folder, name, rows):
    """Add one Parquet file of orders to the feed folder."""
    spark.createDataFrame(rows, SCHEMAS["pos_orders"]).coalesce(1) \
        .write.mode("append").parquet(folder)


def forget_last_commit(ckpt):
    """Leave the checkpoint as a stream does that fails after its last batch was written."""
    last = max(int(name) for name in os.listdir(f"{ckpt}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")


def test_empty_feed_gives_empty_results(spark, tmp_path):
    from shopfloor import jobs
    feed = tmp_path / "tables"
    feed.mkdir()
    # an empty feed: the table file exists but holds no orders
    spark.createDataFrame([], SCHEMAS["pos_orders"]).write.parquet(str(feed / "pos_orders.parquet"))
    got = jobs.ingest_pos_order_stream(spark, str(feed), output=str(tmp_path / "out"))
    assert got.columns == ["sale_id", "sale_time", "total_amount"] and got.count() == 0
    hourly = jobs.stream_hourly_takings(spark, str(feed), output=str(tmp_path / "h"))
    assert hourly.columns == ["window_start", "takings", "order_count", "line_units"]
    assert hourly.count() == 0


def test_jobs_read_the_feed_as_file_and_as_folder(spark, tmp_path):
    rows = spark.read.schema(SCHEMAS["pos_orders"]).parquet(f"{data_dir('sf0.001')}/pos_orders.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "shop" / "pos_orders.parquet"))
    of_file = jobs.ingest_pos_order_stream(spark, data_dir("sf0.001"), str(tmp_path / "a"))
    of_folder = jobs.ingest_pos_order_stream(spark, str(tmp_path / "shop"), str(tmp_path / "b"))
    assert of_file.count() == of_folder.count() > 0
