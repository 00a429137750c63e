"""The stored report, its text, the snapshot cache and the backfill."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.plans import report
from shopfloor.plans.base import ReportBase
from shopfloor.plans.catalog import BY_KEY, QUESTIONS
from tests.fixtures import REPORT_DATE, make_tables, shop_rows, write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    return write_tables(make_tables(spark), folder)


def test_daily_report_has_49_answers(spark, shop, tmp_path):
    rows = jobs.build_daily_report(spark, shop, REPORT_DATE, output=str(tmp_path)).collect()
    assert [r.position for r in rows] == list(range(1, 50))
    assert [r.question_key for r in rows] == [q.key for q in QUESTIONS]
    answers = {r.question_key: r.answer for r in rows}
    assert answers["eggs_revenue_yesterday"] == "₹ 180.00"
    assert answers["total_revenue_yesterday"] == "₹ 256.00"
    assert answers["average_daily_takings"] == "₹ 244.71"
    assert answers["best_seller_yesterday"] == "Brown Hen Eggs"
    # product and brand selectors find nothing in this shop: no row means 'None'
    assert answers["brand_revenue_yesterday"] == "₹ 0.00"
    assert answers["today_summary"] == "Amul Valley Milk: 2 units, Loose Rice: 1 units"
    assert answers["peak_takings_hour"] == "12 AM - 01 AM"
    assert answers["takings_growth_30d"] == "316.0%"
    assert all(r.as_of == REPORT_DATE for r in rows)


def test_top_sellers_answer_lists_all_names(spark, shop, tmp_path):
    rows = jobs.build_daily_report(spark, shop, REPORT_DATE, output=str(tmp_path)).collect()
    top = [r.answer for r in rows if r.question_key == "top_sellers"][0]
    assert top.split(", ")[0] == "Brown Hen Eggs" and len(top.split(", ")) == 5


def test_document_holds_every_answer_in_order(spark, shop, tmp_path):
    wrapper = "Shop facts:{report}\nEnd."
    context = jobs.report_document(spark, shop, REPORT_DATE, wrapper,
                                   output=str(tmp_path)).collect()[0].context
    assert context.startswith("Shop facts:\nQuestion: ") and context.endswith("\nEnd.")
    assert context.count("Question:") == 49
    answers = jobs.build_daily_report(spark, shop, REPORT_DATE, output=str(tmp_path)).collect()
    at = 0
    for row in answers:
        at = context.index(f"\nAnswer: {row.answer}", at)


def test_snapshot_recomputes_only_when_stale(spark, shop, tmp_path):
    out = str(tmp_path)
    now = dt.datetime(2025, 11, 26, 9, 0)
    first = jobs.refresh_report_snapshot(spark, shop, REPORT_DATE, now, output=out).collect()
    assert {r.computed_at for r in first} == {now}
    later = now + dt.timedelta(minutes=20)
    again = jobs.refresh_report_snapshot(spark, shop, REPORT_DATE, later, output=out).collect()
    assert {r.computed_at for r in again} == {now}
    stale = now + dt.timedelta(minutes=31)
    fresh = jobs.refresh_report_snapshot(spark, shop, REPORT_DATE, stale, output=out).collect()
    assert {r.computed_at for r in fresh} == {stale}
    assert [r.answer for r in fresh] == [r.answer for r in first]


def test_failed_recompute_keeps_old_snapshot(spark, shop, tmp_path):
    out = str(tmp_path)
    tables = make_tables(spark)
    now = dt.datetime(2025, 11, 26, 9, 0)
    report.refresh_snapshot(tables, out, REPORT_DATE, now)
    # a products table whose stock column cannot be read makes every recompute fail
    broken = make_tables(spark)
    broken = type(broken)(broken.products.withColumn(
        "current_stock", F.raise_error(F.lit("stock feed unavailable"))),
        broken.receipts, broken.sale_items)
    later = now + dt.timedelta(hours=2)
    kept = report.refresh_snapshot(broken, out, REPORT_DATE, later).collect()
    assert {r.computed_at for r in kept} == {now}
    assert len(kept) == 49


def test_backfill_gives_the_report_of_each_evening(spark, shop, tmp_path):
    """Each date's answers are those of a shop whose later receipts, and their lines, do not exist yet."""
    first, last = dt.date(2025, 11, 24), dt.date(2025, 11, 26)
    history = jobs.report_backfill(spark, shop, first, last, output=str(tmp_path / "h")).collect()
    assert len(history) == 3 * 49
    alone = jobs.report_backfill(spark, shop, first, first, output=str(tmp_path / "one")).collect()
    tables = make_tables(spark)
    for day in (first, last):
        later = F.coalesce(F.to_date("sale_time") > F.lit(day), F.lit(False))
        known = type(tables)(tables.products, tables.receipts.where(~later), tables.sale_items.join(
            tables.receipts.where(later).select("sale_id"), "sale_id", "left_anti").select(tables.sale_items.columns))
        folder = write_tables(known, str(tmp_path / f"shop-{day}"))
        evening = jobs.build_daily_report(spark, folder, day, output=str(tmp_path / str(day))).collect()
        expected = [(r.position, r.question_key, r.answer) for r in evening]
        assert sorted((r.position, r.question_key, r.answer) for r in history if r.as_of == day) == expected
        if day == first:
            assert sorted((r.position, r.question_key, r.answer) for r in alone) == expected


def test_report_writes_partitioned_history(spark, shop, tmp_path):
    out = str(tmp_path / "h")
    jobs.report_backfill(spark, shop, dt.date(2025, 11, 25), dt.date(2025, 11, 26), output=out)
    history = os.path.join(out, "history")
    run = os.listdir(history)[0]
    assert sorted(d for d in os.listdir(os.path.join(history, run)) if d.startswith("as_of=")) == \
        ["as_of=2025-11-25", "as_of=2025-11-26"]


def test_report_removes_its_intermediate_folders(spark, shop, tmp_path):
    out = str(tmp_path)
    jobs.build_daily_report(spark, shop, REPORT_DATE, output=out).collect()
    assert os.listdir(os.path.join(out, "work")) == []
    assert os.listdir(os.path.join(out, "staging")) == []
    assert len(os.listdir(os.path.join(out, "runs"))) == 1


def test_first_cell_display(spark):
    base = ReportBase.from_tables(make_tables(spark), REPORT_DATE)
    rows = {r.question_key: r.answer for r in report.report_answers(base, first_cell=True).collect()}
    assert rows["eggs_revenue_yesterday"] == "₹ 180.00"
    assert rows["butter_revenue_yesterday"] == "₹ 0.00"
    assert rows["top_sellers"] == "Brown Hen Eggs"
    assert rows["units_this_week"] == "7"
    assert rows["eggs_week_over_week"] == "450.00"
    assert rows["bread_calendar_month_change"] == "2"
    # no Pomdale sales in this shop: a zero text value shows as 'None'
    assert rows["brand_head_to_head"] == "None"


def test_report_on_a_shop_without_sales(spark, tmp_path):
    from tests.fixtures import PRODUCTS
    folder = write_tables(make_tables(spark, PRODUCTS, [], []), str(tmp_path / "empty"))
    rows = {r.question_key: r.answer for r in
            jobs.build_daily_report(spark, folder, REPORT_DATE, output=str(tmp_path / "o")).collect()}
    assert len(rows) == 49
    assert rows["eggs_revenue_yesterday"] == "₹ 0.00"
    assert rows["best_seller_yesterday"] == "None"
    assert rows["today_summary"] == "No sales today"
    assert rows["average_daily_takings"] == "None"


def test_undated_questions_read_lines_summed_over_dates(spark, workdir):
    # Beside the shop's own lines: one without a receipt, one of a missing receipt, one without a product, copies, no price.
    p, h, lines = shop_rows()
    lines += [lines[0], (90, None, 1, 3, Decimal("70.00")), (91, 77, 2, 1, Decimal("35.00")),
              (92, 1, None, 9, Decimal("1.00")), (93, 2, 3, 1, None), (94, 8, 1, 1, Decimal("70.00"))]
    tables = make_tables(spark, p, [*h, (8, None, None)], lines)
    stored, plain = report.persist_base(tables, workdir, REPORT_DATE), ReportBase.from_tables(tables, REPORT_DATE)
    for key in ("top_sellers", "morning_best_seller", "evening_best_seller", "slowest_seller", "eggs_peak_hour",
                "milk_revenue_share", "eggs_revenue_share", "dairy_revenue_split"):
        found = BY_KEY[key].compute(stored)
        assert all("/undated/" in file for file in found.inputFiles()), key
        assert sorted(found.collect()) == sorted(BY_KEY[key].compute(plain).collect()), key
