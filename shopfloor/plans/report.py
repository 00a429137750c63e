"""The daily report: 49 answers, its text, a stored snapshot and a backfill.

``report_answers`` gives every question's answer for every report date of a
``ReportBase`` as one DataFrame. ``build_report`` first persists the rollups,
so the questions read small tables instead of rescanning the facts, then
runs each question as a small job of its own and stores the answers as a new
run. A run becomes current only after all of its answers are written: a
failing question leaves the previous report in place.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.numbers import money_text
from shopfloor.functions.periods import AS_OF
from shopfloor.operators.ranking import top_k
from shopfloor.operators.facts import line_facts, takings_facts, with_products
from shopfloor.plans.base import LOOKBACK_DAYS, ReportBase, as_date, lines_without_dates, windowed_lines
from shopfloor.plans.catalog import QUESTIONS, Question
from shopfloor.session import path_exists, remove_own_folder
from shopfloor.sources.tables import RetailTables

ANSWER_COLUMNS = ["as_of", "position", "question_key", "question", "answer"]
SNAPSHOT_TTL_SECONDS = 1800
# Questions computed side by side when a report is stored.
PARALLEL_QUESTIONS = 8


def first_cell_answer(base: ReportBase, q: Question) -> DataFrame:
    """The first value of a question's first row, rendered as a plain text display would.

    The value is the first column after the ordering key (so a ranking shows
    its top name). Money shows as '₹ 1,912.00' (zero included); other values
    show as text, and a missing row, NULL or zero shows as 'None'.
    """
    result = q.compute(base)
    first = result
    if q.order:
        first = top_k(result, [F.col(c).asc() for c in q.order])
    value = F.col([c for c in q.columns if c not in q.order][0])
    if q.currency:
        text = money_text(F.coalesce(value, F.lit(0)))
    else:
        is_zero = F.coalesce(value.cast("string").rlike(r"^-?0+(\.0+)?$"), F.lit(False))
        text = F.when(is_zero, F.lit(None)).otherwise(value.cast("string"))
    return first.select(AS_OF, text.alias("answer"))


def answer_part(base: ReportBase, position: int, q: Question,
                first_cell: bool = False) -> DataFrame:
    """One question's answers as (as_of, position, answer); dates without one are absent.

    With ``first_cell`` only the first value is shown (see ``first_cell_answer``).
    """
    if first_cell:
        return first_cell_answer(base, q).select(
            AS_OF, F.lit(position).alias("position"), "answer")
    result = q.compute(base)
    if q.order:
        items = result.groupBy(AS_OF).agg(F.sort_array(F.collect_list(F.struct(
            *[F.col(c) for c in q.order], q.answer().alias("_text")))).alias("_items"))
        answers = items.select(AS_OF, F.array_join(
            F.transform("_items", lambda x: x["_text"]), ", ").alias("answer"))
    else:
        answers = result.select(AS_OF, q.answer().alias("answer"))
    return answers.select(AS_OF, F.lit(position).alias("position"), "answer")


def complete_answers(base: ReportBase, answers: DataFrame,
                     questions: tuple[Question, ...] = QUESTIONS) -> DataFrame:
    """Every (report date, question) with its key and wording; 'None' where unanswered.

    The grid of dates and questions is bounded by the number of report dates
    times the number of questions, and so are the answers.
    """
    grid = base.dates().withColumn("_q", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(q.key).alias("question_key"),
                 F.lit(q.question).alias("question"))
        for i, q in enumerate(questions, 1)]))).select(AS_OF, "_q.*")
    return grid.join(answers, [AS_OF, "position"], "left").select(
        AS_OF, "position", "question_key", "question",
        F.coalesce(F.col("answer"), F.lit("None")).alias("answer"))


def answer_parts(base: ReportBase, questions: tuple[Question, ...] = QUESTIONS,
                 first_cell: bool = False) -> list[Callable[[], DataFrame]]:
    """Builders of each question's answer rows, in report order."""
    def builder(i: int, q: Question) -> Callable[[], DataFrame]:
        return lambda: answer_part(base, i, q, first_cell)
    return [builder(i, q) for i, q in enumerate(questions, 1)]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union many DataFrames as a balanced tree, which keeps plan analysis cheap."""
    while len(frames) > 1:
        frames = [functools.reduce(DataFrame.unionByName, frames[i:i + 2])
                  for i in range(0, len(frames), 2)]
    return frames[0]


def report_answers(base: ReportBase, questions: tuple[Question, ...] = QUESTIONS,
                   first_cell: bool = False) -> DataFrame:
    """One row per report date and question: position, key, sentence and answer text."""
    answers = union_all([build() for build in answer_parts(base, questions, first_cell)])
    return complete_answers(base, answers, questions)


def write_answers(base: ReportBase, parts: list[Callable[[], DataFrame]], path: str,
                  staging: str, questions: tuple[Question, ...] = QUESTIONS,
                  extra: dict | None = None, partition_by: list[str] | None = None,
                  parallelism: int = PARALLEL_QUESTIONS) -> None:
    """Build, run and store every question's answers as one table at ``path``.

    Each part is built and run as a small job of its own; they run side by
    side from a thread pool and land in their own staging folders, so that
    concurrent writers never share an output folder. One last job gathers
    them, fills unanswered questions with 'None' and adds the ``extra``
    literal columns. Any failing part raises before ``path`` is written.
    """
    def stage(item: tuple[int, Callable[[], DataFrame]]) -> None:
        i, build = item
        build().coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, f"part={i}"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(stage, enumerate(parts, 1)))
    spark = base.window_lines.sparkSession
    staged = spark.read.schema("as_of date, position int, answer string, part int") \
        .parquet(staging).drop("part")
    gathered = complete_answers(base, staged, questions)
    for name, value in (extra or {}).items():
        gathered = gathered.withColumn(name, value)
    writer = gathered.repartition(1).write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    remove_own_folder(spark, staging)


def report_document(answers: DataFrame, wrapper: str = "{report}") -> DataFrame:
    """Per report date: the wrapper with '{report}' replaced by all questions and answers."""
    items = answers.groupBy(AS_OF).agg(F.sort_array(F.collect_list(F.struct(
        "position", F.concat(F.lit("\nQuestion: "), F.col("question"), F.lit("\nAnswer: "),
                             F.col("answer")).alias("text")))).alias("items"))
    body = F.array_join(F.transform("items", lambda x: x["text"]), "")
    return items.select(AS_OF, F.replace(F.lit(wrapper), F.lit("{report}"), body).alias("context"))


def persist_base(tables: RetailTables, work: str, first: dt.date, last: dt.date | None = None,
                 lookback: int = LOOKBACK_DAYS, later_sales: bool = True) -> ReportBase:
    """Write the rollups under ``work`` and build a base that reads them back.

    Three small tables are written: all-history lines by (date, hour,
    product), takings by (date, hour), and the windowed lines of the report
    dates without the hour. For a single report date a fourth one holds the
    all-history lines without their dates. Reading them back cuts the lineage, so a lost
    executor costs a re-read, not a rescan of the facts. Without
    ``later_sales``, receipts after ``last`` and their lines are left out.
    """
    spark = tables.products.sparkSession
    last = last or first
    known = F.lit(True) if later_sales else F.coalesce(F.col("sale_date") <= F.lit(last), F.lit(True))
    lines = with_products(line_facts(tables.sale_items, tables.receipts).where(known), tables.products)
    lines.write.mode("overwrite").parquet(os.path.join(work, "lines"))
    takings_facts(tables.receipts).where(known).write.mode("overwrite").parquet(os.path.join(work, "takings"))
    stored = spark.read.parquet(os.path.join(work, "lines"))
    windowed_lines(stored, first, last, lookback).write.mode("overwrite") \
        .parquet(os.path.join(work, "windowed"))
    summed = None
    if first == last:
        lines_without_dates(stored).write.mode("overwrite").parquet(os.path.join(work, "undated"))
        summed = spark.read.parquet(os.path.join(work, "undated"))
    return ReportBase.from_rollups(
        stored, spark.read.parquet(os.path.join(work, "takings")), first, last, lookback,
        window_lines=spark.read.parquet(os.path.join(work, "windowed")), summed_lines=summed)


def _commits_path(location: str) -> str:
    return os.path.join(location, "commits")


def store_report(base: ReportBase, location: str, computed_at: dt.datetime,
                 questions: tuple[Question, ...] = QUESTIONS) -> DataFrame:
    """Write the answers as a new run, then record the run as committed.

    Commits are appended, never rewritten: the current report for a date is
    its latest committed run, so an interrupted run changes nothing.
    """
    run_id = uuid.uuid4().hex
    run_path = os.path.join(location, "runs", run_id)
    stamp = F.lit(computed_at).cast("timestamp_ntz")
    write_answers(base, answer_parts(base, questions), run_path,
                  os.path.join(location, "staging", run_id), questions, {"computed_at": stamp})
    spark = base.window_lines.sparkSession
    stored = spark.read.parquet(run_path)
    commits = stored.select(AS_OF, "computed_at").distinct() \
        .withColumn("run_id", F.lit(run_id))
    commits.write.mode("append").parquet(_commits_path(location))
    return stored


def current_report(spark: SparkSession, location: str, report_date: dt.date) -> DataFrame | None:
    """The latest committed report for ``report_date``, or None."""
    if not path_exists(spark, _commits_path(location)):
        return None
    commits = spark.read.parquet(_commits_path(location))
    latest = commits.where(F.col(AS_OF) == F.lit(report_date)) \
        .orderBy(F.col("computed_at").desc(), F.col("run_id").desc()).limit(1).collect()
    if not latest:
        return None
    run_path = os.path.join(location, "runs", latest[0]["run_id"])
    return spark.read.parquet(run_path).where(F.col(AS_OF) == F.lit(report_date))


def build_report(tables: RetailTables, location: str, report_date: dt.date | str,
                 computed_at: dt.datetime | None = None,
                 questions: tuple[Question, ...] = QUESTIONS) -> DataFrame:
    """Compute all answers for ``report_date`` and store them as the current report."""
    report_date = as_date(report_date)
    computed_at = computed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    work = os.path.join(location, "work", uuid.uuid4().hex)
    base = persist_base(tables, work, report_date)
    stored = store_report(base, location, computed_at, questions)
    remove_own_folder(tables.products.sparkSession, work)
    return stored


def refresh_snapshot(tables: RetailTables, location: str, report_date: dt.date | str,
                     now: dt.datetime, ttl_seconds: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """The stored report if younger than ``ttl_seconds``, else a fresh one.

    If recomputing fails and an older snapshot exists, the older one is
    returned and kept.
    """
    spark = tables.products.sparkSession
    report_date = as_date(report_date)
    stored = current_report(spark, location, report_date)
    if stored is not None:
        fresh = stored.where(F.col("computed_at") > F.lit(
            now - dt.timedelta(seconds=ttl_seconds)).cast("timestamp_ntz")).limit(1).count()
        if fresh:
            return stored
    try:
        return build_report(tables, location, report_date, computed_at=now)
    except Exception:
        if stored is None:
            raise
        return stored


def backfill_reports(tables: RetailTables, location: str, first: dt.date | str,
                     last: dt.date | str) -> DataFrame:
    """Reports for every date in [first, last], written partitioned by as_of.

    Each is the report that could be read on that evening: receipts of later
    days and their lines count in none of its answers.
    """
    first, last = as_date(first), as_date(last)
    work = os.path.join(location, "work", uuid.uuid4().hex)
    base = persist_base(tables, work, first, last, later_sales=False)
    run_id = uuid.uuid4().hex
    path = os.path.join(location, "history", run_id)
    write_answers(base, answer_parts(base), path, os.path.join(location, "staging", run_id),
                  partition_by=[AS_OF])
    spark = tables.products.sparkSession
    remove_own_folder(spark, work)
    return spark.read.parquet(path)
