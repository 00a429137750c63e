"""The steps of the SQL assistant: how they kept its rules, and which queries come again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.plans.adhoc import QUERY_TOOL

LIST_TOOL = "sql_db_list_tables"
CHECK_TOOL = "sql_db_query_checker"
WRITES = r"(?i)^\s*(insert|update|delete|drop)([^\p{L}\p{N}_]|$)"
ERROR = "Error"
# A text in single quotes, with '' inside for a quote; an unclosed one runs to the end.
QUOTED = r"'(?:[^']++|'')*+'?+"
# A whole run of digits and points that holds a digit and touches no letter or underscore.
NUMBER = r"(?<![\p{L}_0-9.])\.*+[0-9][0-9.]*+(?![\p{L}_])"


def _is(tool: str) -> Column:
    return F.coalesce(F.col("tool") == tool, F.lit(False))


def audit_requests(traces: DataFrame) -> DataFrame:
    """Per request, how its queries kept the rules.

    The assistant is to list the tables first, have each query checked in the
    step before, never write, and try again after an error. Steps count in the
    order of their numbers, which may have gaps; exact copies count once.

    Texts are reduced to flags first, so only a few bytes of each step are
    shuffled. Rows then meet once, by request, for both windows and the sums.
    """
    steps = traces.select(
        "request_id", "step", _is(QUERY_TOOL).alias("query"), _is(LIST_TOOL).alias("lists"), _is(CHECK_TOOL).alias("checks"),
        F.col("tool_input").rlike(WRITES).alias("writes"), F.startswith("observation", F.lit(ERROR)).alias("failed"))
    in_order = Window.partitionBy("request_id").orderBy("step")
    once = steps.withColumn("copy", F.lag("step").over(in_order).eqNullSafe(F.col("step"))).where("not copy")
    known = once.withColumn("checked", F.coalesce(F.lag("checks").over(in_order), F.lit(False)))
    query = F.col("query")
    return known.groupBy("request_id").agg(
        F.count_if(query).alias("queries"), F.min_by("lists", "step").alias("tables_first"),
        F.count_if(query & ~F.col("checked")).alias("unchecked_queries"), F.count_if(query & F.col("writes")).alias("write_queries"),
        F.count_if(query & F.col("failed")).alias("failed_queries"),
        F.max_by("failed", F.when(query, F.col("step"))).alias("ended_in_error"))


def query_pattern(text: Column) -> Column:
    """A query without its values: texts and numbers become '?', case and spacing are evened out."""
    without = F.regexp_replace(F.regexp_replace(text, QUOTED, "?"), NUMBER, "?")
    spaced = F.regexp_replace(F.lower(without), r"[ \t\r\n]+", " ")
    return F.ltrim(F.rtrim(spaced, F.lit(" ;")), F.lit(" "))


def common_queries(traces: DataFrame) -> DataFrame:
    """Per query pattern, how often it ran, for how many requests, and how often it failed.

    Frequent patterns are candidates for the fixed question catalog. Runs are
    summed by request first, so that no task sees all runs of a common pattern.
    """
    runs = traces.where(F.col("tool") == QUERY_TOOL).select(
        "request_id", "step", query_pattern(F.col("tool_input")).alias("pattern"),
        F.startswith("observation", F.lit(ERROR)).alias("failed")).distinct()
    by_request = runs.groupBy("pattern", "request_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed_runs"))
    return by_request.groupBy("pattern").agg(
        F.sum("runs").alias("runs"), F.count(F.lit(1)).alias("requests"), F.sum("failed_runs").alias("failed_runs"))
