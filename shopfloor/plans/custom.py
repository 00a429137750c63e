"""A shop's own questions, each given as a query with an answer text."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.numbers import money_text
from shopfloor.plans.adhoc import run_sql
from shopfloor.session import separate_session
from shopfloor.sources.tables import read_retail_tables

VALUE = "{value}"


@dataclass(frozen=True)
class CustomQuestion:
    """``template`` becomes the answer once '{value}' is replaced by what ``query`` finds."""

    question: str
    template: str
    format: Literal["currency", "text"]
    query: str


class CustomQuestionError(ValueError):
    """A question of the catalog cannot be answered; the message names it."""


DEFAULT_CATALOG = (
    CustomQuestion("When was my last sale?", "On {value}.", "text", "SELECT CAST(MAX(sale_time) AS DATE) FROM receipts"),
    CustomQuestion("Which product is dearest?", "It is {value}.", "text", """
        SELECT name_en FROM products WHERE current_price IS NOT NULL ORDER BY current_price DESC, product_id LIMIT 1"""),
    CustomQuestion("What was my largest line worth?", "It was {value}.", "currency",
                   "SELECT MAX(quantity * sold_price) FROM sale_items"),
)


def _shown(result: DataFrame, form: str) -> str:
    """The first column of the first row as text."""
    first = result.toDF(*[f"c{i}" for i in range(len(result.columns))])
    value = F.col("c0").cast("decimal(38,2)") if form == "currency" else F.col("c0")
    row = first.select((money_text(value) if form == "currency" else value.cast("string")).alias("text")).first()
    return row.text if row and row.text is not None else {"currency": "₹ 0.00", "text": "None"}[form]


def answer_custom_questions(spark: SparkSession, location: str,
                            catalog: tuple[CustomQuestion, ...] = DEFAULT_CATALOG) -> DataFrame:
    """One row for each entry of the catalog: (position, question, answer).

    Queries may read the three sales tables and what they define themselves.
    Each gives one value, so the driver holds a text per question. If a query
    fails, changes anything or reads something else, there are no answers and
    the error names the question.
    """
    tables = read_retail_tables(separate_session(spark), location)
    rows = []
    for position, entry in enumerate(catalog, 1):
        try:
            if entry.format not in ("currency", "text"):
                raise ValueError(f"unknown format {entry.format!r}")
            value = _shown(run_sql(tables, entry.query, limit=1), entry.format)
        except Exception as error:
            raise CustomQuestionError(f"question {position}, {entry.question!r}, has no answer: {error}") from error
        rows.append((position, entry.question, entry.template.replace(VALUE, value)))
    return spark.createDataFrame(rows, "position int, question string, answer string")
