"""Ad hoc analysis: read-only SQL over the sales tables, table descriptions, traces.

``run_sql`` is the data side of a question-to-SQL assistant: the caller (a
person or a model) supplies Spark SQL; it runs over the three tables with a
row limit. Only queries are accepted, and only those that read these tables.
The checks use Spark's own parser and analysis; they guard against mistakes
and are no security boundary.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.tables import RetailTables

DEFAULT_ROW_LIMIT = 5
SAMPLE_ROWS = 3
QUERY_TOOL = "sql_db_query"
TABLE_ORDER = ("products", "receipts", "sale_items")


class NotAQueryError(ValueError):
    """The SQL text is not a single read-only query."""


def check_read_only(spark, text: str) -> None:
    """Raise ``NotAQueryError`` unless ``text`` parses as one query.

    Spark's query parser rejects DDL, DML, commands and multiple statements.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(text)
    except Exception as exc:
        raise NotAQueryError(f"only a single read-only query is allowed: {exc}") from None


def check_own_tables(query: DataFrame) -> None:
    """Raise ``NotAQueryError`` if an analysed query reads a table of the catalog.

    Such tables carry the name of their database; views and common table
    expressions do not.
    """
    other = re.search(r"SubqueryAlias (\S+\.\S+)", query._jdf.queryExecution().analyzed().toString())
    if other:
        raise NotAQueryError(f"only {', '.join(TABLE_ORDER)} can be read, not {other[1]}")


def run_sql(tables: RetailTables, text: str, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Run a read-only Spark SQL query over products, receipts and sale_items.

    The tables become views of the session that read them, so give tables of a
    ``separate_session`` where the caller has views of its own; there, queries
    cannot read files by path either.
    """
    spark = tables.products.sparkSession
    check_read_only(spark, text)
    tables.register()
    query = spark.sql(text)
    check_own_tables(query)
    return query.limit(limit)


def describe(tables: RetailTables) -> DataFrame:
    """Every column of the three tables: table_name, position, column_name, data_type."""
    spark = tables.products.sparkSession
    rows = [(name, i, f.name, f.dataType.simpleString())
            for name in TABLE_ORDER
            for i, f in enumerate(getattr(tables, name).schema.fields, 1)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def sample_rows(tables: RetailTables, n: int = SAMPLE_ROWS) -> DataFrame:
    """Some ``n`` rows of each table, as JSON text; only as much is read as they need."""
    parts = []
    for name in TABLE_ORDER:
        df = getattr(tables, name)
        parts.append(df.limit(n).select(F.lit(name).alias("table_name"),
                                        F.to_json(F.struct(*df.columns)).alias("row_json")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def last_query(traces: DataFrame, tool: str = QUERY_TOOL) -> DataFrame:
    """Per request: the input and result of its last step that ran ``tool``.

    The tool name must match exactly. Requests that never ran it get NULLs.
    Exact repeated steps change nothing.
    """
    is_query = F.col("tool") == F.lit(tool)
    last = F.max_by(F.struct("tool_input", "observation"), F.when(is_query, F.col("step")))
    return traces.groupBy("request_id").agg(last.alias("q")).select(
        "request_id", F.col("q.tool_input").alias("sql_query"),
        F.col("q.observation").alias("sql_result"))
