"""shopfloor: retail sales analytics on Spark.

The package answers the questions a shop owner asks about sales, stock and
takings, maintains the sales tables, ingests the point-of-sale feed, turns
order requests into invoices and runs read-only ad hoc SQL. Everything is
expressed with Spark's DataFrame, SQL and Structured Streaming APIs so that
the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
