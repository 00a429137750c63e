"""Readers and writers for the shop's tables."""

from shopfloor.sources.tables import (
    RetailTables,
    read_retail_tables,
    read_table,
    write_table,
)

__all__ = ["RetailTables", "read_retail_tables", "read_table", "write_table"]
