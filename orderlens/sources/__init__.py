"""Reading the shop's tables: files with fixed schemas, and JDBC."""

from orderlens.sources.files import (
    RawTables,
    load_customers,
    load_order_items,
    load_shop_orders,
    read_raw_table,
    read_raw_tables,
)
from orderlens.sources.jdbc import read_jdbc_table, read_jdbc_tables

__all__ = [
    "RawTables",
    "load_customers",
    "load_order_items",
    "load_shop_orders",
    "read_jdbc_table",
    "read_jdbc_tables",
    "read_raw_table",
    "read_raw_tables",
]
