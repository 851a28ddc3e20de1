"""File sources for the three raw tables.

Each table is read with its fixed schema, never with inference. Parquet files
are checked against the schema from their footers before any data is read, so
a file with renamed, missing or retyped columns is rejected as a whole. CSV
files (the shop's export format) are read in FAILFAST mode for the same reason.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens import schemas
from orderlens.functions.money import money
from orderlens.functions.times import is_bad_time_text, parse_time_text


class SchemaMismatch(ValueError):
    """A source file does not carry the table's fixed columns and types."""


@dataclass(frozen=True)
class RawTables:
    customers: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}") if "://" not in folder else f"{folder}/{name}.{fmt}"


def _check_schema(found: StructType, expected: StructType, path: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{path}: columns {got} do not match the fixed schema {want}")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a fixed schema; reject files whose columns differ."""
    if fmt == "parquet":
        # the footers of all files are merged, so one file with other columns or types is found
        try:
            df = spark.read.option("mergeSchema", True).parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" in str(error):
                raise SchemaMismatch(f"{path}: the schemas of its files do not fit together") from error
            raise
        _check_schema(df.schema, schema, path)
        return df
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def read_raw_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(folder, name, fmt), schemas.RAW_SCHEMAS[name], fmt)


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """The three raw tables of a folder holding ``<name>.<fmt>`` files or folders."""
    return RawTables(
        customers=read_raw_table(spark, folder, "customers", fmt),
        shop_orders=read_raw_table(spark, folder, "shop_orders", fmt),
        order_items=read_raw_table(spark, folder, "order_items", fmt),
    )


# -- typed tables -----------------------------------------------------------


def load_customers(customers: DataFrame) -> DataFrame:
    """Typed customer records: every row kept, values unchanged."""
    return customers.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CUSTOMERS.fields])


def load_order_items(order_items: DataFrame) -> DataFrame:
    """Typed order lines: money as exact two-place decimals, every row kept."""
    return order_items.select(
        "order_id",
        F.col("order_item_id").cast("int"),
        "product_id",
        "seller_id",
        "shipping_limit_date",
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )


def _any_bad_time():
    cond = F.lit(False)
    for c in schemas.ORDER_TIME_COLUMNS:
        cond = cond | is_bad_time_text(c)
    return cond


def load_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Typed orders: the five times parsed, rows with malformed time text left out.

    The rows left out are exactly those of :func:`shop_orders_quarantine`.
    """
    return shop_orders.where(~_any_bad_time()).select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_time_text(c).alias(c) for c in schemas.ORDER_TIME_COLUMNS],
    )


def shop_orders_quarantine(shop_orders: DataFrame) -> DataFrame:
    """One row per order row and malformed time column: order_id, bad_column, bad_value."""
    stacked = shop_orders.select(
        "order_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("bad_column"), F.col(c).alias("bad_value"))
                    for c in schemas.ORDER_TIME_COLUMNS
                ]
            )
        ).alias("t"),
    ).select("order_id", "t.bad_column", "t.bad_value")
    return stacked.where(is_bad_time_text("bad_value"))


def read_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders of a folder, whose times were delivered as text or as timestamps."""
    path = table_path(folder, "shop_orders")
    try:
        return read_table(spark, path, schemas.SHOP_ORDERS)
    except SchemaMismatch as error:
        try:
            return read_table(spark, path, schemas.TYPED_SHOP_ORDERS)
        except SchemaMismatch:
            raise error from None


def orders_retyped(shop_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Orders in either delivery variant brought to one schema with timestamp times.

    Text times are parsed strictly; null and empty text become null. Any other
    invalid text becomes null too, and ``malformed_columns`` lists the row's
    columns that held such text, in table order. With ``strict`` it stops the job
    instead, with an error naming the column and value, so no partial output
    is produced. Columns that already hold ``TIMESTAMP_NTZ`` pass
    unchanged; zone-aware timestamps are rejected because their wall-clock
    value depends on the session time zone.
    """
    types = {f.name: f.dataType.simpleString() for f in shop_orders.schema.fields}
    out, malformed, checked = [], [], shop_orders
    for c in schemas.ORDER_TIME_COLUMNS:
        kind = types.get(c)
        if kind == "timestamp_ntz":
            out.append(F.col(c))
        elif kind == "string":
            if strict:
                msg = F.concat(F.lit(f"malformed time text in column {c}: '"), F.col(c), F.lit("'"))
                # a filter also stops jobs that read no time column, such as a count
                checked = checked.where(F.when(is_bad_time_text(c), F.raise_error(msg).cast("boolean")).otherwise(True))
            malformed.append(F.when(is_bad_time_text(c), F.lit(c)))
            out.append(parse_time_text(c).alias(c))
        else:
            raise SchemaMismatch(f"time column {c} has type {kind}; expected string or timestamp_ntz")
    named = F.array_compact(F.array(*malformed)).cast("array<string>").alias("malformed_columns")
    return checked.select("order_id", "customer_id", "order_status", *out, named)
