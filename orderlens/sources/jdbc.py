"""Reading the three tables from a relational database over JDBC.

Connection settings (URL, user, secret, driver class) always come from the
caller. Tables are read in parallel slices: the database is asked for the
row-count of each slice of a numeric hash of the key column, so every executor
pulls its own range and no single connection carries the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import schemas
from orderlens.sources.files import RawTables, _check_schema


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: Mapping[str, str],
    slice_predicates: list[str] | None = None,
) -> DataFrame:
    """Read one table through JDBC, one Spark partition per predicate.

    ``slice_predicates`` are WHERE clauses that together cover every row
    exactly once (for example ``MOD(ABS(hash_fn(key)), n) = i`` in the database's
    own dialect, plus ``key IS NULL``). Without them the table is read by one
    task, which only suits small tables.
    """
    props = dict(properties)
    if slice_predicates:
        df = spark.read.jdbc(url, table, predicates=slice_predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    # Databases report their own type names; bring columns to the fixed schema.
    upper = {c.upper(): c for c in df.columns}
    df = df.select(*[df[upper.get(f.name.upper(), f.name)].cast(f.dataType).alias(f.name) for f in schema.fields])
    _check_schema(df.schema, schema, f"{url} {table}")
    return df


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    table_names: Mapping[str, str] | None = None,
    slices: Mapping[str, list[str]] | None = None,
) -> RawTables:
    """The three raw tables read through one JDBC connection description."""
    names = {"customers": "customers", "shop_orders": "shop_orders", "order_items": "order_items"}
    names.update(table_names or {})
    slices = slices or {}
    return RawTables(
        **{
            t: read_jdbc_table(spark, url, names[t], schemas.RAW_SCHEMAS[t], properties, slices.get(t))
            for t in ("customers", "shop_orders", "order_items")
        }
    )


def hash_slice_predicates(key: str, slices: int, hash_sql: str = "ABS(MOD({key_hash}, {n}))", key_hash: str | None = None) -> list[str]:
    """WHERE clauses splitting a table into ``slices`` disjoint parts plus its null keys.

    ``key_hash`` is the database's own expression for an integer hash of the key
    column (for example ``ORA_HASH(customer_id)`` or ``hashtext(customer_id)``);
    every non-null key falls in exactly one slice and null keys form the last.
    """
    h = key_hash or key
    parts = [f"{hash_sql.format(key_hash=h, n=slices)} = {i}" for i in range(slices)]
    return parts + [f"{key} IS NULL"]
