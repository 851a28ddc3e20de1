"""Data-quality checks of the raw tables, run before the analytics.

Counts the rows, repeats, missing keys, orphans and malformed purchase times
that the person-level results silently absorb. Two tables that share a key are
counted together, one row per key value, so one pass over both answers every
question about that key. Keys that repeat many times, and the null key, are
collapsed map-side.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.keysets import key_bitmap, rows_marked
from orderlens.functions.times import is_bad_time_text


def _counts_by_key(key: str, one: DataFrame, other: DataFrame) -> DataFrame:
    """For each value of ``key``, null included, how many values every other column of the two tables has."""
    rows = one.unionByName(other, allowMissingColumns=True)
    return rows.groupBy(key).agg(*[F.count(c).alias(c) for c in rows.columns if c != key])


def _checks(df: DataFrame, counts: dict[str, dict[str, Column]]) -> DataFrame:
    """(table, check, count) rows of the aggregates given by table and check, in one aggregate of ``df``."""
    found = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.coalesce(count, F.lit(0)).cast("long").alias("row_count"),
        )
        for table, checks in counts.items()
        for check, count in checks.items()
    ]
    return df.agg(F.array(*found).alias("found")).select(F.inline("found"))


def _key_checks(key: str, n: str) -> dict[str, Column]:
    """rows, null_key and repeated_key of a table that has ``n`` rows for each value of its key."""
    is_null = F.col(key).isNull()
    return {
        "rows": F.sum(n),
        "null_key": F.sum(F.when(is_null, F.col(n))),
        "repeated_key": F.count_if(~is_null & (F.col(n) >= 2)),
    }


def _unmatched(key: str, n: str, other: str, count_null: bool) -> Column:
    """Rows of a table whose key no row of the other table has; null keys count if asked."""
    is_null = F.col(key).isNull()
    alone = F.col(other) == 0
    return F.sum(F.when(is_null | alone if count_null else ~is_null & alone, F.col(n)))


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each distinct row; only rows whose hash repeats are shuffled whole."""
    # equal fractions can have different bytes (0.0 and -0.0), so they are left out of the hash
    hashed = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("double", "float")]
    rows = df.withColumn("_hash", F.xxhash64(*hashed))
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    distinct_rows = rows_marked(rows, "_hash", key_bitmap(repeated)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.agg(F.sum(F.col("n") - 1).alias("repeated_rows"))


def table_quality_report(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """table_name, check_name, row_count for every check of the three raw tables."""
    one = F.lit(1)
    by_customer = _counts_by_key(
        "customer_id",
        customers.select("customer_id", one.alias("records")),
        shop_orders.select("customer_id", one.alias("orders")),
    )
    is_bad_time = is_bad_time_text("order_purchase_timestamp")
    by_order = _counts_by_key(
        "order_id",
        shop_orders.select("order_id", one.alias("orders"), F.when(is_bad_time, one).alias("bad_times")),
        order_items.select("order_id", one.alias("lines"), F.when(F.col("price").isNull(), one).alias("null_prices")),
    )
    parts = [
        _checks(
            by_customer,
            {
                "customers": _key_checks("customer_id", "records")
                | {"no_orders": _unmatched("customer_id", "records", "orders", True)},
                "shop_orders": {"orphan": _unmatched("customer_id", "orders", "records", False)},
            },
        ),
        _checks(
            by_order,
            {
                "shop_orders": _key_checks("order_id", "orders")
                | {"no_lines": _unmatched("order_id", "orders", "lines", True), "bad_purchase_time": F.sum("bad_times")},
                "order_items": _key_checks("order_id", "lines")
                | {"orphan": _unmatched("order_id", "lines", "orders", False), "null_price": F.sum("null_prices")},
            },
        ),
    ]
    for table, df in (("customers", customers), ("shop_orders", shop_orders), ("order_items", order_items)):
        parts.append(_checks(_repeated_rows(df), {table: {"repeated_rows": F.sum("repeated_rows")}}))
    return reduce(DataFrame.unionByName, parts)


_BAD_TIME_SQL = (
    "order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND NOT COALESCE("
    r"regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    "AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE)"
)


def _generic_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'rows' AS check_name, COUNT(*) AS row_count FROM {table}
UNION ALL SELECT '{table}', 'repeated_rows', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}
UNION ALL SELECT '{table}', 'null_key', COUNT(*) FILTER (WHERE {key} IS NULL) FROM {table}
UNION ALL SELECT '{table}', 'repeated_key', COUNT(*) FROM (
    SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) >= 2)
"""


TABLE_QUALITY_REPORT_SQL = (
    "SELECT table_name, check_name, CAST(row_count AS BIGINT) AS row_count FROM ("
    + _generic_sql("customers", "customer_id")
    + """
UNION ALL SELECT 'customers', 'no_orders', COUNT(*) FROM customers c
    WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""
    + "UNION ALL "
    + _generic_sql("shop_orders", "order_id").lstrip().removeprefix("\n")
    + f"""
UNION ALL SELECT 'shop_orders', 'orphan', COUNT(*) FROM shop_orders o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'shop_orders', 'bad_purchase_time', COUNT(*) FILTER (WHERE {_BAD_TIME_SQL}) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'no_lines', COUNT(*) FROM shop_orders o
    WHERE o.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL """
    + _generic_sql("order_items", "order_id").lstrip()
    + """
UNION ALL SELECT 'order_items', 'orphan', COUNT(*) FROM order_items i
    WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_items', 'null_price', COUNT(*) FILTER (WHERE price IS NULL) FROM order_items
)"""
)
