"""Counting and revenue reports over customers, orders and order lines.

All groupings are exact text (no trimming or case folding) with null as its
own group. Grouped counts are partially aggregated before the shuffle, so a
group holding a large share of the rows (one state holds about 40% of the
records) costs one row per map task, not a hot reducer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions.money import exact_sum
from orderlens.operators.joins import customer_order_pairs, joined_lines, lines_by_order
from orderlens.operators.rfm import PURCHASE_TIME_SQL


def total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_distinct("customer_unique_id").alias("total_customers"))


def customer_records_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_state").agg(F.count(F.lit(1)).alias("total_customers"))


def unique_customers_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("total_customers")
    )


def orders_by_status(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))


def purchase_timestamp_type(shop_orders: DataFrame, n: int = 5) -> DataFrame:
    """A few stored purchase-time values with the engine's name of their stored type."""
    return shop_orders.select(
        "order_purchase_timestamp", F.typeof("order_purchase_timestamp").alias("stored_type")
    ).limit(n)


def customer_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    c = customers.select("customer_id", "customer_state")
    o = shop_orders.select("customer_id", "order_id", "order_purchase_timestamp")
    return c.join(o, "customer_id", "inner").select(
        "customer_id", "customer_state", "order_id", "order_purchase_timestamp"
    )


def orders_by_state(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return (
        customer_order_pairs(customers, shop_orders)
        .groupBy("customer_state")
        .agg(F.count("order_id").alias("total_orders"))
    )


def customers_vs_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return customer_order_pairs(customers, shop_orders).agg(
        F.count_distinct("customer_unique_id").alias("total_customers"),
        F.count("order_id").alias("total_orders"),
    )


def orders_per_customer(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return (
        customer_order_pairs(customers, shop_orders)
        .groupBy("customer_unique_id")
        .agg(F.count("order_id").alias("total_orders"))
    )


def total_revenue(order_items: DataFrame) -> DataFrame:
    """Exact sum of every line price (orphans and repeats included), as double."""
    return order_items.agg(exact_sum("price").cast("double").alias("total_revenue"))


def order_line_prices(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    o = shop_orders.select("order_id")
    i = order_items.select("order_id", "price")
    return o.join(i, "order_id", "inner").select("order_id", "price")


def revenue_by_state(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return (
        joined_lines(customers, shop_orders, order_items)
        .groupBy("customer_state")
        .agg(F.sum("price_sum").cast("double").alias("revenue"))
    )


def spend_per_customer(person_totals: DataFrame) -> DataFrame:
    return person_totals.select(
        "customer_unique_id", F.col("monetary_exact").cast("double").alias("total_spent")
    )


def customers_without_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Rows of customers LEFT JOIN shop_orders whose order_id is null.

    Orders are first reduced to one row per customer_id (rows, rows with a
    null order_id), so the join never multiplies and a customer_id with many
    orders is one row. A record with no order counts once per customers row;
    a record matched only by null-order_id rows counts once per such row.
    Records with a null customer_id match nothing and are counted without
    entering the join, so nulls never pile up in one shuffle partition.
    """
    per_customer = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_if(F.col("order_id").isNull()).alias("null_order_rows"))
    )
    keyed = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    matched = keyed.join(per_customer, "customer_id", "left").agg(
        F.sum(F.coalesce(F.col("null_order_rows"), F.lit(1))).alias("n")
    )
    unkeyed = customers.where(F.col("customer_id").isNull()).agg(F.count(F.lit(1)).alias("n"))
    return matched.unionByName(unkeyed).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))


def customer_key_coverage(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct non-null customer_id on each side; the two counts are scalar subqueries."""
    in_orders = shop_orders.agg(F.count_distinct("customer_id")).scalar()
    return customers.agg(F.count_distinct("customer_id").alias("ids_in_customers")).select(
        "ids_in_customers", in_orders.alias("ids_in_orders")
    )


def orders_without_customer(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Orders whose customer_id is null or matches no customer record.

    Null ids skip the anti join and are added back with a union. Both sides are
    shuffled for the join alone, so a missing id that very many orders name is split
    between tasks by adaptive skew handling.
    """
    cols = ["order_id", "customer_id", "order_status"]
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    keyed = shop_orders.select(*cols).where(F.col("customer_id").isNotNull())
    missing = keyed.join(known, "customer_id", "left_anti").select(*cols)
    return missing.unionByName(shop_orders.select(*cols).where(F.col("customer_id").isNull()))


def orphan_order_lines(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order_id of order_items matching no order (null is one group): n_lines, revenue."""
    per_order = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum("price").alias("revenue")
    )
    known = shop_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    keyed = per_order.where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti")
    unkeyed = per_order.where(F.col("order_id").isNull())
    return keyed.unionByName(unkeyed).select(
        "order_id", "n_lines", F.col("revenue").cast("double").alias("revenue")
    )


def revenue_by_status(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order_status among orders joined with their lines: orders, lines, revenue, freight."""
    orders = shop_orders.groupBy("order_id", "order_status").agg(F.count(F.lit(1)).alias("copies"))
    times = F.col("copies").cast("decimal(18,0)")
    per_order = orders.join(lines_by_order(order_items), "order_id", "inner").select(
        "order_status",
        "order_id",
        (F.col("n_lines") * F.col("copies")).alias("n_lines"),
        (F.col("price_sum") * times).alias("revenue"),
        (F.col("freight_sum") * times).alias("freight"),
    )
    return per_order.groupBy("order_status").agg(
        F.count("order_id").alias("n_orders"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("freight").cast("double").alias("freight"),
    )


def risk_segments_by_state(
    customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame, features: DataFrame
) -> DataFrame:
    """Persons per (customer_state, risk_segment); a person counts in every state
    where they have joined lines. The null person joins null-safely."""
    pairs = (
        joined_lines(customers, shop_orders, order_items)
        .select("customer_unique_id", "customer_state")
        .distinct()
    )
    f = features.select(F.col("customer_unique_id").alias("uid"), "risk_segment")
    j = pairs.join(f, pairs["customer_unique_id"].eqNullSafe(f["uid"]), "inner")
    return j.groupBy("customer_state", "risk_segment").agg(F.count(F.lit(1)).alias("n_customers"))


def monthly_revenue(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per purchase month (first day; null when the order has no valid time):
    distinct orders, distinct buyers (non-null person ids) and exact revenue of
    the joined lines. The trend behind the revenue reports."""
    per_order = (
        joined_lines(customers, shop_orders, order_items)
        .withColumn("purchase_month", F.trunc("purchase_time", "month"))
        .groupBy("purchase_month", "customer_unique_id", "order_id")
        .agg(F.sum("price_sum").alias("revenue"))
    )
    return per_order.groupBy("purchase_month").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_unique_id").alias("n_buyers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )



def cohort_retention(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Monthly cohorts of buyers and how many of them buy again later.

    A person's cohort is the first month in which they bought (among joined
    lines with a valid purchase time). Per (cohort_month, months_since_first):
    active_customers buying in that month, cohort_size and their ratio,
    retention. Each person's distinct purchase months are gathered in one
    shuffle by person; the set is combined map-side and holds at most one entry
    per month of history, however many orders the person has. The cohort size
    comes from the grouped result (one row per cohort and offset).
    """
    uid = "customer_unique_id"
    months = (
        joined_lines(customers, shop_orders, order_items)
        .where(F.col(uid).isNotNull() & F.col("purchase_time").isNotNull())
        .groupBy(uid)
        .agg(F.array_sort(F.collect_set(F.trunc("purchase_time", "month"))).alias("months"))
    )
    offsets = months.select(F.col("months")[0].alias("cohort_month"), F.explode("months").alias("month")).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first")
    )
    per = offsets.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return per.select(
        "cohort_month",
        "months_since_first",
        "active_customers",
        size.alias("cohort_size"),
        (F.col("active_customers") / size).alias("retention"),
    )

# -- reference SQL -----------------------------------------------------------
# The same reports in plain SQL, for DuckDB over views named customers,
# shop_orders and order_items.

TOTAL_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_unique_id) AS total_customers FROM customers"

CUSTOMER_RECORDS_BY_STATE_SQL = (
    "SELECT customer_state, COUNT(*) AS total_customers FROM customers GROUP BY customer_state"
)

UNIQUE_CUSTOMERS_BY_STATE_SQL = (
    "SELECT customer_state, COUNT(DISTINCT customer_unique_id) AS total_customers "
    "FROM customers GROUP BY customer_state"
)

ORDERS_BY_STATUS_SQL = "SELECT order_status, COUNT(*) AS total_orders FROM shop_orders GROUP BY order_status"

CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.customer_state, o.order_id, o.order_purchase_timestamp
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
"""

ORDERS_BY_STATE_SQL = """
SELECT c.customer_state, COUNT(o.order_id) AS total_orders
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_state
"""

CUSTOMERS_VS_ORDERS_SQL = """
SELECT COUNT(DISTINCT c.customer_unique_id) AS total_customers, COUNT(o.order_id) AS total_orders
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
"""

ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_unique_id, COUNT(o.order_id) AS total_orders
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_unique_id
"""

TOTAL_REVENUE_SQL = (
    "SELECT CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue FROM order_items"
)

ORDER_LINE_PRICES_SQL = """
SELECT o.order_id, i.price FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
"""

REVENUE_BY_STATE_SQL = """
SELECT c.customer_state, CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_items i ON o.order_id = i.order_id
GROUP BY c.customer_state
"""

SPEND_PER_CUSTOMER_SQL = """
SELECT c.customer_unique_id, CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_items i ON o.order_id = i.order_id
GROUP BY c.customer_unique_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT COUNT(*) AS count
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_id IS NULL
"""

CUSTOMER_KEY_COVERAGE_SQL = """
SELECT (SELECT COUNT(DISTINCT customer_id) FROM customers) AS ids_in_customers,
       (SELECT COUNT(DISTINCT customer_id) FROM shop_orders) AS ids_in_orders
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT o.order_id, o.customer_id, o.order_status
FROM shop_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT i.order_id, COUNT(*) AS n_lines,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_items i
WHERE i.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
GROUP BY i.order_id
"""

REVENUE_BY_STATUS_SQL = """
SELECT o.order_status, COUNT(DISTINCT o.order_id) AS n_orders, COUNT(*) AS n_lines,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.order_status
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', {PURCHASE_TIME_SQL}) AS DATE) AS purchase_month,
       COUNT(DISTINCT o.order_id) AS n_orders,
       COUNT(DISTINCT c.customer_unique_id) AS n_buyers,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_items i ON o.order_id = i.order_id
GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT c.customer_unique_id AS uid, CAST(date_trunc('month', {PURCHASE_TIME_SQL}) AS DATE) AS m
    FROM customers c
    JOIN shop_orders o ON c.customer_id = o.customer_id
    JOIN order_items i ON o.order_id = i.order_id
    WHERE c.customer_unique_id IS NOT NULL AND ({PURCHASE_TIME_SQL}) IS NOT NULL
), firsts AS (
    SELECT uid, MIN(m) AS cohort_month FROM active GROUP BY uid
), per AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS months_since_first,
           COUNT(*) AS active_customers
    FROM active a JOIN firsts f ON a.uid = f.uid
    GROUP BY 1, 2
)
SELECT p.cohort_month, p.months_since_first, p.active_customers, s.active_customers AS cohort_size,
       p.active_customers / s.active_customers AS retention
FROM per p JOIN per s ON s.cohort_month = p.cohort_month AND s.months_since_first = 0
"""
