"""The customer -> order -> line join, shaped for scale.

Every person- and state-level result sums over *joined lines*: customers,
orders and order lines inner-joined on customer_id, then order_id, where
repeated rows multiply. Order lines are the largest table, so they are first
collapsed to one row per order_id (count, exact price sum) with map-side
partial aggregation, and only then joined. Summing the per-order totals over
the customer-order pairs gives exactly the sums over the fully joined lines,
because each pair is repeated once per line of its order.

Shuffle plan: customers and orders are exchanged on customer_id, their pairs
and the per-order line totals on order_id, and results grouped by
(key, order_id) reuse that partitioning without another exchange. Null keys
are filtered before any shuffle (Catalyst infers the IS NOT NULL filters of
an inner join). An order_id that repeats very often is collapsed to one counted
row before any join, map-side first, so it never gathers in one task. Nothing is
grouped between the two joins, so adaptive skew-join handling can split a
customer_id that carries a large share of rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_sum
from orderlens.functions.times import parse_time_text


def lines_by_order(order_items: DataFrame) -> DataFrame:
    """One row per non-null order_id: n_lines, n_priced, price_sum, freight_sum (exact decimals)."""
    return (
        order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count("price").alias("n_priced"),
            exact_sum("price").alias("price_sum"),
            exact_sum("freight_value").alias("freight_sum"),
        )
    )


def customer_order_pairs(customers: DataFrame, shop_orders: DataFrame, *others: str) -> DataFrame:
    """customers inner-joined with shop_orders on customer_id, one row per matching pair.

    ``others`` are further columns of the orders to keep.
    """
    c = customers.select("customer_id", "customer_unique_id", "customer_state")
    o = shop_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_time_text("order_purchase_timestamp").alias("purchase_time"),
        *others,
    )
    return c.join(o, "customer_id", "inner")


def joined_lines(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Joined lines pre-aggregated per pair of a customer row and a distinct order.

    Columns: customer_id, customer_unique_id, customer_state, order_id,
    order_status, purchase_time, n_lines, price_sum, freight_sum. Summing
    n_lines / price_sum over any grouping equals counting / summing the fully
    joined lines of that grouping.
    """
    orders = shop_orders.groupBy("order_id", "customer_id", "order_status", "order_purchase_timestamp").agg(
        F.count(F.lit(1)).alias("copies")
    )
    pairs = customer_order_pairs(customers, orders, "copies")
    lines = lines_by_order(order_items)
    times = F.col("copies").cast("decimal(20,0)")
    return pairs.join(lines, "order_id", "inner").select(
        *(c for c in pairs.columns if c != "copies"),
        (F.col("n_lines") * F.col("copies")).alias("n_lines"),
        *((F.col(c) * times).cast(lines.schema[c].dataType).alias(c) for c in ("price_sum", "freight_sum")),
    )


def person_totals(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per person among joined lines: frequency, n_lines, monetary_exact, last_purchase.

    frequency counts distinct non-null order ids, n_lines counts joined lines,
    monetary_exact is the exact decimal sum of price (null if every price is
    null) and last_purchase the latest parsed purchase time.
    """
    per_order = (
        joined_lines(customers, shop_orders, order_items)
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("price_sum").alias("price_sum"),
            F.max("purchase_time").alias("last_purchase"),
        )
    )
    return per_order.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("frequency"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("price_sum").alias("monetary_exact"),
        F.max("last_purchase").alias("last_purchase"),
    )
