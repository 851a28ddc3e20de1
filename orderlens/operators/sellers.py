"""Sellers compared by sales, cancellations and punctuality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_sum
from orderlens.functions.times import parse_time_text
from orderlens.operators.rfm import PURCHASE_TIME_SQL


def seller_scorecard(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per seller (null is one) among lines joined with their orders; repeated rows multiply.

    Orders that are sent several times are counted before the join, and lines with the same
    seller and hand-over limit too, so no order and no seller gathers many rows in a task.
    """
    handed, delivered, promised = (
        parse_time_text(f"order_{c}_date") for c in ("delivered_carrier", "delivered_customer", "estimated_delivery")
    )
    orders = (
        shop_orders.where(F.col("order_id").isNotNull())
        .select(
            "order_id",
            (F.col("order_status") == "canceled").alias("canceled"),
            handed.alias("handed"),
            (F.to_date(delivered) > F.to_date(promised)).alias("late_delivery"),
        )
        .groupBy("order_id", "canceled", "handed", "late_delivery")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    lines = (
        order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "seller_id", parse_time_text("shipping_limit_date").alias("limit"))
        .agg(F.count(F.lit(1)).alias("n_lines"), exact_sum("price").alias("price"))
    )
    joined = orders.join(lines, "order_id").withColumns(
        {
            "n_lines": F.col("n_lines") * F.col("copies"),
            "price": F.col("price") * F.col("copies").cast("decimal(10,0)"),
            "late_handover": F.col("handed") > F.col("limit"),
        }
    )

    def lines_where(condition):
        return F.sum(F.when(condition, F.col("n_lines")).otherwise(0))

    flags = ("late_handover", "late_delivery")
    per_order = joined.groupBy("seller_id", "order_id").agg(
        F.max(F.coalesce("canceled", F.lit(False))).alias("canceled"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("price").alias("price"),
        *(lines_where(F.col(flag)).alias(flag) for flag in flags),
        *(lines_where(F.col(flag).isNotNull()).alias(f"known_{flag}") for flag in flags),
    )
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if("canceled").alias("n_canceled"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("price").cast("double").alias("revenue"),
        *(F.try_divide(F.sum(flag), F.sum(f"known_{flag}")).alias(f"{flag}_rate") for flag in flags),
    )


# -- reference SQL -----------------------------------------------------------

_HANDED, _LIMIT, _DELIVERED, _PROMISED = (
    PURCHASE_TIME_SQL.replace("order_purchase_timestamp", column)
    for column in (
        "order_delivered_carrier_date",
        "shipping_limit_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
)

SELLER_SCORECARD_SQL = f"""
WITH line AS (
    SELECT seller_id, order_id, order_status, price, {_HANDED} > {_LIMIT} AS late_handover,
           CAST({_DELIVERED} AS DATE) > CAST({_PROMISED} AS DATE) AS late_delivery
    FROM order_items JOIN shop_orders USING (order_id)
)
SELECT seller_id, COUNT(DISTINCT order_id) AS n_orders,
       COUNT(DISTINCT order_id) FILTER (order_status = 'canceled') AS n_canceled, COUNT(*) AS n_lines,
       CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       AVG(late_handover::INT) AS late_handover_rate, AVG(late_delivery::INT) AS late_delivery_rate
FROM line GROUP BY seller_id
"""
