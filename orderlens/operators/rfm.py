"""Recency / frequency / monetary features and the risk label per person.

Recency is measured in calendar days from the person's latest purchase date
to the *anchor*: the latest purchase date over every order row, including
orders without lines or without a known customer. The anchor is one scalar
subquery, computed once and attached to every person after aggregation; it is
never today's date, so results are repeatable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import parse_time_text
from orderlens.operators.joins import person_totals
from orderlens.functions.rules import risk_segment


def latest_purchase(shop_orders: DataFrame) -> DataFrame:
    """One row: max_date, the latest parsed purchase time (null if none)."""
    return shop_orders.agg(F.max(parse_time_text("order_purchase_timestamp")).alias("max_date"))


def anchor_time(shop_orders: DataFrame) -> Column:
    """The latest purchase time as a scalar subquery column."""
    return latest_purchase(shop_orders).scalar()


def rfm_base(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return person_totals(customers, shop_orders, order_items).select(
        "customer_unique_id",
        "last_purchase",
        "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
    )


def features_exact(
    customers: DataFrame,
    shop_orders: DataFrame,
    order_items: DataFrame,
    days: int = 180,
    max_orders: int = 2,
) -> DataFrame:
    """Per person: frequency, n_lines, monetary_exact (decimal), last_purchase,
    recency_days and risk_segment. Internal form that keeps money exact."""
    totals = person_totals(customers, shop_orders, order_items)
    anchor_date = F.to_date(anchor_time(shop_orders))
    recency = F.datediff(anchor_date, F.to_date("last_purchase"))
    return totals.withColumn("recency_days", recency).withColumn(
        "risk_segment", risk_segment("recency_days", "frequency", days, max_orders)
    )


def to_features(features_exact_df: DataFrame) -> DataFrame:
    """The published five-column features table."""
    return features_exact_df.select(
        "customer_unique_id",
        "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
        "recency_days",
        "risk_segment",
    )


def customer_features(
    customers: DataFrame,
    shop_orders: DataFrame,
    order_items: DataFrame,
    days: int = 180,
    max_orders: int = 2,
) -> DataFrame:
    """customer_unique_id, frequency, monetary, recency_days, risk_segment."""
    return to_features(features_exact(customers, shop_orders, order_items, days, max_orders))


def rfm(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    f = features_exact(customers, shop_orders, order_items)
    return f.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
    )


# -- reference SQL -----------------------------------------------------------
# Plain SQL statements of the same results, written for DuckDB over views named
# customers, shop_orders and order_items. The tests run them and compare.

PURCHASE_TIME_SQL = (
    "CASE WHEN regexp_full_match(order_purchase_timestamp, "
    r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    "THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END"
)

PERSON_TOTALS_CTE_SQL = f"""
WITH orders_t AS (
    SELECT *, {PURCHASE_TIME_SQL} AS purchase_time FROM shop_orders
),
anchor AS (
    SELECT CAST(MAX(purchase_time) AS DATE) AS anchor_date FROM orders_t
),
base AS (
    SELECT c.customer_unique_id,
           COUNT(DISTINCT o.order_id) AS frequency,
           COUNT(*) AS n_lines,
           SUM(CAST(i.price AS DECIMAL(18,2))) AS monetary_exact,
           MAX(o.purchase_time) AS last_purchase
    FROM customers c
    JOIN orders_t o ON c.customer_id = o.customer_id
    JOIN order_items i ON o.order_id = i.order_id
    GROUP BY c.customer_unique_id
),
feat AS (
    SELECT b.*,
           CAST(a.anchor_date - CAST(b.last_purchase AS DATE) AS INTEGER) AS recency_days,
           CASE WHEN a.anchor_date - CAST(b.last_purchase AS DATE) > 180 THEN 'High Risk'
                WHEN a.anchor_date - CAST(b.last_purchase AS DATE) <= 180 AND b.frequency <= 2
                     THEN 'Medium Risk'
                ELSE 'Low Risk' END AS risk_segment
    FROM base b CROSS JOIN anchor a
),
features AS (
    SELECT customer_unique_id, CAST(frequency AS BIGINT) AS frequency,
           CAST(monetary_exact AS DOUBLE) AS monetary, recency_days, risk_segment
    FROM feat
)
"""

CUSTOMER_FEATURES_SQL = PERSON_TOTALS_CTE_SQL + "SELECT * FROM features"

RFM_BASE_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT customer_unique_id, last_purchase, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary_exact AS DOUBLE) AS monetary FROM base"""
)

RFM_SQL = (
    PERSON_TOTALS_CTE_SQL
    + "SELECT customer_unique_id, recency_days, frequency, monetary FROM features"
)

LATEST_PURCHASE_SQL = f"SELECT MAX({PURCHASE_TIME_SQL}) AS max_date FROM shop_orders"
