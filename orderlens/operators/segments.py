"""Rule-based value and risk segments, and the summaries built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions.rules import (
    HIGH_VALUE,
    LOW_RISK,
    LOW_VALUE,
    LOYAL_LABEL,
    MEDIUM_VALUE,
    value_segment,
)
from orderlens.operators.rfm import PERSON_TOTALS_CTE_SQL

def value_segments(person_totals: DataFrame, low: int = 1500, high: int = 4000) -> DataFrame:
    """Per person: frequency as the number of joined order lines, spend and value label."""
    return person_totals.select(
        "customer_unique_id",
        F.col("n_lines").alias("frequency"),
        F.col("monetary_exact").cast("double").alias("monetary"),
        value_segment("monetary_exact", low, high).alias("customer_segment"),
    )


def value_segment_counts(value_segments_df: DataFrame) -> DataFrame:
    """One row: persons labelled High, Medium and Low Value."""
    seg = F.col("customer_segment")
    return value_segments_df.agg(
        F.count_if(seg == HIGH_VALUE).alias("total_high_value_customers"),
        F.count_if(seg == MEDIUM_VALUE).alias("total_medium_value_customers"),
        F.count_if(seg == LOW_VALUE).alias("total_low_value_customers"),
    )


def risk_segment_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("risk_segment").agg(F.count(F.lit(1)).alias("count"))


def risk_segment_share(features: DataFrame) -> DataFrame:
    """Percent of persons per segment. The total comes from a window over the
    grouped rows, which hold at most one row per segment."""
    counts = risk_segment_counts(features)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("risk_segment", (F.col("count") * F.lit(100.0) / total).alias("percent"))


def revenue_by_risk(features_exact: DataFrame) -> DataFrame:
    """Exact total spend per segment; 0 rather than null for an all-null segment."""
    return features_exact.groupBy("risk_segment").agg(
        F.coalesce(F.sum("monetary_exact"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("revenue")
    )


def revenue_by_risk_ranked(features_exact: DataFrame) -> DataFrame:
    return revenue_by_risk(features_exact).orderBy(F.asc("revenue"), F.asc("risk_segment"))


def _mean(c: str) -> Column:
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def risk_segment_profile(features_exact: DataFrame) -> DataFrame:
    """Means per segment as exact sum / count, skipping nulls."""
    return features_exact.groupBy("risk_segment").agg(
        _mean("monetary_exact").alias("avg_monetary"),
        _mean("frequency").alias("avg_frequency"),
        _mean("recency_days").alias("avg_recency_days"),
    )


def loyal_customers(features: DataFrame) -> DataFrame:
    """Persons in the risk rule's last branch, relabelled as loyal."""
    return features.where(F.col("risk_segment") == LOW_RISK).withColumn("risk_segment", F.lit(LOYAL_LABEL))


def top_customers(features: DataFrame, k: int = 10) -> DataFrame:
    """The k largest spenders; null spend last, ties by person id (null last).

    Planned as a top-k (each partition keeps k rows), never a full sort."""
    return features.orderBy(F.desc_nulls_last("monetary"), F.asc_nulls_last("customer_unique_id")).limit(k)


def features_preview(features: DataFrame, n: int = 5) -> DataFrame:
    return features.orderBy(F.asc_nulls_last("customer_unique_id")).limit(n)


def features_shape(features: DataFrame) -> DataFrame:
    return features.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(features.columns)).cast("int")
    )


def value_risk_crosstab(features_exact: DataFrame, low: int = 1500, high: int = 4000) -> DataFrame:
    return (
        features_exact.withColumn("customer_segment", value_segment("monetary_exact", low, high))
        .groupBy("customer_segment", "risk_segment")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("monetary_exact").cast("double").alias("revenue"),
        )
    )


# -- reference SQL -----------------------------------------------------------

RISK_SEGMENT_COUNTS_SQL = (
    PERSON_TOTALS_CTE_SQL + "SELECT risk_segment, COUNT(*) AS count FROM features GROUP BY risk_segment"
)

RISK_SEGMENT_SHARE_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT risk_segment, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM features) AS percent
FROM features GROUP BY risk_segment"""
)

REVENUE_BY_RISK_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT risk_segment, CAST(COALESCE(SUM(monetary_exact), 0) AS DOUBLE) AS revenue
FROM feat GROUP BY risk_segment"""
)

RISK_SEGMENT_PROFILE_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT risk_segment,
       CAST(SUM(monetary_exact) AS DOUBLE) / COUNT(monetary_exact) AS avg_monetary,
       CAST(SUM(frequency) AS DOUBLE) / COUNT(frequency) AS avg_frequency,
       CAST(SUM(recency_days) AS DOUBLE) / COUNT(recency_days) AS avg_recency_days
FROM feat GROUP BY risk_segment"""
)

LOYAL_CUSTOMERS_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT customer_unique_id, frequency, monetary, recency_days,
       'Low Risk (loyal)' AS risk_segment
FROM features WHERE risk_segment = 'Low Risk'"""
)

TOP_CUSTOMERS_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT * FROM features
ORDER BY monetary DESC NULLS LAST, customer_unique_id ASC NULLS LAST LIMIT 10"""
)

FEATURES_PREVIEW_SQL = (
    PERSON_TOTALS_CTE_SQL
    + "SELECT * FROM features ORDER BY customer_unique_id ASC NULLS LAST LIMIT 5"
)

FEATURES_SHAPE_SQL = (
    PERSON_TOTALS_CTE_SQL + "SELECT COUNT(*) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM features"
)

_VALUE_RULE_SQL = """CASE WHEN monetary_exact > 4000 THEN 'High Value'
     WHEN monetary_exact >= 1500 AND monetary_exact <= 4000 THEN 'Medium Value'
     ELSE 'Low Value' END"""

VALUE_SEGMENTS_SQL = (
    PERSON_TOTALS_CTE_SQL
    + f"""SELECT customer_unique_id, CAST(n_lines AS BIGINT) AS frequency,
       CAST(monetary_exact AS DOUBLE) AS monetary, {_VALUE_RULE_SQL} AS customer_segment
FROM base"""
)

VALUE_SEGMENT_COUNTS_SQL = (
    PERSON_TOTALS_CTE_SQL
    + f""", vs AS (SELECT {_VALUE_RULE_SQL} AS customer_segment FROM base)
SELECT CAST(COUNT_IF(customer_segment = 'High Value') AS BIGINT) AS total_high_value_customers,
       CAST(COUNT_IF(customer_segment = 'Medium Value') AS BIGINT) AS total_medium_value_customers,
       CAST(COUNT_IF(customer_segment = 'Low Value') AS BIGINT) AS total_low_value_customers
FROM vs"""
)

VALUE_RISK_CROSSTAB_SQL = (
    PERSON_TOTALS_CTE_SQL
    + f"""SELECT {_VALUE_RULE_SQL} AS customer_segment, risk_segment, COUNT(*) AS n_customers,
       CAST(SUM(monetary_exact) AS DOUBLE) AS revenue
FROM feat GROUP BY 1, 2"""
)

RISK_SEGMENTS_BY_STATE_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """, pairs AS (
    SELECT DISTINCT c.customer_unique_id, c.customer_state
    FROM customers c
    JOIN shop_orders o ON c.customer_id = o.customer_id
    JOIN order_items i ON o.order_id = i.order_id
)
SELECT p.customer_state, f.risk_segment, COUNT(*) AS n_customers
FROM pairs p JOIN features f ON p.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id
GROUP BY 1, 2"""
)
