"""Approximate summaries for tables too large for exact distinct counts or
percentiles. Both use mergeable sketches (HyperLogLog++, Greenwald-Khanna),
so they aggregate map-side and never gather a group's values in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps a 5%
# error bound about five standard deviations away.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def approx_total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("long").alias("approx_customers")
    )


def approx_unique_customers_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("long").alias("approx_customers")
    )


def monetary_quartiles_approx(features: DataFrame) -> DataFrame:
    q = F.percentile_approx("monetary", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return (
        features.where(F.col("monetary").isNotNull())
        .groupBy("risk_segment")
        .agg(q.alias("q"))
        .select("risk_segment", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )
