"""orderlens: customer analytics for a marketplace shop, built on Spark.

From three raw tables (customer records, orders and order lines) the package
computes sales reports, per-person recency / frequency / monetary (RFM)
features, rule-based value and risk segments, K-Means clusters, a churn
classifier with its evaluation, chart-ready distribution summaries, and a CSV
export of the scored customer table for BI tools.

Every analysis is a DataFrame -> DataFrame function; ``orderlens.jobs`` wraps
them as jobs that read the three tables from a folder.
"""

__all__ = ["schemas", "paths", "jobs"]
