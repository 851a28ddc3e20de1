"""Standardised recency, frequency and spend: the clustering input.

Means and population deviations come from exact decimal sums over the model
rows (one bounded row fetched once), so z-scores are identical under any
partitioning. A constant column scales to 0.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_FEATURES = ("recency_days", "frequency", "monetary_exact")
Z_COLUMNS = {"recency_days": "z_recency_days", "frequency": "z_frequency", "monetary_exact": "z_monetary"}


def model_rows(features_exact: DataFrame) -> DataFrame:
    """Persons with both a recency and a spend: the rows every model uses."""
    return features_exact.where(F.col("recency_days").isNotNull() & F.col("monetary_exact").isNotNull())


def is_model_row() -> Column:
    return F.col("recency_days").isNotNull() & F.col("monetary_exact").isNotNull()


def z_score_columns(features_exact: DataFrame) -> dict[str, Column]:
    """Column expressions of the z-scores, fitted on the model rows of ``features_exact``."""
    rows = model_rows(features_exact)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in MODEL_FEATURES:
        d = F.col(c).cast("decimal(20,2)")
        aggs += [F.sum(d).alias(f"s_{c}"), F.sum(d * d).alias(f"ss_{c}")]
    # One bounded row of exact sums; the moments are finished in exact decimals.
    s = rows.agg(*aggs).first()
    n = s["n"]
    out = {}
    for c in MODEL_FEATURES:
        if n == 0:
            out[Z_COLUMNS[c]] = F.lit(None).cast("double")
            continue
        sx, sxx = Decimal(s[f"s_{c}"]), Decimal(s[f"ss_{c}"])
        var_n2 = n * sxx - sx * sx  # n^2 times the population variance, exact
        mean = float(sx) / n
        std = math.sqrt(float(var_n2)) / n
        z = F.lit(0.0) if var_n2 == 0 else (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)
        out[Z_COLUMNS[c]] = z
    return out


def scaled_features(features_exact: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """customer_unique_id, z_recency_days, z_frequency, z_monetary for each model row."""
    z = z_score_columns(features_exact)
    return model_rows(features_exact).select(
        "customer_unique_id", *keep, *[col.alias(name) for name, col in z.items()]
    )
