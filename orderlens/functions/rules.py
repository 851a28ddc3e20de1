"""The value and risk rules as column expressions; thresholds are keyword defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_RISK, MEDIUM_RISK, LOW_RISK = "High Risk", "Medium Risk", "Low Risk"
HIGH_VALUE, MEDIUM_VALUE, LOW_VALUE = "High Value", "Medium Value", "Low Value"
LOYAL_LABEL = "Low Risk (loyal)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_segment(recency="recency_days", frequency="frequency", days: int = 180, max_orders: int = 2) -> Column:
    """First match wins: inactive > ``days`` is High Risk; recent but at most
    ``max_orders`` orders is Medium Risk; everyone else, including persons with
    no purchase time, is Low Risk."""
    r, f = _col(recency), _col(frequency)
    return (
        F.when(r > F.lit(days), F.lit(HIGH_RISK))
        .when((r <= F.lit(days)) & (f <= F.lit(max_orders)), F.lit(MEDIUM_RISK))
        .otherwise(F.lit(LOW_RISK))
    )


def value_segment(monetary="monetary_exact", low: int = 1500, high: int = 4000) -> Column:
    """Spend above ``high`` is High Value, ``low``..``high`` inclusive Medium
    Value, anything else (null included) Low Value. Compared on exact decimals."""
    m = _col(monetary)
    return (
        F.when(m > F.lit(high), F.lit(HIGH_VALUE))
        .when((m >= F.lit(low)) & (m <= F.lit(high)), F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(LOW_VALUE))
    )
