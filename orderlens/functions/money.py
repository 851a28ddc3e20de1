"""Exact money arithmetic.

Prices arrive as doubles. Summing doubles gives results that depend on how rows
are partitioned, so amounts are cast to ``DECIMAL(18,2)`` (half-up to cents),
summed exactly, and turned back into doubles only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Amount as an exact two-place decimal."""
    return _col(c).cast(MONEY)


def exact_sum(c) -> Column:
    """Exact decimal sum of an amount; null when every value is null."""
    return F.sum(money(c))


def as_double(c) -> Column:
    return _col(c).cast("double")
