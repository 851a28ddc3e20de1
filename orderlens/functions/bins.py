"""Equal-width binning computed exactly in integer arithmetic.

Values are scaled to integers (cents for money, days for recency) so that the
bin index ``floor(bins * (x - lo) / (hi - lo))`` is an exact integer division,
free of the rounding error of floating-point bin edges.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _units(c, scale: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col * F.lit(scale)).cast("long") if scale != 1 else col.cast("long")


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long.

    ``num - pmod(num, den)`` is a multiple of ``den``, so the decimal quotient
    is a whole number and nothing is lost to rounding.
    """
    exact = num - F.pmod(num, den)
    return (exact.cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")


def equal_width_bin(x, lo, hi, bins: int = 50, scale: int = 1) -> Column:
    """Bin of ``x`` over [lo, hi]: floor(bins (x - lo) / (hi - lo)), capped at bins - 1.

    Bin 0 when lo equals hi. ``scale`` turns the values into whole units first
    (100 for two-place money).
    """
    xu, lou, hiu = _units(x, scale), _units(lo, scale), _units(hi, scale)
    width = hiu - lou
    idx = F.when(width == 0, F.lit(0).cast("long")).otherwise(
        F.least(floor_div((xu - lou) * F.lit(bins), width), F.lit(bins - 1).cast("long"))
    )
    return idx.cast("int")


def histogram_bin(x, lo, hi, bins: int = 50) -> Column:
    """Histogram bin of an integer ``x`` over [lo, hi], half-open but the last.

    When lo equals hi the range becomes [lo - 0.5, hi + 0.5], so every value
    lands in the middle bin. Computed on doubled integers to stay exact.
    """
    xl = (F.col(x) if isinstance(x, str) else x).cast("long")
    lol, hil = lo.cast("long"), hi.cast("long")
    pad = F.when(hil == lol, F.lit(1)).otherwise(F.lit(0)).cast("long")
    num = (F.lit(2) * (xl - lol) + pad) * F.lit(bins)
    den = F.lit(2) * (hil - lol) + F.lit(2) * pad
    return F.least(floor_div(num, den), F.lit(bins - 1).cast("long")).cast("int")
