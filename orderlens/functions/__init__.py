"""Column-level building blocks: time parsing, money, binning, hashing."""

from orderlens.functions.bins import equal_width_bin, histogram_bin
from orderlens.functions.hashing import seeded_md5
from orderlens.functions.money import as_double, exact_sum, money
from orderlens.functions.times import TIME_TEXT_PATTERN, is_bad_time_text, parse_time_text

__all__ = [
    "TIME_TEXT_PATTERN",
    "as_double",
    "equal_width_bin",
    "exact_sum",
    "histogram_bin",
    "is_bad_time_text",
    "money",
    "parse_time_text",
    "seeded_md5",
]
