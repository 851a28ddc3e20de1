"""Strict parsing of the shop's time text.

Times arrive as wall-clock text ``yyyy-MM-dd HH:mm:ss`` with no zone. They are
parsed to ``TIMESTAMP_NTZ`` so that results never depend on the session time
zone (a zone-aware parse would shift or drop times inside daylight-saving gaps).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a valid time text: four-digit year, two-digit fields.
TIME_TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c) -> Column:
    """Text -> TIMESTAMP_NTZ; null, empty or invalid text gives null.

    The shape check rejects other separators, ``T``, day-first text and
    one-digit hours; the cast rejects impossible calendar values such as
    February 30 or hour 25. Both steps run inside whole-stage codegen.
    """
    col = _col(c)
    return F.when(col.rlike(TIME_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def is_bad_time_text(c) -> Column:
    """True when the text is non-null, non-empty and not a valid time."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit("")) & parse_time_text(col).isNull()
