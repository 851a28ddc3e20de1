"""Rows whose key may be in a set of keys, found without a shuffle of the rows.

The set goes to every task as a bitmap of hashed keys of a fixed greatest size. A row
whose key is in the set is always found; rows of a few other keys may be found too, always
all rows of such a key. So callers must give right results for more keys than they asked for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 26  # a million rows of 64 bits


def _place(key: str) -> tuple[Column, Column]:
    """The row of the bitmap that tells about a key, and the place of its bit there."""
    bit = F.pmod(F.xxhash64(key), F.lit(_BITS))
    return F.shiftright(bit, 6), bit.bitwiseAND(F.lit(63)).cast("int")


def key_bitmap(keys: DataFrame) -> DataFrame:
    """The bitmap of the values of the only column of ``keys``; null is a value too."""
    row, place = _place(keys.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    return keys.groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_bits"))


def rows_marked(rows: DataFrame, key: str, bitmap: DataFrame, marked: bool = True) -> DataFrame:
    """The ``rows`` whose ``key`` is marked in the ``bitmap``, or all others if ``marked`` is false."""
    row, place = _place(key)
    is_marked = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    beside = rows.withColumn("_row", row).join(F.broadcast(bitmap), "_row", "inner" if marked else "left")
    return beside.where(is_marked if marked else ~is_marked).select(rows.columns)
