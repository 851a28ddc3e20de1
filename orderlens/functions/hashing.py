"""Seeded hashing used for repeatable sampling and seeding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key, seed: int = 42) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' || key``; a null key hashes as empty text.

    Partition-independent, so splits and seeds built on it are repeatable on
    any cluster and in any engine that has MD5.
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(col, F.lit(""))))
