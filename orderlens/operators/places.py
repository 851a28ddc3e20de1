"""Groups of city names that are probably spellings of one another."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.persons import clean_city, clean_state
from orderlens.paths import discard, materialize

LONG_NAME = 10  # characters from which two edits are allowed instead of one
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_GAP = np.uint64(0xD6E8FEB86659FD93)  # stands for one character or none
_NAMES = 200  # names whose forms are in memory together


@lru_cache(maxsize=256)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=256)
def _two_places(n: int, first: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two gaps can begin, in order, in ``n`` characters of which they replace ``first`` and ``second``."""
    i, j = np.triu_indices(n + 1)
    fits = (i + first <= j) & (j + second <= n)
    return i[fits], j[fits]


def gap_forms(name: str, base: int = _BASES[0]) -> np.ndarray:
    """Hashes of all forms of a name with one gap, which replaces a character or stands between two, and with two if it is long."""
    codes = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64)
    n = len(codes)
    power = _powers(base, n + 3)
    # the hash of a text is the sum of its characters, each times the power of its place
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * _GAP * (codes ^ np.uint64(base)) * power[:n])])
    forms = []
    for first in (0, 1):
        i = np.arange(n + 1 - first)
        forms.append(sums[i] + _GAP * power[i] + (sums[n] - sums[i + first]) * power[1 - first])
        for second in (0, 1) if n >= LONG_NAME else ():
            i, j = _two_places(n, first, second)
            middle = (sums[j] - sums[i + first]) * power[1 - first] + _GAP * power[j + 1 - first]
            forms.append(sums[i] + _GAP * power[i] + middle + (sums[n] - sums[j + second]) * power[2 - first - second])
    return np.concatenate(forms)


def _all_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forms of names (id, state_key, city), each as two hashes."""
    for batch in batches:
        for at in range(0, batch.num_rows, _NAMES):
            ids, states, cities = batch.slice(at, _NAMES).columns
            both = [[gap_forms(city, base) for city in cities.to_pylist()] for base in _BASES]
            counts = [len(forms) for forms in both[0]]
            state = np.repeat(states.to_numpy(), counts).view(np.uint64)
            form, check = (np.concatenate(forms) + state for forms in both)
            columns = [np.repeat(ids.to_numpy(), counts), form.view(np.int64), check.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "form", "check"])


def similar_names(names: DataFrame) -> DataFrame:
    """Links (name, other) that connect all similar ``names`` (id, state, city), without comparing pairs.

    Two names are one edit apart exactly if they share a form with one gap, and two if they share one
    with two gaps. All names that share a form are similar to each other, so a link from each
    of them to the first is enough. Forms are compared by 128 bits of hashes.
    """
    # one task would hold a small table, but its names have hundreds of forms each
    dealt = names.select("id", F.xxhash64("state").alias("state_key"), "city").repartition("id")
    forms = dealt.mapInArrow(_all_forms, "id long, form long, check long")
    # few names fit one form, since only one or two characters of it are free
    first = F.min("id").over(Window.partitionBy("form", "check")).alias("other")
    return forms.select(F.col("id").alias("name"), first).where("name > other").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """name and group (the smallest name that a chain of ``links`` reaches) of all linked names."""
    links = materialize(links.unionByName(links.select(F.col("other").alias("name"), F.col("name").alias("other"))), "links")
    groups = materialize(links.groupBy("name").agg(F.least("name", F.min("other")).alias("group")), "groups")
    while True:
        of_other = groups.select(F.col("name").alias("other"), F.col("group").alias("other_group"))
        nearest = links.join(of_other, "other").groupBy("name").agg(F.min("other_group").alias("nearest"))
        better = groups.join(nearest, "name").select("name", "group", F.least("group", "nearest").alias("better"))
        # a group that itself belongs to a smaller one passes that on
        onward = groups.select(F.col("name").alias("better"), F.col("group").alias("onward"))
        stepped = better.join(onward, "better").select("name", F.col("group").alias("before"), F.least("better", "onward").alias("group"))
        following = materialize(stepped, "groups")
        is_done = following.where(F.col("group") < F.col("before")).isEmpty()
        discard(groups)
        groups = following.select("name", "group")
        if is_done:
            discard(links)
            return groups


def city_spelling_groups(customers: DataFrame) -> DataFrame:
    """Every distinct state and city with its number of records and the proposed spelling.

    Cities of one state are alike if one edit turns one into the other, or two if both have at least
    ``LONG_NAME`` characters; chains of alike cities form a group, whose most frequent name is proposed.
    """
    cleaned = customers.select(clean_state().alias("state"), clean_city().alias("city")).where("city is not null")
    counted = cleaned.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_records"))
    cities = materialize(counted.withColumn("id", F.monotonically_increasing_id()), "cities")
    grouped = cities.join(linked_groups(similar_names(cities)).withColumnRenamed("name", "id"), "id", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "id"))
    # the most records, then the smallest name: the least pair of both
    best = grouped.groupBy("group").agg(F.min(F.struct(-F.col("n_records"), "city")).getField("city").alias("proposed_city"))
    return grouped.join(best, "group").select("state", "city", "n_records", "proposed_city")


# -- reference SQL -----------------------------------------------------------

CITY_SPELLING_GROUPS_SQL = """
WITH RECURSIVE cleaned AS (
    SELECT nullif(upper(trim(customer_state, E' \\t\\n\\r')), '') AS state,
           nullif(nfc_normalize(lower(regexp_replace(trim(customer_city, E' \\t\\n\\r'), '\\s+', ' ', 'g'))), '') AS city
    FROM customers
),
cities AS (SELECT state, city, COUNT(*) AS n_records FROM cleaned WHERE city IS NOT NULL GROUP BY ALL),
coded AS (
    -- levenshtein counts bytes, so each character becomes one byte
    SELECT *, translate(city, 'áàâãäçéêèëíîïñóôõöúûü', '!"#$%&()*+,/:;<=>?@[]') AS code FROM cities
),
alike AS (
    SELECT a.state, a.city, b.city AS other FROM coded a JOIN coded b ON a.state IS NOT DISTINCT FROM b.state
    AND levenshtein(a.code, b.code) <= CASE WHEN length(a.city) >= 10 AND length(b.city) >= 10 THEN 2 ELSE 1 END
),
reached AS (
    SELECT state, city, other FROM alike
    UNION
    SELECT r.state, r.city, a.other FROM reached r JOIN alike a ON r.other = a.city AND r.state IS NOT DISTINCT FROM a.state
)
SELECT c.state, c.city, c.n_records, (
    SELECT arg_min(r.other, (-o.n_records, r.other)) FROM reached r JOIN cities o
    ON o.city = r.other AND o.state IS NOT DISTINCT FROM r.state WHERE r.city = c.city AND r.state IS NOT DISTINCT FROM c.state
) AS proposed_city
FROM cities c
"""
