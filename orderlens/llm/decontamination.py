"""Find benchmark items inside documents, also if their parts stand in another order.

A document and an item are compared only if they share a seed, a run of five words.
Greedy string tiling then marks the longest run of words that both still have
unmarked, again and again, finding it by Karp-Rabin hashes of running windows. The
share of an item's words that end up marked is its coverage.

The benchmark is searched in blocks of bounded size: one block is sent to the tasks,
which scan the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shingles import SHINGLE_WORDS, WordHashes, plain_words, shingle_hashes
from orderlens.paths import materialize

COVERAGE = 0.7
BLOCK_BYTES = 8 << 20

MATCH_TYPE = "array<struct<item_id: bigint, coverage: double, longest: int, tiles: int>>"
_ARROW_MATCHES = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("coverage", pa.float64()), ("longest", pa.int32()), ("tiles", pa.int32())]
    )
)
_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 20


def _prefix_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all prefixes and the powers of the base; windows follow from them."""
    powers = np.full(len(words) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    # sum of word * base^-position, so that a prefix hash is a running sum
    inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * inverse[:-1], dtype=np.uint64)])
    return sums, powers


def _free_windows(hashes: tuple[np.ndarray, np.ndarray], marks: np.ndarray, length: int) -> tuple:
    """Starts and Karp-Rabin hashes of the windows of ``length`` words without a mark."""
    sums, powers = hashes
    taken = np.concatenate([[0], np.cumsum(marks)])
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    return starts, (sums[starts + length] - sums[starts]) * powers[starts]


def tile(text: np.ndarray, item: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two arrays of word hashes.

    Returns (start in text, start in item, length) of each tile, longest first. Zeros
    match nothing. No tile is shorter than ``least`` and no word is in two tiles.
    """
    text_marks, item_marks = text == 0, item == 0
    text_hashes, item_hashes = _prefix_hashes(text), _prefix_hashes(item)

    def matches(length: int) -> list[tuple[int, int]]:
        starts, found = _free_windows(text_hashes, text_marks, length)
        own_starts, own = _free_windows(item_hashes, item_marks, length)
        _, at, own_at = np.intersect1d(found, own, return_indices=True)
        return sorted(zip(own_starts[own_at].tolist(), starts[at].tolist()))

    tiles, most = [], min(len(text), len(item))
    while most >= least:
        # the longest common window: if two texts share a run, they share every shorter one
        low, high, best = least, most, []
        while low <= high:
            middle = (low + high) // 2
            if found := matches(middle):
                best, most, low = found, middle, middle + 1
            else:
                high = middle - 1
        if not best:
            break
        for b, a in best:
            if not (text_marks[a : a + most].any() or item_marks[b : b + most].any()):
                text_marks[a : a + most] = item_marks[b : b + most] = True
                tiles.append((a, b, most))
    return tiles


@dataclass
class Items:
    """One block of the benchmark, indexed by the seeds of its items."""

    ids: list[int | None]
    words: list[np.ndarray]

    def __post_init__(self) -> None:
        seeds = [np.unique(shingle_hashes(w)) if len(w) >= SHINGLE_WORDS else w[:0] for w in self.words]
        found = np.concatenate([np.zeros(0, np.uint64), *seeds])
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        order = np.argsort(found, kind="stable")
        self.seeds, self.owner = found[order], owner[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(found >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def found_in(self, words: np.ndarray, coverage: float) -> list[dict]:
        """The items that ``words`` (hashes of a document's words) cover to that share or more."""
        if len(words) < SHINGLE_WORDS or not len(self.seeds):
            return []
        hashes = shingle_hashes(words)
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)])
        first = np.searchsorted(self.seeds, hashes[at], "left")
        n = np.searchsorted(self.seeds, hashes[at], "right") - first
        at, first, n = at[n > 0], first[n > 0], n[n > 0]
        if not len(at):
            return []
        # one row for each place of a seed and item that has it
        seed = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        owners, places = self.owner[seed], np.repeat(at, n)
        result = []
        for owner in np.unique(owners):
            item = self.words[owner]
            starts = places[owners == owner]
            # only words within seeds can be in a tile; a zero keeps separate runs apart
            covered = np.unique(starts[:, None] + np.arange(SHINGLE_WORDS))
            if np.isin(item, words[covered]).sum() < coverage * len(item):
                continue
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            tiles = tile(np.insert(words[covered], gaps, 0), item)
            share = sum(length for _, _, length in tiles) / len(item)
            if share >= coverage:
                result.append(
                    {"item_id": self.ids[owner], "coverage": share, "longest": tiles[0][2], "tiles": len(tiles)}
                )
        return result


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The items (item_id, text) in blocks of about ``block_bytes`` of text."""
    rows = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")
    ).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_bytes
    hashes = WordHashes()
    for block in range(n_blocks):
        items = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        yield Items([r.item_id for r in items], [hashes.of(plain_words(bytes(r.text))) for r in items])


def matching_items(spark: SparkSession, items: Items, text: str, coverage: float = COVERAGE) -> Column:
    """An array of the items of one block that a text column contains."""
    sent = spark.sparkContext.broadcast(items)

    @F.arrow_udf(MATCH_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, items = WordHashes(), sent.value
        for texts in batches:
            found = [items.found_in(hashes.of(plain_words(t.as_py())), coverage) for t in texts]
            yield pa.array(found, _ARROW_MATCHES)

    return find(F.col(text).cast("string").cast("binary"))


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and item in it: doc_id, item_id, coverage, longest, tiles.

    ``documents`` has doc_id and text. ``longest`` is the longest tile in words. Null
    texts contain nothing; items of fewer than five words have no seed and aren't found.
    """
    spark, found = documents.sparkSession, None
    for items in benchmark_blocks(benchmark):
        matches = matching_items(spark, items, "text", coverage)
        rows = documents.select("doc_id", F.inline(matches))
        found = rows if found is None else found.unionByName(rows)
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``documents`` whose text contains no benchmark item; all columns are kept."""
    spark, clean = documents.sparkSession, documents
    for k, items in enumerate(benchmark_blocks(benchmark)):
        if k:  # one block at a time is in the memory of a task
            clean = materialize(clean, "decontaminated")
        clean = clean.where(F.size(matching_items(spark, items, "text", coverage)) == 0)
    return clean


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(documents, benchmark)
