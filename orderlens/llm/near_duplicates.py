"""Find documents that are copies or near copies of each other.

Each text becomes a weighted set of five-word shingles. ProbMinHash draws a
signature from it: every shingle sends arrivals of a Poisson process, whose rate
is its weight, to random registers, and stops as soon as it can't win any of them.
Two signatures agree in a register with the probability Jaccard similarity of
the sets. Texts that agree on all registers of a band are candidates; a candidate
counts only if the plain Jaccard similarity of the shingles reaches the threshold.

In a bucket of candidates, each text is first compared with one leader, so a bucket
of n copies costs n comparisons. Only where a bucket still holds texts of several
classes are more pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.linking import link, set_bitmaps, texts_of
from orderlens.llm.shingles import PUNCTUATION, byte_values, mix, shingles_of
from orderlens.paths import discard, materialize

SIMILARITY = 0.8
BANDS = 24
ROWS = 6  # registers of a band

_VALUES = byte_values(PUNCTUATION)

# Texts whose signatures are drawn together.
_GROUP = 500


def prob_min_hash(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets, one row each.

    ``owner`` names the set that each of ``items`` (64-bit hashes) belongs to, in
    ascending order; a set holds an item once. The row of an empty set is all zeros.
    """
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    arrival = np.zeros(len(items))
    rate = weights.astype(np.float64)
    step = 0
    while len(items):
        drawn = mix(items, step)
        arrival = arrival - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        register = owner * registers + (mix(drawn, 1) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, arrival)
        won = first[register] == arrival
        winner[register[won]] = items[won]
        begins = np.diff(owner, prepend=-1) != 0
        last = first.reshape(n, registers)[owner[begins]].max(axis=1)
        going = arrival < last[np.cumsum(begins) - 1]
        owner, items, rate, arrival = owner[going], items[going], rate[going], arrival[going]
        step += 1
    return winner.reshape(n, registers)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each signature and band."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, k], k)
    return keys.view(np.int64)


def sketch(documents: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """What is compared of each text with words.

    Returns doc_id, copy_key (equal for texts with the same shingles), keys (of the bands),
    size (number of distinct shingles) and bits (their bitmap).
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                part = batch.slice(at, _GROUP)
                found, copies, sets = [], [], []
                for doc_id, shingles in zip(part.column(0).to_pylist(), shingles_of(part.column(1), _VALUES)):
                    if len(shingles):
                        found.append(doc_id)
                        copies.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                        begins = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
                        sets.append((shingles[begins], np.diff(np.append(begins, len(shingles)))))
                if not found:
                    continue
                owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
                items = np.concatenate([s for s, _ in sets])
                # repeats count a little, so that the estimate stays close to the plain similarity
                weights = 1 + np.log(np.concatenate([c for _, c in sets])) / 5
                keys = band_keys(prob_min_hash(owner, items, weights, len(sets), bands * rows), bands)
                ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, pa.int64()),
                        pa.array(copies, pa.binary()),
                        pa.ListArray.from_arrays(ends, pa.array(keys.ravel())),
                        pa.array(np.bincount(owner).astype(np.int32)),
                        set_bitmaps(owner, items, len(sets)),
                    ],
                    names=["doc_id", "copy_key", "keys", "size", "bits"],
                )

    rows_in = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")
    )
    return rows_in.mapInArrow(sketch_partition, "doc_id long, copy_key binary, keys array<bigint>, size int, bits binary")


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id and class_id.

    Documents are in one class if a chain of near copies connects them; class_id is
    the smallest doc_id of the class. Texts without words (null, empty, punctuation)
    have no copies. Rows that share a doc_id count as one document; a null doc_id
    has a null class.
    """
    sketched = materialize(sketch(documents, bands, rows), "sketches")
    first = F.min(F.struct("doc_id", "size", "keys", "bits")).alias("first")
    copies = sketched.groupBy("copy_key").agg(first, F.count("*").alias("n"))
    copies = copies.select("copy_key", "n", F.col("first.doc_id").alias("first_id"), "first.size", "first.keys", "first.bits")
    copies = materialize(copies, "copies")
    held = copies.select(F.posexplode("keys").alias("place", "key"), F.col("first_id").alias("id"), "size")
    bitmaps = copies.select(F.col("first_id").alias("id"), "bits")
    near = link(held, bitmaps, texts_of(documents), similarity, _VALUES)
    repeated = copies.where("n > 1").select("copy_key", "first_id")
    links = sketched.join(repeated, "copy_key").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    if near is not None:
        links = links.unionByName(near.select(F.col("node").alias("a"), F.col("component").alias("b")))
    classes = connected_components(links)
    discard(sketched)
    discard(copies)
    return (
        documents.select(F.col("doc_id").cast("long"))
        .join(classes, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
