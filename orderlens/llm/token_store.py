"""Store documents as raw token ids with constant-time access by key.

Documents are sorted by doc_id and cut into shards. A shard is one row: the raw
little-endian ids of its documents one after another, and a minimal perfect hash
index that maps a document's key to its offset, guarded by a fingerprint. Spark
writes and reads the shards, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import perfect_hash
from orderlens.llm.tokens import encoder, vocabulary_path
from orderlens.paths import fresh_output_dir

END_OF_DOCUMENT = 0
SHARD_BYTES = 4 << 20

_GROUP = 2000  # documents encoded together

# first_id counts the ids that the writing task stored before this shard.
# doc_ids and repeats list a shard's documents in stored order; the repeat number tells
# rows with the same doc_id apart. The other columns are the index and the payload.
SHARD_SCHEMA = (
    "task int, first_id long, n_ids long, doc_ids array<bigint>, repeats array<int>,"
    " pilots binary, fingerprints binary, bounds binary, payload binary"
)
_SHARD_TYPES = {
    "task": pa.int32(), "first_id": pa.int64(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()),
    "repeats": pa.list_(pa.int32()), "pilots": pa.binary(), "fingerprints": pa.binary(),
    "bounds": pa.binary(), "payload": pa.binary(),
}


def keys_of(doc_ids: list[int | None], repeats: list[int]) -> np.ndarray:
    """The 64-bit index keys of documents."""
    ids = np.array([-1 if i is None else i for i in doc_ids], np.int64).astype(np.uint64)
    missing = np.array([i is None for i in doc_ids], np.uint64)
    extra = np.array(repeats, np.uint64) * np.uint64(2) + missing
    return np.where(extra == 0, ids, perfect_hash.mix(ids ^ perfect_hash.mix(extra, 11), 13))


def shard_row(task: int, first_id: int, documents: list[tuple[int | None, int, bytes]]) -> dict:
    """A shard of (doc_id, repeat, ids) in stored order."""
    doc_ids, repeats, payloads = (list(c) for c in zip(*documents))
    keys = keys_of(doc_ids, repeats)
    pilots, places = perfect_hash.build(keys)
    ends = np.cumsum([len(p) for p in payloads])
    bounds = np.empty((len(keys), 2), np.int64)
    bounds[places, 0] = ends - [len(p) for p in payloads]
    bounds[places, 1] = ends
    prints = np.empty(len(keys), np.uint32)
    prints[places] = perfect_hash.fingerprints(keys)
    return {
        "task": task, "first_id": first_id, "n_ids": int(ends[-1]) // 4, "doc_ids": doc_ids,
        "repeats": repeats, "pilots": pilots.tobytes(), "fingerprints": prints.tobytes(),
        "bounds": bounds.tobytes(), "payload": b"".join(payloads),
    }


class Shard:
    """Keyed access to one stored shard."""

    def __init__(self, pilots: bytes, fingerprints: bytes, bounds: bytes, payload: bytes) -> None:
        self.pilots = np.frombuffer(pilots, np.uint32)
        self.fingerprints = np.frombuffer(fingerprints, np.uint32)
        self.bounds = np.frombuffer(bounds, np.int64).reshape(-1, 2)
        self.payload = payload

    def find(self, doc_ids: list[int | None], repeats: list[int]) -> list[tuple[int, bytes] | None]:
        """Byte offset and ids of each document, None for one that is not stored here."""
        keys = keys_of(doc_ids, repeats)
        places = perfect_hash.lookup(keys, self.pilots, len(self.bounds))
        known = self.fingerprints[places] == perfect_hash.fingerprints(keys)
        return [
            (int(a), self.payload[a:b]) if hit else None
            for hit, (a, b) in zip(known, self.bounds[places])
        ]


def write_store(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``documents`` (doc_id, text) and write them to the new folder ``path``.

    Null texts count as empty; a null doc_id comes first. Rows that share a
    doc_id are stored one after another, in the order of their texts' hashes.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, end_id.to_bytes(4, "little")
        task, first_id, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        last, repeat = object(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                doc_ids, texts, _ = batch.slice(at, _GROUP).columns
                for doc_id, ids in zip(doc_ids.to_pylist(), encode(texts)):
                    repeat = repeat + 1 if doc_id == last else 0
                    last = doc_id
                    waiting.append((doc_id, repeat, ids + end))
                    size += len(ids) + 4
                    if size >= SHARD_BYTES:
                        yield _batch(shard_row(task, first_id, waiting))
                        first_id, waiting, size = first_id + size // 4, [], 0
        if waiting:
            yield _batch(shard_row(task, first_id, waiting))

    keyed = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64("text").alias("text_hash"),
    )
    ordered = keyed.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    shards = ordered.mapInArrow(encode_partition, SHARD_SCHEMA)
    # row groups of a few shards keep a reader's memory small
    options = {"parquet.block.size": str(4 * SHARD_BYTES), "compression": "zstd"}
    shards.write.options(**options).parquet(path)


def _batch(row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[name]], kind) for name, kind in _SHARD_TYPES.items()], names=list(_SHARD_TYPES)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found through its shard's index: doc_id, start, ids.

    ``start`` counts the ids of all documents before it in the whole store.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                stored = Shard(row["pilots"], row["fingerprints"], row["bounds"], row["payload"])
                found = stored.find(row["doc_ids"], row["repeats"])
                if None in found:
                    raise ValueError(f"shard {row['task']}/{row['first_id']} lacks a document it lists")
                first = row["earlier_ids"] + row["first_id"]
                starts = [first + a // 4 for a, _ in found]
                columns = (row["doc_ids"], starts, [ids for _, ids in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "ids"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # one row of two numbers for each task that wrote the store
    tasks = shards.groupBy("task").agg(F.sum("n_ids").alias("n"))
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier_ids"))
    return shards.join(F.broadcast(tasks), "task").mapInArrow(
        read_shards, "doc_id long, start long, ids binary"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token store and describe each one as read back from it."""
    path = fresh_output_dir(spark, "token-store")
    write_store(spark.read.parquet(f"{folder}/documents.parquet"), path, vocabulary_path())
    return read_store(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
