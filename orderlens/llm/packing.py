"""Pack tokenised documents into training sequences of fixed length.

Every task packs the documents it reads with bounded-space best fit: a fixed
number of sequences is open at a time, a bitset keyed by free space finds the
fullest one that a piece fits into, and when a new sequence is needed while all
are open, the fullest one closes. Nothing is shuffled and memory does not grow
with the input; each task leaves at most its open sequences partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tokens import encoder, vocabulary_path

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
OPEN_SEQUENCES = 512

PACKED_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
)
_COLUMNS = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())

# Documents encoded and placed together; within such a group the longest pieces go first.
_GROUP = 2000


class OpenSequences:
    """Bounded-space best fit over sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0) -> None:
        self.capacity = capacity
        self.limit = limit
        self.next_id = first_id
        self.open = 0
        self.free_sizes = 0  # bit s is set if an open sequence has s free places
        self.by_free: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fits = self.free_sizes >> length
        if fits:
            free = length + _lowest(fits)
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take(_lowest(self.free_sizes))
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if free > length:
            self._keep(free - length, sequence)
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        self.open -= 1
        if not sequences:
            self.free_sizes &= ~(1 << free)
        return sequence

    def _keep(self, free: int, sequence: int) -> None:
        self.by_free.setdefault(free, []).append(sequence)
        self.free_sizes |= 1 << free
        self.open += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; all but the first have ``capacity`` tokens."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def pack(
    documents: DataFrame,
    vocabulary: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``documents`` has doc_id and text; other columns are ignored. A null or
    empty text is a document of one token, the end id. Null and repeated
    doc_ids are kept, each row as a document of its own.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        sequences = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                ids, texts = batch.slice(at, _GROUP).columns
                pieces = []
                for doc_id, tokens in zip(ids.to_pylist(), encode(texts)):
                    tokens += end
                    for k, (start, n) in enumerate(cut(len(tokens) // 4, length)):
                        pieces.append((doc_id, k, start, n, tokens[4 * start : 4 * (start + n)]))
                pieces.sort(key=lambda p: -p[3])
                rows = [(*p, *sequences.place(p[3])) for p in pieces]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_COLUMNS
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pack_partition, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences, with a checksum of its ids."""
    return with_checksums(pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path()))


def with_checksums(packed: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their CRC-32."""
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
