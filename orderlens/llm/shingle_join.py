"""Link documents whose five-word shingles have a high Jaccard similarity, exactly.

All shingles follow one global order, rare ones first. Two similar texts must share one
of the first shingles of this order, their prefixes, because what comes after is too
little to be similar (prefix filtering). Distinct texts with the same prefix and the same
number of shingles form one group. A group is handled like one text: groups that
share shingles of their prefixes are paired and filtered, and only then are the members of
the pairs that are left compared.

The order puts shingles last that many texts hold, so that a passage of many documents
makes no candidates. Their counts cover all documents, but only the most frequent go to
the tasks; the order of the others is arbitrary, which changes the speed and not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.linking import link, set_bitmaps, texts_of
from orderlens.llm.shingles import WHITE_SPACE, byte_values, distinct, shingles_of
from orderlens.paths import discard, materialize

SIMILARITY = 0.8

_VALUES = byte_values(WHITE_SPACE)
_FILTER_BITS = 22

# Most shingles whose counts go to the tasks, and from which count on.
_MOST_COMMON = 1 << 20
_COMMON = 8

# Shingles counted together, and texts whose prefixes are taken together.
_COUNTED = 1 << 22
_GROUP = 500


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most ``texts`` (text) hold, in ascending order, and in how many they were found.

    A task only reports shingles that it has met in two texts, so the counts of rare ones are too low.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, n = [], 0

        def counted() -> pa.RecordBatch:
            found = np.sort(np.concatenate(sets))
            begins = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            times = np.diff(np.append(begins, len(found)))
            often = times > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(found[begins[often]].view(np.int64)), pa.array(times[often])], names=["shingle", "n"]
            )

        for batch in batches:
            for shingles in shingles_of(batch.column(0), _VALUES):
                sets.append(distinct(shingles))
                n += len(sets[-1])
                if n >= _COUNTED:
                    yield counted()
                    sets, n = [], 0
        if sets:
            yield counted()

    counts = texts.select("text").mapInArrow(count, "shingle long, n long")
    common = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= _COMMON)
    found = common.orderBy(F.desc("n")).limit(_MOST_COMMON).toArrow()
    keys, n = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


class Order:
    """The order of all shingles: by how common they are, then by hash."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        # 7 bits for the count on a logarithmic scale
        self._keys, self._ranks = keys, np.minimum(127, 4 * np.log2(counts + 1.0)).astype(np.uint64)
        self._may_be_common = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_common[(keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)] = True

    def places(self, items: np.ndarray) -> np.ndarray:
        """Numbers that sort ``items`` in this order."""
        places = items >> np.uint64(8)
        at = np.flatnonzero(self._may_be_common[(items >> np.uint64(64 - _FILTER_BITS)).view(np.int64)])
        if len(at):
            slot = np.minimum(np.searchsorted(self._keys, items[at]), len(self._keys) - 1)
            places[at] |= np.where(self._keys[slot] == items[at], self._ranks[slot], np.uint64(0)) << np.uint64(56)
        return places


def sketch(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """What is compared of each row of ``documents`` (doc_id, text), also of those without words.

    Returns doc_id, size (number of distinct shingles), set_key (equal for equal sets),
    group_key (equal for equal prefixes and sizes), prefix and bits (the bitmap of the set).
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")
    )
    order = documents.sparkSession.sparkContext.broadcast(Order(*common_shingles(texts)))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                part = batch.slice(at, _GROUP)
                sets = [distinct(s) for s in shingles_of(part.column(1), _VALUES)]
                sizes = np.array([len(s) for s in sets])
                owner, items = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
                places = order.value.places(items).view(np.int64)
                taken = np.where(sizes > 0, sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1, 0)
                begins = np.cumsum(sizes) - sizes
                prefixes = [np.sort(places[b : b + n])[:m] for b, n, m in zip(begins, sizes, taken)]
                ends = np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)
                group_keys = [xxhash.xxh3_64_intdigest(p.tobytes(), seed=n) for p, n in zip(prefixes, sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array(np.array(group_keys, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(prefixes))),
                        set_bitmaps(owner, items, len(sets)),
                    ],
                    names=["doc_id", "size", "set_key", "group_key", "prefix", "bits"],
                )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, size long, set_key binary, group_key long, prefix array<bigint>, bits binary",
    )


def _enough(similarity: float) -> Column:
    """Whether a pair can be similar, given the shingles of their prefixes that it shares.

    All shingles that come before a shared one in the order are in both prefixes if both texts
    have them. So a text has no more common shingles than those shared and those after the last one.
    """
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) - 1
    needed = (F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity))
    return F.col("shared") + rest >= needed - 1e-6


def linked_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked if their sets of shingles have that Jaccard similarity or
    more; component_id is the smallest doc_id that links lead to. A text of fewer than
    five words is one shingle; a text without words (null, empty, white space) has none and
    no links. Rows that share a doc_id count as one document, which has the links of each of
    them; a null doc_id has no links and a null component. Other columns are ignored.
    """
    sketched = materialize(sketch(documents, similarity), "shingle-prefixes")
    first = F.min(F.struct("doc_id", "size", "group_key", "prefix", "bits")).alias("first")
    sets = sketched.where("size > 0 and doc_id is not null").groupBy("set_key").agg(first, F.count("*").alias("n"))
    sets = materialize(sets.select("set_key", "n", F.col("first.doc_id").alias("id"), "first.*").drop("doc_id"), "sets")

    # only the first set of each group shows its prefix; the others share a key with it
    groups = sets.groupBy("group_key").agg(F.min("id").alias("first_id"), F.count("*").alias("n_sets")).where("n_sets > 1")
    members = materialize(
        sets.select("id", "group_key", "size").join(groups, "group_key").select("group_key", "id", "first_id", "size"),
        "group-members",
    )
    others = members.where("id <> first_id")
    held = (
        sets.join(others.select("id"), "id", "left_anti")
        .select(F.posexplode("prefix").alias("place", "key"), "id", "size")
        .unionByName(members.select(F.lit(0).alias("place"), F.col("group_key").alias("key"), "id", "size"))
    )
    near = link(
        held,
        sets.select("id", "bits"),
        texts_of(documents),
        similarity,
        _VALUES,
        enough=_enough(similarity),
        members=others.select(F.col("first_id").alias("id"), F.col("id").alias("member")),
    )
    repeated = sets.where("n > 1").select("set_key", "id")
    links = sketched.where("doc_id is not null").join(repeated, "set_key").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    if near is not None:
        links = links.unionByName(near.select(F.col("node").alias("a"), F.col("component").alias("b")))
    classes = connected_components(links)
    discard(sets)
    discard(members)
    return sketched.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The number of shingles and the component of every document."""
    return linked_documents(spark.read.parquet(f"{folder}/documents.parquet"))
