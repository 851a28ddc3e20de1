"""Classes of similar texts, found by comparing only texts that share a key.

An operator gives each text a few keys, so chosen that similar texts share one. The
texts are then compared in three steps, each only where a key still has texts of
several classes:

1. Each text with one leader, the text that leads most of its keys. That joins most
   copies at the cost of one comparison a text.
2. The most similar pairs that join the texts of a key, as a small bitmap of each text
   tells them: at most one pair for each class of a key.
3. Every pair of different classes that the bitmaps can't rule out.

A bitmap holds the parity of the shingles in each of its places. Two bitmaps differ in
no more places than the sets have different shingles, so a similar pair is never ruled
out. The pairs of a key are looked at inside tasks, in blocks of bounded size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.shingles import distinct, shingles_of
from orderlens.paths import discard, materialize

_BITMAP_BITS = 1 << 26  # 8 MB

_COMPARED = 1000  # pairs whose texts are compared together
_SET_BITS = 1024  # places of a text's bitmap
_BLOCK = 500  # texts of a key in a block; every two blocks meet in a task
_DEALT = ["key", "part", "id", "size", "place", "class_id"]
_PAIR = ["a", "b", "size_a", "size_b", "place_a", "place_b"]
_SMALL = 16  # keys with so few texts have all their pairs looked at together


def similar(pairs: DataFrame, texts: DataFrame, similarity: float, values: np.ndarray) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose ``texts`` (id, text) have that Jaccard similarity of shingles or more.

    ``values`` of bytes tell what separates words.
    """

    def sets(ids: pa.Array, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """The shingles of each text that comes after another one, and which of them each row has."""
        ids = ids.to_numpy()
        new = np.concatenate([[True], ids[1:] != ids[:-1]])
        return [distinct(s) for s in shingles_of(texts.filter(pa.array(new)), values)], np.cumsum(new) - 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _COMPARED):
                a, b, text_a, text_b = batch.slice(at, _COMPARED).columns
                (sets_a, own), (sets_b, other) = sets(a, text_a), sets(b, text_b)
                keep = []
                for i, j in zip(own.tolist(), other.tolist()):
                    x, y = sets_a[i], sets_b[j]
                    both = np.sort(np.concatenate([x, y]))
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    keep.append(shared > 0 and shared >= similarity * (len(both) - shared) - 1e-9)
                mask = pa.array(keep, pa.bool_())
                yield pa.RecordBatch.from_arrays([a.filter(mask), b.filter(mask)], names=["a", "b"])

    joined = (
        pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
        .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return joined.mapInArrow(compare, "a long, b long")


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` (id, and others) whose id is in ``ids`` (id), without a shuffle of all rows.

    A bitmap of hashed ids, at most ``_BITMAP_BITS`` bits long, goes to every task and
    drops most other rows first; the join then drops the rest.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(_BITMAP_BITS))
    place = F.bitmap_bit_position(bit)
    bitmap = ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "bucket")
    likely = marked.where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return likely.select(rows.columns).join(ids, "id", "left_semi")


def texts_of(documents: DataFrame) -> DataFrame:
    """The texts of ``documents`` (doc_id, text) as id and UTF-8 bytes."""
    return documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").cast("binary").alias("text")
    )


def set_bitmaps(owner: np.ndarray, items: np.ndarray, n: int) -> pa.Array:
    """The bitmap of each of ``n`` sets; ``owner`` names the set of each of ``items`` (64-bit hashes)."""
    places = owner * _SET_BITS + (items % np.uint64(_SET_BITS)).astype(np.int64)
    odd = np.bincount(places, minlength=n * _SET_BITS) & 1
    packed = np.packbits(odd.astype(bool))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(_SET_BITS // 8), n, [None, pa.py_buffer(packed)]).cast(pa.binary())


def _still_apart(rows: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The ``rows`` (key, id, size, place) of keys with several classes, with class_id and the number n of rows of the key."""
    if classes is None:
        keys = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        apart = rows.join(keys, "key").withColumn("class_id", F.col("id"))
    else:
        placed = rows.select("key", "id", "size", "place").join(classes, F.col("id") == F.col("node"), "left")
        placed = placed.select("key", "id", "size", "place", F.coalesce("component", "id").alias("class_id"))
        keys = placed.groupBy("key").agg(
            F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")
        )
        apart = placed.join(keys.where("low < high").select("key", "n"), "key")
    return materialize(apart, "between-classes")


def _pairs_with_leaders(rows: DataFrame, bitmaps: DataFrame, similarity: float) -> DataFrame:
    """Each id with the leader (a, b) that it shares most keys with; the leader of a key is its smallest id.

    Pairs that can't be similar by their ``bitmaps`` (id, bits) are left out.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, sizes = (batch.column(k) for k in range(3))
            bits, others = (_arrays(batch.column(k)) for k in (3, 4))
            close = pa.array(_close(bits, others, sizes.to_numpy(), similarity) >= 0)
            yield pa.RecordBatch.from_arrays([a.filter(close), b.filter(close)], names=["a", "b"])

    leaders = rows.groupBy("key").agg(F.min(F.struct("id", "size")).alias("leader"))
    leaders = leaders.select("key", F.col("leader.id").alias("b"), F.col("leader.size").alias("size_b"))
    smaller, larger = F.least("size", "size_b"), F.greatest("size", "size_b")
    pairs = (
        rows.join(leaders, "key")
        .where((F.col("id") != F.col("b")) & (smaller >= similarity * larger - 1e-6))
        .groupBy(F.col("id").alias("a"), "b", (F.col("size") + F.col("size_b")).cast("long").alias("sizes"))
        .agg(F.count("*").alias("shared"))
    )
    best = pairs.groupBy("a").agg(F.max_by(F.struct("b", "sizes"), F.struct("shared", -F.col("b"))).alias("best"))
    best = best.select("a", "best.*")
    for side in ("a", "b"):
        best = best.join(bitmaps.withColumnsRenamed({"id": side, "bits": f"bits_{side}"}), side)
    return best.select("a", "b", "sizes", "bits_a", "bits_b").mapInArrow(look, "a long, b long")


def _arrays(bits: pa.Array) -> np.ndarray:
    """Bitmaps as rows of 64-bit numbers."""
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(len(bits), _SET_BITS // 64)


def _close(bits: np.ndarray, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """By how much the shingles that two sets can share exceed what the similarity takes; ``sizes``: of both together."""
    shared = (sizes - np.bitwise_count(bits ^ others).sum(axis=-1, dtype=np.int64)) / 2
    return shared * (1 + similarity) - similarity * sizes + 1e-6


def _small_groups(begins, counts, sizes, classes, bits, similarity):
    """All close pairs of the rows of groups that have ``counts`` rows from ``begins`` on."""
    for n in np.unique(counts):
        i, j = np.triu_indices(n, 1)
        a, b = ((begins[counts == n][:, None] + k).ravel() for k in (i, j))
        apart = classes[a] != classes[b]
        a, b = a[apart], b[apart]
        close = _close(bits[a], bits[b], sizes[a] + sizes[b], similarity) >= 0
        yield a[close], b[close]


def _large_group(sizes, classes, bits, similarity, every):
    """Pairs of the rows of one group: ``every`` close one, or the closest that join its classes."""
    n = len(sizes)
    close = np.concatenate(
        [_close(bits[k : k + 64, None], bits, sizes[k : k + 64, None] + sizes, similarity) for k in range(0, n, 64)]
    )
    if every:
        return np.nonzero(np.triu((close >= 0) & (classes[:, None] != classes), 1))
    # Prim's algorithm, where all rows of a class are reached together
    reached, best, source, pairs = np.zeros(n, bool), np.full(n, -1.0), np.zeros(n, np.int64), []
    while not reached.all():
        at = int(np.argmax(np.where(reached, -np.inf, best)))
        if best[at] >= 0:
            pairs.append((source[at], at))
        else:
            best[:] = -1.0
        own = np.flatnonzero(classes == classes[at])
        reached[own] = True
        nearest = own[np.argmax(close[own], axis=0)]
        closer = close[nearest, np.arange(n)] > best
        best[closer], source[closer] = close[nearest, np.arange(n)][closer], nearest[closer]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _close_pairs(
    rows: DataFrame, bitmaps: DataFrame, similarity: float, enough: Column | None, every: bool
) -> DataFrame:
    """Pairs (a, b) of ids that share a key, are in different classes and can be similar by their ``bitmaps`` (id, bits).

    All of them if ``every``, else for a key with many rows only the closest ones that join its classes. They
    must fulfil the condition ``enough``.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            table = [] if rest is None else [rest]
            table = pa.Table.from_batches(table + ([] if batch is None else [batch])) if table or batch else None
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            key, part, ids, sizes, places, classes = (table[c].to_numpy() for c in _DEALT)
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(part) != 0)]))
            end = table.num_rows if batch is None else begins[-1]  # the last group may go on
            rest = None if batch is None else table.slice(end).combine_chunks().to_batches()[0]
            if not end:
                continue
            bits = _arrays(table["bits"].slice(0, end))
            begins = begins[begins < end]
            counts = np.diff(np.append(begins, end))
            sizes, places = sizes.astype(np.int64), places.astype(np.int64)
            small = counts <= _SMALL
            found = list(_small_groups(begins[small], counts[small], sizes, classes, bits, similarity))
            for at, n in zip(begins[~small], counts[~small]):
                own = slice(at, at + n)
                a, b = _large_group(sizes[own], classes[own], bits[own], similarity, every)
                found.append((a + at, b + at))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                a, b = np.where(ids[a] > ids[b], a, b), np.where(ids[a] > ids[b], b, a)
                columns = (ids[a], ids[b], sizes[a], sizes[b], places[a], places[b])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_PAIR)

    # a group is a key with few rows, or two blocks of one with many
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        rows.withColumn("blocks", blocks)
        .select("key", "id", "size", "place", "class_id", "blocks", own.alias("own"), other.alias("other"))
        .withColumn("part", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
        .join(bitmaps, "id")
        .select(*_DEALT, "bits")
    )
    grouped = dealt.repartition("key", "part").sortWithinPartitions("key", "part")
    pairs = grouped.mapInArrow(look, ", ".join(f"{c} long" for c in _PAIR))
    pairs = pairs.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared"), F.max("place_a").alias("place_a"), F.max("place_b").alias("place_b")
    )
    return (pairs if enough is None else pairs.where(enough)).select("a", "b").distinct()


def link(
    held: DataFrame,
    bitmaps: DataFrame,
    texts: DataFrame,
    similarity: float,
    values: np.ndarray,
    members: DataFrame | None = None,
    enough: Column | None = None,
) -> DataFrame | None:
    """Classes (node, component) of the texts that share keys and are similar; None if there are none.

    ``held`` (key, id, size, place) has a row for each key of a text, with the number of its
    shingles and the place of the key among its keys, ``bitmaps`` (id, bits) and ``texts`` (id, text) have at least these texts.
    An id may stand for other texts that share all its keys but one, which only they have;
    ``members`` (id, member) names these. They take part in the pairs that are left after the first step.
    ``values`` of bytes tell what separates words (:func:`byte_values`). ``enough`` is a condition that all
    similar pairs fulfil on the number of keys ``shared``, ``size_a``, ``size_b``, and ``place_a`` and ``place_b``,
    the largest place of a shared key.
    """
    rows, classes = _still_apart(held, None), None
    for step in ("leaders", "closest", "every"):
        if rows.isEmpty():
            break
        if step == "leaders":
            chosen = _pairs_with_leaders(rows, bitmaps, similarity)
        else:
            chosen = _close_pairs(rows, bitmaps, similarity, enough, every=step == "every")
        chosen = materialize(chosen, "candidates")
        ids = materialize(chosen.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
        near = materialize(rows_with_ids(texts, ids), "candidate-texts")
        links = materialize(similar(chosen, near, similarity, values), "links")
        for used in (chosen, ids, near):
            discard(used)
        joined = not links.isEmpty()
        if joined:
            if classes is not None:
                links = links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
            classes = connected_components(links)
        if joined and step != "every" or members is not None and step == "leaders":
            before = rows
            if members is not None and step == "leaders":
                own = rows.join(members, "id").select("key", F.col("member").alias("id"), "size", "place")
                rows = rows.select("key", "id", "size", "place").unionByName(own)
            rows = _still_apart(rows, classes)
            discard(before)
    discard(rows)
    return classes
