"""Mine phrases whose words belong together, by set-oriented joins of occurrence relations.

The relation of length k holds an occurrence of a phrase of k words in each row: its piece of
text, its position and the phrase. Joining two such rows of adjacent positions in one piece
gives the occurrences of length k + 1. These are grouped and counted, and only those of frequent
phrases are stored for the next length, in the order of piece and position, so that
the join is a single pass over neighbours and needs no shuffle. Most phrases of three words or more
are rare though their parts are frequent; counters shared by many phrases rule these out first.

Occurrences are kept in blocks, one row for several documents, and phrases as 64-bit
hashes of language and words. Counts cover all occurrences and are exact. Which
phrases are frequent goes to the tasks as a bitmap of fixed size; where it holds too
much, more occurrences than needed are stored, which changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import lower_ascii, text_of
from orderlens.llm.shingles import byte_values, mix, word_hashes
from orderlens.paths import discard, materialize

LONGEST = 5
LEAST = 100
TOP = 2000

_BREAKS = b".,;:!?\n\v\f\r"
_VALUES = byte_values(b" \t")
_BREAK = b" . "
_TO_BREAK = bytes(46 if b in _BREAKS else b for b in range(256))
_BREAK_HASH = next(word_hashes(pa.array([b"."]), _VALUES))[0][0]
_FILTER_BITS = 1 << 27  # 16 MB
_ROWS = 1000  # documents whose words are in memory together
_STORED = 1 << 15  # occurrences in a stored row, about; Parquet and Arrow hold many rows in memory
_TOGETHER = 16  # stored rows that are extended together
_SUMMED = 3 << 19  # counts that a task holds to sum those of equal phrases
_SENT = 1 << 18  # counts that leave a task together
_COUNTERS = 1 << 26  # shared counters of a task at most, a byte each; with too few of them more phrases are counted exactly
_PART = 1 << 15  # counters in a row
_SHARING = 8  # occurrences for each counter, about
_FULL = 255  # a counter that holds this many or more
_COLUMNS = ["phrase", "first", "last", "n"]
_LONGS = ", ".join(f"{c} long" for c in _COLUMNS)


def _phrase(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of the phrase whose first words are ``left`` and whose last words are ``right``."""
    return mix(mix(left) ^ (right * np.uint64(0x9E3779B97F4A7C15)), 1)


def _marked(text: bytes | None) -> bytes:
    """A text where a full stop between spaces stands at every end of a piece, and nowhere else."""
    return text.translate(_TO_BREAK).replace(b".", _BREAK) + _BREAK if text else _BREAK


class _Documents(NamedTuple):
    """Some documents, and where the words of each begin among all words and breaks."""

    lang_keys: np.ndarray
    text_keys: np.ndarray
    texts: pa.Array
    begins: np.ndarray


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _Documents]]:
    """Positions and phrases of all words of blocks of documents (lang_key, text_key, text), and the document of each.

    Words of one piece have adjacent positions, those of different pieces don't.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            *keys, texts = batch.slice(at, _ROWS).columns
            lang_keys, text_keys = (k.to_numpy().view(np.uint64) for k in keys)
            marked = pa.array([_marked(t) for t in texts.to_pylist()], pa.large_binary())
            hashes, counts = (np.concatenate(parts) for parts in zip(*word_hashes(marked, _VALUES)))
            own = np.flatnonzero(hashes != _BREAK_HASH)
            owners = np.repeat(np.arange(len(counts)), counts)[own]
            block = _Documents(lang_keys, text_keys, marked, np.cumsum(counts) - counts)
            yield own, _phrase(lang_keys[owners], hashes[own]), owners, block


def _neighbours(positions: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The join of occurrences with those at the next position: positions, and the phrases of both sides."""
    at = np.flatnonzero(positions[1:] == positions[:-1] + 1)
    return positions[at], phrases[at], phrases[at + 1]


def _counted(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of the columns, the first of which tells them apart, and how often each occurs."""
    order = np.argsort(columns[0])
    ordered = columns[0][order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
    return (*(c[order[begins]] for c in columns), np.diff(np.append(begins, len(order))))


def _sums(blocks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Counts of phrases (phrase, first, last, n) from some blocks, those of equal phrases summed."""
    phrases, first, last, n = zip(*blocks)  # joined one column at a time, to hold less at once
    ordered = np.concatenate(phrases)
    order = np.argsort(ordered)
    ordered = ordered[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    sums = np.add.reduceat(np.concatenate(n)[order], begins) if len(order) else n[0]
    kept = order[begins]
    return ordered[begins], np.concatenate(first)[kept], np.concatenate(last)[kept], sums


def _summed(counts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Counts of phrases (phrase, first, last, n) from many blocks, where equal phrases are summed as far as memory allows.

    Otherwise a phrase would leave the task again for each block that holds it.
    """
    held, size = [], 0
    for block in chain(counts, [None]):
        if block:
            held.append(block)
            size += len(block[0])
        if held and (size >= _SUMMED or not block):
            held = [_sums(held)]
            size = len(held[0][0])
            if size > _SUMMED // 2 or not block:
                order = np.argsort(held[0][1])  # equal parts side by side take less room in a shuffle
                for at in range(0, size, _SENT):
                    yield tuple(c[order[at : at + _SENT]] for c in held[0])
                held, size = [], 0


class Frequent:
    """A bitmap of the phrases that may be frequent."""

    def __init__(self, phrases: DataFrame, size: int = _FILTER_BITS) -> None:
        bit = F.pmod("phrase", F.lit(size)) + 1  # Spark's bitmaps begin with 1
        parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
        )
        self._last = np.uint64(size - 1)
        self._bits = np.zeros(size // 8, np.uint8)
        for bucket, bits in parts.collect():
            begin = (bucket - 1) * len(bits)
            self._bits[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)

    def may_hold(self, phrases: np.ndarray) -> np.ndarray:
        bit = phrases & self._last
        return (self._bits[(bit >> np.uint64(3)).view(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their language as ``first`` and a text that holds them as ``last``, and languages with the number of their words."""

    def counts() -> Iterator[tuple[np.ndarray, ...]]:
        for _, phrases, owners, block in _word_blocks(batches):
            langs, none = block.lang_keys[owners], np.zeros(len(owners), np.uint64)
            yield _counted(phrases, langs, block.text_keys[owners])
            yield _counted(langs, none, none)

    for rows in _summed(counts()):
        yield _signed(rows, _COLUMNS)


def _signed(columns: tuple[np.ndarray, ...], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=names)


def _word_totals(counts: DataFrame, least: int) -> DataFrame:
    """The words and languages that occur ``least`` times or more; each task has counted its own occurrences."""
    # the partial counts mostly differ, so they are dealt out before they are summed
    totals = counts.repartition("phrase").groupBy("phrase").agg(
        F.min("first").alias("first"), F.min("last").alias("last"), F.sum("n").alias("n")
    )
    return materialize(totals.where(F.col("n") >= least), "frequent-words")


def _totals(counts: DataFrame, least: int) -> DataFrame:
    """The phrases that occur ``least`` times or more, from counts of their two parts (first, last, n)."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, n = (c.to_numpy() for c in batch.columns)
            yield _signed((_phrase(first.view(np.uint64), last.view(np.uint64)), first, last, n), _COLUMNS)

    totals = counts.repartition("first", "last").groupBy("first", "last").agg(F.sum("n").alias("n"))
    return materialize(totals.where(F.col("n") >= least).mapInArrow(name, _LONGS), "frequent-phrases")


def _spellings(texts: DataFrame, words: DataFrame) -> DataFrame:
    """The text of each of the frequent ``words`` (phrase, word), from the one text that its row names; rarely more rows."""
    sent = texts.sparkSession.sparkContext.broadcast(
        Frequent(words.select(F.col("phrase").bitwiseXOR(F.col("last")).alias("phrase")))
    )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions, phrases, owners, block in _word_blocks(batches):
            held = np.flatnonzero(sent.value.may_hold(phrases ^ block.text_keys[owners]))
            held = np.sort(held[np.unique(phrases[held], return_index=True)[1]])
            spelled, split, known = [], [], None
            for owner, at in zip(owners[held].tolist(), (positions[held] - block.begins[owners[held]]).tolist()):
                if owner != known:
                    split, known = block.texts[owner].as_py().split(), owner
                spelled.append(split[at])
            rows = [pa.array(phrases[held].view(np.int64)), pa.array(spelled, pa.binary())]
            yield pa.RecordBatch.from_arrays(rows, names=["phrase", "word"])

    return texts.mapInArrow(spell, "phrase long, word binary")


def _stored(positions: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    """Occurrences as rows of bounded size, which end only where no neighbours are parted."""
    gaps = np.flatnonzero(positions[1:] != positions[:-1] + 1) + 1
    near = np.searchsorted(gaps, np.arange(_STORED, len(positions), _STORED))
    ends = np.unique(np.concatenate([[0], gaps[near[near < len(gaps)]], [len(positions)]])).astype(np.int32)
    rows = [pa.ListArray.from_arrays(pa.array(ends), pa.array(c)) for c in (positions, phrases.view(np.int64))]
    return pa.RecordBatch.from_arrays(rows, names=["positions", "phrases"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stored occurrences of a few rows at a time; those of different rows get positions apart."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TOGETHER):
            rows, phrases = batch.slice(at, _TOGETHER).columns
            positions, counts = rows.flatten().to_numpy(), rows.value_lengths().to_numpy()
            ends = np.cumsum(counts)
            first = positions[ends - counts]
            spans = positions[ends - 1] - first + 2
            yield positions + np.repeat(np.cumsum(spans) - spans - first, counts), phrases.flatten().to_numpy().view(np.uint64)


def _likely(relation: DataFrame, occurrences: int, least: int) -> Frequent:
    """Which phrases one word longer than the stored ones may occur ``least`` times or more.

    Phrases share counters, so that a phrase occurs at most as often as its counter says.
    """
    size = min(max(1 << (occurrences // _SHARING).bit_length(), _PART), _COUNTERS)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.uint8)
        for block in _occurrences(batches):
            _, first, last = _neighbours(*block)
            at, n = _counted((_phrase(first, last) & np.uint64(size - 1)).view(np.int64))
            counters[at] = np.minimum(counters[at] + n, _FULL)
        for begin in range(0, size, _PART):
            part = counters[begin : begin + _PART]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([begin]), pa.array([part.tobytes()])], names=["begin", "counters"])

    def reached(parts: pa.Table) -> pa.Table:
        sums = np.zeros(_PART, np.int64)
        for part in parts["counters"]:
            counters = np.frombuffer(part.as_py(), np.uint8)
            sums += counters
            sums[counters == _FULL] += least  # it may stand for any number
        return pa.table({"phrase": np.flatnonzero(sums >= least) + parts["begin"][0].as_py()})

    counters = relation.mapInArrow(tally, "begin long, counters binary")
    return Frequent(counters.groupBy("begin").applyInArrow(reached, "phrase long"), size)


def _extended(relation: DataFrame, frequent: Frequent | None, longer: Frequent | None, likely: Frequent | None = None) -> DataFrame:
    """Phrases one word longer than those of a relation, which is documents or stored occurrences.

    Counts them by their parts (first, last, n), only the ``likely`` ones if given, or, if it is known which
    of them are frequent (``longer``), gives their occurrences (positions, phrases).
    """
    of_words = "text" in relation.columns
    sent = relation.sparkSession.sparkContext.broadcast((frequent, longer, likely))

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        frequent, *_ = sent.value
        for positions, phrases, *_ in _word_blocks(batches) if of_words else _occurrences(batches):
            if frequent:
                held = frequent.may_hold(phrases)
                positions, phrases = positions[held], phrases[held]
            yield _neighbours(positions, phrases)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        *_, likely = sent.value
        for _, first, last in extensions(batches):
            phrases = _phrase(first, last)
            if likely:
                held = likely.may_hold(phrases)
                phrases, first, last = phrases[held], first[held], last[held]
            yield _counted(phrases, first, last)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *parts in _summed(counts(batches)):
            yield _signed(parts, _COLUMNS[1:])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, longer, _ = sent.value
        for positions, first, last in extensions(batches):
            phrases = _phrase(first, last)
            held = longer.may_hold(phrases)
            if held.any():
                yield _stored(positions[held], phrases[held])

    if longer is None:
        return relation.mapInArrow(count, "first long, last long, n long")
    return relation.mapInArrow(extend, "positions array<bigint>, phrases array<bigint>")


def _described(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their text, and the counts of what a cut after each word gives: ``heads`` and ``tails``."""
    first = shorter.select(
        F.col("phrase").alias("first"), "lang_key", "total", F.col("text").alias("begin"), F.col("heads").alias("h"), F.col("n").alias("n_first")
    )
    last = shorter.select(F.col("phrase").alias("last"), "word", F.col("tails").alias("t"), F.col("n").alias("n_last"))
    return counts.join(first, "first").join(last, "last").select(
        "phrase", "first", "last", "n", "lang_key", "total", "word",
        F.concat_ws(" ", "begin", "word").alias("text"),
        F.concat("h", F.array("n_first")).alias("heads"),
        F.concat(F.array("n_last"), "t").alias("tails"),
    )


def phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``documents`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    Words are split by spaces and tabs, without the case of A to Z; a phrase of 2 to ``longest``
    words does not reach over punctuation or line breaks and occurs ``least`` times or more (a). Its score compares
    that with what its two parts (l and r) would give by chance among the n words of the language, at the cut
    where this is lowest. Phrases that only occur within a longer one are left out. A
    null lang counts as ``und``; null and empty texts have no words; repeated rows count each.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    text = lower_ascii(text_of("text")).cast("binary")
    texts = documents.select(F.xxhash64(lang).alias("lang_key"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    counts = _word_totals(texts.mapInArrow(_count_words, _LONGS), least)
    totals = counts.where("first = 0").select(F.col("phrase").alias("lang_key"), F.col("n").alias("total"))
    words = counts.where("first <> 0")
    frequent = Frequent(words)
    none = F.array().cast("array<bigint>")
    spelled = _spellings(texts, words).groupBy("phrase").agg(F.min("word").cast("string").alias("word"))
    known = words.drop("last").join(spelled, "phrase").withColumnRenamed("first", "lang_key").join(totals, "lang_key")
    known = materialize(
        known.select("phrase", "n", "lang_key", "total", "word", F.col("word").alias("text"), none.alias("heads"), none.alias("tails")),
        "words",
    )
    relation, found, likely = texts, [], None
    for length in range(2, longest + 1):
        if length > 2:
            likely = _likely(relation, counts.agg(F.sum("n")).first()[0] or 0, least)
        counts = _totals(_extended(relation, frequent if length == 2 else None, None, likely), least)
        known = materialize(_described(counts, known), "phrases")
        found.append(known)
        if length < longest:
            before, longer = relation, Frequent(counts)
            relation = materialize(_extended(before, frequent if length == 2 else None, longer), "occurrences")
            discard(before)
    discard(relation)

    candidates, within = found[0], None
    for longer in found[1:]:
        candidates = candidates.unionByName(longer)
        # a phrase that occurs in a longer one each time also does so in one that is one word longer
        parts = F.filter(
            F.array(
                F.struct(F.col("first").alias("phrase"), F.element_at("heads", -1).alias("n")),
                F.struct(F.col("last").alias("phrase"), F.element_at("tails", 1).alias("n")),
            ),
            lambda part: part["n"] <= F.col("n"),
        )
        inner = longer.select(F.explode(parts).alias("part")).select("part.phrase")
        within = inner if within is None else within.unionByName(inner)
    if within is not None:
        candidates = candidates.join(within.distinct(), "phrase", "left_anti")

    wide = "decimal(18,0)"
    cuts = F.transform(
        F.arrays_zip("heads", "tails"),
        lambda cut, k: F.struct(
            F.call_function(
                "div",
                (F.lit(1000).cast("decimal(4,0)") * F.col("n").cast("decimal(17,0)") * F.col("total").cast("decimal(17,0)")),
                cut["heads"].cast(wide) * cut["tails"].cast(wide),
            ).alias("score"),
            k.alias("k"),
            cut["heads"].alias("l"),
            cut["tails"].alias("r"),
        ),
    )
    scored = candidates.withColumn("cut", F.array_min(cuts)).select(
        "lang_key", F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part of a language first, so that no task sorts all of its phrases
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang_key", "part").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang_key").orderBy(*order)))
    names = documents.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))
    return (
        best.where(F.col("rank") <= top)
        .join(names, "lang_key")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2000 phrases of each language of the documents."""
    return phrases(spark.read.parquet(f"{folder}/documents.parquet"))
