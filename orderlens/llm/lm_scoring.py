"""Score documents by the probability that language models give their whole text.

The models learn from all documents but a held-out tenth. Words are counted in one shuffle; those that
make up at least 1 / ``MOST_ITEMS`` of all occurrences are sent to the tasks, and the others joined, so
word counts are exact.

The byte model (see ``byte_model``) keeps every context that occurs, so it grows with the texts. Texts are
stored in blocks with the distinct grams of each block. The grams of all blocks are summed, turned
into probabilities group by group, and joined back to the blocks that hold them. No task ever
needs more of the model than the grams of its own block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_model import END, GramTable, bytes_of, grams_of, probabilities, sums, text_scores, units_of
from orderlens.llm.columns import lower_ascii, text_of
from orderlens.paths import discard, materialize

MOST_ITEMS = 1 << 19
FOLDS = 10

BLOCK_BYTES = 1 << 24  # of text; a block ends with the batch of rows that reaches this
_PREDICTED = 1 << 20  # grams predicted together
_ROWS_SCORED = 1000  # texts scored together
_SHARED_ORDER = 2  # every task knows the grams of this order: three bytes, so at most 2^24


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the tenth that the models don't learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = units_of(batch.column(0))[0].dictionary_encode()
            counts = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
            yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(counts)], names=["unit", "n"])


_BLOCK_SCHEMA = "block long, doc_id long, held_out boolean, text binary, gram long, n long"


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with its block, and behind a block's texts its distinct grams with their training counts."""
    schema = pa.schema(
        [("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("text", pa.binary()),
         ("gram", pa.int64()), ("n", pa.int64())]
    )
    block, n_bytes, found = TaskContext.get().partitionId() << 17, 0, []

    def rows(length: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(length, block))
        arrays = [columns[f.name] if f.name in columns else pa.nulls(length, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def gram_rows() -> Iterator[pa.RecordBatch]:
        grams, counts = sums(*map(np.concatenate, zip(*found)))
        for k in range(0, len(grams), 1 << 16):
            part = slice(k, k + (1 << 16))
            yield rows(len(grams[part]), gram=pa.array(grams[part].view(np.int64)), n=pa.array(counts[part]))

    for batch in batches:
        if not batch.num_rows:
            continue
        yield rows(batch.num_rows, doc_id=batch.column(0), held_out=batch.column(1), text=batch.column(2))
        for learn in (True, False):
            texts = batch.column(2).filter(pc.equal(batch.column(1), not learn))
            data, bounds = bytes_of(texts)
            for _, grams in grams_of(data, bounds):
                distinct, counts = sums(grams)
                found.append((distinct, counts * learn))
            n_bytes += len(data)
        if n_bytes >= BLOCK_BYTES:
            yield from gram_rows()
            block, n_bytes, found = block + 1, 0, []
    if found:
        yield from gram_rows()


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """gram and log_p for all rows of ``grams`` (gram, n): the log10 probability of its last byte.

    Grams with the same three bytes before the last one are predicted together; there are at most
    2^24 of those, however long the texts.
    """
    shared = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (_SHARED_ORDER + 1)) - 1).alias("gram"))
    shared = shared.agg(F.sum("n").alias("n")).toArrow()
    keys = shared["gram"].to_numpy().astype(np.uint64)
    table = GramTable(keys, probabilities(keys, shared["n"].to_numpy(), _SHARED_ORDER))
    sent = grams.sparkSession.sparkContext.broadcast(table)

    def predicted(rows: pa.Table) -> pa.RecordBatch:
        keys, counts = rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        p = probabilities(keys, counts, known_order=_SHARED_ORDER, known=sent.value.__getitem__)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.log10(p))], names=["gram", "log_p"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_rows = [], 0
        for batch in batches:
            waiting.append(batch)
            n_rows += batch.num_rows
            if n_rows >= _PREDICTED:
                rows = pa.Table.from_batches(waiting)
                groups = rows["context"].to_numpy()
                whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                if whole:
                    yield predicted(rows[:whole])
                waiting = rows[whole:].to_batches()
                n_rows -= whole
        if n_rows:
            yield predicted(pa.Table.from_batches(waiting))

    context = F.shiftright("gram", 8).bitwiseAND((1 << 24) - 1)
    grouped = grams.withColumn("context", context).repartition("context").sortWithinPartitions("context")
    return grouped.mapInArrow(predict, "gram long, log_p double")


def word_counts(vocabulary: DataFrame) -> DataFrame:
    """word and c for all distinct tokens; the empty word is the end of a document."""
    word = F.expr("substring(unit, 1, octet_length(unit) - 1)")
    ends = vocabulary.where(F.expr("substring(unit, -1, 1)") == F.lit(b"\xff")).agg(F.sum("n").alias("c"))
    return (
        vocabulary.where(F.octet_length("unit") > 1)
        .groupBy(word.alias("word"))
        .agg(F.sum("n").alias("c"))
        .unionByName(ends.where("c is not null").select(F.lit(b"").alias("word"), "c"))
    )


def score(documents: DataFrame, most_items: int = MOST_ITEMS) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its log10 probabilities.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (smoothed
    word frequencies) and score (byte contexts). A null text is empty and still has
    its end as a token; rows with equal or null doc_id are scored one by one.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"),
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.concat(lower_ascii(text_of("text")).cast("binary"), F.lit(bytes([END]))).alias("text"),
    )
    counted = texts.where("not held_out").select("text").mapInArrow(_count_units, "unit binary, n long")
    vocabulary = materialize(counted.groupBy("unit").agg(F.sum("n").alias("n")), "vocabulary")
    words = materialize(word_counts(vocabulary), "words")
    discard(vocabulary)
    n_tokens, n_words = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("c") * most_items >= n_tokens).toArrow()

    def log_p(c: np.ndarray) -> np.ndarray:
        return np.log10((c + 0.1) / (n_tokens + 0.1 * (n_words + 1)))

    blocks = materialize(texts.mapInArrow(_in_blocks, _BLOCK_SCHEMA), "text-blocks")
    in_block = blocks.where("gram is not null").select("block", "gram", "n")
    grams = materialize(in_block.groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    log_p_of_grams = materialize(gram_probabilities(grams), "gram-probabilities")
    discard(grams)
    needed = in_block.select("block", "gram").join(log_p_of_grams, "gram").select("block", "gram", "log_p")
    words_sent = pa.concat_arrays(frequent["word"].chunks or [pa.array([], pa.binary())])
    # the place after the last frequent word stands for all others
    sent = spark.sparkContext.broadcast((words_sent, np.append(log_p(frequent["c"].to_numpy()), 0.0)))

    def score_block(rows: pa.Table, grams: pa.Table) -> pa.Table:
        frequent_words, log_frequent = sent.value
        n_frequent = len(frequent_words)
        row = rows["texts_block"][0].as_py() << 25  # a text has at least one byte, so a block has fewer texts
        log_p = GramTable(grams["gram"].to_numpy().astype(np.uint64), grams["log_p"].to_numpy())
        scored = []
        for batch in rows.to_batches(_ROWS_SCORED):
            texts = batch.column("text")
            units, n_units = units_of(texts)
            found = units.dictionary_encode()
            distinct, which = found.dictionary, found.indices.to_numpy()
            n, owner = batch.num_rows, np.repeat(np.arange(batch.num_rows), n_units)
            words = pc.binary_slice(distinct, 0, -1)
            place = pc.index_in(words, frequent_words).fill_null(n_frequent).to_numpy()
            # white space and ends hold no word
            has_word = pc.greater(pc.binary_length(distinct), 1).to_numpy(zero_copy_only=False)[which]
            place = place[which]
            is_rare, is_frequent = has_word & (place == n_frequent), has_word & (place < n_frequent)
            # one entry for each document and rare word
            pairs, times = np.unique(owner[is_rare] * len(words) + which[is_rare], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(n + 1) * len(words)).astype(np.int32)
            entries = pa.StructArray.from_arrays(
                [words.take(pa.array(pairs % len(words))), pa.array(times.astype(np.int32))],
                names=["word", "times"],
            )
            columns = [
                pa.array(np.arange(row, row + n)),
                batch.column("doc_id"),
                batch.column("held_out"),
                pa.array(np.bincount(owner, has_word, n).astype(np.int64) + 1),
                pa.array(np.bincount(owner, is_frequent, n).astype(np.int64)),
                pa.array(np.bincount(owner, log_frequent[place] * is_frequent, n)),
                pa.array(text_scores(texts, log_p)),
                pa.ListArray.from_arrays(pa.array(bounds), entries),
            ]
            scored.append(pa.RecordBatch.from_arrays(columns, names=_SCORED))
            row += n
        return pa.Table.from_batches(scored)

    in_texts = blocks.where("text is not null").select(F.col("block").alias("texts_block"), "doc_id", "held_out", "text")
    by_block = in_texts.groupBy("texts_block").cogroup(needed.groupBy("block"))
    scored = materialize(by_block.applyInArrow(score_block, _SCORED_SCHEMA), "scored")
    discard(blocks)
    discard(log_p_of_grams)
    # rare words and the end token, which all documents share, are added to the sums
    rare = scored.select("row", F.inline("rare")).join(words, "word", "left")
    c = F.coalesce("c", F.lit(0))
    log_rare = F.log10((c + 0.1) / F.lit(n_tokens + 0.1 * (n_words + 1)))
    rare_sums = rare.groupBy("row").agg(
        F.sum(F.col("times") * log_rare).alias("rare_score"),
        F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    end = words.where(F.col("word") == F.lit(b"")).select("c").first()
    n_ends = end.c if end else 0
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("known_score") + F.coalesce("rare_score", F.lit(0.0)) + float(log_p(np.float64(n_ends)))).alias(
            "base_score"
        ),
        "score",
    )


_SCORED_SCHEMA = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_score double,"
    " score double, rare array<struct<word: binary, times: int>>"
)
_SCORED = ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_score", "score", "rare"]


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probabilities of every document."""
    return score(spark.read.parquet(f"{folder}/documents.parquet"))
