"""Rank all documents for each query by an exact lexical score, through a ball tree.

A document is a sparse vector of term weights, which grow with the count of a term and
shrink with the length of the document; a query is a vector of rarity weights. The score is
their inner product, in whole numbers. Each task puts its documents into balls,
a tree of nested sets with a centroid and a radius. No document of a ball can score more
than the query's product with the centroid plus the length of the query times the radius.
So the balls are searched from the highest bound down, and the search ends when no bound
reaches the scores already found. Bounds are floating-point numbers and are rounded up by more
than their possible error; the documents of the last balls are scored exactly.

Queries are searched in blocks of bounded size, whose vocabulary goes to every task.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.shingles import PUNCTUATION, byte_values, plain_words, word_hashes
from orderlens.paths import materialize

TOP = 10
_BLOCK_BYTES = 1 << 20  # text of the queries searched together
_VALUES = byte_values(PUNCTUATION)
_LEAF = 32
_TREE = 4096  # documents of a tree

# Weight of a term: _ONE * tf / (_TF * tf + 8 * m); m runs from 25 with the length of the document.
_ONE, _TF = 1_000_000_000, 1000


@dataclass
class Queries:
    """Queries as sparse vectors over their common vocabulary."""

    ids: list[int | None]
    terms: dict[bytes, int]
    vectors: list[tuple[np.ndarray, np.ndarray]]  # terms and their weights


class BallTree:
    """Documents as rows of a sparse matrix: ``ends`` of the rows, and the ``terms`` and ``values`` of their entries."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> None:
        self._ends, self._terms, self._values, self._n_terms = ends, terms, values, n_terms
        self._squares = self._sums(np.arange(len(ends) - 1), values.astype(float) ** 2)
        self.nodes: list[tuple[np.ndarray, float, tuple[int, int] | None, np.ndarray]] = []
        if len(ends) > 1:
            self._add(np.arange(len(ends) - 1))

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of ``rows``, and where each row begins among them."""
        counts = self._ends[rows + 1] - self._ends[rows]
        begins = np.cumsum(counts) - counts
        return np.repeat(self._ends[rows] - begins, counts) + np.arange(counts.sum()), begins

    def _sums(self, rows: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """Sum of the ``amounts``, one for each entry of the matrix, over each of ``rows``."""
        entries, begins = self._entries(rows)
        # a last zero keeps rows without entries at the end valid
        sums = np.add.reduceat(np.append(amounts[entries], amounts.dtype.type(0)), begins)
        return np.where(self._ends[rows + 1] > self._ends[rows], sums, amounts.dtype.type(0))

    def products(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """The inner product of each of ``rows`` with a dense vector, in its number type."""
        entries, begins = self._entries(rows)
        amounts = np.append(self._values[entries].astype(vector.dtype) * vector[self._terms[entries]], vector.dtype.type(0))
        return np.where(self._ends[rows + 1] > self._ends[rows], np.add.reduceat(amounts, begins), vector.dtype.type(0))

    def _distances(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        squares = self._squares[rows] + centre @ centre - 2 * self.products(rows, centre)
        return np.sqrt(np.maximum(squares, 0))

    def _row(self, row: int) -> np.ndarray:
        dense = np.zeros(self._n_terms)
        own = slice(self._ends[row], self._ends[row + 1])
        dense[self._terms[own]] = self._values[own]
        return dense

    def _add(self, rows: np.ndarray) -> int:
        """Add the ball of ``rows`` and all within it; returns its number."""
        entries, _ = self._entries(rows)
        centre = np.bincount(self._terms[entries], self._values[entries], self._n_terms) / len(rows)
        # rounding errors are far below these shares of the lengths
        margin = 1e-6 * (np.sqrt(self._squares[rows].max()) + np.sqrt(centre @ centre)) + 1e-3
        radius = self._distances(rows, centre).max() + margin
        at = len(self.nodes)
        self.nodes.append((centre, radius, None, rows))
        if len(rows) > _LEAF:
            # two documents far apart draw the others to them
            one = self._row(rows[np.argmax(self._distances(rows, centre))])
            from_one = self._distances(rows, one)
            from_two = self._distances(rows, self._row(rows[np.argmax(from_one)]))
            order = np.argsort(from_one - from_two, kind="stable")
            near = np.count_nonzero(from_one < from_two)
            near = min(max(near, len(rows) // 8), len(rows) - len(rows) // 8)  # keeps the tree flat, also among copies
            self.nodes[at] = (centre, radius, (self._add(rows[order[:near]]), self._add(rows[order[near:]])), rows)
        return at

    def search(self, terms: np.ndarray, weights: np.ndarray, names: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` rows with the highest scores above 0, as (score, row); ties go to the smaller of their ``names``."""
        if not self.nodes:
            return []
        query = np.zeros(self._n_terms, np.int64)
        query[terms] = weights
        length = float(np.sqrt((weights.astype(float) ** 2).sum()))

        def bound(node: int) -> float:
            centre, radius = self.nodes[node][:2]
            return float((centre[terms] @ weights + length * radius) * (1 + 1e-9))

        best: list[tuple[int, int, int]] = []  # the lowest first: score, -name, row
        queue = [(-bound(0), 0)]
        while queue:
            most, node = heapq.heappop(queue)
            if len(best) == k and -most < best[0][0]:
                break
            _, _, children, rows = self.nodes[node]
            if children:
                for child in children:
                    heapq.heappush(queue, (-bound(child), child))
                continue
            scores = self.products(rows, query)
            for i in np.flatnonzero(scores > (best[0][0] - 1 if len(best) == k else 0)):
                entry = (int(scores[i]), -int(names[rows[i]]), int(rows[i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(score, row) for score, _, row in best]


def _query_terms(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id, n_terms of the whole text, and the numbers and counts of those in ``terms``."""
    hashes = [h for h, _ in word_hashes(pa.array(list(terms), pa.binary()), _VALUES)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    order = np.argsort(hashes)
    sent = documents.sparkSession.sparkContext.broadcast((hashes[order], order))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = sent.value
        for batch in batches:
            lengths, found, counts, ends = [], [], [], [np.zeros(1, np.int64)]
            for words, n_words in word_hashes(batch.column(1), _VALUES):
                rows = np.repeat(np.arange(len(n_words)), n_words)
                slot = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                held = known[slot] == words if len(known) else np.zeros(len(words), bool)
                # one number for each row and term, so that equal ones come together
                both = np.sort(rows[held] * len(numbers) + numbers[slot[held]])
                begins = np.flatnonzero(np.diff(both, prepend=-1))
                row, term = np.divmod(both[begins], max(len(numbers), 1))
                lengths.append(n_words)
                found.append(term)
                counts.append(np.diff(np.append(begins, len(both))))
                ends.append(ends[-1][-1] + np.searchsorted(row, np.arange(len(n_words)), "right"))
            if not lengths:
                continue
            ends = pa.array(np.concatenate(ends), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), pa.int32())) for c in (found, counts)]
            columns = [batch.column(0), pa.array(np.concatenate(lengths), pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the lists of a column, and what they hold."""
    ends = column.offsets.to_numpy().astype(np.int64)
    return ends - ends[0], column.flatten().to_numpy()


def _document_counts(found: DataFrame, n_terms: int) -> np.ndarray:
    """In how many rows each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column(0))[1], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    counts = found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held, result = counts.toArrow(), np.zeros(n_terms, np.int64)
    result[held["term"].to_numpy()] = held["n"].to_numpy()
    return result


def _search_block(documents: DataFrame, ids: list, texts: list[bytes], top: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of each task for the queries of one block."""
    counted = [Counter(plain_words(text)) for text in texts]
    terms = {word: k for k, word in enumerate(dict.fromkeys(word for own in counted for word in own))}
    found = materialize(_query_terms(documents, terms), "query-terms")
    n_docs, all_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = _document_counts(found, len(terms))
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    vectors = []
    for own in counted:
        at = np.array([terms[word] for word in own], np.int64)
        vectors.append((at, rarity[at] * np.array(list(own.values()), np.int64)))
    sent = documents.sparkSession.sparkContext.broadcast(Queries(ids, terms, vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, _TREE):
                names, lengths, own_terms, counts = batch.slice(at, _TREE).columns
                ends, held_terms = _flat(own_terms)
                tf = _flat(counts)[1].astype(np.int64)
                m = 25 + (75 * lengths.to_numpy() * n_docs) // max(all_terms, 1)
                values = (_ONE * tf) // (_TF * tf + 8 * np.repeat(m, np.diff(ends)))
                tree = BallTree(ends, held_terms, values, len(queries.terms))
                # among equal scores a missing doc_id comes last
                order = names.fill_null(np.iinfo(np.int64).max).to_numpy()
                rows = []
                for query, (q_terms, weights) in enumerate(queries.vectors):
                    rows += [(query, row, score) for score, row in tree.search(q_terms, weights, order, top)]
                query, row, score = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array([queries.ids[q] for q in query], pa.int64()), names.take(pa.array(row)), pa.array(score)],
                    names=["query", "item_id", "doc_id", "score"],
                )

    return found.mapInArrow(search, "query long, item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``documents`` (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, without the case of A to Z.
    Only scores above 0 count; equal ones rank by doc_id, a null one last. Null and empty
    texts have no terms. Repeated documents rank each for itself, repeated queries
    count once. Other columns are ignored.
    """
    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    rows = rows.where("text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, best = 1 + total // _BLOCK_BYTES, None
    for block in range(n_blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        found = _search_block(documents, [r.item_id for r in own], [bytes(r.text) for r in own], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        best = ranked if best is None else best.unionByName(ranked)
    return best


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return best_documents(documents, benchmark)
