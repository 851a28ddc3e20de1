import math
import random
import re
from collections import Counter

import numpy as np

from orderlens.llm import lexical_search


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, top=10):
    own = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held, n_docs = Counter(t for _, c in own for t in c), sum(bool(c) for _, c in own)
    total, rows = sum(sum(c.values()) for _, c in own), []
    for item_id, text in items:
        found = []
        for doc_id, counts in own:
            m = 100 - 75 + (75 * sum(counts.values()) * n_docs) // max(total, 1)
            score = 0
            for t in terms(text):
                if tf := counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item_id, k, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(found)[:top], 1)]
    return rows


def found(documents, queries):
    rows = lexical_search.best_documents(documents, queries).collect()
    return sorted(map(tuple, rows))


def test_equals_brute_force_on_a_whole_table(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert found(docs, items) == sorted(expected)


def test_ties_repeats_and_odd_rows(spark, words, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", 100)  # several blocks
    rng = random.Random(1)
    texts = ["same words here"] * 15 + [None, "", "!?", words(5000, 1, "abc"), "É Same É"]
    texts += [" ".join(rng.choices(["same", "words", "here", "other", "rare"], k=rng.randint(1, 9))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score long")
    items = [(1, "same words"), (2, "SAME same É, rare"), (3, None), (4, "nowhere found"), (5, "here " * 30), (1, "same words")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert found(docs, queries) == sorted(brute_force(enumerate(texts), items[:5]))
    assert found(docs.limit(0), queries) == [] and found(docs, queries.limit(0)) == []


def test_bounds_prune_distant_documents():
    """Documents about other terms are never scored."""
    n, seen = 600, []
    group = np.arange(n) % 10
    found_terms = np.stack([group * 3, group * 3 + 1, group * 3 + 2], axis=1).ravel()
    values = np.random.default_rng(1).integers(500_000, 600_000, 3 * n)
    tree = lexical_search.BallTree(np.arange(0, 3 * n + 1, 3), found_terms, values, 30)
    products = tree.products
    tree.products = lambda rows, vector: seen.append(len(rows)) or products(rows, vector)
    best = tree.search(np.array([6, 7]), np.array([900, 500]), np.arange(n), 10)
    scores = [(900 * int(values[3 * r]) + 500 * int(values[3 * r + 1]), r) for r in np.flatnonzero(group == 2)]
    assert sorted(best) == sorted(scores)[-10:]
    assert sum(seen) < n / 3
