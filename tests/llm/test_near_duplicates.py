import numpy as np
import pytest

from orderlens.llm import near_duplicates
from orderlens.llm.components import connected_components
from orderlens.llm.shingles import WordHashes, mix, plain_words, shingle_hashes


def brute_force_classes(texts, similarity=0.8):
    """Class of each text by comparing every pair that shares a shingle."""
    hashes = WordHashes()
    sets = [set(shingle_hashes(hashes.of(plain_words((t or "").encode()))).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders.get(s, ())}:
            both = len(own & sets[j])
            if both >= similarity * (len(own) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in own:
            holders.setdefault(s, []).append(i)
    return [root(i) for i in range(len(texts))]


def test_signatures_agree_with_the_probability_jaccard_similarity():
    items = mix(np.arange(300, dtype=np.uint64))
    a, b = np.arange(200), np.arange(100, 300)
    weights_a, weights_b = np.where(a < 150, 1.0, 3.0), np.ones(200)
    owner = np.repeat([0, 1], 200)
    signatures = near_duplicates.prob_min_hash(
        owner, np.concatenate([items[a], items[b]]), np.concatenate([weights_a, weights_b]), 2, 4096
    )
    full_a, full_b = np.zeros(300), np.zeros(300)
    full_a[a], full_b[b] = weights_a, weights_b
    expected = sum(
        1 / np.maximum(full_a / full_a[i], full_b / full_b[i]).sum() for i in range(300) if full_a[i] and full_b[i]
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)


def test_classes_equal_brute_force(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = table.select("doc_id", "text").orderBy("doc_id").collect()
    expected = brute_force_classes([r.text for r in rows])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == {r.doc_id: rows[e].doc_id for r, e in zip(rows, expected)}


def test_large_group_of_copies_near_the_threshold_equals_brute_force(documents, words):
    """Variants of one text, each with a few changed words, of which many are barely similar enough."""
    rng, base = np.random.default_rng(5), words(400).split()
    texts = []
    for i in range(250):
        own = list(base)
        for k, place in enumerate(rng.choice(400, 6, replace=False)):
            own[place] = f"v{i}x{k}"
        texts.append(" ".join(own))
    expected = brute_force_classes(texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(*texts)).collect()}
    assert got == dict(enumerate(expected))


def test_repeated_passages_do_not_hide_a_copy(documents, words):
    """How often a text repeats a shingle has no part in the similarity."""
    pairs = [(words(60, s), words(12, -s)) for s in range(1, 40)]
    docs = documents(*(t for a, b in pairs for t in (f"{a} {b}", f"{(a + ' ') * 40}{b}")))
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == {k: k - k % 2 for k in range(2 * len(pairs))}


def test_odd_rows(spark, documents, words):
    base = words(300)
    near = base.replace(base.split()[150], "changed", 1)
    docs = documents(base, None, near, "", "", words(40, 7), base.upper() + "!", "one", "one", words(30_000, 8))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5, 6: 0, 7: 7, 8: 7, 9: 9}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, base), (3, base), (3, base)], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_classes(no_id).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in rows) == [(0, 0), (3, 3), (3, 3)]


def test_texts_that_share_a_passage_are_not_copies(documents, words):
    passage = words(60, 1)
    docs = documents(*(f"{words(120, s)} {passage} {words(60, -s)}" for s in range(10, 60)))
    assert near_duplicates.near_duplicate_classes(docs).where("doc_id <> class_id").count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 140)] + [(7, 3), (3, 7), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 20 for i in range(21, 61)} | {i: 100 for i in range(101, 140)} | {7: 3}
    assert {r.node: r.component for r in found} == expected
    assert len(found) == len(expected)
