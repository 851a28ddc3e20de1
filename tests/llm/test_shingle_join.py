import random

from orderlens.llm import shingle_join


def brute_force(texts):
    """n_shingles and component of each text, by comparing every pair."""
    sets = []
    for text in texts:
        own = "".join(c.lower() if c.isascii() else c for c in text or "")
        for space in "\t\n\v\f\r":
            own = own.replace(space, " ")
        own = [w for w in own.split(" ") if w]
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.linked_documents(docs).collect()}


def test_equals_brute_force_on_variants_near_the_threshold(documents, words):
    """Copies with a few changed words each, short texts that share a passage, and odd rows."""
    rng, texts = random.Random(3), []
    for base in (words(120, 1), words(60, 2), words(12, 3)):
        for i in range(60):
            own = base.split()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = f"v{rng.randrange(40)}"
            texts.append(" ".join(own))
    passage = words(30, 4)
    texts += [f"{words(rng.randint(1, 12), s)} {passage}" for s in range(100, 140)]
    texts += [None, "", " \n", "One two", "one\ttwo ", "one two.", words(20_000, 5), "É a b c d e", "é a b c d e"]
    rng.shuffle(texts)
    assert found(documents(*texts)) == brute_force(texts)


def test_texts_with_equal_prefixes_are_told_apart(documents, words, monkeypatch):
    """Texts of one group are only linked if they are similar themselves."""
    monkeypatch.setattr(shingle_join, "_COMMON", 2)
    common = [words(100, s) for s in range(3)]
    texts = [f"{words(25, 9)} {c}" for c in common] + common * 3
    assert found(documents(*texts)) == brute_force(texts)


def test_repeated_and_missing_ids(spark, words):
    a, b = words(50, 1), words(50, 2)
    rows = [(4, a), (4, b), (2, b), (9, a), (None, a), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in shingle_join.linked_documents(docs).collect())
    assert got == [(0, 46, None), (2, 46, 2), (4, 46, 2), (4, 46, 2), (7, 0, 7), (9, 46, 2)]
    assert shingle_join.linked_documents(docs.limit(0)).count() == 0
