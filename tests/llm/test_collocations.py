import random
import re
from collections import Counter, defaultdict

import numpy as np

from orderlens.llm import collocations


def brute_force(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -s))
    return sorted(result)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)] + ["New", "york", "É", "'s", "\x01", "tab\tbed"]
    rows = [("en", None), (None, ""), ("fr", " . \n, "), (None, "a b " * 3000)]
    for i in range(300):
        text = " ".join(rng.choices(words, [9 / (k + 1) for k in range(len(words))], k=rng.randint(1, 60)))
        text = text.replace("w3", "w3 in new YORK city today").replace("w5 ", rng.choice(["w5. ", "w5\n", "w5 ", "w5,w5 "]))
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, phrase long")
    got = sorted(map(tuple, collocations.phrases(docs, least=8).collect()))
    assert got == brute_force(rows, 8) and len(got) > 100
    best = sorted(map(tuple, collocations.phrases(docs, least=8, top=5).collect()))
    assert best == brute_force(rows, 8, 5)


def test_empty_table_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("en", "only a few words")], "lang string, text string")
    assert collocations.phrases(docs).count() == 0
    assert collocations.phrases(docs.limit(0)).count() == 0


def test_stored_rows_are_small_and_part_no_neighbours():
    rng = np.random.default_rng(3)
    positions = np.flatnonzero(rng.random(400_000) < 0.9)
    names = positions.astype(np.uint64)
    stored = collocations._stored(positions, names)
    sizes = stored.column(0).value_lengths().to_numpy()
    assert sizes.sum() == len(positions) and sizes.max() < 2 * collocations._STORED
    expected = np.concatenate(collocations._neighbours(positions, names)[1:])
    # the same rows again have the same positions, but are no neighbours of the first ones
    blocks = [collocations._neighbours(*block) for block in collocations._occurrences(iter([stored, stored]))]
    found = [np.concatenate([block[side] for block in blocks]) for side in (1, 2)]
    half = len(expected) // 2
    assert all((f == np.tile(e, 2)).all() for f, e in zip(found, (expected[:half], expected[half:])))


def test_a_word_is_spelled_in_one_text_however_many_hold_it(spark):
    rows = [(1, k, f"common words. in text {k}".encode()) for k in range(3000)]
    texts = spark.createDataFrame(rows, "lang_key long, text_key long, text binary").repartition(6)
    words = collocations._word_totals(texts.mapInArrow(collocations._count_words, collocations._LONGS), 100).where("first <> 0")
    spelled = collocations._spellings(texts, words)
    found = words.join(spelled, "phrase").select("word").collect()
    assert {bytes(r.word) for r in found} == {b"common", b"words", b"in", b"text"}
    assert spelled.count() < 10


def test_a_phrase_leaves_a_task_once_however_many_blocks_hold_it(spark):
    rows = [(1, k, b"some common words") for k in range(5 * collocations._ROWS)]
    texts = spark.createDataFrame(rows, "lang_key long, text_key long, text binary").coalesce(1)
    pairs = collocations._extended(texts, None, None).collect()
    assert [r.n for r in pairs] == [len(rows)] * 2
    words = texts.mapInArrow(collocations._count_words, collocations._LONGS).collect()
    assert sorted(r.n for r in words) == [len(rows)] * 3 + [3 * len(rows)]


def test_sums_are_whole_when_a_task_cannot_hold_all_counts(monkeypatch):
    monkeypatch.setattr(collocations, "_SUMMED", 50)
    monkeypatch.setattr(collocations, "_SENT", 7)
    rng = np.random.default_rng(5)
    blocks = [rng.integers(0, 90, 20).astype(np.uint64) for _ in range(40)]
    totals = Counter()
    for phrases, first, last, n in collocations._summed(collocations._counted(b, b + np.uint64(1), b) for b in blocks):
        assert len(n) <= 7 and (first == phrases + np.uint64(1)).all() and (last == phrases).all()
        totals.update(dict(zip(phrases.tolist(), n.tolist())))
    assert totals == Counter(np.concatenate(blocks).tolist())
    assert list(collocations._summed(iter([]))) == []


def test_rare_phrases_of_frequent_parts_are_not_counted_one_by_one(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    rows = [("en", " ".join(rng.choices(words, k=100))) for _ in range(400)] + [("en", "w1 w2 w3 w4")] * 25
    counted, totals = [], collocations._totals

    def spy(counts, least):
        counted.append(counts.count())
        return totals(counts, least)

    monkeypatch.setattr(collocations, "_totals", spy)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, collocations.phrases(docs, least=20).collect())) == brute_force(rows, 20)
    # nearly all pairs are frequent, but only two of about 20,000 phrases of three words
    assert counted[0] > 900 and 2 <= counted[1] < 100 and 1 <= counted[2] < 100


def test_a_full_counter_stands_for_any_number(spark):
    rows = [("en", "a b c d")] * 1200
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = sorted(map(tuple, collocations.phrases(docs, least=1000).collect()))
    assert found == brute_force(rows, 1000) and [r[2] for r in found] == ["a b c d"]
