import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import byte_model
from orderlens.llm.byte_model import END, ORDER, START, probabilities, units_of
from orderlens.llm.lm_scoring import score


def plain_model(texts):
    """Next-byte probabilities by counting, without arrays: contexts of each length with what followed."""
    seen = defaultdict(Counter)
    for text in texts:
        padded = bytes([START] * ORDER) + text + bytes([END])
        for i in range(ORDER, len(padded)):
            for k in range(ORDER + 1):
                seen[padded[i - k : i]][padded[i]] += 1

    @cache
    def p(context, byte):
        followers = seen.get(context)
        below = partial(p, context[1:]) if context else lambda _: 1 / 256
        if not followers:
            return below(byte)
        total = followers.total() + len(followers)
        if byte in followers:
            return followers[byte] / total
        return len(followers) / total / (1 - sum(map(below, followers))) * below(byte)

    def score(text):
        padded = bytes([START] * ORDER) + text + bytes([END])
        return sum(math.log10(p(padded[i - ORDER : i], padded[i])) for i in range(ORDER, len(padded)))

    return p, score


def test_units_give_the_text_back():
    texts = [b"", b" ", b"a", b"two words\n", b"\t\ttabs  and\r\nlines"]
    units, counts = units_of(pa.array([t + b"\xff" for t in texts]))
    parts = iter(units.to_pylist())
    assert [b"".join(next(parts) for _ in range(n)) for n in counts] == [t + b"\xff" for t in texts]


def test_next_byte_probabilities_sum_to_one():
    p, _ = plain_model([b"the then thee that tea to a at ate " * 3])
    for context in (b"the t", b" thet", b"zzzzz", b"at at"):
        grams = {int.from_bytes(context + bytes([b])): 0 for b in range(256)}
        assert sum(p(context, b) for b in range(256)) == pytest.approx(1)
        assert probabilities(np.array(list(grams), np.uint64), np.zeros(256)).sum() == pytest.approx(1)


def test_probability_by_hand():
    # seen after "a": b twice and c once, so two distinct; method C gives 2/5, 1/5 and 2/5 for the rest
    grams = np.array([int.from_bytes(b"a" + x) for x in (b"b", b"c", b"d")], np.uint64)
    p = probabilities(grams, np.array([2, 1, 0]), order=1)
    # without contexts, too, b and c leave 2/5, of which 254 bytes have equal shares
    assert p == pytest.approx([2 / 5, 1 / 5, 2 / 5 / 254])


def test_scores_equal_a_plain_model(documents, words, monkeypatch):
    """Also with texts over several slices, blocks and groups of grams."""
    monkeypatch.setattr(byte_model, "SLICE", 7)
    texts = [words(30, s % 25, "abcé") for s in range(60)] + [None, "", "a", words(500, 3, "abd")]
    learned = [(t or "").encode() for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10]
    _, plain = plain_model(learned)
    rows = score(documents(*texts).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.score == pytest.approx(plain((texts[row.doc_id] or "").encode()))


def test_order_of_words_counts(documents, words):
    text = words(100, 1)
    docs = [text] * 20 + [" ".join(reversed(text.split()))]
    rows = {r.doc_id: r.score for r in score(documents(*docs)).collect()}
    assert rows[0] == rows[1] != pytest.approx(rows[20])


@pytest.mark.parametrize("most_items", [50, 1 << 19])
def test_word_scores_equal_brute_force(spark, documents, words, most_items):
    texts = [words(60, s % 20, "abc") for s in range(60)] + [None, "", " ", "New  WORDS\x0b\ttoo É", words(20_000, 5)]
    docs = documents(*texts)

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(t for text, out in zip(texts, held) if not out for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    rows = score(docs, most_items).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text, out in zip(rows, texts, held):
        own = tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (out, len(own), n)
        assert row.n_known == sum(t in counts for t in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))
        assert row.score < 0


def test_learned_text_is_more_probable_than_noise(documents, words):
    texts = [words(200, s, "etaoin") for s in range(60)]
    noise = max(i for i in range(60) if zlib.crc32(str(i).encode()) % 10 == 0)
    texts[noise] = words(200, 99, "zqxjkv")
    held_out = {r.doc_id: r.score for r in score(documents(*texts)).collect() if r.held_out}
    assert len(held_out) > 3
    assert all(s > held_out[noise] for i, s in held_out.items() if i != noise)


def test_empty_table(documents):
    assert score(documents("x").limit(0)).count() == 0
