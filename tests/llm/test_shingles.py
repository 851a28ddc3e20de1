import pyarrow as pa

from orderlens.llm import shingles


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(shingles, "_CHUNK", 40)
    texts = ["one Two three", None, "", " \n", "two  one\tTWO", "x" * 100 + " three", "é one", "É thre e", "three"]
    rows = pa.array([t if t is None else t.encode() for t in ["cut off", *texts]], pa.binary()).slice(1)
    values = shingles.byte_values(shingles.WHITE_SPACE)
    found = []
    for hashes, counts in shingles.word_hashes(rows, values):
        ends = counts.cumsum()
        found += [hashes[e - n : e].tolist() for n, e in zip(counts, ends)]
    words = [[w.lower() if w.isascii() else w for w in (t or "").split()] for t in texts]
    assert [len(f) for f in found] == [len(w) for w in words]
    names = {}
    for own, hashes in zip(words, found):
        for word, h in zip(own, hashes):
            assert names.setdefault(word, h) == h
    assert len(set(names.values())) == len(names)


def test_shingles_stay_within_their_text():
    values = shingles.byte_values(shingles.PUNCTUATION)
    rows = pa.array([b"a b c d e f", b"a-b,c D e", b"a b", b"b a", b"", b"a b c d e f a b c d e"])
    one, two, three, four, none, repeated = shingles.shingles_of(rows, values)
    assert [len(s) for s in (one, two, three, four, none, repeated)] == [2, 1, 1, 1, 0, 7]
    assert two[0] in one and three[0] != four[0] and len(shingles.distinct(repeated)) == 6
