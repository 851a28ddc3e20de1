"""Encoding, packing and the token store against the tokenizer itself."""

import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm import perfect_hash
from orderlens.llm.packing import OpenSequences, pack, with_checksums
from orderlens.llm.token_store import read_store, write_store
from orderlens.llm.tokens import TextEncoder, vocabulary_path
from orderlens.paths import fresh_output_dir

ODD_TEXTS = [
    None, "", " ", "\n\n", "a  b\n\n c\t d", "it's we'll 'S", "<|endoftext|> x", "a  <|endoftext|>\n\n<|endoftext|>b <|endoftext|>, c", "x\r\ny \u00a0 z", "é ü\u0301 😀 中文 字",
    "12 345a b67", "end ", " start", "a\n b\n\nc", "...!? --", "\x00\x01 \x0b\x0c", "word" * 5000, "\u2028a \u3000b",
    "a\t \tb", " \tc d", "x \u00a0 \u00a0y", "a  ", "b\n\n", "\nc\t\nd", "e \u2003f\n\u0085g", " 's 'll\n're", "\x1c \x1fh\x7f i",
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


def test_ids_equal_the_tokenizer(reference, words):
    texts = [*ODD_TEXTS, words(3000, 2)]
    encoder = TextEncoder(vocabulary_path(), max_known=50)
    for _ in range(2):
        assert [array("I", ids).tolist() for ids in encoder.encode(pa.array(texts))] == [reference(t) for t in texts]


def test_packing_places_every_piece_once(spark, documents, words, reference):
    texts = [*ODD_TEXTS, *(words(n, n) for n in range(1, 900, 30)), words(9000, 1)]
    rows = with_checksums(pack(documents(*texts).coalesce(2), vocabulary_path())).collect()
    places = {}
    for doc_id, text in enumerate(texts):
        ids = reference(text) + [2]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == crc(ids[r.start : r.start + r.length]) for r in own)
        for r in own:
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = sum(n for parts in places.values() for _, n in parts)
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 1024
    assert len(places) <= -(-total // 1024) + 4
    assert pack(documents("x").limit(0), vocabulary_path()).count() == 0


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(10, 2)
    assert sequences.place(7) == (0, 0)
    assert sequences.place(5) == (1, 0)
    assert sequences.place(6) == (2, 0)  # closes sequence 0, which has only 3 places left
    assert sequences.place(3) == (2, 6)  # the best fit of 5 and 4 free places
    assert sequences.place(5) == (1, 5)


def test_store_round_trip(spark, documents, words, reference):
    texts = [*ODD_TEXTS, words(400, 3)]
    docs = documents(*texts)
    path = fresh_output_dir(spark, "test-store")
    write_store(docs, path, vocabulary_path())
    start = 0
    rows = {r.doc_id: r for r in read_store(spark, path).collect()}
    for doc_id, text in enumerate(texts):
        ids = reference(text) + [0]
        assert rows[doc_id].start == start
        assert array("I", bytes(rows[doc_id].ids)).tolist() == ids
        start += len(ids)
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "doc_id long, text string")
    for name, table in (("repeated", repeated), ("empty", docs.limit(0))):
        path = fresh_output_dir(spark, f"test-{name}")
        write_store(table, path, vocabulary_path())
        assert read_store(spark, path).count() == table.count()


def test_perfect_hash_is_minimal():
    keys = perfect_hash.mix(np.arange(5000, dtype=np.uint64))
    pilots, places = perfect_hash.build(keys)
    assert sorted(places) == list(range(5000))
    assert (perfect_hash.lookup(keys, pilots, 5000) == places).all()
