"""Words and hashed five-word shingles of UTF-8 texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

# ASCII letters in lower case and digits stay, every other ASCII character separates words.
_PLAIN = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a text without case and ASCII punctuation; none for null."""
    return text.translate(_PLAIN).split() if text else []


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered until ``limit`` words are known."""

    def __init__(self, limit: int = 500_000) -> None:
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """A hash for every run of five words; fewer words make one shingle, no words none."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(n, SHINGLE_WORDS)
    total = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        total = total * _GOLDEN + word_hashes[k : n - size + 1 + k]
    return mix(total)


# Bytes hashed together; arrays of eight times the size are made of them.
_CHUNK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_values(separators: bytes) -> np.ndarray:
    """A 64-bit value of each byte for :func:`word_hashes`: A to Z count as a to z, and separators as nothing."""
    values = mix(np.arange(256, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    both = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers, out=powers))
    return both[0], both[1]


def word_hashes(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of binary ``texts``, in chunks of whole texts: the hashes, and the number of words of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _CHUNK, "right")) - 1)
        found = values[data[ends[at] : ends[to]]]
        text_begins = ends[at:to] - ends[at]
        in_word = found != 0
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        inside = text_begins[text_begins < len(found)]
        begins[inside] = in_word[inside]
        begins = np.flatnonzero(begins)
        powers, inverse = _powers(max(_CHUNK, 1 << (len(found) - 1).bit_length() if len(found) else 0))
        found *= powers[: len(found)]
        hashes = mix(np.add.reduceat(found, begins) * inverse[begins]) if len(begins) else found[:0]
        yield hashes, np.diff(np.searchsorted(begins, np.append(text_begins, len(found))))
        at = to


def shingles_of(texts: pa.Array, values: np.ndarray) -> Iterator[np.ndarray]:
    """The shingles of each of the binary ``texts`` in ascending order, repeated ones included; ``values`` as in :func:`byte_values`."""
    for hashes, counts in word_hashes(texts, values):
        runs = shingle_hashes(hashes) if len(hashes) >= SHINGLE_WORDS else hashes[:0]
        begins = np.cumsum(counts) - counts
        for begin, n in zip(begins.tolist(), counts.tolist()):
            if n >= SHINGLE_WORDS:
                yield np.sort(runs[begin : begin + n - SHINGLE_WORDS + 1])
            else:
                yield shingle_hashes(hashes[begin : begin + n])


def distinct(ordered: np.ndarray) -> np.ndarray:
    """An ascending array without repeats."""
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered
