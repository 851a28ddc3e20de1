"""Prediction by partial matching over the bytes of whole texts.

Each byte is predicted from the ``ORDER`` bytes before it, across words and lines; the
start of a text fills up what is missing. A context that has not seen the byte escapes to the
next shorter one, with the probability that method C gives to something new, and leaves out
the symbols that it has itself (symbol exclusion). A context with its next byte is a gram, held as
one number with the next byte last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

ORDER = 5
START, END = 0xFE, 0xFF  # neither occurs in UTF-8
SLICE = 1 << 21  # bytes worked on at a time

_ENDS_UNIT = np.zeros(256, bool)
_ENDS_UNIT[[0x20, *range(0x09, 0x0E), END]] = True


def bytes_of(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values together, and the bounds of each value."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    if not len(values) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def units_of(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The units of all texts, and the number of units of each; each text ends with the byte ``END``.

    A unit is a word with the white-space byte after it, a lone white-space byte, or the end of
    the text, with or without a word before it.
    """
    data, bounds = bytes_of(texts)
    ends = np.flatnonzero(_ENDS_UNIT[data]) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    units = pa.BinaryArray.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return units, np.diff(np.searchsorted(ends, bounds, "right"))


def grams_of(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The gram of every byte of some texts, in slices with the place of each slice's first byte."""
    padded = np.concatenate([np.full(ORDER, START, np.uint8), data])
    starts, ends = bounds[:-1], bounds[1:]
    for low in range(0, len(data), SLICE):
        high = min(low + SLICE, len(data))
        grams = np.zeros(high - low, np.uint64)
        for k in range(ORDER + 1):
            grams <<= np.uint64(8)
            grams |= padded[low + k : high + k]
        for k in range(ORDER):
            # the byte at place k of a text has k bytes before it
            at = starts + k
            at = at[(at >= low) & (at < np.minimum(ends, high))] - low
            own = np.uint64((1 << 8 * (k + 1)) - 1)
            start = np.uint64(int.from_bytes([START] * (ORDER - k)) << 8 * (k + 1))
            grams[at] = grams[at] & own | start
        yield low, grams


def sums(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, and how often each occurs, or the sum of its counts."""
    if counts is None:
        return np.unique(grams, return_counts=True)
    distinct, which = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def probabilities(
    grams: np.ndarray,
    counts: np.ndarray,
    order: int = ORDER,
    known_order: int = -1,
    known: Callable[[np.ndarray], np.ndarray] = lambda grams: np.full(len(grams), 1 / 256),
) -> np.ndarray:
    """The probability of each gram's last byte after the ``order`` bytes before it.

    ``grams`` are distinct and complete for each of their contexts; those only to be
    predicted have count 0. ``known`` gives the probabilities of grams of ``known_order``.
    """
    if order == known_order:
        return known(grams)
    shorter, back = np.unique(grams & np.uint64((1 << 8 * order) - 1), return_inverse=True)
    shorter_counts = np.bincount(back, counts, len(shorter))
    below = probabilities(shorter, shorter_counts, order - 1, known_order, known)[back]
    contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
    seen = counts > 0
    total = np.bincount(which, counts, len(contexts))
    distinct = np.bincount(which, seen, len(contexts))
    excluded = np.bincount(which, below * seen, len(contexts))
    is_known = total > 0
    escape = np.where(is_known, distinct / np.where(is_known, (total + distinct) * (1 - excluded), 1), 1.0)
    return np.where(seen, counts / np.maximum(total + distinct, 1)[which], escape[which] * below)


class GramTable:
    """Values of distinct grams, found by a hash of the gram."""

    def __init__(self, grams: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(grams)
        self._grams, self._values = grams[order], values[order]
        self._shift = np.uint64(64 - max(len(grams), 2).bit_length() - 1)
        self._slots = np.zeros(1 << (64 - int(self._shift)), np.int32)
        self._slots[self._hash(self._grams)] = np.arange(len(grams))

    def _hash(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self._shift

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        """The value of each gram; all of them must be in the table."""
        place = self._slots[self._hash(grams)]
        other = np.flatnonzero(self._grams[place] != grams)  # another gram holds the slot
        place[other] = np.searchsorted(self._grams, grams[other])
        return self._values[place]


def text_scores(texts: pa.BinaryArray, log_p: GramTable) -> np.ndarray:
    """The sum of ``log_p`` over the grams of each text; each text ends with the byte ``END``."""
    data, bounds = bytes_of(texts)
    result = np.zeros(len(texts))
    for low, grams in grams_of(data, bounds):
        first = np.searchsorted(bounds, low, "right") - 1
        last = np.searchsorted(bounds, low + len(grams), "left")
        starts = np.maximum(bounds[first:last], low) - low
        result[first:last] += np.add.reduceat(log_p[grams], starts)
    return result
