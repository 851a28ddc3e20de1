"""Token ids of whole texts.

The byte-level BPE vocabulary splits a text into stretches before it merges
bytes. A single space or line break followed by a visible character always begins
a new stretch, and so does a comma or full stop after a letter. Encoding each distinct
word with its leading gap once and joining the ids therefore gives exactly the ids of
the whole text, without merging the same words again and again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlens.llm.byte_model import bytes_of

VOCABULARY = "byte_bpe_50k.json"

# First bytes of visible characters. Those that white space beyond ASCII can begin with
# are left out; a text is then cut at fewer places, which changes no ids.
_VISIBLE = rb"!-~\xc3-\xe0\xe4-\xf4"
_IS_VISIBLE = np.array([bool(re.fullmatch(rb"[%b]" % _VISIBLE, bytes([b]))) for b in range(256)])
_IS_GAP = np.isin(np.arange(256), list(b" \n"))
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_IS_STOP = np.isin(np.arange(256), list(b",.;:!?"))
_ONE_WORD = re.compile(rb"[ \n][%b][^ \n]*" % _VISIBLE)
_WORDS_JOINED = 1000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_known`` bounds the memory of known words; when it is reached they are
    forgotten and encoded again on their next use.
    """

    def __init__(self, path: str, max_known: int = 500_000) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # white space before one of them is a stretch of its own
        self._gaps_kept = re.compile("|".join(rf"(?<=[ \n]){re.escape(t)}" for t in special or ["(?!)"]).encode())
        self._max = max_known
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._begins_with_gap = np.zeros(max(vocabulary.values()) + 1, bool)
        # the vocabulary writes a space as Ġ and a line break as Ċ
        self._begins_with_gap[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text, four bytes an id; none for null."""
        words, bounds = _words(texts.fill_null(""), self._gaps_kept)
        found = words.dictionary_encode()
        letters, ends = bytes_of(found.dictionary)
        letters, ends = letters.tobytes(), ends.tolist()
        distinct = [letters[a:b] for a, b in zip(ends, ends[1:])]
        if len(self._known) > self._max:
            self._known.clear()
        self._learn([w for w in distinct if w not in self._known])
        ids = pa.array([self._known[w] for w in distinct], pa.large_binary()).take(found.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bounds] if len(words) else bounds
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), data]
        ).to_pylist()

    def _learn(self, words: list[bytes]) -> None:
        single = [w for w in words if _ONE_WORD.fullmatch(w)]
        joined = [single[k : k + _WORDS_JOINED] for k in range(0, len(single), _WORDS_JOINED)]
        for group, ids in zip(joined, self._ids([b"".join(group) for group in joined])):
            # each of these words has one gap, and its first token begins with it
            starts = (4 * np.flatnonzero(self._begins_with_gap[ids])).tolist()
            stored = ids.tobytes()
            self._known.update(
                zip(group, [stored[a:b] for a, b in zip(starts, [*starts[1:], len(stored)])], strict=True)
            )
        others = [w for w in words if w not in self._known]
        self._known.update(zip(others, [ids.tobytes() for ids in self._ids(others)]))

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in encoded]


def _words(texts: pa.StringArray, gaps_kept: re.Pattern[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """All texts cut at places where a stretch of the vocabulary always begins.

    A text is not cut at the white space before a match of ``gaps_kept``. Also returns the bounds
    of each text in the list of words.
    """
    data, bounds = bytes_of(texts)
    begins = np.zeros(len(data), bool)
    begins[:-1] = _IS_GAP[data[:-1]] & _IS_VISIBLE[data[1:]]
    begins[1:] |= _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
    begins[[found.start() - 1 for found in gaps_kept.finditer(data)]] = False
    filled = np.diff(bounds) > 0
    begins[bounds[1:][filled] - 1] = False  # what follows belongs to another text
    begins[bounds[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words, np.searchsorted(starts, bounds)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this process for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
