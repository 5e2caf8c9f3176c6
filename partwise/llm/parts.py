"""Encode each distinct word of a corpus once.

Tokenizers that keep a blank with the word after it give a text the ids of its
parts in turn. A worker remembers the ids of the parts it has met, so an encoder
is asked only for new ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from partwise.llm.words import prefix_hash, span_hash

#: Distinct parts of which a worker remembers the ids; they take about 50 bytes each.
REMEMBERED = 1_000_000

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class PartEncoder:
    """Turns texts into ids with ``encode``, which takes parts as bytes and returns their ids in turn and the number for each.

    A part begins at a single blank before a visible character, and a single line
    break between visible ones is a part by itself. Where the tokenizer never joins
    them, a part also begins at any of ``signs`` after a letter.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], signs: bytes = b"") -> None:
        self._encode = encode
        self._sign = np.isin(np.arange(256), list(signs))
        self._forget()

    def _forget(self) -> None:
        # hashes of known parts in order, the number of each, and where its ids end
        self._keys, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 2, bool)
        # UTF-8 of U+00C0 to U+07FF begins with C3 to DF and has no white space; up to U+023F it has letters, and two signs
        seen = ((data > 32) & (data < 127)) | ((data >= 0xC3) & (data < 0xE0))
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xC9) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        alone = (data[:-2] > 32) & seen[2:]
        line = alone & (data[1:-1] == 10)
        cut[1 : len(data) - 1] = line | (alone & (data[1:-1] == 32))
        cut[2 : len(data)] |= line
        cut[1 : len(data)] |= self._sign[data[1:]] & letter[:-1]
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a buffer, and the places where each text's ids begin, with a last one for the end."""
        if len(self._keys) > REMEMBERED:
            self._forget()
        edges = self._cuts(data, offsets) if len(data) > 2 else np.unique(offsets)
        starts, ends = edges[:-1], edges[1:]
        distinct, first, which = np.unique(span_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, distinct)
        new = np.flatnonzero(np.r_[self._keys, np.uint64(0)][at] != distinct) if len(self._keys) else np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            found, counts = self._encode([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self._numbers = np.insert(self._numbers, at[new], np.arange(len(new)) + len(self._keys))
            self._keys = np.insert(self._keys, at[new], distinct[new])
            self._ids = np.concatenate([self._ids, found.astype(np.uint32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            at = np.searchsorted(self._keys, distinct)
        number = self._numbers[at][which.ravel()]
        begin, count = self._ends[number], self._ends[number + 1] - self._ends[number]
        total = np.r_[0, np.cumsum(count)]
        ids = self._ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]
