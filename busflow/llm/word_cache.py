"""Token ids of whole texts, with each distinct word encoded once.

Many tokenizers never join two words: a text's ids are then the ids of its words, one
after the other.  Encoding the distinct words of a batch and copying their ids gives the
same result as encoding every text, for a fraction of the work.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from busflow.llm.words import by_bytes, hash_spans

MAX_CACHED_WORDS = 500_000
ENCODED_AT_ONCE = 20_000
_EMPTY = np.empty(0, np.uint32)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    total = np.cumsum(lengths)
    if not len(total):
        return values[:0]
    return values[np.repeat(starts - total + lengths, lengths) + np.arange(total[-1])]


class WordIds:
    """Ids by word, kept from batch to batch up to ``MAX_CACHED_WORDS`` words.

    ``encode`` turns a list of words into their lists of ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = _EMPTY

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words, given with their sorted keys, a bounded number at a time."""
        sizes, found = [], [self.ids]
        for first in range(0, len(words), ENCODED_AT_ONCE):
            ids = self.encode(words[first:first + ENCODED_AT_ONCE])
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
        lengths = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate(found)

    def of_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each word)."""
        if not len(starts):
            return _EMPTY, np.empty(0, np.int64)
        keys, first, which = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            new = self.keys[at] != keys
        else:
            new = np.ones(len(keys), bool)
        if new.any():
            if len(self.keys) + new.sum() > MAX_CACHED_WORDS:
                self._forget()
                new[:] = True
            raw = data.tobytes()
            self._learn(keys[new], [raw[starts[i]:ends[i]].decode() for i in first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        lengths = self.lengths[at]
        return gather(self.ids, self.starts[at], lengths), lengths


def encode_texts(texts: pa.Array, words: WordIds, spans: Callable) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, offsets of each text's ids) for consecutive parts of ``texts``.

    ``spans`` finds the words of a part: it returns its bytes, the words' first and last
    bytes, and the offsets of each text's words.
    """
    out = []
    for part in by_bytes(texts):
        data, starts, ends, bounds = spans(part)
        ids, lengths = words.of_spans(data, starts, ends)
        out.append((ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]))
    return out
