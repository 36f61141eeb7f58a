"""Fast batch encoding for tokenizers that treat white-space separated words on their own.

Corpus text repeats its words, so each worker encodes a word once and copies
its ids wherever the word occurs again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from agrocube.llm.hashing import span_hashes, text_bytes, word_spans

# Stands between the words that are encoded together; words that hold it are encoded alone.
_MARK = "\x01"


class IdCache:
    """Token ids of units of text by the units' hashes; starts afresh beyond ``max_units``."""

    def __init__(self, max_units: int = 2_000_000):
        self.max_units = max_units
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, encoded: list[np.ndarray]) -> None:
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *encoded]).astype(np.uint32)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])[order]

    def ids_of(self, hashes: np.ndarray, encode: Callable[[np.ndarray], list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after another, and the len + 1 offsets of the units.

        ``encode`` gets the places of units not seen before and returns the ids of each.
        """
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.max_units:
            self.clear()
        at = np.searchsorted(self.known, unique)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != unique[~new]
        if new.any():
            self._learn(unique[new], encode(first[new]))
            at = np.searchsorted(self.known, unique)
        sizes, starts = self.sizes[at][inverse], self.starts[at][inverse]
        stops = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(starts - (stops - sizes), sizes)]
        return ids, np.concatenate([[0], stops])


class WordTokenizer:
    """Token ids of whole texts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.cache = IdCache()

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        alone = lambda word: np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
        if len(self.mark) != 1:
            return [alone(w) for w in words]
        together = [w for w in words if _MARK not in w]
        groups = [f" {_MARK} ".join(together[i:i + 500]) for i in range(0, len(together), 500)]
        found: list[np.ndarray] = []
        for encoding in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(encoding.ids + self.mark, np.uint32)
            ends = np.flatnonzero(ids == self.mark[0])
            found += [ids[a:b] for a, b in zip(np.concatenate([[0], ends[:-1] + 1]), ends)]
        rest = iter(found)
        return found if len(together) == len(words) else [alone(w) if _MARK in w else next(rest) for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and the len + 1 offsets of the rows."""
        raw, starts, ends = word_spans(texts)
        # Words are told apart by case: a tokenizer may give each form its own ids.
        hashes, bounds = span_hashes(raw, starts, ends), np.searchsorted(starts, text_bytes(texts)[1])

        def new_words(places: np.ndarray) -> list[np.ndarray]:
            data = raw.tobytes()
            return self._encode_words([data[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist())])

        ids, offsets = self.cache.ids_of(hashes, new_words)
        return ids, offsets[bounds]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
