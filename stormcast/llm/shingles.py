"""Word shingles of a text as 64-bit hashes, and MinHash signatures over them."""

from __future__ import annotations

import numpy as np
import xxhash

SIGNATURE_SIZE = 96
WORD_CACHE_ENTRIES = 1_000_000
_MULTIPLIERS = np.random.default_rng(20240229).integers(0, 2**32, SIGNATURE_SIZE, dtype=np.uint32)[:, None] | np.uint32(1)


class WordHashes(dict):
    """Hash of each word seen by this worker; emptied when full, so its memory is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, width: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles, A-Z lower-cased.

    Words are runs without ASCII white space. A text of fewer than ``width`` words has
    one shingle, its whole word sequence; a null text or one without words has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    span = min(width, len(hashes))
    rows = len(hashes) - span + 1
    mixed = np.full(rows, span, np.uint64)
    for i in range(span):
        mixed = (mixed ^ hashes[i : i + rows]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``SIGNATURE_SIZE`` 16-bit values; two sets agree on each with a probability near their Jaccard similarity."""
    folded = (shingles >> np.uint64(20)).astype(np.uint32)
    lowest = np.full(SIGNATURE_SIZE, 2**32 - 1, np.uint32)
    for i in range(0, len(folded), 1024):
        np.minimum(lowest, (folded[i : i + 1024] * _MULTIPLIERS).min(axis=1), out=lowest)
    return (lowest * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(">u2")
