"""Word shingles of texts as sets of 64-bit hashes.

Letters A-Z are lower-cased and words are runs of characters other than ASCII
white space.  A text with fewer words than a shingle has is one shingle; a
text without words (or null) has none.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

from .words import WordTable, in_groups


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the final mixing step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.words = WordTable(lambda words: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        # a different odd factor for each place, so that the order of words counts
        self.factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)

    def sets(self, texts: Iterable[str | None]) -> Iterable[np.ndarray]:
        for group in in_groups(texts):
            split = [t.encode("utf-8", "surrogatepass").lower().split() if t else [] for t in group]
            ends = np.cumsum([len(w) for w in split])
            h = self.words.take([w for words in split for w in words])
            rolled = self._hash(h, self.width) if len(h) >= self.width else h
            for words, end in zip(split, ends.tolist(), strict=True):
                n = len(words)
                if n >= self.width:
                    s = np.sort(rolled[end - n:end - self.width + 1])
                    yield s[np.concatenate(([True], s[1:] != s[:-1]))]
                else:
                    yield self._hash(h[end - n:end], n) if n else np.empty(0, np.uint64)

    def _hash(self, h: np.ndarray, width: int) -> np.ndarray:
        n = len(h) - width + 1
        out = np.full(n, np.uint64(width))
        for k in range(width):
            out += h[k:k + n] * self.factors[k]
        return mix(out)
