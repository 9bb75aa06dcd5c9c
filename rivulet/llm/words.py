"""Work done once per distinct word inside a task.

Text has few distinct words next to the number of its words.  A task keeps
what it works out for a word and looks it up for every later occurrence.
The memory is bounded: the tables start anew when they reach ``limit`` words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Word = str | bytes


class _Numbers(dict):
    """Words numbered in order of first sight; ``new`` lists those just met."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[Word] = []

    def __missing__(self, word: Word) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordTable:
    """A numpy row for each word, computed by ``rows_of(words)`` when first met."""

    def __init__(self, rows_of: Callable[[list[Word]], np.ndarray], limit: int = 150_000) -> None:
        self.rows_of, self.limit = rows_of, limit
        self.numbers, self.rows = _Numbers(), None

    def take(self, words: Sequence[Word]) -> np.ndarray:
        """The rows of ``words``, in their order (repeats included)."""
        if len(self.numbers) > self.limit:
            self.numbers, self.rows = _Numbers(), None
        numbers = self.numbers
        codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        if numbers.new or self.rows is None:
            fresh = self.rows_of(numbers.new)
            have = len(numbers) - len(numbers.new)
            if self.rows is None or len(self.rows) < len(numbers):
                grown = np.empty((max(1024, 2 * len(numbers)), *fresh.shape[1:]), fresh.dtype)
                if have:
                    grown[:have] = self.rows[:have]
                self.rows = grown
            self.rows[have:len(numbers)] = fresh
            numbers.new = []
        return self.rows[codes]


class PieceIds:
    """Token ids of texts, for tokenizers that encode the pieces of a text on their own.

    ``split`` cuts a text into pieces; ``encode`` turns pieces into all their
    ids, one after the other, and the number of ids of each.  Pieces met
    before are looked up, until there are more than ``limit``.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000) -> None:
        self.split, self.encode, self.limit = split, encode, limit
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.starts, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def of_texts(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        if len(self.numbers) > self.limit:
            self._forget()
        number, codes = self.numbers.__getitem__, []
        for text in texts:
            pieces = self.split(text) if text else []
            codes.append(np.fromiter(map(number, pieces), np.int64, len(pieces)))
        if self.numbers.new:
            ids, counts = self.encode(self.numbers.new)
            self.numbers.new = []
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
            self.counts = np.concatenate((self.counts, counts))
            self.ids = np.concatenate((self.ids, ids))
        return [self._gather(c) for c in codes]

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        n = self.counts[codes]
        shift = self.starts[codes] - (np.cumsum(n) - n)
        return self.ids[np.repeat(shift, n) + np.arange(n.sum())]


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker runs many tasks, and its allocators keep what earlier ones have freed.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds as Python objects.

    What the worker's earlier tasks have freed is given back first.
    """
    release_memory()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def in_groups(texts: Iterable[Word | None], size: int = 1 << 20) -> Iterable[list[Word | None]]:
    """Consecutive texts in lists of about ``size`` characters, to bound memory.

    A text is never cut; one longer than ``size`` gets a list of its own.
    """
    group, held = [], 0
    for text in texts:
        n = len(text) if text is not None else 0
        if group and held + n > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += n
    if group:
        yield group


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, whose lengths may be 0."""
    out = np.zeros((len(lengths), *values.shape[1:]), np.float64)
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        out[full] = np.add.reduceat(values, starts, axis=0)
    return out
