"""Counts of 64-bit hashes in a fixed number of slots."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import in_slices

SLOTS = 1 << 20  # 4 MB of counters, whatever the size of the table


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def slot_counts(texts: DataFrame, hashes_of: Callable[[], Callable[[list[str | None]], Iterable[np.ndarray]]]) -> np.ndarray:
    """How many hashes of the column ``text`` fall into each slot.

    ``hashes_of()`` is called once per task and returns the function that
    turns texts into arrays of hashes.  Tasks count on their own and their
    counters are added up in a tree, so that only a few reach any one place.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = hashes_of(), np.zeros(SLOTS, np.uint32)
        held, size = [], 0

        def put() -> None:
            np.add(total, np.bincount(slots(np.concatenate(held)), minlength=SLOTS).astype(np.uint32), out=total)

        for batch in in_slices(batches):
            for found in hashes(batch.column(0).to_pylist()):
                held.append(found)
                size += len(found)
                if size > SLOTS:
                    put()
                    held, size = [], 0
        if held:
            put()
        if total.any():
            yield pa.record_batch({"counts": pa.array([total.tobytes()], pa.binary())})

    def add(x: bytes, y: bytes) -> bytes:
        x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
        return np.where(x > ~y, np.uint32(0xFFFFFFFF), x + y).tobytes()

    counts = texts.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: bytes(r[0]))
    return np.frombuffer(counts.treeAggregate(bytes(4 * SLOTS), add, add, depth=3), np.uint32)
