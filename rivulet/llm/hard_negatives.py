"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Anchors and candidates meet in cells: a block of anchors, held in memory, and
a share of all rows, streamed past it.  Scores of a tile are one product of
whole-number matrices, by Strassen's recursion, hence exact.  Each anchor
keeps only the best rows seen so far (a heap for its positives, later one for
each window of scores below a positive), and the heaps of different cells
merge into the anchor's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

LEAF = 16  # matrices with a side of this length are multiplied directly
TILE = (512, 1024)  # anchors and candidates in one product
ANCHORS = 1 << 13  # in a cell, about
CANDIDATES = 1 << 18
NONE = -(1 << 62)  # a free place in a heap; scores are larger
_FOUND = "anchor long, window int, id long, score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit whole numbers, by seven half-size products instead of eight."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    top, left = np.vsplit(a, 2), np.vsplit(b, 2)
    (a1, a2), (a3, a4) = (np.hsplit(x, 2) for x in top)
    (b1, b2), (b3, b4) = (np.hsplit(x, 2) for x in left)
    both = product(a1 + a4, b1 + b4)
    low, right = product(a3 + a4, b1), product(a1, b2 - b4)
    down, up = product(a4, b3 - b1), product(a1 + a2, b4)
    out = np.block([[both + down - up + product(a2 - a4, b3 + b4), right + up], [low + down, both - low + right + product(a3 - a1, b1 + b2)]])
    return out[:m, :n]


class Heaps:
    """The ``size`` best rows for each of ``n`` anchors: higher scores first, then smaller ids."""

    def __init__(self, n: int, size: int) -> None:
        self.size = size
        self.scores, self.ids = np.full((n, size), NONE, np.int64), np.zeros((n, size), np.int64)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rows ``ids`` with a line of ``scores`` for each anchor from ``first`` on; NONE marks rows that it can't take."""
        least, k = self.scores[first:first + len(scores), -1], self.size
        if len(ids) > k:
            least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
        anchor, row = np.nonzero(scores >= np.maximum(least, NONE + 1)[:, None])
        if len(anchor):
            changed = np.unique(anchor)
            score = np.concatenate((scores[anchor, row], self.scores[first + changed].ravel()))
            found = np.concatenate((ids[row], self.ids[first + changed].ravel()))
            anchor = np.concatenate((anchor, np.repeat(changed, k)))
            order = np.lexsort((found, -score, anchor))
            best = order[np.searchsorted(anchor[order], changed)[:, None] + np.arange(k)]
            self.scores[first + changed], self.ids[first + changed] = score[best], found[best]


def _whole(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x); short ones end in zeros."""
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(size.max(initial=0))
    if width * np.abs(values).max(initial=0) ** 2 >= -NONE:
        raise OverflowError("scores of these vectors do not fit into 64 bits; use a smaller scale")
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = values
    return out


class _Cell:
    """One block of anchors and the best rows found for it."""

    def __init__(self, keep: int, same_label: bool, low: int, high: int) -> None:
        self.keep, self.same_label, self.low, self.high = keep, same_label, low, high
        self.parts, self.heaps = [], None

    def add_anchors(self, *columns: np.ndarray) -> None:
        self.parts.append(columns)

    def _start(self) -> None:
        width = max(v.shape[1] for _, _, v, _ in self.parts)
        self.ids, self.labels = (np.concatenate([p[k] for p in self.parts]) for k in (0, 1))
        self.vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, _, v, _ in self.parts])
        near = [s for p in self.parts for s in p[3]]  # scores of the positives, or None
        self.limits = []
        for k in range(1 if self.same_label else max(map(len, near))):
            some = np.array([s[k] if s and k < len(s) else NONE for s in near], np.int64)
            known = some > NONE
            if self.same_label:
                self.limits.append((np.full(len(near), NONE + 1), np.full(len(near), -NONE)))
            else:  # no row is in a window from 1 to 0
                at = np.where(known, some, 0)
                self.limits.append((np.where(known, -(-self.low * at // 100), 1), np.where(known, self.high * at // 100, 0)))
        self.heaps = [Heaps(len(near), self.keep) for _ in self.limits]
        self.parts = []

    def add_candidates(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if self.heaps is None:
            if not self.parts:
                return
            self._start()
        width = min(vectors.shape[1], self.vectors.shape[1])  # the rest meets zeros
        for b in range(0, len(ids), TILE[1]):
            some, turned = slice(b, b + TILE[1]), np.ascontiguousarray(vectors[b:b + TILE[1], :width].T)
            for a in range(0, len(self.ids), TILE[0]):
                own = slice(a, a + TILE[0])
                scores = product(self.vectors[own, :width], turned)
                fit = (self.labels[own, None] == labels[None, some]) == self.same_label
                fit &= self.ids[own, None] != ids[None, some]
                for heaps, (low, high) in zip(self.heaps, self.limits, strict=True):
                    inside = fit & (scores >= low[own, None]) & (scores <= high[own, None])
                    heaps.offer(a, np.where(inside, scores, NONE), ids[some])

    def found(self) -> Iterator[pa.RecordBatch]:
        for window, heaps in enumerate(self.heaps or []):
            anchor, place = np.nonzero(heaps.scores > NONE)
            yield pa.record_batch([pa.array(self.ids[anchor]), pa.array(np.full(len(anchor), window, np.int32)), pa.array(heaps.ids[anchor, place]),
                                   pa.array(heaps.scores[anchor, place])], names=["anchor", "window", "id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, keep: int, scale: float, same_label: bool, low: int = 0, high: int = 0) -> DataFrame:
    """(anchor, window, id, score, rank): the best rows for each anchor, of its label or within windows of other labels."""
    blocks = 1 + anchors.count() // ANCHORS
    parts = max(4 * rows.sparkSession.sparkContext.defaultParallelism, rows.count() // CANDIDATES)
    place = F.xxhash64("id")

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    held = anchors.select("id", "label", "vector", "near", F.pmod(place, F.lit(blocks)).alias("block"), numbers(parts).alias("part"), F.lit(False).alias("candidate"))
    passing = rows.select("id", "label", "vector", F.lit(None).cast("array<long>").alias("near"), numbers(blocks).alias("block"), F.pmod(place, F.lit(parts)).alias("part"), F.lit(True).alias("candidate"))
    dealt = held.unionByName(passing).withColumn("cell", F.col("block") * parts + F.col("part"))
    dealt = dealt.repartition(blocks * parts, "cell").sortWithinPartitions("cell", "candidate")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, cell = None, _Cell(keep, same_label, low, high)
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "candidate")])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if key[0, start] != number:
                    yield from cell.found()
                    number, cell = key[0, start], _Cell(keep, same_label, low, high)
                some = batch.slice(start, end - start)
                columns = some.column("id").to_numpy(), some.column("label").to_numpy(), _whole(some.column("vector"), scale)
                if key[1, start]:
                    cell.add_candidates(*columns)
                else:
                    cell.add_anchors(*columns, some.column("near").to_pylist())
        yield from cell.found()

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return dealt.mapInArrow(visit, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` picks.

    A score is the inner product of two vectors of whole numbers, each
    floor(scale * x) of the given ones; ties go to the smaller id.  An
    anchor's positives are its best ``positives`` other rows of the same
    label.  For each, its negatives are the best ``negatives`` rows of other
    labels that score between ``low`` and ``high`` per cent of the positive.

    Rows with a null id, label or vector, or a component that is null or not finite,
    take no part.  A shorter vector counts as if it ended in zeros.  Anchors
    without positives, positives without negatives and empty tables give no
    rows.  Ids and labels are whole numbers.  Ids should be unique: each row
    of a repeated id can be found, and one of them is the anchor.  Scores that
    could exceed 64 bits raise an error.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")]
    anchors = rows.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = rows.select(*columns)

    near = stored(_search(rows, anchors.withColumn("near", F.lit(None).cast("array<long>")), positives, scale, same_label=True), "positives")
    ranked = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("near"))
    found = _search(rows, anchors.join(ranked, "id"), negatives, scale, same_label=False, low=low, high=high)
    near = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
