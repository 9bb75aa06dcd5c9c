"""Passages that repeat across texts, found to the byte.

A byte is a repeat if a string of ``LENGTH`` bytes over it also starts in a
text with a smaller id.  To compare all such strings of all texts without
sending each one over the network:

* Each string is named by the smallest hash among its inner strings of
  ``CORE`` bytes.  Neighbouring strings mostly share that name and form a run,
  so a text is sent as one small record for every sixteen bytes or so.
* Equal runs meet in one task: all but those of the first text are repeats.
* Runs with equal names but different bytes may still share some strings, as
  at the edges of a copied passage.  They meet by name, and a suffix array over
  their bytes puts equal strings next to each other.

Every task first settles what repeats within its own rows, and sends each run
once; a passage that a third of all texts hold is thus sent once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix
from .suffix_order import suffix_order, suffix_orders
from .tables import stored
from .words import in_slices

LENGTH = 50
CORE = 20
PARTS = 1024  # by hash; Spark deals them out to its shuffle partitions
BLOCK = 1 << 21  # records that a task settles at once
ORDERED = 1 << 17  # bytes that go into one suffix array, about
TOGETHER = 4  # as many times more bytes are put in order at once
SHORT = 1500  # bytes of a group that is put in order side by side with others
SPREAD = 1000  # runs of one name that are ordered together
_BASE = 0x9E3779B97F4A7C15 | 1
_RECORD = np.dtype([("name", "<u8"), ("run", "<u8"), ("id", "<i8"), ("at", "<i4")])


class Rolling:
    """Hashes of all strings of one length in a text, in time linear in the text."""

    def __init__(self) -> None:
        self.bytes = mix(np.arange(1, 257, dtype=np.uint64))
        self.power = self.inverse = np.ones(1, np.uint64)

    def load(self, data: bytes) -> None:
        while len(self.power) < len(data) + 1:
            step = np.uint64(pow(_BASE, len(self.power), 1 << 64))
            back = np.uint64(pow(_BASE, -len(self.power), 1 << 64))
            self.power = np.concatenate((self.power, self.power * step))
            self.inverse = np.concatenate((self.inverse, self.inverse * back))
        terms = self.bytes[np.frombuffer(data, np.uint8)] * self.power[:len(data)]
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        n = len(self.total) - length
        return mix((self.total[length:] - self.total[:n]) * self.inverse[:n])

    def runs(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names of the runs, and the first and last string (by start) of each."""
        n = len(data) - LENGTH + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.load(data)
        least, width, want = self.all_of(CORE), 1, LENGTH - CORE + 1
        while width < want:
            step = min(width, want - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        return least[first], first, np.append(first[1:], n) - 1


def _records(name: np.ndarray, run: np.ndarray, doc: int, at: np.ndarray) -> np.ndarray:
    out = np.empty(len(name), _RECORD)
    out["name"], out["run"], out["id"], out["at"] = name, run, doc, at
    return out


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records whose run is also in a text with a smaller id, and the others."""
    records = records[np.lexsort((records["id"], records["run"]))]
    starts = np.concatenate(([True], records["run"][1:] != records["run"][:-1]))
    first = records["id"][np.flatnonzero(starts)[np.cumsum(starts) - 1]]
    return records[records["id"] > first], records[records["id"] == first]


def _sent(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Settle records block by block; send repeats as they are and the others packed by part."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        repeats, others = _settle(np.concatenate(held))
        part = (others["name"] % np.uint64(PARTS)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        others, part = others[order], part[order]
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        packed = [b"".join(x[c].tobytes() for c in _RECORD.names) for x in np.split(others, cuts[1:])]
        done = [x.tobytes() for x in np.array_split(repeats, max(1, len(repeats) // 50_000))]
        yield pa.record_batch([pa.array([*part[cuts].tolist(), *range(len(done))], pa.int32()),
                               pa.array([*packed, *[None] * len(done)], pa.binary()), pa.array([*[None] * len(packed), *done], pa.binary())],
                              names=["part", "records", "repeats"])

    for block in blocks:
        held.append(block)
        size += len(block)
        if size >= BLOCK:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def _unpacked(data: bytes) -> np.ndarray:
    n, out, at = len(data) // _RECORD.itemsize, None, 0
    out = np.empty(n, _RECORD)
    for c in _RECORD.names:
        size = _RECORD[c].itemsize * n
        out[c] = np.frombuffer(data[at:at + size], _RECORD[c])
        at += size
    return out


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, at, spread) for records whose run is a repeat (spread 0) or may share strings with another text.

    ``spread`` is the number of groups that the runs of that name are dealt to.
    """
    held = []

    def answer(records: np.ndarray, spread: np.ndarray | int = 0) -> pa.RecordBatch:
        return pa.record_batch([pa.array(records["id"]), pa.array(records["at"]), pa.array(np.full(len(records), spread, np.int32))], names=["id", "at", "spread"])

    for batch in batches:
        for records, repeats in zip(batch.column("records"), batch.column("repeats"), strict=True):
            if records.is_valid:
                held.append(_unpacked(records.as_py()))
            elif repeats.is_valid:
                yield answer(np.frombuffer(repeats.as_py(), _RECORD))
    if held:
        repeats, others = _settle(np.concatenate(held))
        yield answer(repeats)
        others = others[np.argsort(others["name"], kind="stable")]
        starts = np.flatnonzero(np.concatenate(([True], others["name"][1:] != others["name"][:-1])))
        if len(others):
            mixed = np.minimum.reduceat(others["id"], starts) < np.maximum.reduceat(others["id"], starts)
            count = np.diff(np.append(starts, len(others)))
            yield answer(others[np.repeat(mixed, count)], np.repeat(1 + count // SPREAD, count)[np.repeat(mixed, count)])


def _pieces(data: bytes, doc: int, name: np.ndarray, first: np.ndarray, last: np.ndarray, spread: np.ndarray) -> Iterator[tuple]:
    """(group, open, id, at, bytes) of the given runs; ``open`` tells that the name has several groups.

    A run of very many strings, as in a text that repeats one letter, comes in several pieces.
    """
    for key, a, b, groups in zip(name.tolist(), first.tolist(), last.tolist(), spread.tolist(), strict=True):
        for at in range(a, b + 1, ORDERED):
            group = (key + (doc * 0x9E3779B1 + at // ORDERED) % groups) % (1 << 64) if groups > 1 else key
            yield group - (1 << 63), groups > 1, doc, at, data[at:min(at + ORDERED - 1, b) + LENGTH]


def _order_of_groups(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The suffix order of each group of pieces, one after the other; groups begin at ``starts``."""
    size = np.diff(np.append(starts, len(data)))
    short = size <= SHORT
    orders = [starts[k] + np.array(suffix_order(data[starts[k]:starts[k] + size[k]])) for k in np.flatnonzero(~short)]
    if short.any():
        places = np.flatnonzero(np.repeat(short, size))
        orders.append(places[suffix_orders(np.frombuffer(data, np.uint8)[places], size[short])])
    return np.concatenate(orders)


def _shared_strings(held: list[tuple]) -> pa.RecordBatch:
    """(id, at, string) for strings that a smaller id has too; with ``string`` for the first ones of open names."""
    group, is_open, ids, at, pieces = zip(*held, strict=True)
    data = b"\xff".join(pieces) + b"\xff"  # no UTF-8 text holds this byte
    size = np.array([len(p) for p in pieces])
    begin = np.cumsum(size + 1) - size - 1
    order = _order_of_groups(data, begin[np.flatnonzero(np.append(True, np.diff(group) != 0))])
    piece = np.searchsorted(begin, order, side="right") - 1
    whole = order + LENGTH <= (begin + size)[piece]
    order, piece = order[whole], piece[whole]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), ORDERED):
        some = strings[order[i - 1:i + ORDERED]]
        new[i:i + ORDERED] = (some[1:] != some[:-1]).any(axis=1)
    doc = np.array(ids)[piece]
    least = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    asks = np.array(is_open)[piece] & (doc == least)
    answer = np.flatnonzero((doc > least) | asks)
    named = [data[o:o + LENGTH] if ask else None for o, ask in zip(order[answer].tolist(), asks[answer].tolist(), strict=True)]
    place = np.array(at)[piece] + order - begin[piece]
    return pa.record_batch([pa.array(doc[answer], pa.int64()), pa.array(place[answer], pa.int32()), pa.array(named, pa.binary())], names=["id", "at", "string"])


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings shared within each group of pieces, which has a suffix array of its own.

    A group that outgrows one is settled in parts, which then count as open.
    """
    held, size, own, cut = [], 0, 0, set()

    def settle() -> pa.RecordBatch:
        return _shared_strings([(group, is_open or group in cut, *rest) for group, is_open, *rest in held])

    for batch in in_slices(batches):
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            goes_on = held and row[0] == held[-1][0]
            own = own if goes_on else 0
            if own >= 2 * ORDERED if goes_on else size >= TOGETHER * ORDERED:
                if goes_on:
                    cut.add(row[0])
                yield settle()
                held, size, own, cut = [], 0, 0, cut & {row[0]}
            held.append(row)
            size += len(row[4])
            own += len(row[4])
    if held:
        yield settle()


def _text_bytes(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_py().encode("utf-8", "surrogatepass") if text.is_valid else b""


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept): each text without what it repeats of texts with smaller ids.

    Texts count as UTF-8 bytes.  ``spans`` lists the removed stretches (start
    and end, in bytes) and ``kept`` holds the remaining bytes.  Repeats are
    judged on the texts as they come, not on what is left of them, and never
    within one text.  Texts under 50 bytes, empty and null ones lose nothing.
    Ids are whole numbers, unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[np.ndarray]:
            rolling = Rolling()
            for batch in in_slices(batches):
                for doc, data in zip(batch.column("id").to_pylist(), _text_bytes(batch.column("text")), strict=True):
                    name, first, last = rolling.runs(data)
                    if len(name):
                        yield _records(name, rolling.between(first, last + LENGTH) + (last - first).astype(np.uint64), doc, np.arange(len(name)))

        yield from _sent(blocks())

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in in_slices(batches, 100):
            rows = []
            for doc, data, mixed in zip(batch.column("id").to_pylist(), _text_bytes(batch.column("text")), batch.column("mixed"), strict=True):
                at, spread = (mixed.values.field(k).to_numpy() for k in (0, 1))
                rows += _pieces(data, doc, *[x[at] for x in rolling.runs(data)], spread)
            types = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["group", "open", "id", "at", "piece"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in in_slices(batches):
            size, spans, kept = [], [], []
            for data, runs, strings in zip(_text_bytes(batch.column("text")), batch.column("runs"), batch.column("strings"), strict=True):
                edge = np.zeros(len(data) + 1, np.int64)
                at = [strings.values.to_numpy()] if strings.is_valid else []
                if runs.is_valid:
                    _, first, last = rolling.runs(data)
                    at.append(_starts(first, last, runs.values.to_numpy()))
                for x in at:
                    np.add.at(edge, x, 1)
                    np.add.at(edge, x + LENGTH, -1)
                gone = np.cumsum(edge) > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone)))).reshape(-1, 2)
                size.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in turns.tolist()])
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes() if len(turns) else data)
            yield pa.record_batch([batch.column("id"), pa.array(size, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    sent = texts.mapInArrow(name_runs, "part int, records binary, repeats binary")
    runs = stored(sent.repartition("part").mapInArrow(_met, "id long, at int, spread int"), "repeated-runs")
    per_text = runs.groupBy("id").agg(F.collect_list(F.when(F.col("spread") == 0, F.col("at"))).alias("runs"),
                                      F.collect_list(F.when(F.col("spread") > 0, F.struct("at", "spread"))).alias("mixed"))
    mixed = texts.join(per_text.where(F.size("mixed") > 0).select("id", "mixed"), "id")
    pieces = mixed.mapInArrow(cut_pieces, "group long, open boolean, id long, at int, piece binary").repartition("group").sortWithinPartitions("group")
    found = stored(pieces.mapInArrow(_ordered, "id long, at int, string binary"), "shared-strings")
    asked = found.where("string is not null")
    later = asked.join(asked.groupBy("string").agg(F.min("id").alias("first")), "string").where("id > first")
    strings = found.where("string is null").select("id", "at").unionByName(later.select("id", "at"))
    strings = stored(strings.groupBy("id").agg(F.collect_list("at").alias("strings")), "repeated-strings")
    marked = per_text.where(F.size("runs") > 0).select("id", "runs").join(strings, "id", "full")
    return (texts.join(marked, "id", "left").select("id", "text", "runs", "strings")
                 .mapInArrow(cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col))


def _starts(first: np.ndarray, last: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Where the strings of the given runs start."""
    n = last[runs] - first[runs] + 1
    return np.repeat(first[runs] - (np.cumsum(n) - n), n) + np.arange(n.sum())
