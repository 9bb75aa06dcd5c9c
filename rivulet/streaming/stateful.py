"""Stateful streaming operators written with ``applyInPandasWithState``.

Some results need state that Spark's built-in aggregates do not keep:

* processing-time windows emitted exactly once, after they close, even when
  input goes idle (a timer per window flushes it);
* a record-by-record change trace of per-key totals, which needs the total
  before each change, and, where changes arrive out of order, those that wait
  for earlier ones;
* how keys move from one total to another, for aggregates over the totals.

A call of Python and its state have a fixed cost.  So state is kept per hash
bucket of the keys, and one call serves all keys of a bucket that a
micro-batch changes; all other work stays in the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.tokens import split_words

WINDOW_OUTPUT = "window_start timestamp, window_end timestamp, word string, cnt bigint"
WINDOW_STATE = "words array<string>, counts array<bigint>, end_ms bigint"


def _flush_window(width_ms: int):
    def flush(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start = pd.Timestamp(key[0])
        if state.hasTimedOut:
            words, counts, _ = state.get
            state.remove()
            yield pd.DataFrame({"window_start": [start] * len(words),
                                "window_end": [start + pd.Timedelta(milliseconds=width_ms)] * len(words),
                                "word": list(words), "cnt": list(counts)})
            return
        counts: dict[str, int] = {}
        end_ms = int(start.value // 1_000_000) + width_ms
        if state.exists:
            words, old, end_ms = state.get
            counts = dict(zip(words, old))
        for pdf in batches:
            for word, n in zip(pdf["word"], pdf["n"]):
                counts[word] = counts.get(word, 0) + int(n)
        state.update((list(counts), [counts[w] for w in counts], end_ms))
        # timers count from the start of the micro-batch
        state.setTimeoutDuration(max(end_ms - state.getCurrentProcessingTimeMs(), 0) + 1)
        yield pd.DataFrame({"window_start": [], "window_end": [], "word": [], "cnt": []})
    return flush


def emit_once_word_counts(lines: DataFrame, text: str = "value", width_seconds: int = 5,
                          buckets: int = 64) -> DataFrame:
    """Word counts per processing-time window, each emitted once after it ends.

    Lines are stamped with the time the query reads them.  State is keyed by
    (window, hash bucket of the word), so one Python call serves many words
    and a hot word does not get a call of its own; a processing-time timer
    per key flushes the window when its end has passed, also without new
    input.  Output mode is append: a (window, word) row is never updated.
    """
    stamped = lines.select(F.current_timestamp().alias("_proc"), F.col(text))
    tokens = stamped.select("_proc", F.explode(split_words(F.col(text))).alias("word"))
    keyed = tokens.select(
        F.window("_proc", f"{width_seconds} seconds").start.alias("window_start"),
        F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"), "word")

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.groupby(["window_start", "bucket", "word"]).size().reset_index(name="n")

    counted = keyed.mapInPandas(combine, "window_start timestamp, bucket bigint, word string, n bigint")
    return counted.groupBy("window_start", "bucket").applyInPandasWithState(
        _flush_window(width_seconds * 1000), WINDOW_OUTPUT, WINDOW_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def _caught_up(progress: dict) -> bool:
    """True for a batch that found no new input in any source."""
    sources = progress.get("sources", [])
    return progress.get("numInputRows", 0) == 0 and all(
        str(src.get("startOffset")) == str(src.get("endOffset")) for src in sources)


def run_until_flushed(query: StreamingQuery) -> None:
    """Let a processing-time query run until its input is read and its state
    is empty (every window flushed), then stop it.

    Timers keep such a query running no-data batches, so it never stops
    by itself; its progress reports tell when nothing is left.
    """
    try:
        while True:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            progress = query.lastProgress
            if progress and _caught_up(progress) and all(
                    op.get("numRowsTotal", 0) == 0 for op in progress.get("stateOperators", [])):
                return
            time.sleep(0.25)
    finally:
        query.stop()


BUCKETS = 256
TOTALS = pa.schema([("name", pa.string()), ("n", pa.int64()), ("m", pa.int64()), ("t", pa.int64())])
WAITING = pa.schema([("name", pa.string()), ("at", pa.int64()), ("seq", pa.int64()), ("op", pa.string()), ("score", pa.int64())])
TRACE_OUTPUT = "seq bigint, ord int, name string, op string, score bigint"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket")


def _pack(frame: pd.DataFrame, schema: pa.Schema) -> bytes:
    return pa.RecordBatch.from_pandas(frame, schema, preserve_index=False).serialize().to_pybytes()


def _unpack(state: GroupState, *schemas: pa.Schema) -> list[pd.DataFrame]:
    """The tables that a bucket's state holds, or empty ones."""
    batches = [pa.ipc.read_record_batch(pa.py_buffer(data), schema) for data, schema in zip(state.get, schemas, strict=True)] if state.exists else [s.empty_table() for s in schemas]
    return [batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for batch in batches]


class _Totals:
    """Each name's live rows, those with a value, and their sum, before and after each of some changes.

    ``known`` has the totals before the first change.  ``changes`` come in the
    order in which they apply, and are kept name by name.
    """

    def __init__(self, known: pd.DataFrame, changes: pd.DataFrame) -> None:
        codes, self.names = pd.factorize(pd.concat([known["name"], changes["name"]]).astype(object), use_na_sentinel=False)
        by_name = np.argsort(codes[len(known):], kind="stable")
        codes, self.changes = codes[len(known):][by_name], changes.iloc[by_name]
        values, weight = self.changes["score"], np.where(self.changes["op"].isin(["+I", "+U"]), 1, -1)
        steps = np.stack((weight, weight * values.notna().to_numpy(bool), weight * values.fillna(0).to_numpy(np.int64)))
        sums = np.cumsum(steps, axis=1)
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        sizes, changed = np.diff(first, append=len(codes)), codes[first]
        self.end = np.zeros((3, len(self.names)), np.int64)
        self.end[:, :len(known)] = known[["n", "m", "t"]].to_numpy(np.int64).T
        self.after = sums + np.repeat(self.end[:, changed] - (sums - steps)[:, first], sizes, axis=1)
        self.before = self.after - steps
        # of the changed names only: before their first change and after their last
        self.old, self.new = self.before[:, first], self.after[:, first + sizes - 1]
        self.end[:, changed] = self.new

    def known(self) -> pd.DataFrame:
        """The totals after the last change, of the names that have any."""
        return pd.DataFrame({"name": self.names, "n": self.end[0], "m": self.end[1], "t": self.end[2]})[self.end.any(axis=0)]


def _moves(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pd.Series, pd.Series]:
    """Whether there was a total, is one, and is the same one; the old and new totals, null where no live row has a value."""
    old, new = (pd.Series(state[2]).astype("Int64").mask(state[1] <= 0) for state in (before, after))
    was, now = before[0] > 0, after[0] > 0
    return was, now, was & now & ((old == new).fillna(False) | (old.isna() & new.isna())).to_numpy(bool), old, new


def _trace_rows(totals: _Totals) -> pd.DataFrame:
    """How totals appear, change and disappear, in the order of the changes."""
    was, now, same, old, new = _moves(totals.before, totals.after)
    changed, seq, name = was & now & ~same, totals.changes["seq"].to_numpy(np.int64), totals.changes["name"].to_numpy(object)
    kinds = (("+I", 0, ~was & now, new), ("-D", 0, was & ~now, old), ("-U", 0, changed, old), ("+U", 1, changed, new))
    out = pd.concat([pd.DataFrame({"seq": seq[at], "ord": np.int32(order), "name": name[at], "op": op, "score": score[at].array}) for op, order, at, score in kinds])
    return out.sort_values(["seq", "ord"])


def stream_change_trace(changes: DataFrame, key: str = "name", seq: str = "seq",
                        value: str = "score", op: str = "op") -> DataFrame:
    """Trace of per-key totals (+I, -U, +U, -D) over a stream of valid changes.

    Each key's changes are applied in ``seq`` order within a micro-batch and
    must arrive in ``seq`` order across micro-batches; ``stream_ordered_trace``
    has no such need.  The state per key is the live row count, the count of
    rows with a value, and the total.
    """
    def step(_group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        totals = _Totals(*_unpack(state, TOTALS), pd.concat(batches).sort_values("seq"))
        state.update((_pack(totals.known(), TOTALS),))
        yield _trace_rows(totals)

    rows = changes.select(_bucket(key), F.col(key).alias("name"), F.col(seq).alias("seq"), F.col(op).alias("op"), F.col(value).alias("score"))
    traced = rows.groupBy("bucket").applyInPandasWithState(step, TRACE_OUTPUT, "totals binary", "append", GroupStateTimeout.NoTimeout)
    return traced.withColumnRenamed("name", key)


def stream_total_moves(changes: DataFrame, key: str = "name", value: str = "score", op: str = "op") -> DataFrame:
    """(total, names): how keys move between totals over a stream of valid changes.

    A key whose total changes leaves the old total (-1) and joins the new one
    (+1).  The order of changes doesn't matter, and a key with no rows left has no total.
    """
    def step(_group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        totals = _Totals(*_unpack(state, TOTALS), pd.concat(batches))
        state.update((_pack(totals.known(), TOTALS),))
        was, now, same, old, new = _moves(totals.old, totals.new)
        left, joined = old[was & ~same], new[now & ~same]
        yield pd.DataFrame({"total": pd.concat([left, joined]).array, "names": np.repeat(np.array([-1, 1], np.int32), [len(left), len(joined)])})

    rows = changes.select(_bucket(key), F.col(key).alias("name"), F.col(op).alias("op"), F.col(value).alias("score"))
    return rows.groupBy("bucket").applyInPandasWithState(step, "total bigint, names int", "totals binary", "append", GroupStateTimeout.NoTimeout)


LATE = "late"
ORDERED_OUTPUT = f"{TRACE_OUTPUT}, late_op string, at timestamp"


def stream_ordered_trace(changes: DataFrame, happened: str, delay: str, key: str = "name", seq: str = "seq",
                         value: str = "score", op: str = "op") -> DataFrame:
    """``stream_change_trace`` for a stream whose changes arrive out of order.

    Changes are held back until the watermark, ``delay`` behind the latest
    time of ``happened``, has passed them; then they are applied in order.
    One that comes when the watermark has already passed it gives a row with ``op``
    ``late``, its own ``late_op`` and time ``at``, and changes no total.

    Changes without a time are left out.  Rows without a valid change kind only move the watermark.  Send such a
    row (a heartbeat) when the source falls idle, or the last changes stay held.
    """
    def step(_group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, held = _unpack(state, TOTALS, WAITING)
        passed = state.getCurrentWatermarkMs()
        new = held[:0] if state.hasTimedOut else pd.concat(batches)[WAITING.names].astype({"at": "Int64", "seq": "Int64", "score": "Int64"})
        too_late = (new["at"] < passed).to_numpy(bool)
        if too_late.any():
            late = new[too_late]
            yield pd.DataFrame({"seq": late["seq"], "ord": np.int32(0), "name": late["name"], "op": LATE, "score": late["score"], "late_op": late["op"],
                                "at": late["at"].to_numpy(np.int64).astype("datetime64[ms]")})
        held = pd.concat([held, new[~too_late]]).sort_values(["at", "seq"])
        due = (held["at"] < passed).to_numpy(bool)
        totals, held = _Totals(known, held[due]), held[~due]
        if due.any():
            yield _trace_rows(totals).assign(late_op=None, at=pd.NaT)
        known = totals.known()
        if not len(held) and not len(known):
            state.remove()
            return
        state.update((_pack(known, TOTALS), _pack(held, WAITING)))
        if len(held):
            state.setTimeoutTimestamp(int(held["at"].iloc[0]) + 1)

    # a condition on the time as well stays above the watermark, so heartbeats count for it
    valid = F.when(F.col(happened).isNotNull(), F.col(op).isin("+I", "-U", "+U", "-D"))
    timed = changes.withWatermark(happened, delay).filter(valid)
    # Spark drops rows whose watermarked column is behind; an empty one in its place lets late rows reach the step
    clock = F.lit(None).cast("timestamp").alias("clock", metadata={"spark.watermarkDelayMs": 0})
    rows = timed.select(clock, _bucket(key), F.col(key).alias("name"), F.unix_millis(happened).alias("at"), F.col(seq).alias("seq"), F.col(op).alias("op"), F.col(value).cast("bigint").alias("score"))
    return rows.groupBy("bucket").applyInPandasWithState(step, ORDERED_OUTPUT, "totals binary, waiting binary", "append", GroupStateTimeout.EventTimeTimeout)
