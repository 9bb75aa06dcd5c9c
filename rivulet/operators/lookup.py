"""Lookups of small side data: latest entry per key, broadcast joins whose
size is checked first, and as-of lookups against versioned side data.

A broadcast copies the side data to every executor so that the large input
is never shuffled for the join.  That only holds while the side data stays
small, so its row count is measured before the hint is given; above the
limit the join falls back to a shuffled join, which AQE may still turn into
a broadcast when it sees small runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.keyed import latest_per_key

# Largest side table that is copied to every executor: rows and estimated bytes.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def latest_entries(side: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One entry per key (null is a key): the row with the highest ``order``."""
    return latest_per_key(side, [key], [order], [*values, order])


def side_size(side: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of ``side``, measured by one small aggregation.

    Text and binary columns count their length, other columns eight bytes.
    """
    widths = [F.coalesce(F.length(F.col(f"`{n}`")), F.lit(0)) if t in ("string", "binary")
              else F.lit(8) for n, t in side.dtypes]
    width = sum(widths[1:], widths[0]) if widths else F.lit(0)
    row = side.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def checked_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``side`` with a broadcast hint when its measured size is within bounds.

    Above either bound the side is left to a shuffled join.
    """
    rows, size = side_size(side)
    return F.broadcast(side) if rows <= max_rows and size <= max_bytes else side


def left_lookup(events: DataFrame, side: DataFrame, event_key: str, side_key: str,
                values: Sequence[str], extra: Column | None = None,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join each event to at most one side row; a null key matches null.

    ``side`` must hold at most one row per key (or per key and ``extra``
    condition), so the join never multiplies event rows.
    """
    s = side.select(F.col(side_key).alias("_lk"), *[F.col(v).alias(f"_lv_{v}") for v in values],
                    *[c for c in side.columns if c not in (side_key, *values)])
    cond = events[event_key].eqNullSafe(s["_lk"])
    if extra is not None:
        cond = cond & extra
    joined = events.join(checked_broadcast(s, max_rows), cond, "left")
    return joined.select(*[events[c] for c in events.columns],
                         *[F.col(f"_lv_{v}").alias(v) for v in values])


def validity_intervals(side: DataFrame, key: str, valid_from: str, order: str,
                       values: Sequence[str]) -> DataFrame:
    """Turn versioned side rows into intervals ``[valid_from, valid_to)``.

    At time ``t`` the valid entry of a key is, among its rows with
    ``valid_from <= t``, the one with the highest ``order``.  Sorting a key's
    rows by time and keeping the running best gives a step function; each
    row starts a step that lasts until the next row's time.  Rows sharing a
    time give empty steps except the last, which carries the best of all.
    """
    w = Window.partitionBy(key).orderBy(valid_from, order)
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return side.select(
        F.col(key), F.col(valid_from).alias("valid_from"),
        F.lead(valid_from).over(w).alias("valid_to"),
        best.alias("_best")).select(
        key, "valid_from", "valid_to",
        F.col("_best._o").alias(order), *[F.col(f"_best.{v}").alias(v) for v in values])


def as_of_lookup(events: DataFrame, side: DataFrame, event_key: str, event_time: str,
                 side_key: str, valid_from: str, order: str, values: Sequence[str],
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Each event with the side entry valid at its time (null when none).

    The side data becomes non-overlapping intervals per key, so the join
    condition matches at most one interval and never emits pairs.
    """
    intervals = validity_intervals(side, side_key, valid_from, order, values)
    s = intervals.select(F.col(side_key).alias("_lk"), F.col("valid_from").alias("_from"),
                         F.col("valid_to").alias("_to"),
                         *[F.col(v).alias(f"_lv_{v}") for v in [order, *values]])
    cond = (events[event_key].eqNullSafe(s["_lk"]) & (s["_from"] <= events[event_time])
            & (s["_to"].isNull() | (events[event_time] < s["_to"])))
    joined = events.join(checked_broadcast(s, max_rows), cond, "left")
    return joined.select(*[events[c] for c in events.columns],
                         *[F.col(f"_lv_{v}").alias(v) for v in [*values, order]])


def misses(events: DataFrame, side: DataFrame, event_key: str, side_key: str,
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Events whose key has no side row (null matches a null side key)."""
    keys = side.select(F.col(side_key).alias("_lk")).distinct()
    return events.join(checked_broadcast(keys, max_rows),
                       events[event_key].eqNullSafe(F.col("_lk")), "left_anti")
