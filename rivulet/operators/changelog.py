"""Changelogs: rows tagged ``+I``, ``-U``, ``+U`` or ``-D``.

Spark SQL treats every row as an insert, so a plain ``SUM`` over a changelog
counts retracted rows.  These operators give each change a signed weight
(+1 for ``+I``/``+U``, -1 for ``-U``/``-D``) and aggregate weights, which is
exact for a multiset table without a key and independent of arrival order.
All of them accept batch or streaming DataFrames unless noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.dedupe import drop_copies
from rivulet.operators.keyed import latest_per_key
from rivulet.operators.running import running_aggregates

# Change kinds: insert, update-before, update-after, delete.
VALID_OPS = ("+I", "-U", "+U", "-D")
ADDING_OPS = ("+I", "+U")


def weight(op: str | Column = "op") -> Column:
    op = F.col(op) if isinstance(op, str) else op
    return F.when(op.isin(*ADDING_OPS), F.lit(1)).otherwise(F.lit(-1))


def is_valid_op(op: str | Column = "op") -> Column:
    op = F.col(op) if isinstance(op, str) else op
    return op.isNotNull() & op.isin(*VALID_OPS)


def valid_changes(df: DataFrame, seq: str = "seq", op: str = "op") -> DataFrame:
    """Changes with a valid kind, one per ``seq`` (repeated deliveries are
    copies and are dropped)."""
    return drop_copies(df.filter(is_valid_op(op)), [seq])


def rejected_changes(df: DataFrame, op: str = "op") -> DataFrame:
    """Rows whose change kind is not one of ``VALID_OPS`` (for a quarantine)."""
    return df.filter(~is_valid_op(op))


def weighted_sums(df: DataFrame, keys: Sequence[str], value: str, op: str = "op") -> DataFrame:
    """Per group: ``n`` live rows, ``m`` live rows with a value, ``total``.

    The three sums are plain aggregates, so they take a map-side partial
    step and run in update mode on streams.  A group that empties keeps a
    row with ``n = 0`` so that a sink can turn it into a delete.
    """
    w = weight(op)
    return df.groupBy(*keys).agg(
        F.sum(w).cast("bigint").alias("n"),
        F.sum(F.when(F.col(value).isNotNull(), w).otherwise(0)).cast("bigint").alias("m"),
        F.sum(w * F.col(value).cast("bigint")).alias("total"),
    )


def total_column(total: str = "total", m: str = "m") -> Column:
    """The group total, null when no live row carries a value."""
    return F.when(F.col(m) == 0, F.lit(None).cast("bigint")).otherwise(F.col(total))


def changelog_totals(df: DataFrame, keys: Sequence[str], value: str, out: str,
                     op: str = "op") -> DataFrame:
    """Sum of ``value`` per group over the live rows of a changelog (batch)."""
    sums = weighted_sums(df, keys, value, op)
    return sums.filter(F.col("n") > 0).select(*keys, total_column().alias(out))


def multiset_rows(df: DataFrame, columns: Sequence[str], op: str = "op",
                  out: str = "copies") -> DataFrame:
    """The rows a key-less changelog leaves, with their multiplicity."""
    return (df.groupBy(*columns).agg(F.sum(weight(op)).cast("bigint").alias(out))
              .filter(F.col(out) > 0))


def keyed_rows(df: DataFrame, keys: Sequence[str], seq: str, values: Sequence[str],
               op: str = "op") -> DataFrame:
    """Interpret a changelog as a table with a primary key.

    The latest change per key decides: ``+I``/``+U`` set the row, ``-U``/
    ``-D`` leave the key without one.  The delete is applied after picking
    the latest change, so an older insert never revives a deleted key.
    """
    latest = latest_per_key(df, keys, [seq], [*values, seq, op])
    return latest.filter(F.col(op).isin(*ADDING_OPS)).select(*keys, *values, seq)


def change_trace(df: DataFrame, key: str, seq: str, value: str, op: str = "op",
                 chunk_span: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Report the per-key total as a trace of ``+I``, ``-U``, ``+U``, ``-D`` rows.

    Changes of a key are applied in ``seq`` order.  After each change the
    live count ``n`` and total are compared with those before it: a key
    that appears emits ``+I``, a changed total emits ``-U`` (old) and ``+U``
    (new, ``ord`` 1), an unchanged total emits nothing, and a key whose last
    row goes emits ``-D`` (old).  Running sums are computed with chunked
    carries, so a hot key is not sorted in a single task; ``drop_copies``
    removes repeated deliveries inside the same shuffle.  Batch only; see
    ``rivulet.streaming.stateful`` for the stateful streaming form.
    """
    w = weight(op)
    v = F.col(value).cast("bigint")
    has = F.col(value).isNotNull()
    running = running_aggregates(
        df, [key], seq,
        {"_n": ("sum", w), "_m": ("sum", F.when(has, w).otherwise(0)),
         "_t": ("sum", F.when(has, w * v).otherwise(0))},
        inclusive=True, chunk_span=chunk_span, drop_copies=drop_copies)
    prev_n = F.col("_n") - w
    prev_m = F.col("_m") - F.when(has, w).otherwise(0)
    prev_t = F.col("_t") - F.when(has, w * v).otherwise(0)
    new_total = F.when(F.col("_m") > 0, F.col("_t"))
    old_total = F.when(prev_m > 0, prev_t)
    was, now = prev_n > 0, F.col("_n") > 0

    def change(ord_: int, kind: str, score: Column) -> Column:
        return F.struct(F.lit(ord_).alias("ord"), F.lit(kind).alias("op"),
                        score.cast("bigint").alias("score"))

    emitted = (F.when(~was & now, F.array(change(0, "+I", new_total)))
                .when(was & now & ~new_total.eqNullSafe(old_total),
                      F.array(change(0, "-U", old_total), change(1, "+U", new_total)))
                .when(was & ~now, F.array(change(0, "-D", old_total))))
    return (running.select(F.col(seq), F.col(key), F.explode(emitted).alias("_e"))
                   .select(F.col(seq), F.col("_e.ord").alias("ord"), F.col(key),
                           F.col("_e.op").alias("op"), F.col("_e.score").alias("score")))
