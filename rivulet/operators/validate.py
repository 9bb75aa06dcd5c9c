"""Checks on a changelog before it is aggregated.

Each failing input row gets the first status that applies, in this order:

* ``repeat``        -- a further copy of an already delivered ``seq``;
* ``bad_op``        -- a change kind other than ``+I``, ``-U``, ``+U``, ``-D``;
* ``absent``        -- replaying the other rows in ``seq`` order as a
  multiset of (key, value) rows, this retraction would remove a row that is
  not there (it is then not applied);
* ``orphan_update`` -- a ``-U`` whose next change is not a ``+U`` of the same key.

The absent test needs a running count that never drops below zero.  For a
prefix sum ``S`` of the weights of one (key, value) row, the clamped count
before change ``k`` is zero exactly when ``S[k-1]`` equals the running
minimum of ``0, S[0..k-1]``, so a retraction is absent when ``S[k]`` falls
below that minimum.  Both are running aggregates, computed with chunked
carries so that one hot row value is not sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.changelog import is_valid_op, weight
from rivulet.operators.running import chunk_of, next_row

STATUSES = ("repeat", "bad_op", "absent", "orphan_update")


def _mark_absent(valid: DataFrame, row_cols: Sequence[str], seq: str,
                 chunk_span: int | None) -> DataFrame:
    """Add ``_absent`` to weighted changes (``_w``), in one shuffle.

    Per row value and chunk of ``seq``: local prefix sums and the smallest
    earlier local prefix sum come from windows bounded by the chunk.  Per
    chunk, the sum of earlier chunks and the lowest absolute prefix sum
    reached in them come from a small table.  The running sum before a
    change and the lowest level reached before it follow by addition.
    """
    chunked = valid.withColumn("_chunk", chunk_of(valid, seq, chunk_span))
    in_chunk = Window.partitionBy(*row_cols, "_chunk").orderBy(seq)
    local = (chunked
             .withColumn("_ls", F.sum("_w").over(
                 in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_lm", F.min("_ls").over(
                 in_chunk.rowsBetween(Window.unboundedPreceding, -1))))
    per_chunk = local.groupBy(*row_cols, "_chunk").agg(
        F.sum("_w").alias("_cs"), F.min("_ls").alias("_cm"))
    by_chunk = Window.partitionBy(*row_cols).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carries = (per_chunk
               .withColumn("_C", F.coalesce(F.sum("_cs").over(earlier), F.lit(0)))
               .withColumn("_M", F.min(F.col("_C") + F.col("_cm")).over(earlier))
               .select(*row_cols, "_chunk", "_C", "_M"))
    cond = [local[c].eqNullSafe(carries[c]) for c in [*row_cols, "_chunk"]]
    joined = local.join(carries, cond, "left").select(
        local["*"], carries["_C"], carries["_M"])
    level = F.col("_C") + F.col("_ls")
    lowest = F.least(F.lit(0), F.col("_M"), F.col("_C") + F.col("_lm"))
    return (joined.withColumn("_absent", (F.col("_w") < 0) & (level < lowest))
                  .drop("_chunk", "_ls", "_lm", "_C", "_M", "_w"))


def validate_changes(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                     seq: str = "seq", op: str = "op",
                     chunk_span: int | None = None) -> DataFrame:
    """Rows of ``df`` that fail a check, with all their columns and ``status``."""
    cols = df.columns
    copies = Window.partitionBy(seq).orderBy(*[F.col(c) for c in cols if c != seq])
    numbered = df.withColumn("_copy", F.row_number().over(copies))
    repeats = numbered.filter(F.col("_copy") > 1).drop("_copy").withColumn("status", F.lit("repeat"))
    first = numbered.filter(F.col("_copy") == 1).drop("_copy")
    bad = first.filter(~is_valid_op(op)).withColumn("status", F.lit("bad_op"))

    valid = first.filter(is_valid_op(op)).withColumn("_w", weight(op))
    marked = _mark_absent(valid, [*keys, *values], seq, chunk_span)

    nxt = next_row(marked, seq, [op, *keys], prefix="_next_", chunk_span=chunk_span)
    paired = (F.col(f"_next_{op}") == "+U")
    for k in keys:
        paired = paired & F.col(f"_next_{k}").eqNullSafe(F.col(k))
    status = (F.when(F.col("_absent"), F.lit("absent"))
               .when((F.col(op) == "-U") & ~F.coalesce(paired, F.lit(False)),
                     F.lit("orphan_update")))
    checked = (nxt.withColumn("status", status).filter(F.col("status").isNotNull())
                  .select(*cols, "status"))
    return repeats.unionByName(bad).unionByName(checked)
