"""Running (prefix) aggregates and successor rows that survive hot keys.

A window partitioned by a key sorts all of that key's rows in one task; when
one key holds a third of the data that task dominates the job.  These
operators cut each key's rows into chunks of the ordering column
of about a million rows, aggregate each chunk, carry the aggregate of
all earlier chunks in through a small table, and finish with a window that
is bounded by the chunk size.  Results equal those of a single window.

Supported running aggregates are ``sum``, ``max`` and ``min``; each is
associative, which is what makes the chunked carry exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}

CHUNK_ROWS = 1 << 20


def chunk_of(df: DataFrame, order: str, span: int | None = None) -> Column:
    """The chunk of each row: ``floor(order / span)``.

    Without a ``span`` it follows from the number of rows and their first and
    last ``order``, so that chunks hold about ``CHUNK_ROWS`` rows whether the values are
    dense, like a row number, or sparse, like microseconds.  Spark works that
    out from the one column while the query runs.
    """
    if span is None:
        value = F.col(order).cast("double")
        span = df.select(F.greatest(F.lit(1.0), (F.max(value) - F.min(value) + 1) * CHUNK_ROWS / F.greatest(F.count(value), F.lit(1)))).scalar()
    return F.floor(F.col(order) / span)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "left")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in keys])


def running_aggregates(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                       aggregates: Mapping[str, tuple],
                       inclusive: bool = True,
                       chunk_span: int | None = None,
                       drop_copies: bool = False,
                       following: bool = False,
                       chunk: Column | None = None) -> DataFrame:
    """Add one column per entry of ``aggregates``.

    Each entry is ``name -> (kind, expr)`` or ``name -> (kind, expr,
    direction, inclusive)``.  The new column aggregates ``expr`` over the
    rows of the same ``keys`` that come before the row in ``order``
    (``"preceding"``) or after it (``"following"``), and the row itself when
    inclusive.  The short form takes ``following`` and ``inclusive`` from
    the arguments.  ``order`` is one column or a list of columns giving a
    total order within a key; rows without such neighbours get null for an
    exclusive aggregate.  All entries share one shuffle.

    Chunks are those of ``chunk_of`` for a single numeric order, or the
    ``chunk`` expression, which must not decrease along ``order``.

    With ``drop_copies`` identical rows are removed first, inside the same
    shuffle (by key and chunk) that the final window needs.
    """
    specs = {}
    for name, spec in aggregates.items():
        kind, expr = spec[0], spec[1]
        after = (spec[2] == "following") if len(spec) > 2 else following
        incl = spec[3] if len(spec) > 3 else inclusive
        specs[name] = (kind, expr, after, incl)
    orders = [order] if isinstance(order, str) else list(order)
    if chunk is None:
        chunk = chunk_of(df, orders[0], chunk_span)
    staged = df.withColumn("_chunk", chunk)
    if drop_copies:
        staged = staged.repartition(*keys, "_chunk").distinct()
    for name, (_, expr, _, _) in specs.items():
        staged = staged.withColumn(f"_in_{name}", expr)

    per_chunk = staged.groupBy(*keys, "_chunk").agg(
        *[_AGGS[kind](f"_in_{name}").alias(f"_c_{name}") for name, (kind, *_) in specs.items()])
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    later = by_chunk.rowsBetween(1, Window.unboundedFollowing)
    carries = per_chunk.select(
        *keys, "_chunk",
        *[_AGGS[kind](f"_c_{name}").over(later if after else earlier).alias(f"_carry_{name}")
          for name, (kind, _, after, _) in specs.items()])

    joined = _null_safe_join(staged, carries, [*keys, "_chunk"])
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*orders)
    out = joined
    for name, (kind, _, after, incl) in specs.items():
        if after:
            within = in_chunk.rowsBetween(Window.currentRow if incl else 1, Window.unboundedFollowing)
        else:
            within = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow if incl else -1)
        local = _AGGS[kind](f"_in_{name}").over(within)
        out = out.withColumn(name, _combine(kind, F.col(f"_carry_{name}"), local))
    drop = ["_chunk", *[f"_in_{n}" for n in specs], *[f"_carry_{n}" for n in specs]]
    return out.drop(*drop)


def next_row(df: DataFrame, order: str, columns: Sequence[str], prefix: str = "next_",
             previous: str | None = None, chunk_span: int | None = None) -> DataFrame:
    """Add the ``columns`` of the row that follows each row in global ``order``.

    With ``previous``, a second prefix, those of the row before it are added
    too, in the same pass.  ``order`` must be numeric and unique.  Rows are
    split into chunks of the ordering column; the neighbours of a chunk's
    first and last row come from a table with one row per chunk.
    """
    fields = [order, *[c for c in columns if c != order]]
    staged = df.withColumn("_chunk", chunk_of(df, order, chunk_span))
    row = F.struct(*fields)
    by_chunk = Window.orderBy("_chunk")
    ends = staged.groupBy("_chunk").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    around = ends.select("_chunk", F.lead("_first").over(by_chunk).alias("_after"), F.lag("_last").over(by_chunk).alias("_before"))
    within = Window.partitionBy("_chunk").orderBy(order)
    out = staged.join(around, "_chunk", "left").select(
        *df.columns, F.coalesce(F.lead(row).over(within), "_after").alias("_after"), F.coalesce(F.lag(row).over(within), "_before").alias("_before"))
    sides = [("_after", prefix), *([("_before", previous)] if previous else [])]
    return out.select(*df.columns, *[F.col(side)[c].alias(f"{name}{c}") for side, name in sides for c in fields])
