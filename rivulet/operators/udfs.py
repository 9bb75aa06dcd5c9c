"""User code over Arrow batches, for logic the built-in functions cannot express.

``map_in_batches`` runs per-partition setup once (the ``open`` step of a
rich map function) and then maps pandas batches; side data travels as a
broadcast variable.  ``lookup_in_batches`` is the classic use: enrich each
record from a small dictionary copied to every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from rivulet.operators.lookup import MAX_BROADCAST_ROWS


def map_in_batches(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(batch, context)`` to every Arrow batch; ``setup()`` runs once
    per task and its result is the context.  ``fn`` may return any number
    of rows per batch (a flat map)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup()
        for batch in batches:
            yield fn(batch, context)
    return df.mapInPandas(run, schema)


def lookup_in_batches(df: DataFrame, side: dict, key: str, out: str, out_type: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``out`` = ``side[key]`` (null when absent) using a broadcast dictionary.

    The dictionary is copied once to every executor, so more than ``max_rows``
    entries are refused; ``operators.lookup.left_lookup`` joins side data of any size.
    """
    if len(side) > max_rows:
        raise ValueError(f"{len(side)} entries are too many to copy to every executor; join them as a table")
    shared = df.sparkSession.sparkContext.broadcast(side)

    def fn(batch: pd.DataFrame, table: dict) -> pd.DataFrame:
        keys = batch[key].astype(object).where(batch[key].notna(), None)
        return batch.assign(**{out: [table.get(k) for k in keys]})
    schema = ", ".join([f"`{n}` {t}" for n, t in df.dtypes] + [f"`{out}` {out_type}"])
    return map_in_batches(df, lambda: shared.value, fn, schema)
