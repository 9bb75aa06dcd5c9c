"""Keyed tables: the latest row per key, as an upsert table keeps it.

``max`` over a struct whose leading fields are the ordering columns picks the
winning row in one aggregation with a map-side partial step, so a hot key is
reduced to one row per input partition before the shuffle.  It also works as
a streaming aggregation in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACK = "_latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with ``values`` of the row that sorts last by ``order``.

    Null keys form one group.  Ties on ``order`` resolve to the largest
    values, so the result is deterministic.
    """
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    packed = F.struct(*order_fields, *[F.col(v).alias(v) for v in values])
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias(_PACK))
              .select(*keys, *[F.col(f"{_PACK}.{v}").alias(v) for v in values]))


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ()) -> DataFrame:
    """``df`` with one row per key, for a write by key: the last one by ``order``.

    Without an order, different rows of one key fail the job; equal ones
    count once.  A null in a key column fails it too.
    """
    values = [c for c in df.columns if c not in keys]
    if order:
        out = latest_per_key(df, keys, order, values)
    else:
        row = F.struct(*values)
        same = F.min(row).eqNullSafe(F.max(row))
        chosen = F.when(same, F.max(row)).otherwise(F.raise_error(F.lit("different rows for one key, and no order to choose by")))
        out = df.groupBy(*keys).agg(chosen.alias(_PACK)).select(*keys, *[F.col(f"{_PACK}.{v}").alias(v) for v in values])
    present = [F.coalesce(F.col(k), F.raise_error(F.lit(f"null in key column {k}"))).alias(k) if k in keys else F.col(k) for k in df.columns]
    return out.select(*present)


def apply_upserts(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str], is_delete: Column) -> DataFrame:
    """Read an upsert log back into its current table.

    The last record per key decides; when ``is_delete`` holds for it the key
    has no row.  Deletes are applied after the latest record is chosen, so an
    older insert never revives a deleted key.
    """
    flagged = df.withColumn("_deleted", is_delete)
    latest = latest_per_key(flagged, keys, order, [*values, "_deleted"])
    return latest.filter(~F.col("_deleted")).drop("_deleted")
