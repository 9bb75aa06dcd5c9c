"""Change-data-capture envelopes (``before``, ``after``, ``source``, ``op``,
``ts_ms``) in both directions: rows to JSON envelopes and envelopes to
changelog rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.json_codec import to_json_keep_nulls

# Envelope kinds: snapshot read, create, update, delete.
SNAPSHOT, CREATE, UPDATE, DELETE = "r", "c", "u", "d"


def image(columns: Sequence[str], prefix: str = "") -> Column:
    """A row image: a struct of ``columns`` (read from ``prefix + name``)."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns])


def null_image(columns_types: Sequence[tuple[str, str]]) -> Column:
    return F.lit(None).cast("struct<" + ",".join(f"`{c}`:{t}" for c, t in columns_types) + ">")


def envelope_json(before: Column, after: Column, op: Column, ts_ms: Column,
                  source: Column | None = None) -> Column:
    """JSON text of an envelope; null images and fields are written as null."""
    fields = [before.alias("before"), after.alias("after")]
    if source is not None:
        fields.append(source.alias("source"))
    fields += [op.alias("op"), ts_ms.alias("ts_ms")]
    return to_json_keep_nulls(*fields)
