"""Inline tables: a few literal rows with a declared schema, duplicates kept."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def values(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A small table of literal ``rows`` (``VALUES``); for lookup lists and tests."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)
