"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so losing
    an executor repeats no earlier step.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
