"""Stored Parquet tables, one folder or file per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer tasks than cores.

    A table stored as one file with one row group is read by a single task,
    which would then do all per-row parsing alone.  Counting the scan's
    partitions only plans it; a large table split over many files already
    has enough tasks and is left as it is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    Column pruning and filters reach the Parquet scan because the result is
    an ordinary lazy DataFrame.
    """
    return spread(spark.read.parquet(table_path(base_dir, name)))
