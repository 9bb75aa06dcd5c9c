"""A keyed upsert log kept as Parquet folders, one per micro-batch.

Each micro-batch's records land in ``<path>/batch=<id>``.  The sink owns
``path``: a batch folder is only ever written by this sink, and a batch that
Spark replays after a failure overwrites its own folder with the same rows
instead of adding them a second time.  Reading the log back keeps the last record per key
(by batch, then an optional order within the batch) and drops keys whose
last record is a delete.

A log grows with every batch.  ``fold`` writes a new log that holds only the
last record of each key, for readers and writers to use from then on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.keyed import apply_upserts, latest_per_key, one_per_key

BATCH_COL = "batch"


def write_batch(records: DataFrame, batch_id: int, path: str) -> None:
    records.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def upsert(spark: SparkSession, path: str, rows: DataFrame, batch_id: int, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Insert or replace ``rows`` by key as batch ``batch_id``; the table read back.

    Rows of other keys stay.  Running a batch again, also after its write was
    killed, changes nothing.  A null key fails the job, and so do different
    rows of one key unless ``order`` tells which is last.
    """
    write_batch(one_per_key(rows, key, order), batch_id, path)
    return read_current(spark, path, key, [c for c in rows.columns if c not in key], F.lit(False)).select(rows.columns)


def fold(records: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] = (BATCH_COL,)) -> None:
    """Write a new log at ``path`` with the last of the ``records`` for each key.

    Deletes are kept, as they tell readers of older copies that a key is gone.
    The folded records count as older than any batch, so a stream goes on by
    writing its next batches to the new log.
    """
    values = [c for c in records.columns if c not in keys and c != BATCH_COL]
    write_batch(latest_per_key(records, keys, order, values), -1, path)


def batch_writer(path: str):
    """A ``foreachBatch`` function that appends each micro-batch to the log."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)
    return _write


def init_log(spark: SparkSession, path: str, schema) -> None:
    """Create the log with an empty first batch, so that it can be read back
    (with its schema) even when no micro-batch has produced records yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH_COL}=-1")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_current(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                 is_delete: Column, order: Sequence[str] = ()) -> DataFrame:
    """The current table of the log: last record per key, deletes applied."""
    log = read_log(spark, path)
    return apply_upserts(log, keys, [BATCH_COL, *order], values, is_delete)
