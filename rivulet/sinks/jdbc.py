"""Writes to database tables over JDBC: plain batched inserts and keyed upserts.

``append_rows`` is a plain ``INSERT``: at least once, so a rerun repeats
rows.  ``upsert_rows`` is idempotent: tasks write the rows in parallel to a
staging table, then one ``MERGE`` statement applies them to the target by
key.  Spark's writer has no upsert mode, and running a statement needs a
database connection outside Spark's DataFrame API, so the caller passes a
``run_statement`` function (for example one that uses the database's own
Python driver).  Connection settings are always arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rivulet.operators.keyed import one_per_key

# Rows per JDBC batch insert.
BATCH_SIZE = 1000


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = BATCH_SIZE, max_writers: int | None = None,
                column_types: str | None = None) -> None:
    """``INSERT`` every row, ``batch_size`` rows per round trip.

    Failed tasks are retried by Spark (``spark.task.maxFailures``), each
    retry repeating its partition.  ``max_writers`` caps concurrent
    connections; ``column_types`` sets column types if Spark creates the
    table (for example ``"title VARCHAR(100)"``).
    """
    if max_writers:
        df = df.coalesce(max_writers)
    writer = df.write.option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="append", properties=properties)


def quote(name: str, q: str = '"') -> str:
    return q + name.replace(q, q + q) + q


def merge_statement(target: str, staging: str, columns: Sequence[str], key: Sequence[str],
                    q: str = '"') -> str:
    """Standard SQL ``MERGE`` applying staged rows to the target by key."""
    on = " AND ".join(f"t.{quote(k, q)} = s.{quote(k, q)}" for k in key)
    sets = ", ".join(f"{quote(c, q)} = s.{quote(c, q)}" for c in columns if c not in key)
    cols = ", ".join(quote(c, q) for c in columns)
    vals = ", ".join(f"s.{quote(c, q)}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_rows(df: DataFrame, url: str, target: str, key: Sequence[str],
                properties: dict[str, str], run_statement: Callable[[str], None],
                staging: str, order: Sequence[str] = (), batch_size: int = BATCH_SIZE) -> None:
    """Write ``df`` into ``target`` by key, idempotently.

    Of several rows with one key the last by ``order`` is written; without an
    order, different rows of one key fail the job, as does a null key.  So the
    ``MERGE`` never sees two rows for one key.  ``staging`` must be a table name unique to this query and batch;
    rerunning with the same rows leaves the target unchanged.
    """
    rows = one_per_key(df, key, order).select(*df.columns)
    rows.write.option("batchsize", batch_size).option("truncate", "true").jdbc(
        url, staging, mode="overwrite", properties=properties)
    run_statement(merge_statement(target, staging, df.columns, key))
