"""Printing a stream's rows, for inspection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter


def print_rows(rows: Iterable[Row]) -> None:
    for row in rows:
        print(*row, sep="\t", flush=True)


def console_writer(stream: DataFrame, copy_to: str, output_mode: str = "append", single_writer: bool = False) -> DataStreamWriter:
    """A writer that prints every row of every micro-batch, one line each.

    The rows are first stored under ``copy_to`` (a folder per micro-batch), so
    what was printed can be read back.  Then each task prints its own share,
    into its executor's log.  With ``single_writer`` all rows go to the output
    of the program that runs the stream instead, a partition at a time; use
    it for small streams only.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        path = f"{copy_to}/batch-{batch_id}"
        batch.write.mode("overwrite").parquet(path)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(path)
        if single_writer:
            print_rows(stored.toLocalIterator())
        else:
            stored.foreachPartition(print_rows)

    return stream.writeStream.outputMode(output_mode).foreachBatch(show)
