"""Run streaming queries to the end of their available input.

Every run takes a checkpoint folder, so a stopped or failed run resumes from
its last committed micro-batch instead of reading input twice.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.session import scratch_dir
from rivulet.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1,
                table: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder``, or of the stored ``table`` in it.

    A table may be one file or a folder of files; the path pattern below
    matches the table's own name only, and Spark lists what it finds there.

    Each micro-batch takes at most ``files_per_batch`` new files, oldest first.
    """
    reader = (spark.readStream.format(fmt).schema(schema)
                   .option("maxFilesPerTrigger", files_per_batch))
    return reader.load(f"{folder.rstrip('/')}/{table}.parque[t]" if table else folder)


def stored_stream(spark: SparkSession, base_dir: str, table: str, batches: int = 4,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of a stored table in at most ``batches`` micro-batches.

    A micro-batch has fixed costs, above all for its state, so their number
    must not grow with the table.  ``files_per_batch`` sets it otherwise.
    """
    stored = spark.read.parquet(table_path(base_dir, table))
    files = files_per_batch or math.ceil(len(stored.inputFiles()) / batches) or 1
    return file_stream(spark, base_dir, stored.schema, files, table=table)


def table_stream(spark: SparkSession, base_dir: str, table: str, batches: int = 4) -> DataFrame:
    """Stream a stored table in about ``batches`` micro-batches.

    A table of fewer files than that, or of a single one, is first written as
    several for each micro-batch, since a stream reads a small file in one task.
    """
    stored = spark.read.parquet(table_path(base_dir, table))
    files = len(stored.inputFiles())
    if files >= max(batches, 2):
        return stored_stream(spark, base_dir, table, batches)
    parts, tasks = scratch_dir(spark, f"{table}-parts"), min(8, spark.sparkContext.defaultParallelism)
    stored.repartition(batches * tasks).write.parquet(parts)
    return file_stream(spark, parts, stored.schema, tasks)


def run_one_batch(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process the next micro-batch, then stop, whatever input is left.

    A later run with the same checkpoint goes on from there.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="1 day").start()
    while query.isActive and not query.status["message"].startswith("Waiting"):
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_available(writer: DataStreamWriter, checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process all input available now in micro-batches, then stop.

    Raises the query's error if a batch fails.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None],
                   output_mode: str = "update") -> DataStreamWriter:
    return df.writeStream.outputMode(output_mode).foreachBatch(fn)
