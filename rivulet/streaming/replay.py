"""Replaying stored tables as streams.

``replay_to_batches`` streams a folder of files, a few files per micro-batch,
and writes every micro-batch into its own output folder; the run stops by
itself once the input is read, and a restart from the same checkpoint reads
nothing twice (a batch repeated after a failure overwrites its own folder).

``replay_in_slices`` feeds a table to one streaming query slice by
slice, in the order of a time column, for jobs whose result depends on
arrival order (event-time watermarks).  Each slice is one micro-batch, so
the watermark only moves between slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.sinks import upsert_log
from rivulet.streaming.runner import for_each_batch, run_available

SLICE = "_slice"


def collect_batches(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                    output_mode: str = "append") -> DataFrame:
    """Run ``stream`` to the end of its input, one output folder per micro-batch.

    Returns the union of all micro-batches read back (with a ``batch``
    column naming the micro-batch).
    """
    upsert_log.init_log(spark, out, stream.schema)
    run_available(for_each_batch(stream, upsert_log.batch_writer(out), output_mode), checkpoint)
    return upsert_log.read_log(spark, out)


def slices_by(df: DataFrame, position: Column, slices: int,
              bounds: tuple[float, float] | None = None) -> DataFrame:
    """Add ``_slice``: ``slices`` equal spans of the numeric ``position``.

    ``bounds`` (lowest, highest position) may be given when known, for
    example from a cheaper superset of the rows; otherwise one small
    aggregation job finds them.
    """
    if bounds is None:
        row = df.select(F.min(position).alias("lo"), F.max(position).alias("hi")).first()
        bounds = (row["lo"], row["hi"]) if row else (None, None)
    lo, hi = bounds
    if lo is None:
        return df.withColumn(SLICE, F.lit(0))
    width = max((hi - lo + 1) / slices, 1.0)
    return df.withColumn(SLICE, F.greatest(F.lit(0), F.least(
        F.floor((position - F.lit(lo)) / F.lit(width)), F.lit(slices - 1))).cast("int"))


def time_bounds(df: DataFrame, time_col: str) -> tuple[int | None, int | None]:
    """Smallest and largest ``time_col`` in microseconds since the epoch."""
    row = df.select(F.min(F.unix_micros(F.col(time_col))).alias("lo"),
                    F.max(F.unix_micros(F.col(time_col))).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def time_slices(df: DataFrame, time_col: str, slices: int,
                bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``_slice``: ``slices`` equal spans of ``time_col`` from first to last."""
    return slices_by(df, F.unix_micros(F.col(time_col)), slices, bounds)


def replay_in_slices(spark: SparkSession, sliced: DataFrame, slices: int, work: str,
                          build: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Feed ``sliced`` (with ``_slice`` in ``0..slices-1``) to a stream in order.

    The rows are written once, a folder for each slice.  For each in turn the
    query built by ``build`` reads that folder to its end, resuming from its
    checkpoint; so each slice is exactly one micro-batch (plus any no-data
    batch Spark runs to advance the watermark).
    """
    feed = f"{work}/input"
    sliced.write.partitionBy(SLICE).parquet(feed)
    schema = sliced.drop(SLICE).schema
    for i in range(slices):
        folder = f"{feed}/{SLICE}={i}"
        try:
            spark.read.schema(schema).parquet(folder)
        except AnalysisException:
            continue  # no rows fell into this slice
        # a pattern, so that the query may go on in another folder than it began in
        part = spark.readStream.schema(schema).parquet(folder.replace(f"{SLICE}=", f"{SLICE[:-1]}[{SLICE[-1]}]="))
        run_available(build(part), f"{work}/checkpoint")
