"""Streaming jobs over stored tables: bounded replay, console output, rolling
text files, a positional stream-as-table view, event-time windows with
watermarks and processing-time windows emitted once.

Stored tables are replayed as streams (files per micro-batch, or time
slices where arrival order matters), so the same code runs on a live
source such as a message topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import format_fields
from rivulet.operators.columns import rename_by_position
from rivulet.operators.dedupe import drop_copies
from rivulet.operators.running import running_aggregates
from rivulet.plans import topics, words
from rivulet.session import scratch_dir
from rivulet.sinks.console import console_writer
from rivulet.sinks.rolling_text import read_text_lines, write_rolling_text
from rivulet.sources.generated import generated_rows
from rivulet.sources.tables import read_table
from rivulet.streaming.replay import collect_batches, replay_in_slices, time_bounds, time_slices
from rivulet.streaming.runner import for_each_batch, run_available, stored_stream
from rivulet.streaming.stateful import emit_once_word_counts, run_until_flushed
from rivulet.sinks import upsert_log

EVENTS = "name_events"


def stream_replay_bounded(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Replay the name events as a stream that ends by itself; the union of
    all micro-batches read back."""
    work = scratch_dir(spark, "replay")
    batches = collect_batches(spark, stored_stream(spark, base_dir, EVENTS, files_per_batch=files_per_batch),
                              f"{work}/batches", f"{work}/checkpoint")
    return batches.select("event_id", "ts", "name")


def console_sink_print(spark: SparkSession, base_dir: str, single_writer: bool = False) -> DataFrame:
    """Print the name event stream, by the tasks or by a single writer; returns the rows printed."""
    work = scratch_dir(spark, "console")
    stream = stored_stream(spark, base_dir, EVENTS)
    run_available(console_writer(stream, f"{work}/printed", single_writer=single_writer), f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/printed/*")


def text_lines_rolling_files(spark: SparkSession, base_dir: str,
                             records_per_file: int = 50000) -> DataFrame:
    """Write the text line stream as rolling UTF-8 part files; read them back."""
    work = scratch_dir(spark, "rolling")
    stream = stored_stream(spark, base_dir, words.TABLE).select("value")
    write_rolling_text(stream, f"{work}/files", f"{work}/checkpoint", records_per_file,
                       available_now=True)
    return read_text_lines(spark, f"{work}/files")


def name_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case names of an insert-only stream exposed as a table whose
    column is named by position (``f0``) and queried with SQL."""
    work = scratch_dir(spark, "name-upper")
    stream = rename_by_position(
        stored_stream(spark, base_dir, EVENTS).select("event_id", "name"), "event_id", "f0")
    view = f"names_{abs(hash(work)) % 10**9}"
    stream.createOrReplaceTempView(view)
    upper = spark.sql(f"SELECT event_id, upper(f0) AS f0 FROM {view}")
    return collect_batches(spark, upper, f"{work}/batches", f"{work}/checkpoint").select(
        "event_id", "f0")


# ---------------------------------------------------------------- watermarks

def windowed_counts_with_watermark(stream: DataFrame, time_col: str, keys: list[str],
                                   width: str, delay: str, value: str | None = None) -> DataFrame:
    """Per (tumbling window, keys): count, or the 64-bit sum of ``value``.

    In append mode each window is emitted once, after the watermark (the
    largest event time seen, minus ``delay``) passes its end; rows older
    than the watermark are dropped.
    """
    name = "cnt" if value is None else "total"
    agg = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("bigint"))
    return (stream.withWatermark(time_col, delay)
                  .groupBy(F.window(time_col, width).alias("w"), *keys)
                  .agg(agg.alias(name))
                  .select(F.col("w.start").alias("window_start"), *keys, name))


def run_watermarked(spark: SparkSession, rows: DataFrame, order_keys: list[str], order: str,
                    time_col: str, keys: list[str], width: str, delay: str,
                    value: str | None, slices: int, label: str,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Replay ``rows`` in arrival order through a watermarked window count.

    Arrival order is ``order`` within each ``order_keys`` group (for example
    offsets within a topic partition).  Rows are cut into time slices by
    the running maximum of ``time_col`` in that order, so each micro-batch
    holds whole slices and a row within the delay of its group's running
    maximum is never behind the watermark.  ``bounds`` are the first and
    last event time in microseconds (of the rows or of any superset).
    """
    work = scratch_dir(spark, label)
    marked = running_aggregates(rows, order_keys, order,
                                {"_high": ("max", F.col(time_col))}, inclusive=True)
    sliced = time_slices(marked, "_high", slices, bounds).drop("_high")
    out = f"{work}/windows"
    probe = windowed_counts_with_watermark(rows, time_col, keys, width, delay, value)
    upsert_log.init_log(spark, out, probe.schema)

    def build(stream: DataFrame):
        counts = windowed_counts_with_watermark(stream, time_col, keys, width, delay, value)
        return for_each_batch(counts, upsert_log.batch_writer(out), "append")
    replay_in_slices(spark, sliced, slices, work, build)
    return upsert_log.read_log(spark, out).drop(upsert_log.BATCH_COL)


def name_window_counts_watermarked(spark: SparkSession, base_dir: str, delay: str = "20 seconds",
                                   slices: int = 4) -> DataFrame:
    """Name events per 5-second event-time window, appended once per window."""
    raw = read_table(spark, base_dir, EVENTS)
    events = drop_copies(raw, ["event_id"])
    return run_watermarked(spark, events, [], "event_id", "ts", ["name"], "5 seconds", delay,
                           None, slices, "name-windows", time_bounds(raw, "ts")).select(
        "window_start", "name", "cnt")


def topic_minute_totals_watermarked(spark: SparkSession, base_dir: str, delay: str = "20 seconds",
                                    slices: int = 4) -> DataFrame:
    """COUNT per (SOURCE, TOPIC) per one-minute event-time window, appended once."""
    raw = topics.read_messages(spark, base_dir)
    accepted = topics.accepted_messages(raw, ["SOURCE", "TOPIC", "COUNT", "timestamp"])
    return run_watermarked(spark, accepted, ["topic_name", "partition"], "offset", "timestamp",
                           ["SOURCE", "TOPIC"], "1 minute", delay, "COUNT", slices,
                           "topic-minutes", time_bounds(raw, "timestamp")).select(
        "window_start", "SOURCE", "TOPIC", "total")


# ---------------------------------------------------------------- emit once

def window_word_count_emit_once(spark: SparkSession, base_dir: str, width_seconds: int = 5,
                                trigger: str = "1 second") -> DataFrame:
    """Word counts per processing-time window of the line stream, each
    (window, word) emitted once after the window closes; all rows emitted
    over the run read back."""
    work = scratch_dir(spark, "emit-once")
    lines = stored_stream(spark, base_dir, words.TABLE).select("value")
    counts = emit_once_word_counts(lines, width_seconds=width_seconds)
    out = f"{work}/windows"
    upsert_log.init_log(spark, out, counts.schema)
    query = (for_each_batch(counts, upsert_log.batch_writer(out), "append")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime=trigger).start())
    run_until_flushed(query)
    return upsert_log.read_log(spark, out).drop(upsert_log.BATCH_COL)


# ---------------------------------------------------------------- generated files

def generated_text_files(spark: SparkSession, rows: int, folder: str,
                         records_per_file: int = 50000) -> DataFrame:
    """Generate ``rows`` reproducible rows, select them with SQL, render each
    as ``"<f0> <f1>"`` (nulls as ``null``) and write rolling text files;
    the files read back."""
    view = f"generated_{abs(hash(folder)) % 10**9}"
    generated_rows(spark, rows).createOrReplaceTempView(view)
    picked = spark.sql(f"SELECT f0, f1 FROM {view}")
    lines = picked.select(format_fields(F.col("f0"), F.col("f1")).alias("value"))
    lines.write.option("maxRecordsPerFile", records_per_file).option("lineSep", "\n").text(folder)
    return read_text_lines(spark, folder)
