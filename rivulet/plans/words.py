"""Word counting over text lines: tokens, totals, tumbling windows of arrival
time (as a stream), hourly top words and distinct word estimates.

Input rows are ``line_id, arrival, value``: one line of text each, with the
time it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.tokens import split_words
from rivulet.operators.sketches import approx_distinct
from rivulet.operators.topk import top_k_per_group
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import for_each_batch, run_available, stored_stream

TABLE = "text_lines"
WINDOW = "5 seconds"


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def tokens(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_words(F.col(text))).alias("pos", "word"))


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with the ``keep`` columns (no position)."""
    return lines.select(*keep, F.explode(split_words(F.col(text))).alias("word"))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of each line with its 0-based position."""
    return tokens(read_lines(spark, base_dir)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per distinct word; a hot word is pre-aggregated map-side."""
    return words(read_lines(spark, base_dir).select("value")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))


def window_word_counts(lines: DataFrame, time_col: str = "arrival", text: str = "value",
                       width: str = WINDOW) -> DataFrame:
    """Tokens per (tumbling window of ``time_col``, word); batch or stream."""
    return (words(lines, text, keep=(time_col,))
            .groupBy(F.window(time_col, width).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "cnt"))


def stream_window_word_count(spark: SparkSession, stream: DataFrame, sink_path: str,
                             checkpoint: str, width: str = WINDOW) -> None:
    """Count words per window over a line stream into a keyed upsert log.

    Update mode emits a window's new count whenever a batch changes it; the
    log keeps the last one.  Every window stays in the state, so lines that
    arrive out of order always count.
    """
    counts = window_word_counts(stream, width=width)
    upsert_log.init_log(spark, sink_path, counts.schema)
    run_available(for_each_batch(counts, upsert_log.batch_writer(sink_path)), checkpoint)


def window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per 5-second window of arrival, counted by a streaming query."""
    work = scratch_dir(spark, "window-words")
    stream = stored_stream(spark, base_dir, TABLE)
    stream_window_word_count(spark, stream.select("arrival", "value"), f"{work}/counts",
                             f"{work}/checkpoint")
    return upsert_log.read_current(spark, f"{work}/counts", ["window_start", "word"],
                                   ["window_end", "cnt"], is_delete=F.lit(False)).select(
        "window_start", "window_end", "word", "cnt")


def hourly_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_lines(spark, base_dir).select(
        F.window("arrival", "1 hour").start.alias("hour_start"), "value")
    return words(lines, keep=("hour_start",))


def word_top_k_hourly(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent words of each hour, ties broken by the word."""
    counts = hourly_tokens(spark, base_dir).groupBy("hour_start", "word").agg(
        F.count(F.lit(1)).alias("cnt"))
    ranked = top_k_per_group(counts, ["hour_start"], [F.col("cnt").desc(), F.col("word").asc()],
                             k, bucket_by=["word"])
    return ranked.select("hour_start", "rank", "word", "cnt")


def word_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token count and estimated distinct words per hour."""
    return hourly_tokens(spark, base_dir).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("tokens"), approx_distinct("word").alias("words"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the stored lines that state what the token jobs
# return; the tests compare the jobs with them.

_LINE_PARTS = """
WITH t AS (
  SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM text_lines
)
"""

LINE_TOKENS_SQL = _LINE_PARTS + """
SELECT line_id, CAST(UNNEST(generate_series(0, len(parts) - 1)) AS INTEGER) AS pos,
       UNNEST(parts) AS word
FROM t WHERE len(parts) > 0
"""

WORD_TOTALS_SQL = _LINE_PARTS + """
SELECT word, COUNT(*) AS cnt FROM (SELECT UNNEST(parts) AS word FROM t) GROUP BY word
"""
