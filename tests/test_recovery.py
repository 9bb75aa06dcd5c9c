"""Streams split over several micro-batches and restarted from their
checkpoints give the same results as the batch jobs."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rivulet.plans import scores, topics, words
from rivulet.streaming.runner import file_stream
from tests.util import rows


def _staged_parts(spark, sf, table, parts):
    """The table written as ``parts`` files, returned oldest first."""
    folder = tempfile.mkdtemp(prefix=f"rivulet-{table}-")
    df = spark.read.parquet(f"{sf}/{table}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(f"{folder}/all")
    return sorted(glob.glob(f"{folder}/all/*.parquet")), df.schema


def _feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_topic_totals_survive_restart(spark, sf):
    files, schema = _staged_parts(spark, sf, "topic_messages", 4)
    work = tempfile.mkdtemp(prefix="rivulet-restart-")
    feed = f"{work}/feed"
    _feed(files[:2], feed)
    stream = file_stream(spark, feed, schema, files_per_batch=1)
    topics.stream_upsert_totals(spark, stream, f"{work}/up", f"{work}/q", f"{work}/ck")
    _feed(files[2:], feed)
    stream = file_stream(spark, feed, schema, files_per_batch=1)
    topics.stream_upsert_totals(spark, stream, f"{work}/up", f"{work}/q", f"{work}/ck")
    got = topics.read_upsert_totals(spark, f"{work}/up")
    assert rows(got) == rows(topics.topic_totals(spark, sf))
    batches = spark.read.parquet(f"{work}/up").select("batch").distinct().count()
    assert batches >= 4
    rejected = spark.read.parquet(f"{work}/q")
    assert rejected.count() == topics.topic_json_decode(spark, sf).filter(
        F.col("error").isNotNull()).count()


def test_score_totals_survive_restart(spark, sf):
    files, schema = _staged_parts(spark, sf, "score_changes", 3)
    work = tempfile.mkdtemp(prefix="rivulet-restart-")
    feed = f"{work}/feed"
    _feed(files[:1], feed)
    scores.stream_score_totals(spark, file_stream(spark, feed, schema), f"{work}/up",
                               f"{work}/q", f"{work}/ck")
    _feed(files[1:], feed)
    scores.stream_score_totals(spark, file_stream(spark, feed, schema), f"{work}/up",
                               f"{work}/q", f"{work}/ck")
    assert rows(scores.read_score_totals(spark, f"{work}/up")) == rows(scores.score_totals(spark, sf))


def test_window_counts_over_many_batches(spark, sf):
    files, schema = _staged_parts(spark, sf, "text_lines", 5)
    work = tempfile.mkdtemp(prefix="rivulet-windows-")
    _feed(files, f"{work}/feed")
    stream = file_stream(spark, f"{work}/feed", schema, files_per_batch=1)
    words.stream_window_word_count(spark, stream.select("arrival", "value"), f"{work}/out",
                                   f"{work}/ck")
    from rivulet.sinks import upsert_log
    got = upsert_log.read_current(spark, f"{work}/out", ["window_start", "word"],
                                  ["window_end", "cnt"], is_delete=F.lit(False))
    batch = words.window_word_counts(spark.read.parquet(f"{sf}/text_lines.parquet"))
    assert rows(got.select("window_start", "window_end", "word", "cnt")) == rows(batch)


def test_totals_of_sources_that_never_repeat(spark, sf):
    work = tempfile.mkdtemp(prefix="rivulet-once-")
    for name in ("topic_messages", "score_changes"):
        spark.read.parquet(f"{sf}/{name}.parquet").distinct().repartition(2).write.parquet(f"{work}/{name}.parquet")
    messages, changes = (file_stream(spark, work, spark.read.parquet(f"{work}/{name}.parquet").schema, table=name)
                         for name in ("topic_messages", "score_changes"))
    topics.stream_upsert_totals(spark, messages, f"{work}/up", f"{work}/q", f"{work}/ck", may_repeat=False)
    assert rows(topics.read_upsert_totals(spark, f"{work}/up")) == rows(topics.topic_totals(spark, sf))
    scores.stream_score_totals(spark, changes, f"{work}/up2", f"{work}/q2", f"{work}/ck2", may_repeat=False)
    assert rows(scores.read_score_totals(spark, f"{work}/up2")) == rows(scores.score_totals(spark, sf))


def test_repeated_batch_leaves_the_upsert_log_unchanged(spark):
    from rivulet.sinks import upsert_log
    work = tempfile.mkdtemp(prefix="rivulet-repeat-")
    # Made-up keyed records written as two micro-batches; the second is delivered twice.
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("a", 5), ("b", None)], "k string, v int")
    upsert_log.write_batch(first, 0, f"{work}/log")
    upsert_log.write_batch(second, 1, f"{work}/log")
    upsert_log.write_batch(second, 1, f"{work}/log")
    current = upsert_log.read_current(spark, f"{work}/log", ["k"], ["v"], F.col("v").isNull())
    assert rows(current) == [("a", 5)]


def test_emptied_group_becomes_a_delete(spark):
    from rivulet.plans import scores as sc
    from rivulet.sinks import upsert_log
    work = tempfile.mkdtemp(prefix="rivulet-delete-")
    schema = "seq long, op string, name string, score int, emitted_at timestamp"
    # Made-up changes: Bob is inserted in the first batch and deleted in the second.
    first = spark.createDataFrame([(1, "+I", "Alice", 12, None), (2, "+I", "Bob", 5, None)], schema)
    second = spark.createDataFrame([(3, "-D", "Bob", 5, None), (4, "+I", "Alice", 1, None)], schema)
    first.write.parquet(f"{work}/feed/b0")
    stream = file_stream(spark, f"{work}/feed/*", first.schema)
    sc.stream_score_totals(spark, stream, f"{work}/up", f"{work}/q", f"{work}/ck")
    second.write.parquet(f"{work}/feed/b1")
    stream = file_stream(spark, f"{work}/feed/*", first.schema)
    sc.stream_score_totals(spark, stream, f"{work}/up", f"{work}/q", f"{work}/ck")
    log = rows(upsert_log.read_log(spark, f"{work}/up").filter("name = 'Bob'").select("batch", "n"))
    assert log[-1][1] == 0
    assert rows(sc.read_score_totals(spark, f"{work}/up")) == [("Alice", 13)]


def test_rolling_files_restart_without_duplicates(spark, sf):
    from rivulet.sinks.rolling_text import read_text_lines, write_rolling_text
    files, schema = _staged_parts(spark, sf, "text_lines", 3)
    work = tempfile.mkdtemp(prefix="rivulet-rolling-")
    _feed(files[:1], f"{work}/feed")
    write_rolling_text(file_stream(spark, f"{work}/feed", schema).select("value"), f"{work}/out",
                       f"{work}/ck", records_per_file=300, available_now=True)
    _feed(files[1:], f"{work}/feed")
    write_rolling_text(file_stream(spark, f"{work}/feed", schema).select("value"), f"{work}/out",
                       f"{work}/ck", records_per_file=300, available_now=True)
    from collections import Counter
    got = Counter(r[0] for r in read_text_lines(spark, f"{work}/out").collect())
    want = Counter(r[0] for r in spark.read.parquet(f"{sf}/text_lines.parquet").select("value").collect())
    assert got == want
