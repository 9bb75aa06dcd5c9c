"""Tables stored as folders of files, inputs that broke parsers, feeds without a snapshot."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet import session
from rivulet.functions.json_codec import decode_counted_messages
from rivulet.sinks.console import print_rows
from rivulet.plans import cdc, scores, streams, topics, words
from tests.util import rows

TABLES = ["topic_messages", "score_changes", "text_lines", "name_events", "article_changes"]


@pytest.fixture(scope="module")
def folders(spark, sf):
    """Each table as a folder of three files."""
    base = tempfile.mkdtemp(prefix="rivulet-folders-")
    for name in TABLES:
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", [topics.topic_upsert_totals, topics.topic_latest_per_key, scores.changelog_score_totals, words.window_word_count,
                                 streams.stream_replay_bounded, streams.name_upper, streams.text_lines_rolling_files, streams.console_sink_print,
                                 cdc.cdc_article_replica])
def test_streams_read_folders_like_single_files(spark, sf, folders, job):
    got = rows(job(spark, folders))
    assert got and got == rows(job(spark, sf))


def test_emit_once_reads_folders_and_repeats_no_window(spark, folders):
    got = streams.window_word_count_emit_once(spark, folders)
    lines = spark.read.parquet(f"{folders}/text_lines.parquet")
    assert got.agg(F.sum("cnt")).first()[0] == words.words(lines).count()
    assert got.groupBy("window_start", "word").count().where("count > 1").isEmpty()


def test_console_prints_every_row(spark, folders, capfd):
    n = streams.console_sink_print(spark, folders, single_writer=True).count()
    assert n > 60 and len(capfd.readouterr().out.splitlines()) >= n


def test_tasks_print_a_line_for_each_row(spark, folders, capsys):
    # what tasks print goes to the executors' logs, so their function is called here too
    print_rows([("a", None), (1, "b c")])
    assert capsys.readouterr().out == "a\tNone\n1\tb c\n"
    assert streams.console_sink_print(spark, folders).count() > 60


def test_json_with_text_after_the_object_is_refused(spark):
    """Made-up damaged messages."""
    bad = ['{"COUNT":1} x}', '{"COUNT":1}{"COUNT":2}', '{"COUNT":1},{"COUNT":2}', "[1]", "{", ""]
    good = ['{"COUNT":1}', ' {"COUNT":1, "x":{}} ']
    df = spark.createDataFrame([(v,) for v in bad + good], "value string")
    errors = {r["value"]: r["error"] for r in decode_counted_messages(df).collect()}
    assert [errors[v] for v in bad + good] == ["not_object"] * len(bad) + [None] * len(good)


def test_replica_of_feeds_without_snapshot_or_rows(spark, sf):
    feed = spark.read.parquet(f"{sf}/article_changes.parquet")
    for kept in (feed.where(F.get_json_object("payload", "$.op") != "r"), feed.where("false")):
        base = tempfile.mkdtemp(prefix="rivulet-feed-")
        kept.repartition(2).write.parquet(f"{base}/article_changes.parquet")
        assert rows(cdc.cdc_article_replica(spark, base)) == rows(cdc.replica(cdc.article_changelog(spark, base)))


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        """Stands for a session on a cluster without the setting."""

        class conf:
            get = staticmethod(lambda name, default: default)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(Cluster)
