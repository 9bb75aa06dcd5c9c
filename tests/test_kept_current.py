"""Tables that are kept current by key, across stops, killed writes and late changes."""

import json
import os
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rivulet.plans import cdc, scores, topics
from rivulet.sinks import jdbc, upsert_log
from tests.util import rows


@pytest.fixture
def path():
    return f"{tempfile.mkdtemp(prefix='rivulet-current-')}/table"


# ---------------------------------------------------------------- keyed logs

def test_killed_write_is_invisible_and_can_run_again(spark, path):
    first = spark.createDataFrame([(i, "old") for i in range(20)], "k long, v string")
    upsert_log.upsert(spark, path, first, 0, ["k"])
    # what a writer leaves that dies before it commits: files in a folder that readers skip
    spark.createDataFrame([(1, "half")], "k long, v string").write.parquet(f"{path}/batch=1/_temporary/0")
    current = upsert_log.read_current(spark, path, ["k"], ["v"], F.lit(False))
    assert rows(current) == rows(first)
    for _ in range(2):
        again = upsert_log.upsert(spark, path, spark.createDataFrame([(1, "new"), (99, None)], "k long, v string"), 1, ["k"])
        assert rows(again) == sorted([(i, "old") for i in range(20) if i != 1] + [(1, "new"), (99, None)])


def test_last_row_of_a_key_wins_and_unordered_rows_fail(spark, path):
    twice = spark.createDataFrame([(1, 1, "z"), (1, 2, "a")], "k long, at int, v string")
    assert rows(upsert_log.upsert(spark, path, twice, 0, ["k"], order=["at"])) == [(1, 2, "a")]
    with pytest.raises(PySparkException, match="no order"):
        upsert_log.upsert(spark, path, twice, 1, ["k"])
    with pytest.raises(PySparkException, match="null in key"):
        upsert_log.upsert(spark, path, spark.createDataFrame([(None, 1, "n")], twice.schema), 1, ["k"])
    assert rows(upsert_log.read_current(spark, path, ["k"], ["at", "v"], F.lit(False))) == [(1, 2, "a")]


def test_database_upsert_stages_the_last_row_of_a_key(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda writer, url, table, **_: staged.append((table, rows(writer._df))))
    twice = spark.createDataFrame([(1, 1, "z"), (1, 2, "a")], "k long, at int, v string")
    jdbc.upsert_rows(twice, "jdbc:none", "target", ["k"], {}, staged.append, "staging", order=["at"])
    assert staged[0] == ("staging", [(1, 2, "a")]) and staged[1].startswith("MERGE INTO target")


def test_folded_log_reads_the_same_and_goes_on(spark, path):
    schema = "k string, v int"
    for i, batch in enumerate([[("a", 1), ("b", 2), (None, 3)], [("a", None), ("c", 4)], [("b", 5)]]):
        upsert_log.write_batch(spark.createDataFrame(batch, schema), i, path)
    upsert_log.fold(upsert_log.read_log(spark, path), f"{path}-folded", ["k"])
    assert upsert_log.read_log(spark, f"{path}-folded").count() == 4  # with the delete of "a"
    for later in ([], [("a", 7), ("c", None)]):
        for log in (path, f"{path}-folded"):
            upsert_log.write_batch(spark.createDataFrame(later, schema), 3, log)
        full, folded = (rows(upsert_log.read_current(spark, log, ["k"], ["v"], F.col("v").isNull())) for log in (path, f"{path}-folded"))
        assert full == folded and len(full) == 3


# ---------------------------------------------------------------- topics

def test_grouped_insert_equals_the_totals(spark, sf):
    got = topics.topic_totals_insert_select(spark, sf)
    assert got.columns == ["SOURCE", "TOPIC", "COUNT"]
    assert rows(got) == rows(topics.topic_totals(spark, sf).select(got.columns))


def test_totals_beyond_int_fail_the_write(spark, sf, path):
    want = [r for r in topics.topic_totals(spark, sf).select("SOURCE", "TOPIC", "COUNT").collect()
            if r["COUNT"] is not None and not -2**31 <= r["COUNT"] < 2**31]
    assert want and rows(topics.topic_upsert_totals_int_sink(spark, sf)) == sorted(tuple(r) for r in want)
    totals = spark.createDataFrame([("s", "t", 2**31 - 1), (None, "t", None)], "SOURCE string, TOPIC string, COUNT long")
    topics.write_int_totals(totals, path)
    assert rows(spark.read.parquet(path)) == rows(totals)


def test_compacted_log_holds_the_last_record_of_each_key(spark, sf, path):
    log = spark.read.parquet(f"{sf}/topic_messages.parquet").select("topic", "partition", "offset", "timestamp", "key", "value")
    last = {}
    for r in log.orderBy("offset").collect():
        if r["key"] is not None:
            last[r["topic"], r["partition"], r["key"]] = r["offset"]
    got = topics.topic_log_compaction(spark, sf)
    assert {(r["topic"], r["partition"], r["key"]): r["offset"] for r in got.collect()} == last
    topics.compact_log(log.where("offset % 2 = 1"), f"{path}-odd")
    half = upsert_log.read_log(spark, f"{path}-odd").select(got.columns)
    topics.compact_log(half.unionByName(log.where("offset % 2 = 0")), path)
    assert rows(upsert_log.read_log(spark, path).select(got.columns)) == rows(got)


# ---------------------------------------------------------------- scores

def test_score_totals_survive_a_stop(spark, sf):
    assert rows(scores.changelog_score_totals_restart(spark, sf)) == rows(scores.score_totals(spark, sf))


def test_daily_snapshot_against_a_plain_replay(spark, sf):
    changes = {r["seq"]: r for r in spark.read.parquet(f"{sf}/score_changes.parquet").withColumn("s", F.unix_seconds("emitted_at")).collect()
               if r["op"] in ("+I", "-U", "+U", "-D")}
    day = {seq: date(1970, 1, 1) + timedelta(days=r["s"] // 86400) for seq, r in changes.items()}
    want, today = [], min(day.values())
    while today <= max(day.values()):
        state = defaultdict(lambda: [0, 0, 0])
        for seq, r in changes.items():
            if day[seq] <= today:
                sign, entry = (1 if r["op"][0] == "+" else -1), state[r["name"]]
                entry[0] += sign
                if r["score"] is not None:
                    entry[1] += sign
                    entry[2] += sign * r["score"]
        want += [(today, name, n, total if m else None) for name, (n, m, total) in state.items() if n > 0]
        today += timedelta(days=1)
    assert {tuple(r) for r in scores.score_daily_snapshot(spark, sf).collect()} == set(want)


# ---------------------------------------------------------------- change feeds

def test_changelog_stream_resumes_without_loss_or_repeats(spark, sf):
    got = cdc.cdc_article_changelog_stream(spark, sf)
    assert rows(got.select(cdc.CHANGELOG_COLUMNS)) == rows(cdc.cdc_article_changelog(spark, sf))
    r = got.first()
    assert json.loads(r["key"]) == {"id": r["id"]} and json.loads(r["value"])["title"] == r["title"]


def test_replica_stream_equals_the_batch_replica(spark, sf):
    assert rows(cdc.cdc_article_replica_stream(spark, sf)) == rows(cdc.replica(cdc.article_changelog(spark, sf)))


def test_comment_view_against_a_plain_replay(spark, sf):
    last = {"articles": {}, "comments": {}}
    for r in spark.read.parquet(f"{sf}/article_changes.parquet").select("payload").collect():
        e = json.loads(r["payload"])
        if e["source"]["db"] == "blog" and e["source"]["table"] in last:
            key = (e["after"] or e["before"])["id"]
            table, at = last[e["source"]["table"]], tuple(e["source"][c] for c in ("file", "pos", "row"))
            if key not in table or at > table[key][0]:
                table[key] = at, e["after"]
    comments = defaultdict(list)
    for _, row in last["comments"].values():
        if row:
            comments[row["article_id"]].append((row["id"], row["body"]))
    want = [(i, row["title"], row["author"], len(comments[i]), max(comments[i])[1] if comments[i] else None)
            for i, (_, row) in last["articles"].items() if row]
    assert {tuple(r) for r in cdc.cdc_article_comment_view(spark, sf).collect()} == set(want)


def test_member_times_are_read_on_the_servers_clock(spark):
    # Made-up members who joined at times that Berlin's clock showed once, twice and never.
    joined = [datetime(2024, 7, 1, 12), datetime(2024, 10, 27, 2, 30), datetime(2024, 3, 31, 2, 30), None]
    base = tempfile.mkdtemp(prefix="rivulet-members-")
    clock = [None if j is None else int(j.replace(tzinfo=timezone.utc).timestamp() * 1000) for j in joined]
    feed = [json.dumps({"op": "c", "source": {"db": "club", "table": "members", "file": "f", "pos": i, "row": 0}, "before": None,
                        "after": {"id": i, "nick": "n", "born_on": -1, "joined_at": ms, "last_seen": "2026-03-01T10:00:00Z"}}) for i, ms in enumerate(clock)]
    spark.createDataFrame([(f,) for f in feed], "payload string").write.parquet(f"{base}/member_changes.parquet")
    got = (cdc.cdc_replica_server_time_zone(spark, base, "Europe/Berlin").orderBy("id")
              .select("born_on", F.unix_seconds("joined_at"), F.unix_seconds("last_seen"), "tier").collect())
    want = [None if j is None else int(j.replace(tzinfo=ZoneInfo("Europe/Berlin"), fold=0).timestamp()) for j in joined]
    assert [tuple(r) for r in got] == [(date(1969, 12, 31), w, 1772359200, None) for w in want]


# ---------------------------------------------------------------- files
