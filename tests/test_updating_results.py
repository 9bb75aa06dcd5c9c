"""Feeds and tables that start from, or build on, results that keep changing, against plain replays."""

import random
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.plans import cdc, live_feed, scores, standings
from rivulet.sinks import upsert_log
from rivulet.streaming.replay import SLICE, replay_in_slices
from tests.util import rows

LOG = f"op string, {cdc.ARTICLE_SCHEMA}, file string, pos bigint, row int, ord int, at bigint"


def made_up_log(rng, ids, steps):
    """A log of made-up articles, and the table after each of its times."""
    table, log, states = {}, [], [{}]
    for at in range(1, steps + 1):
        i = rng.randrange(ids)
        row = (f"title {at}", "someone", None)
        place = (f"log.{at // 50:03}", at, 0)
        if i not in table:
            log.append(("+I", i, *row, *place, 0, at))
            table[i] = row
        elif rng.random() < 0.3:
            log.append(("-D", i, *table.pop(i), *place, 0, at))
        else:
            log += [("-U", i, *table[i], *place, 0, at), ("+U", i, *row, *place, 1, at)]
            table[i] = row
        states.append(dict(table))
    return log, states


@pytest.mark.parametrize("width", [1, 7, 100])
def test_feed_from_a_live_table(spark, width):
    rng = random.Random(width)
    log, states = made_up_log(rng, 60, 400)
    bounds = {k: sorted(rng.sample(range(401), 2)) for k in range(60 // width + 1)}
    reads = [(k, start, end, None, None, None, None) for k, (start, end) in bounds.items()]
    for i in range(60):  # each row is read at some time during its range's read
        state = states[rng.randint(*bounds[i // width])]
        if i in state:
            reads.append((i // width, None, None, i, *state[i]))
    reads = spark.createDataFrame(reads, f"{live_feed.BOUNDS}, {cdc.ARTICLE_SCHEMA}")
    later = [r for r in log if r[-1] >= bounds[r[1] // width][0]]
    feed = live_feed.live_feed(reads, spark.createDataFrame(later, LOG), F.floor(F.col("id") / width)).collect()

    at_end = {i: states[bounds[i // width][1]].get(i) for i in range(60)}
    first = {r["id"]: tuple(r)[2:5] for r in feed if r["file"] == ""}
    assert first == {i: row for i, row in at_end.items() if row}
    assert sorted((tuple(r) for r in feed if r["file"]), key=str) == sorted((r[:-1] for r in log if r[-1] > bounds[r[1] // width][1]), key=str)
    table = {}
    for r in sorted(feed, key=lambda r: (r["file"], r["pos"], r["row"], r["ord"])):
        if r["op"][0] == "-":
            assert table.pop(r["id"]) == tuple(r)[2:5]
        else:
            assert r["id"] not in table
            table[r["id"]] = tuple(r)[2:5]
    assert table == states[-1]


def test_ranges_are_read_side_by_side(spark):
    def read_rows(low, high):
        for start in range(int(low), int(high), 3):
            keys = list(range(start, min(start + 3, int(high))))
            yield pd.DataFrame({"id": keys, "title": [f"t{k}" for k in keys]})

    ranges = spark.createDataFrame([(0, 0, 5), (1, 5, 10), (2, 10, 10)], "range long, low long, high long")
    path = f"{tempfile.mkdtemp(prefix='rivulet-ranges-')}/reads"
    got = live_feed.read_ranges(ranges, read_rows, lambda: 5, "id bigint, title string", path)
    assert rows(got.where("id is not null").select("range", "id", "title")) == [(i // 5, i, f"t{i}") for i in range(10)]
    assert rows(live_feed.range_bounds(got)) == [(0, 5, 5), (1, 5, 5), (2, 5, 5)]


def test_score_distribution(spark, sf):
    want = Counter(r["score"] for r in scores.score_totals(spark, sf).collect())
    assert {r["total"]: r["names"] for r in standings.changelog_score_distribution(spark, sf).collect()} == want


def test_distribution_follows_totals_that_change_and_vanish(spark):
    work = tempfile.mkdtemp(prefix="rivulet-distribution-")
    schema = "seq long, op string, name string, score int, emitted_at timestamp"
    # Made-up changes: a name moves, one loses its last row, one has no score, one is retracted before it is inserted.
    batches = [[(1, "+I", "ann", 5, None), (2, "+I", "bo", 5, None), (3, "+I", None, None, None), (8, "-D", "cy", 1, None)],
               [(4, "-U", "ann", 5, None), (5, "+U", "ann", 0, None), (7, "+I", "cy", 1, None)], [(6, "-D", "bo", 5, None)]]
    want = [{5: 2, None: 1}, {5: 1, 0: 1, None: 1}, {0: 1, None: 1}]
    for i, (changes, counts) in enumerate(zip(batches, want, strict=True)):
        spark.createDataFrame(changes, schema).write.parquet(f"{work}/feed/b{i}")
        standings.keep_distribution(spark, spark.readStream.schema(schema).parquet(f"{work}/feed/*"), work)
        assert {r["total"]: r["names"] for r in standings.read_distribution(spark, work).collect()} == counts


def test_leaderboard(spark, sf):
    totals = [(r["name"], r["score"]) for r in scores.score_totals(spark, sf).collect() if r["score"] is not None]
    top = sorted(totals, key=lambda t: (-t[1], t[0] is None, t[0]))[:10]
    assert rows(standings.changelog_score_leaderboard(spark, sf)) == [(k, *t) for k, t in enumerate(top, 1)]
    tied = spark.createDataFrame([("b", 1), (None, 1), ("a", 1), ("c", None), ("Z", 2)], "name string, score long")
    assert [tuple(r) for r in standings.leaders(tied, 4).collect()] == [(1, "Z", 2), (2, "a", 1), (3, "b", 1), (4, None, 1)]


def plain_trace(changes):
    state = defaultdict(lambda: [0, 0, 0])
    for seq, op, name, score in sorted(changes):
        s, sign = state[name], 1 if op[0] == "+" else -1
        before = s[0] > 0, s[2] if s[1] > 0 else None
        s[0], s[1], s[2] = s[0] + sign, s[1] + sign * (score is not None), s[2] + sign * (score or 0)
        after = s[0] > 0, s[2] if s[1] > 0 else None
        if before[0] and after[0]:
            if before != after:
                yield from ((seq, 0, name, "-U", before[1]), (seq, 1, name, "+U", after[1]))
        elif after[0]:
            yield seq, 0, name, "+I", after[1]
        elif before[0]:
            yield seq, 0, name, "-D", before[1]


@pytest.mark.parametrize("slices", [1, 5])
def test_trace_of_changes_out_of_order(spark, slices):
    rng = random.Random(4)
    live, changes = [], []
    for seq in range(1, 600):  # made-up changes, one a second
        if live and rng.random() < 0.4:
            changes.append((seq, rng.choice(["-D", "-U"]), *live.pop(rng.randrange(len(live)))))
        else:
            live.append((rng.choice(["ann", "bo", None]), rng.choice([None, 0, 3, 8])))
            changes.append((seq, "+I", *live[-1]))
    arrival = {c[0]: c[0] + rng.randrange(15) + (100 if c[0] % 97 == 0 else 0) for c in changes}
    changes.sort(key=lambda c: arrival[c[0]])
    size = -(-len(changes) // slices)
    sliced = [(*c, i // size) for i, c in enumerate(changes)] + [(4_000_000_000, None, None, None, slices)]
    table = spark.createDataFrame(sliced, f"seq long, op string, name string, score int, {SLICE} int").withColumn("emitted_at", F.timestamp_seconds("seq"))
    work = tempfile.mkdtemp(prefix="rivulet-ordered-")
    replay_in_slices(spark, table, slices + 1, work, lambda stream: scores.ordered_trace_writer(stream, f"{work}/trace", f"{work}/late"))
    late = upsert_log.read_log(spark, f"{work}/late").select("seq", "op", "name", "score", F.unix_seconds("emitted_at")).collect()
    highest, may_be_late = 0, set()
    for c in changes:
        if c[0] < highest - 20:
            may_be_late.add(c[0])
        highest = max(highest, c[0])
    aside = {r["seq"] for r in late}
    assert aside <= may_be_late and bool(aside) == (slices > 1)
    assert {tuple(r) for r in late} == {(*c, c[0]) for c in changes if c[0] in aside}
    trace = upsert_log.read_log(spark, f"{work}/trace").select("seq", "ord", "name", "op", "score").collect()
    assert sorted(map(tuple, trace), key=str) == sorted(plain_trace([c for c in changes if c[0] not in aside]), key=str)
