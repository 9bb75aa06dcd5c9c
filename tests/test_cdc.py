"""CDC jobs checked against a sequential replay of the envelopes in Python."""

from collections import Counter
import json
import os
import re

import pytest

from rivulet.plans import cdc
from tests.util import read_pandas, rows, sort_rows

COLS = ["id", "title", "author", "submission_date"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def feed(sf):
    return read_pandas(sf, "article_changes")


@pytest.fixture(scope="module")
def events(feed):
    seen, out = set(), []
    for p in feed["payload"]:
        if p in seen:
            continue
        seen.add(p)
        out.append(json.loads(p))
    return out


def model_changelog(events, db="blog", table="articles"):
    evs = [e for e in events if e["source"]["db"] == db and e["source"]["table"] == table]
    snaps = [(e["source"]["file"], e["source"]["pos"]) for e in evs if e["op"] == "r"]
    snap = min(snaps) if snaps else None
    rows_ = []
    for e in evs:
        s = e["source"]
        if e["op"] != "r" and snap is not None and (s["file"], s["pos"]) < snap:
            continue
        pos = (s["file"], s["pos"], s["row"])
        img = lambda d: tuple(d.get(c) for c in COLS)
        if e["op"] in ("r", "c"):
            rows_.append(("+I", *img(e["after"]), *pos, 0, e["ts_ms"], s["ts_ms"], e["op"]))
        elif e["op"] == "u":
            rows_.append(("-U", *img(e["before"]), *pos, 0, e["ts_ms"], s["ts_ms"], e["op"]))
            rows_.append(("+U", *img(e["after"]), *pos, 1, e["ts_ms"], s["ts_ms"], e["op"]))
        else:
            rows_.append(("-D", *img(e["before"]), *pos, 0, e["ts_ms"], s["ts_ms"], e["op"]))
    return sorted(rows_, key=lambda r: (r[5], r[6], r[7], r[8]))


def model_replica(changelog):
    table = {}
    for r in changelog:
        if r[0] in ("+I", "+U"):
            table[r[1]] = r[1:5]
        elif r[0] == "-D":
            table.pop(r[1], None)
    return list(table.values())


def test_capture_filter(spark, sf, feed):
    keep = []
    for r in feed.itertuples(index=False):
        s = json.loads(r.payload)["source"]
        if re.fullmatch("blog", s["db"]) and re.fullmatch("blog.articles", f"{s['db']}.{s['table']}"):
            keep.append((r.line_no, r.received_at, r.payload))
    assert rows(cdc.cdc_capture_filter(spark, sf)) == sort_rows(keep)


def test_change_counts(spark, sf, events):
    c = Counter((e["source"]["db"], e["source"]["table"], e["op"]) for e in events)
    assert rows(cdc.cdc_change_counts(spark, sf)) == sort_rows([(*k, n) for k, n in c.items()])


def test_changelog(spark, sf, events):
    expected = [r[:10] for r in model_changelog(events)]
    assert rows(cdc.cdc_article_changelog(spark, sf)) == sort_rows(expected)


def test_replica(spark, sf, events):
    assert rows(cdc.cdc_article_replica(spark, sf)) == sort_rows(model_replica(model_changelog(events)))


def test_replica_ignores_replayed_overlap(spark, sf):
    rows_ = cdc.article_changelog(spark, sf)
    assert rows(cdc.replica(rows_.unionByName(rows_))) == rows(cdc.replica(rows_))


def test_as_of(spark, sf, events):
    for t in (cdc.DEFAULT_AS_OF_MS, 1772500000000):
        cl = [r for r in model_changelog(events) if r[11] == "r" or r[10] <= t]
        got = rows(cdc.cdc_article_as_of(spark, sf, as_of_ms=t))
        assert got == sort_rows(model_replica(cl))


def test_history(spark, sf, events):
    cl = model_changelog(events)
    out, open_ = [], {}
    counts = Counter()
    for r in cl:
        op, key = r[0], r[1]
        if op in ("+I", "+U"):
            counts[key] += 1
            rec = [key, counts[key], *r[2:5], *r[5:8], None, None, None, False]
            out.append(rec)
            open_[key] = rec
        elif key in open_:
            rec = open_.pop(key)
            rec[8:12] = [*r[5:8], op == "-D"]
    assert rows(cdc.cdc_article_history(spark, sf)) == sort_rows([tuple(r) for r in out])


def test_comment_counts(spark, sf, events):
    c = Counter()
    for e in events:
        s = e["source"]
        if s["db"] != "blog" or s["table"] != "comments":
            continue
        if e["op"] in ("c", "r"):
            c[e["after"]["article_id"]] += 1
        elif e["op"] == "d":
            c[e["before"]["article_id"]] -= 1
        elif e["op"] == "u":
            c[e["before"]["article_id"]] -= 1
            c[e["after"]["article_id"]] += 1
    assert rows(cdc.cdc_comment_counts(spark, sf)) == sort_rows([(k, v) for k, v in c.items() if v > 0])


def test_history_small_chunks_equal_large(spark, sf):
    rows_ = cdc.article_changelog(spark, sf)
    assert rows(cdc.version_history(rows_, chunk_span=50000)) == rows(cdc.version_history(rows_))


def test_capture_lag(spark, sf, feed):
    first = {}
    for r in feed.itertuples(index=False):
        if r.payload not in first or r.received_at < first[r.payload]:
            first[r.payload] = r.received_at
    lags = {}
    for p, at in first.items():
        e = json.loads(p)
        if e["op"] == "r":
            continue
        key = (e["source"]["db"], e["source"]["table"])
        lags.setdefault(key, []).append(int(at.value // 1_000_000) - e["source"]["ts_ms"])
    got = cdc.cdc_capture_lag(spark, sf).collect()
    assert {(r["db"], r["table_name"]) for r in got} == set(lags)
    for r in got:
        vals = sorted(lags[(r["db"], r["table_name"])])
        assert (r["events"], r["min_lag_ms"], r["max_lag_ms"]) == (len(vals), vals[0], vals[-1])
        assert r["p50_lag_ms"] in vals
