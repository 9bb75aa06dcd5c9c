"""Streaming jobs: replay, positional views, rolling files and watermarks,
checked against the input and against the bounds a watermark allows."""

from collections import Counter, defaultdict

import pandas as pd

from rivulet.plans import streams
from tests.util import read_pandas, rows, sort_rows


def test_replay_equals_input(spark, sf):
    got = rows(streams.stream_replay_bounded(spark, sf))
    assert got == rows(spark.read.parquet(f"{sf}/name_events.parquet"))


def test_name_upper(spark, sf):
    pdf = read_pandas(sf, "name_events")
    expected = [(r.event_id, None if r.name is None else r.name.upper())
                for r in pdf.itertuples(index=False)]
    assert rows(streams.name_upper(spark, sf)) == sort_rows(expected)


def test_rolling_files_round_trip(spark, sf):
    pdf = read_pandas(sf, "text_lines")
    got = streams.text_lines_rolling_files(spark, sf, records_per_file=700)
    assert Counter(r[0] for r in got.collect()) == Counter(pdf["value"])
    per_file = got.groupBy(__import__("pyspark.sql.functions", fromlist=["x"]).input_file_name()).count()
    assert max(r[1] for r in per_file.collect()) <= 700


def _window_bounds(events, width_s, delay_s, key_cols, value=None, group=None):
    """Per (window, key): (sum over surely-kept rows, sum over all rows)."""
    lo, hi = defaultdict(int), defaultdict(int)
    high = {}
    for r in events:
        g = r[group] if group else None
        m = high.get(g)
        surely = m is None or r["ts"] >= m - pd.Timedelta(seconds=delay_s)
        start = r["ts"].floor(f"{width_s}s")
        key = (start, *[r[k] for k in key_cols])
        v = 1 if value is None else (r[value] or 0)
        hi[key] += v
        if surely:
            lo[key] += v
        high[g] = r["ts"] if m is None else max(m, r["ts"])
    return lo, hi, max(r["ts"] for r in events)


def test_name_window_counts_watermarked(spark, sf):
    pdf = read_pandas(sf, "name_events").drop_duplicates("event_id").sort_values("event_id")
    pdf["ts"] = pdf["ts"].dt.tz_localize(None)
    events = [{"ts": r.ts, "name": r.name} for r in pdf.itertuples(index=False)]
    lo, hi, last = _window_bounds(events, 5, 20, ["name"])
    got = {(r[0], r[1]): r[2] for r in rows(streams.name_window_counts_watermarked(spark, sf))}
    for key, n in got.items():
        assert lo[key] <= n <= hi[key], key
    for key in hi:
        if key[0] + pd.Timedelta(seconds=5) < last - pd.Timedelta(seconds=20) and lo[key] > 0:
            assert key in got, key


def test_topic_minute_totals_watermarked(spark, sf):
    from tests.test_topics import model_decode
    pdf = read_pandas(sf, "topic_messages").drop_duplicates(["topic", "partition", "offset"])
    pdf = pdf.sort_values(["partition", "offset"])
    pdf["ts"] = pdf["timestamp"].dt.tz_localize(None)
    events = []
    for r in pdf.itertuples(index=False):
        s, t, c, e = model_decode(r.value)
        if e is None:
            events.append({"ts": r.ts, "SOURCE": s, "TOPIC": t, "COUNT": c, "p": r.partition})
    got = {(r[0], r[1], r[2]): r[3] for r in rows(streams.topic_minute_totals_watermarked(spark, sf))}
    lo_all = defaultdict(list)
    high = {}
    for ev in events:
        m = high.get(ev["p"])
        surely = m is None or ev["ts"] >= m - pd.Timedelta(seconds=20)
        key = (ev["ts"].floor("60s"), ev["SOURCE"], ev["TOPIC"])
        lo_all[key].append((surely, ev["COUNT"]))
        high[ev["p"]] = ev["ts"] if m is None else max(m, ev["ts"])
    last = max(ev["ts"] for ev in events)
    for key, total in got.items():
        vals = lo_all[key]
        sure = sum(c or 0 for s, c in vals if s)
        if all((c or 0) >= 0 for _, c in vals):
            assert sure <= (total or 0) <= sum(c or 0 for _, c in vals), key
    for key, vals in lo_all.items():
        if key[0] + pd.Timedelta(minutes=1) < last - pd.Timedelta(seconds=20) and any(s for s, _ in vals):
            assert key in got, key


def test_emit_once_window_counts(spark, sf):
    from tests.test_words import model_split
    pdf = read_pandas(sf, "text_lines")
    totals = Counter(w for v in pdf["value"] for w in model_split(v))
    got = streams.window_word_count_emit_once(spark, sf).collect()
    keys = [(r["window_start"], r["word"]) for r in got]
    assert len(keys) == len(set(keys))
    per_word = Counter()
    for r in got:
        assert r["cnt"] >= 1
        assert (r["window_end"] - r["window_start"]).total_seconds() == 5
        assert r["window_start"].timestamp() % 5 == 0
        per_word[r["word"]] += r["cnt"]
    assert per_word == totals


def test_stream_trace_equals_batch(spark, sf):
    from rivulet.plans import scores
    assert rows(scores.stream_score_trace(spark, sf)) == rows(scores.changelog_score_trace(spark, sf))
