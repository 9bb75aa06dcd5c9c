"""Topic jobs checked against a plain-Python model of message decoding."""

from collections import defaultdict
import json
import os
import re

import pytest

from rivulet.functions.json_codec import decode_counted_messages
from rivulet.plans import topics
from tests.util import read_pandas, rows, sort_rows

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _reject_constant(name):
    raise ValueError(name)


def model_decode(value):
    """Model decoder: (SOURCE, TOPIC, COUNT, error)."""
    if value is None:
        return (None, None, None, "null_value")
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return (None, None, None, "not_object")
    if not isinstance(obj, dict):
        return (None, None, None, "not_object")
    count = obj.get("COUNT")
    ok_count = None
    if count is None:
        ok_count = None
    elif isinstance(count, bool):
        return (None, None, None, "bad_count")
    elif isinstance(count, int):
        if not INT_MIN <= count <= INT_MAX:
            return (None, None, None, "bad_count")
        ok_count = count
    elif isinstance(count, str) and re.fullmatch(r"-?[0-9]+", count):
        ok_count = int(count)
        if not INT_MIN <= ok_count <= INT_MAX:
            return (None, None, None, "bad_count")
    else:
        return (None, None, None, "bad_count")
    src = obj.get("SOURCE")
    top = obj.get("TOPIC")
    return (src if isinstance(src, str) else None, top if isinstance(top, str) else None,
            ok_count, None)


# Made-up message bodies covering each decoding rule.
EDGE_VALUES = [
    '{"SOURCE":"a","TOPIC":"t","COUNT":12}', '{"TOPIC":"t","COUNT":"12","SOURCE":"a"}',
    '{"SOURCE":5,"COUNT":"-7"}', '{"SOURCE":"a","COU', '{"COUNT":1.5}', '{"COUNT":null}',
    '[1]', '"x"', '{"COUNT":99999999999999999999}', '{"COUNT":true}', '{"COUNT":{"a":1}}',
    ' {"COUNT":-3} ', '{"COUNT":1e3}', None, '{"COUNT":"n/a"}', '{"count":4}',
    '{"COUNT":"2147483648"}', '{"COUNT":2147483647}', '{"COUNT":"12\\n"}', '{"COUNT":" 12"}',
    '{"SOURCE":"Ünï ","TOPIC":null}', '{}', '', '{"a":1} x', '{"COUNT":"0012"}',
]


def test_plain_objects_are_parsed_once(spark):
    """Made-up bodies: what follows an object rejects it, whichever way that is found out."""
    whole = ['{"COUNT":1}', ' \t\r\n{"COUNT":1}\n ', '{}', '{"SOURCE":"}","COUNT":1}', '{"x":{"y":[1]},"COUNT":1}', '{"x":"{","COUNT":1}']
    broken = ['{"COUNT":1} x', '{"COUNT":1}}', '{"COUNT":1}] }', '{"COUNT":1},{"COUNT":1}', '{"COUNT":1}{', '{"COUNT":1}\u00a0', '\f{"COUNT":1}',
              '\ufeff{"COUNT":1}', '{COUNT}', '[{"COUNT":1}]', '{"COUNT":1', '"{}"', '', ' ']
    df = decode_counted_messages(spark.createDataFrame([(v,) for v in [*whole, *broken, None]], "value string"))
    errors = {r["value"]: r["error"] for r in df.collect()}
    assert errors == dict.fromkeys(whole) | dict.fromkeys(broken, "not_object") | {None: "null_value"}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RLIKE.* OR .*concat\(\[", plan)  # parsed again only if the pattern doesn't hold


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(EDGE_VALUES)], "i int, value string")
    got = decode_counted_messages(df).select(
        "i", "SOURCE", "TOPIC", "COUNT", "error").orderBy("i").collect()
    for r in got:
        assert tuple(r)[1:] == model_decode(EDGE_VALUES[r[0]]), EDGE_VALUES[r[0]]


@pytest.fixture(scope="module")
def model(sf):
    pdf = read_pandas(sf, "topic_messages").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for rec in pdf.itertuples(index=False):
        out.append((rec.partition, rec.offset, rec.timestamp) + model_decode(rec.value))
    return out


def test_json_decode(spark, sf, model):
    got = rows(topics.topic_json_decode(spark, sf))
    assert got == sort_rows([(p, o, s, t, c, e) for p, o, _, s, t, c, e in model])


def test_reject_counts(spark, sf, model):
    counts = defaultdict(int)
    for p, _, _, _, _, _, e in model:
        if e is not None:
            counts[(p, e)] += 1
    assert rows(topics.topic_reject_counts(spark, sf)) == sort_rows(
        [(p, e, n) for (p, e), n in counts.items()])


def _totals(model):
    acc = {}
    for _, _, _, s, t, c, e in model:
        if e is None:
            cur = acc.get((s, t), None)
            acc[(s, t)] = cur if c is None else (c if cur is None else cur + c)
    return acc


def test_upsert_totals_stream_equals_model(spark, sf, model):
    got = topics.topic_upsert_totals(spark, sf)
    expected = _totals(model)
    assert rows(got.select("SOURCE", "TOPIC", "COUNT")) == sort_rows(
        [(s, t, c) for (s, t), c in expected.items()])
    for r in got.collect():
        assert json.loads(r["key"]) == {"SOURCE": r["SOURCE"], "TOPIC": r["TOPIC"]}
        assert json.loads(r["value"]) == {"SOURCE": r["SOURCE"], "TOPIC": r["TOPIC"],
                                          "COUNT": r["COUNT"]}


def test_batch_totals_match_stream(spark, sf):
    assert rows(topics.topic_totals(spark, sf)) == rows(topics.topic_upsert_totals(spark, sf))


def test_latest_per_key(spark, sf, model):
    best = {}
    for p, o, ts, s, t, c, e in model:
        if e is None:
            k = (ts, p, o)
            if (s, t) not in best or best[(s, t)][0] < k:
                best[(s, t)] = (k, c)
    expected = [(s, t, c, k[0], k[1], k[2]) for (s, t), (k, c) in best.items()]
    assert rows(topics.topic_latest_per_key(spark, sf)) == sort_rows(expected)


def test_hourly_top_k(spark, sf, model):
    per = defaultdict(lambda: None)
    for _, _, ts, s, _, c, e in model:
        if e is None and s is not None:
            hour = ts.floor("h")
            key = (hour, s)
            if c is not None:
                per[key] = c if per[key] is None else per[key] + c
            else:
                per[key] = per[key]
    by_hour = defaultdict(list)
    for (h, s), tot in per.items():
        if tot is not None:
            by_hour[h].append((s, tot))
    expected = []
    for h, items in by_hour.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        for i, (s, tot) in enumerate(items[:10]):
            expected.append((h, i + 1, s, tot))
    assert rows(topics.topic_hourly_source_top_k(spark, sf)) == sort_rows(expected)


def test_late_report(spark, sf):
    pdf = read_pandas(sf, "topic_messages").drop_duplicates(["topic", "partition", "offset"])
    expected = []
    for _, g in pdf.sort_values("offset").groupby(["topic", "partition"]):
        hi = None
        for rec in g.itertuples(index=False):
            if hi is not None and rec.timestamp < hi - __import__("pandas").Timedelta(seconds=20):
                lag = (hi - rec.timestamp) // __import__("pandas").Timedelta(milliseconds=1)
                expected.append((rec.partition, rec.offset, rec.timestamp, lag))
            hi = rec.timestamp if hi is None else max(hi, rec.timestamp)
    got = rows(topics.topic_late_message_report(spark, sf))
    assert got == sort_rows(expected)
    assert got


def test_late_report_chunked_equals_single_window(spark, sf):
    recs = topics.read_messages(spark, sf).select(*topics.IDENTITY, "timestamp").dropDuplicates(
        topics.IDENTITY)
    small = rows(topics.with_partition_high_water(recs, chunk_span=97))
    big = rows(topics.with_partition_high_water(recs))
    assert small == big


def test_quantiles_within_rank_error(spark, sf, model):
    groups = defaultdict(list)
    for _, _, _, _, t, c, e in model:
        if e is None and c is not None:
            groups[t].append(c)
    got = topics.topic_count_quantiles_approx(spark, sf).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[r["TOPIC"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_distinct_sources_within_error(spark, sf):
    pdf = read_pandas(sf, "topic_messages")
    exact = defaultdict(set)
    for rec in pdf.itertuples(index=False):
        s, t, _, e = model_decode(rec.value)
        if e is None:
            key = (rec.timestamp.floor("h").tz_localize(None), t)
            exact[key]
            if s is not None:
                exact[key].add(s)
    got = topics.topic_distinct_sources_approx(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        true = len(exact[(__import__("pandas").Timestamp(r["hour_start"]), r["TOPIC"])])
        assert abs(r["sources"] - true) <= max(0.15 * true, 2)


def test_heavy_hitters_bounds(spark, sf, model):
    counts = defaultdict(int)
    n = 0
    for _, _, _, s, _, _, e in model:
        if e is None:
            n += 1
            if s is not None:
                counts[s] += 1
    got = {r["SOURCE"]: r["messages"] for r in topics.topic_heavy_hitters_approx(spark, sf).collect()}
    for s, c in counts.items():
        if c >= 0.015 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.005 * n


def test_upsert_read_back(spark, sf):
    pdf = read_pandas(sf, "topic_messages").drop_duplicates(["topic", "partition", "offset"])
    pdf = pdf[pdf["key"].notna()]
    expected = []
    for key, g in pdf.groupby("key"):
        if g["partition"].nunique() > 1:
            last = g.sort_values(["timestamp", "partition", "offset"]).iloc[-1]
        else:
            last = g.sort_values(["partition", "offset"]).iloc[-1]
        if last["value"] is not None:
            expected.append((key, last["value"], last["partition"], last["offset"]))
    assert rows(topics.upsert_topic_read_back(spark, sf)) == sort_rows(expected)


def test_int_sink_fails_when_a_total_does_not_fit(spark, sf):
    totals = topics.running_totals(topics.accepted_messages(topics.read_messages(spark, sf)))
    too_big = totals.filter("COUNT > 2147483647 OR COUNT < -2147483648").count()
    if too_big == 0:
        pytest.skip("no total exceeds 32 bits in this table")
    with pytest.raises(Exception):
        topics.upsert_records(totals, count_type="int").collect()
    assert topics.upsert_records(totals).count() == totals.count()


def test_strict_decoding_fails_on_first_bad_message(spark, sf):
    with pytest.raises(Exception):
        topics.topic_json_decode(spark, sf, strict=True).collect()


def test_latest_stream_equals_batch(spark, sf):
    assert rows(topics.topic_latest_per_key(spark, sf)) == rows(topics.topic_latest_per_key_batch(spark, sf))
