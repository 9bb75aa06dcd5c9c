"""Lookup jobs checked against dictionary lookups in plain Python."""

import os
import pytest

from rivulet.plans import lookups
from tests.util import read_pandas, rows, sort_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _n(v):
    return None if v is None or v != v else v


@pytest.fixture(scope="module")
def side(sf):
    return read_pandas(sf, "person_ages").sort_values("row_no")


@pytest.fixture(scope="module")
def events(sf):
    return read_pandas(sf, "name_events").drop_duplicates("event_id")


def _latest(side):
    last = {}
    for r in side.itertuples(index=False):
        last[_n(r.name)] = (_n(r.age), r.row_no)
    return last


def test_latest(spark, sf, side):
    expected = [(k, None if a is None else int(a), n) for k, (a, n) in _latest(side).items()]
    assert rows(lookups.person_ages_latest(spark, sf)) == sort_rows(expected)


def test_enrich(spark, sf, side, events):
    last = _latest(side)
    expected = []
    for e in events.itertuples(index=False):
        name = _n(e.name)
        age = last.get(name, (None, None))[0]
        age = None if age is None else int(age)
        label = f"{'null' if name is None else name}->{'null' if age is None else age}"
        expected.append((e.event_id, e.ts, name, age, label))
    assert rows(lookups.age_lookup_enrich(spark, sf)) == sort_rows(expected)


def test_enrich_plan_broadcasts(spark, sf):
    plan = lookups.age_lookup_enrich(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_as_of(spark, sf, side, events):
    versions = {}
    for r in side.itertuples(index=False):
        versions.setdefault(_n(r.name), []).append((r.updated_at, r.row_no, _n(r.age)))
    expected = []
    for e in events.itertuples(index=False):
        best = None
        for t, n, a in versions.get(_n(e.name), []):
            if t <= e.ts and (best is None or n > best[0]):
                best = (n, a)
        age = None if best is None or best[1] is None else int(best[1])
        expected.append((e.event_id, e.ts, _n(e.name), age, None if best is None else best[0]))
    assert rows(lookups.age_lookup_as_of(spark, sf)) == sort_rows(expected)


def test_miss_report(spark, sf, side, events):
    names = {_n(n) for n in side["name"]}
    agg = {}
    for e in events.itertuples(index=False):
        name = _n(e.name)
        if name in names:
            continue
        c, lo, hi = agg.get(name, (0, e.ts, e.ts))
        agg[name] = (c + 1, min(lo, e.ts), max(hi, e.ts))
    expected = [(k, c, lo, hi) for k, (c, lo, hi) in agg.items()]
    assert rows(lookups.age_lookup_miss_report(spark, sf)) == sort_rows(expected)


def test_broadcast_only_within_bounds(spark, sf):
    from rivulet.operators.lookup import checked_broadcast, side_size
    side = spark.read.parquet(f"{sf}/person_ages.parquet")
    n, size = side_size(side)
    assert n == side.count() and size > 0
    events = spark.read.parquet(f"{sf}/name_events.parquet")
    small = events.join(checked_broadcast(side), "name", "left")
    big = events.join(checked_broadcast(side, max_rows=10), "name", "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
