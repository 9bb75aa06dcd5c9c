"""Changelog jobs checked against a sequential replay in plain Python."""

from collections import Counter, defaultdict
import json
import os

import pytest

from rivulet.plans import scores
from tests.util import read_pandas, rows, sort_rows

VALID = ("+I", "-U", "+U", "-D")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _w(op):
    return 1 if op in ("+I", "+U") else -1


@pytest.fixture(scope="module")
def changes(sf):
    pdf = read_pandas(sf, "score_changes")
    pdf = pdf.drop_duplicates("seq").sort_values("seq")
    out = []
    for r in pdf.itertuples(index=False):
        score = None if r.score != r.score or r.score is None else int(r.score)
        out.append((int(r.seq), r.op, r.name, score, r.emitted_at))
    return out


def _valid(changes):
    return [c for c in changes if c[1] in VALID]


def _sums(changes):
    acc = defaultdict(lambda: [0, 0, 0])
    for _, op, name, score, _ in _valid(changes):
        w = _w(op)
        acc[name][0] += w
        if score is not None:
            acc[name][1] += w
            acc[name][2] += w * score
    return acc


def test_totals_stream_and_batch(spark, sf, changes):
    expected = sort_rows([(k, t if m else None) for k, (n, m, t) in _sums(changes).items() if n > 0])
    assert rows(scores.changelog_score_totals(spark, sf)) == expected
    assert rows(scores.score_totals(spark, sf)) == expected


def test_row_counts(spark, sf, changes):
    expected = [(k, n, m) for k, (n, m, _) in _sums(changes).items() if n > 0]
    assert rows(scores.score_row_counts(spark, sf)) == sort_rows(expected)


def test_multiset(spark, sf, changes):
    c = Counter()
    for _, op, name, score, _ in _valid(changes):
        c[(name, score)] += _w(op)
    assert rows(scores.score_table_multiset(spark, sf)) == sort_rows(
        [(n, s, k) for (n, s), k in c.items() if k > 0])


def test_keyed(spark, sf, changes):
    last = {}
    for seq, op, name, score, _ in _valid(changes):
        last[name] = (seq, op, score)
    expected = [(n, s, q) for n, (q, op, s) in last.items() if op in ("+I", "+U")]
    assert rows(scores.score_table_keyed(spark, sf)) == sort_rows(expected)


def model_trace(changes):
    state = defaultdict(lambda: [0, 0, 0])
    out = []
    for seq, op, name, score, _ in _valid(changes):
        n, m, t = state[name]
        old = t if m > 0 else None
        w = _w(op)
        n2, m2, t2 = n + w, m + (w if score is not None else 0), t + (w * score if score is not None else 0)
        new = t2 if m2 > 0 else None
        if n <= 0 < n2:
            out.append((seq, 0, name, "+I", new))
        elif n > 0 and n2 > 0 and new != old:
            out += [(seq, 0, name, "-U", old), (seq, 1, name, "+U", new)]
        elif n > 0 >= n2:
            out.append((seq, 0, name, "-D", old))
        state[name] = [n2, m2, t2]
    return out


def test_trace_and_upsert_records(spark, sf, changes):
    trace = model_trace(changes)
    assert rows(scores.changelog_score_trace(spark, sf)) == sort_rows(trace)
    records = rows(scores.score_totals_upsert_records(spark, sf))
    current = {}
    for seq, ord_, key, value in sorted(records, key=lambda r: (r[0], r[1])):
        if value is None:
            current.pop(key, None)
        else:
            current[key] = json.loads(value)
    expected = {json.dumps({"name": k}, separators=(",", ":")): {"name": k, "score": t if m else None}
                for k, (n, m, t) in _sums(changes).items() if n > 0}
    assert {json.dumps(json.loads(k), separators=(",", ":")): v for k, v in current.items()} == expected


def test_validate(spark, sf):
    pdf = read_pandas(sf, "score_changes")
    statuses = []
    seen = set()
    firsts = []
    for r in pdf.sort_values("seq").itertuples(index=False):
        if r.seq in seen:
            statuses.append((int(r.seq), "repeat"))
            continue
        seen.add(r.seq)
        firsts.append(r)
    rest = []
    for r in firsts:
        if r.op not in VALID:
            statuses.append((int(r.seq), "bad_op"))
        else:
            rest.append(r)
    bag = Counter()
    for i, r in enumerate(rest):
        score = None if r.score != r.score else int(r.score)
        key = (r.name, score)
        if r.op in ("+I", "+U"):
            bag[key] += 1
        elif bag[key] > 0:
            bag[key] -= 1
        else:
            statuses.append((int(r.seq), "absent"))
            continue
        if r.op == "-U":
            nxt = rest[i + 1] if i + 1 < len(rest) else None
            if nxt is None or nxt.op != "+U" or nxt.name != r.name:
                statuses.append((int(r.seq), "orphan_update"))
    assert rows(scores.score_changelog_validate(spark, sf)) == sort_rows(statuses)


def test_envelopes_round_trip(spark, sf, changes):
    got = scores.score_changelog_envelopes(spark, sf).collect()
    decoded = []
    for r in got:
        env = json.loads(r["payload"])
        assert env["op"] == r["op"]
        b, a = env["before"], env["after"]
        if r["op"] == "u":
            decoded += [(r["seq"], "-U", b["name"], b["score"]), (None, "+U", a["name"], a["score"])]
        elif r["op"] == "c":
            decoded.append((r["seq"], "+?", a["name"], a["score"]))
        else:
            decoded.append((r["seq"], "-?", b["name"], b["score"]))
    valid = _valid(changes)
    assert len(decoded) == len(valid)
    by_seq = {c[0]: c for c in valid}
    for seq, kind, name, score in decoded:
        if seq is not None:
            c = by_seq[seq]
            assert (c[2], c[3]) == (name, score)
            assert kind[0] == ("+" if c[1] in ("+I", "+U") else "-")


def test_quarantine_keeps_full_rows(spark, sf):
    import tempfile
    path = tempfile.mkdtemp(prefix="rivulet-quarantine-") + "/q"
    scores.quarantine_failed_changes(spark, sf, path)
    back = spark.read.parquet(path)
    assert back.columns == ["seq", "op", "name", "score", "emitted_at", "status"]
    assert rows(back.select("seq", "status")) == rows(scores.score_changelog_validate(spark, sf))


def test_validate_small_chunks_equal_large(spark, sf):
    from rivulet.operators.validate import validate_changes
    raw = scores.read_changes(spark, sf)
    small = validate_changes(raw, ["name"], ["score"], chunk_span=70)
    assert rows(small.select("seq", "status")) == rows(scores.score_changelog_validate(spark, sf))
