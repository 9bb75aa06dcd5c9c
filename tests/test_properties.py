"""Generated valid changelogs: the Spark operators agree with a multiset
model, and applying the change trace gives the totals."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.operators import changelog as cl
from rivulet.sources.values import values
from tests.util import rows, sort_rows

NAMES = st.sampled_from(["a", "b", "Mira", None])
SCORES = st.one_of(st.none(), st.integers(-5, 5))


@st.composite
def changelogs(draw):
    bag, out, seq = Counter(), [], 0
    for _ in range(draw(st.integers(1, 25))):
        live = [k for k, n in bag.items() if n > 0]
        kind = draw(st.sampled_from(["insert", "delete", "update"] if live else ["insert"]))
        if kind == "insert":
            row = (draw(NAMES), draw(SCORES))
            seq += 1
            out.append((seq, "+I", *row))
            bag[row] += 1
        else:
            row = draw(st.sampled_from(sorted(live, key=str)))
            bag[row] -= 1
            seq += 1
            out.append((seq, "-D" if kind == "delete" else "-U", *row))
            if kind == "update":
                new = (row[0], draw(SCORES))
                seq += 1
                out.append((seq, "+U", *new))
                bag[new] += 1
    return out


def model_totals(changes):
    acc = defaultdict(lambda: [0, 0, 0])
    for _, op, name, score in changes:
        w = 1 if op in ("+I", "+U") else -1
        acc[name][0] += w
        if score is not None:
            acc[name][1] += w
            acc[name][2] += w * score
    return sort_rows([(k, t if m else None) for k, (n, m, t) in acc.items() if n > 0])


@settings(max_examples=12, deadline=None)
@given(changelogs())
def test_operators_match_the_multiset_model(spark, changes):
    df = values(spark, changes, "seq long, op string, name string, score int")
    assert rows(cl.changelog_totals(df, ["name"], "score", "score")) == model_totals(changes)
    bag = Counter()
    for _, op, name, score in changes:
        bag[(name, score)] += 1 if op in ("+I", "+U") else -1
    assert rows(cl.multiset_rows(df, ["name", "score"])) == sort_rows(
        [(n, s, c) for (n, s), c in bag.items() if c > 0])
    trace = rows(cl.change_trace(df, "name", "seq", "score", chunk_span=3))
    applied = {}
    for seq, ord_, name, op, score in sorted(trace, key=lambda r: (r[0], r[1])):
        if op in ("+I", "+U"):
            applied[name] = score
        elif op == "-D":
            del applied[name]
    assert sort_rows(applied.items()) == model_totals(changes)
