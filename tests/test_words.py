"""Word jobs checked against the line-splitting rules in plain Python."""

from collections import Counter, defaultdict
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.functions.tokens import split_words
from rivulet.plans import words
from tests.util import read_pandas, rows, sort_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def model_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_rules(spark):
    lines = ["a b a", "a  b", " a", "a  ", "", " ", "a\tb", "A a,", "x \r", "  b  c  "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", split_words(F.col("v")).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == model_split(line), repr(line)


@pytest.fixture(scope="module")
def lines(sf):
    return read_pandas(sf, "text_lines")


def test_line_tokens(spark, sf, lines):
    expected = [(r.line_id, i, w) for r in lines.itertuples(index=False)
                for i, w in enumerate(model_split(r.value))]
    assert rows(words.line_tokens(spark, sf)) == sort_rows(expected)


def test_word_totals(spark, sf, lines):
    c = Counter(w for v in lines["value"] for w in model_split(v))
    assert rows(words.word_totals(spark, sf)) == sort_rows(c.items())


def test_window_word_count_stream(spark, sf, lines):
    c = Counter()
    for r in lines.itertuples(index=False):
        start = r.arrival.floor("5s").tz_localize(None)
        for w in model_split(r.value):
            c[(start, w)] += 1
    expected = [(s, s + pd.Timedelta(seconds=5), w, n) for (s, w), n in c.items()]
    assert rows(words.window_word_count(spark, sf)) == sort_rows(expected)


def test_top_k_hourly(spark, sf, lines):
    c = defaultdict(Counter)
    for r in lines.itertuples(index=False):
        for w in model_split(r.value):
            c[r.arrival.floor("h").tz_localize(None)][w] += 1
    expected = []
    for h, cnt in c.items():
        for i, (w, n) in enumerate(sorted(cnt.items(), key=lambda x: (-x[1], x[0]))[:5]):
            expected.append((h, i + 1, w, n))
    assert rows(words.word_top_k_hourly(spark, sf)) == sort_rows(expected)


def test_distinct_approx(spark, sf, lines):
    c = defaultdict(list)
    for r in lines.itertuples(index=False):
        c[r.arrival.floor("h").tz_localize(None)] += model_split(r.value)
    got = words.word_distinct_approx(spark, sf).collect()
    assert len(got) == len(c)
    for r in got:
        toks = c[pd.Timestamp(r["hour_start"])]
        assert r["tokens"] == len(toks)
        true = len(set(toks))
        assert abs(r["words"] - true) <= max(0.15 * true, 2)
