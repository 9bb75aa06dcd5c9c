"""Article table work: envelopes round trip, column edit errors, constraint modes."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rivulet.catalog import TableSpec, conform
from rivulet.operators.columns import add_columns, drop_columns
from rivulet.operators.constraints import enforce, split_violations
from rivulet.plans import articles
from tests.util import read_pandas, rows, sort_rows


def test_snapshot_envelopes_round_trip(spark, sf):
    got = articles.article_snapshot_envelopes(spark, sf).collect()
    src = read_pandas(sf, "articles")
    expected = sort_rows([tuple(None if v != v else v for v in r) for r in src.itertuples(index=False)])
    back = []
    for r in got:
        env = json.loads(r["payload"])
        assert env["op"] == "r" and env["before"] is None and env["ts_ms"] == 0
        assert env["source"] == {"db": "blog", "table": "articles", "file": "snapshot", "pos": 0,
                                 "row": 0, "snapshot": "true"}
        a = env["after"]
        back.append((a["id"], a["title"], a["author"], a["submission_date"]))
    assert sort_rows(back) == expected


def test_column_edits_fail_on_clash_and_unknown(spark):
    df = spark.createDataFrame([(1, "A", "a")], "a int, b string, c string")
    with pytest.raises(ValueError):
        add_columns(df, {"B": F.lit(1)})
    with pytest.raises(ValueError):
        drop_columns(df, "d")
    edited = drop_columns(add_columns(df, {"d": F.concat("c", F.lit("sunny"))}), "d")
    assert edited.columns == ["a", "b", "c"]


def test_constraint_modes(spark):
    # Made-up rows breaking the declared rules.
    df = spark.createDataFrame(
        [(1, "ok", "ann", "2024-01-05"), (2, None, "bo", None), (2, "x" * 101, "", None),
         (3, "t", "a" * 41, "d" * 41)],
        "id bigint, title string, author string, submission_date string")
    good, bad = split_violations(df, articles.ARTICLES)
    assert rows(good) == [(1, "ok", "ann", "2024-01-05")]
    reasons = {(r["id"], r["reasons"]) for r in bad.collect()}
    assert reasons == {(2, "id_repeated,title_null"), (2, "id_repeated,title_length"),
                       (3, "author_length,date_length")}
    with pytest.raises(PySparkException):
        enforce(df, articles.ARTICLES).collect()
    assert rows(enforce(df.filter("id = 1"), articles.ARTICLES)) == [(1, "ok", "ann", "2024-01-05")]


def test_positional_insert_rejects_null_key(spark):
    df = spark.createDataFrame([(None, "w", "h")], "id bigint, author string, title string")
    with pytest.raises(PySparkException):
        conform(df, articles.POSITIONAL_SINK).collect()
    with pytest.raises(ValueError):
        conform(df.select("id"), articles.POSITIONAL_SINK)
    assert isinstance(articles.POSITIONAL_SINK, TableSpec)
