"""Small made-up inputs with results worked out by hand."""

from pyspark.sql import functions as F

from rivulet.functions.text import append_text, format_pair, upper_text
from rivulet.operators import changelog as cl
from rivulet.operators.columns import add_columns, drop_columns, replace_columns
from rivulet.operators.lookup import latest_entries, left_lookup
from rivulet.sources.values import values
from tests.util import rows

SCHEMA = "seq long, op string, name string, score int"


def test_update_that_leaves_the_total_gives_no_trace(spark):
    # two live rows of one name swap their scores in turn; the sum is the same after each pair
    changes = values(spark, [(1, "+I", "kiln", 4), (2, "+I", "kiln", 9), (3, "-D", "kiln", 4), (4, "+I", "kiln", None), (5, "-D", "kiln", None)], SCHEMA)
    assert rows(cl.change_trace(changes, "name", "seq", "score")) == [
        (1, 0, "kiln", "+I", 4), (2, 0, "kiln", "-U", 4), (2, 1, "kiln", "+U", 13), (3, 0, "kiln", "-U", 13), (3, 1, "kiln", "+U", 9)]


def test_null_name_and_null_scores_have_totals(spark):
    changes = values(spark, [(10, "+I", None, None), (11, "+I", None, 6), (12, "-D", None, 6), (13, "+I", "oast", 0), (14, "+I", "flue", 2), (15, "-D", "flue", 2)], SCHEMA)
    assert rows(cl.changelog_totals(changes, ["name"], "score", "score")) == [("oast", 0), (None, None)]
    assert rows(cl.change_trace(changes, "name", "seq", "score"))[-3:] == [
        (13, 0, "oast", "+I", 0), (14, 0, "flue", "+I", 2), (15, 0, "flue", "-D", 2)]


def test_column_edits_and_counts(spark):
    stock = values(spark, [(7, "pear", "k1"), (9, None, ""), (7, "fig", None), (7, "pear", "k1")], "shelf int, item string, code string")
    assert rows(stock.groupBy("shelf").agg(F.count("item").alias("n"))) == [(7, 3), (9, 0)]
    edited = add_columns(stock, {"d": append_text(F.col("code"), "!")})
    edited = drop_columns(replace_columns(edited, {"code": append_text(F.col("code"), "-x")}), "d")
    assert edited.columns == ["shelf", "item", "code"]
    assert {r["code"] for r in edited.where("item = 'pear'").collect()} == {"k1-x"}


def test_names_upper(spark):
    names = values(spark, [("straße",), ("ĳssel 7",), ("",), (None,)], "f0 string")
    assert rows(names.select(upper_text(F.col("f0")))) == [("",), ("STRASSE",), ("ĲSSEL 7",), (None,)]


def test_ages_lookup(spark):
    side = values(spark, [(1, "ines", 41), (2, "uwe", 19), (3, "pia", None), (4, "uwe", 67)],
                  "row_no long, name string, age int")
    names = values(spark, [("ines",), ("uwe",), ("pia",), ("zoe",)], "name string")
    joined = left_lookup(names, latest_entries(side, "name", "row_no", ["age"]), "name", "name", ["age"])
    got = rows(joined.select(format_pair(F.col("name"), F.col("age"))))
    assert got == [("ines->41",), ("pia->null",), ("uwe->67",), ("zoe->null",)]
