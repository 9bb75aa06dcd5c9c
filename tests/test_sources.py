"""Readers, generated rows, CSV files and batch-level user code."""

import os
import tempfile

from pyspark.sql import functions as F

from rivulet.functions.text import format_fields, format_pair
from rivulet.operators.udfs import lookup_in_batches
from rivulet.plans import lookups
from rivulet.sources.csv_files import read_csv, split_corrupt
from rivulet.sources.generated import generated_rows
from rivulet.sources.topic import as_text_records
from rivulet.sources.values import values
from rivulet.streaming.replay import collect_batches
from rivulet.streaming.runner import stored_stream
from tests.util import rows


def test_values_keep_duplicates(spark):
    df = values(spark, [(8, "oak"), (8, "oak"), (5, None), (8, "elm")], "plot int, tree string")
    got = rows(df.groupBy("plot").agg(F.count("tree").alias("n")))
    assert got == [(5, 0), (8, 3)]


def test_generated_rows_repeat(spark):
    a = rows(generated_rows(spark, 1000, 4))
    b = rows(generated_rows(spark, 1000, 2))
    assert a == b
    r = {x[0]: x for x in a}
    assert r[1] == (1, 7919, "00:00:37")


def test_format_pair(spark):
    df = spark.createDataFrame([("zoe", None), (None, 3), ("tom", 30)], "n string, a int")
    got = [r[0] for r in df.select(format_pair(F.col("n"), F.col("a"))).collect()]
    assert got == ["zoe->null", "null->3", "tom->30"]
    got = [r[0] for r in df.select(format_fields(F.col("a"), F.col("n"))).collect()]
    assert got == ["null zoe", "3 null", "30 tom"]


def test_csv_files_permissive_and_strict(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-csv-")
    # Made-up employee lines, one of them malformed.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('40,Maren Holt,6\n40,Maren Holt,6\n-3,"Ruiz, Ana",\nforty,Bo,6')
    schema = spark.createDataFrame([], "emp_id int, name string, dept_id int").schema
    good, bad = split_corrupt(read_csv(spark, folder, schema))
    assert rows(good.drop("file_name")) == [(-3, "Ruiz, Ana", None), (40, "Maren Holt", 6), (40, "Maren Holt", 6)]
    assert [r["line"] for r in bad.collect()] == ["forty,Bo,6"]


def test_lookup_in_batches_equals_broadcast_join(spark, sf):
    side = {r["name"]: r["age"] for r in lookups.person_ages_latest(spark, sf).collect()}
    events = spark.read.parquet(f"{sf}/name_events.parquet").distinct()
    got = lookup_in_batches(events, side, "name", "age", "int")
    want = lookups.age_lookup_enrich(spark, sf).select("event_id", "ts", "name", "age")
    assert rows(got.select("event_id", "ts", "name", "age")) == rows(want)


def test_text_records_from_binary(spark):
    df = spark.createDataFrame(
        [("t", 0, 1, None, bytearray(b"k"), bytearray(b'{"a":1}'))],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = as_text_records(df).collect()[0]
    assert (got["key"], got["value"]) == ("k", '{"a":1}')


def test_generated_text_files(spark):
    from rivulet.plans.streams import generated_text_files
    folder = tempfile.mkdtemp(prefix="rivulet-gen-") + "/out"
    got = generated_text_files(spark, 500, folder, records_per_file=100)
    lines = sorted(r[0] for r in got.collect())
    assert len(lines) == 500
    assert "7919 00:00:37" in lines


def test_a_table_of_many_files_is_streamed_in_few_micro_batches(spark):
    base = tempfile.mkdtemp(prefix="rivulet-many-files-")
    spark.range(90).repartition(9).write.parquet(f"{base}/numbers.parquet")
    for given, batches in ({}, 3), ({"batches": 1}, 1), ({"files_per_batch": 1}, 9):
        work = tempfile.mkdtemp(prefix="rivulet-many-files-out-")
        got = collect_batches(spark, stored_stream(spark, base, "numbers", **given), f"{work}/out", f"{work}/ck")
        assert (got.count(), got.select("id").distinct().count(), got.select("batch").distinct().count()) == (90, 90, batches)
