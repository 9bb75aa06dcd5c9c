"""Jobs that also run on streams give the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from rivulet import catalog
from rivulet.plans import articles, cdc, lookups
from rivulet.sources.csv_files import read_csv, split_corrupt
from rivulet.streaming.replay import collect_batches
from rivulet.streaming.runner import file_stream
from tests.util import rows


def test_enrich_stream_against_static_side(spark, sf):
    events = file_stream(spark, sf, spark.read.parquet(f"{sf}/name_events.parquet").schema,
                         table="name_events")
    side = spark.read.parquet(f"{sf}/person_ages.parquet")
    work = tempfile.mkdtemp(prefix="rivulet-enrich-")
    got = collect_batches(spark, lookups.enrich_with_ages(events, side), f"{work}/out", f"{work}/ck")
    assert rows(got.drop("batch")) == rows(lookups.age_lookup_enrich(spark, sf))


def test_insert_select_runs_on_a_stream(spark, sf):
    work = tempfile.mkdtemp(prefix="rivulet-insert-")
    stream = file_stream(spark, sf, spark.read.parquet(f"{sf}/articles.parquet").schema,
                         table="articles")
    stream.createOrReplaceTempView("articles_stream")
    sink = catalog.TableSpec("sink", articles.POSITIONAL_SINK.columns, path=f"{work}/data")
    q = catalog.insert_into(sink, spark.sql("SELECT id, author, title FROM articles_stream"),
                            checkpoint=f"{work}/ck")
    q.awaitTermination()
    assert rows(catalog.read(spark, sink)) == rows(articles.insert_select_positional(spark, sf))


def test_csv_folder_as_stream(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-csvs-")
    # Made-up employee files arriving in a folder.
    for i, text in enumerate(['1,a,1\n2,"b, c",2', '3,c,3\nbad,x,1']):
        with open(os.path.join(folder, f"f{i}.csv"), "w") as f:
            f.write(text)
    schema = spark.createDataFrame([], "emp_id int, name string, dept_id int").schema
    stream = read_csv(spark, folder, schema, streaming=True, files_per_batch=1)
    work = tempfile.mkdtemp(prefix="rivulet-csvs-out-")
    got = collect_batches(spark, stream, f"{work}/out", f"{work}/ck")
    good, bad = split_corrupt(got.drop("batch"))
    assert rows(good.select("emp_id", "name", "dept_id")) == [(1, "a", 1), (2, "b, c", 2), (3, "c", 3)]
    assert [r["line"] for r in bad.collect()] == ["bad,x,1"]
