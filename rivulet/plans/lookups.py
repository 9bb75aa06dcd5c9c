"""Enrichment of a name event stream from small side data (name -> age):
latest entry per name, broadcast lookup, as-of lookup and a miss report.

``name_events`` rows are ``event_id, ts, name`` (copies of an ``event_id``
are repeated deliveries); ``person_ages`` rows are ``row_no, name, age,
updated_at`` where a later ``row_no`` replaces an earlier one.  Names match
exactly, and a null name matches the null-name entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import format_pair
from rivulet.operators import lookup
from rivulet.operators.dedupe import drop_copies
from rivulet.sources.tables import read_table

EVENTS, SIDE = "name_events", "person_ages"


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EVENTS)


def read_side(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SIDE)


def latest_ages(side: DataFrame) -> DataFrame:
    return lookup.latest_entries(side, "name", "row_no", ["age"]).select("name", "age", "row_no")


def person_ages_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per name from the row with the highest row_no."""
    return latest_ages(read_side(spark, base_dir))


def enrich_with_ages(events: DataFrame, side: DataFrame) -> DataFrame:
    """Events (batch or stream) with the age of their name and a ``name->age`` label.

    The side data is reduced to one entry per name and broadcast, so the
    events are not shuffled for the join; repeated deliveries are removed
    after it, by ``event_id``.
    """
    joined = lookup.left_lookup(events, latest_ages(side), "name", "name", ["age"])
    return drop_copies(joined, ["event_id"]).select(
        "event_id", "ts", "name", "age", format_pair(F.col("name"), F.col("age")).alias("label"))


def age_lookup_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event with its name's latest age and a ``name->age`` label."""
    return enrich_with_ages(read_events(spark, base_dir), read_side(spark, base_dir))


def age_lookup_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the age valid at its time from the versioned side data."""
    events = drop_copies(read_events(spark, base_dir), ["event_id"])
    return lookup.as_of_lookup(events, read_side(spark, base_dir), "name", "ts",
                               "name", "updated_at", "row_no", ["age"]).select(
        "event_id", "ts", "name", "age", "row_no")


def age_lookup_miss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names without a side entry, with their event count and time range."""
    events = drop_copies(read_events(spark, base_dir), ["event_id"])
    missed = lookup.misses(events, read_side(spark, base_dir), "name", "name")
    return missed.groupBy("name").agg(F.count(F.lit(1)).alias("events"),
                                      F.min("ts").alias("first_ts"),
                                      F.max("ts").alias("last_ts"))


def label_lookup(items: DataFrame, side: DataFrame, item_key: str, side_key: str,
                 item_id: str, item_name: str, side_name: str) -> DataFrame:
    """``item_id`` and ``item_name->side_name`` for every item (misses give null).

    The side is reduced to one row per key first (largest name wins), so an
    item is never repeated.
    """
    reduced = side.groupBy(side_key).agg(F.max(side_name).alias(side_name))
    joined = lookup.left_lookup(items, reduced, item_key, side_key, [side_name])
    return joined.select(item_id, format_pair(F.col(item_name), F.col(side_name)).alias("label"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statement over the stored side data that states what the reduction
# returns; the tests compare the job with it.

PERSON_AGES_LATEST_SQL = """
SELECT name, age, row_no FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY row_no DESC) AS rn FROM person_ages
) WHERE rn = 1
"""
