"""Jobs over the general event table: the latest event per key as an upsert
table keeps it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.keyed import latest_per_key
from rivulet.sources.tables import read_table


def events_latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user_id, event_type), the event with the highest event_id."""
    events = read_table(spark, base_dir, "events").select("user_id", "event_type", "event_id", "value")
    return latest_per_key(events, ["user_id", "event_type"], ["event_id"], ["event_id", "value"])


EVENTS_LATEST_PER_KEY_SQL = """
SELECT user_id, event_type, event_id, value FROM events
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, event_type ORDER BY event_id DESC, value DESC) = 1
"""
