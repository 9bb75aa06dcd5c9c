"""Message topics: Kafka through Spark's Kafka source, or any stored table
with the same record columns.

Both paths yield ``topic, partition, offset, timestamp, key, value`` with
``key`` and ``value`` as text, so the decoding and aggregation jobs run
unchanged on either.  Connection settings are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_kafka(spark: SparkSession, servers: str, topic: str, group_id: str | None = None,
               starting_offsets: str = "earliest", streaming: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read ``topic`` from its earliest offset (by default) as text records."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                    .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_text_records(reader.load())


def as_text_records(records: DataFrame) -> DataFrame:
    """The record columns, with binary ``key`` and ``value`` decoded as UTF-8."""
    cols = []
    for c in RECORD_COLUMNS:
        if c in ("key", "value") and dict(records.dtypes).get(c) == "binary":
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)


def write_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                output_mode: str = "update"):
    """Publish ``key``/``value`` text records to a topic (batch or stream).

    Records with equal keys go to the same topic partition, which is what a
    keyed upsert topic needs.
    """
    out = records.select(F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("topic", topic).option("checkpointLocation", checkpoint)
                   .outputMode(output_mode).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
