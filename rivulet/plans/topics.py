"""Jobs over a JSON message topic: decoding, rejects, keyed running totals,
latest values, time-window totals, top-k, sketches and lateness.

Messages are ``{"SOURCE": s, "TOPIC": t, "COUNT": n}`` records dumped with
their topic metadata (``topic, partition, offset, timestamp, key, value``,
the columns a Kafka source yields).  A record is identified by
``(topic, partition, offset)``; redelivered copies count once.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import catalog
from rivulet.catalog import ColumnSpec, TableSpec
from rivulet.functions.json_codec import decode_counted_messages, fail_on_error, to_json_keep_nulls
from rivulet.operators.dedupe import drop_copies
from rivulet.operators.keyed import latest_per_key
from rivulet.operators.running import running_aggregates
from rivulet.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from rivulet.operators.topk import top_k_per_group
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import for_each_batch, run_available, stored_stream, table_stream

TABLE = "topic_messages"
# The Kafka topic name is renamed: Spark resolves column names without
# regard to case, so ``topic`` would clash with the decoded ``TOPIC`` field.
IDENTITY = ["topic_name", "partition", "offset"]
# Allowed disorder of message timestamps within a partition.
ALLOWED_DISORDER_SECONDS = 20


def with_topic_name(records: DataFrame) -> DataFrame:
    """Rename the record's ``topic`` column to ``topic_name``."""
    return records.withColumnRenamed("topic", "topic_name")


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_topic_name(read_table(spark, base_dir, TABLE))


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``SOURCE, TOPIC, COUNT, error`` decoded from ``value`` (drops ``value``).

    In strict mode the job fails on the first message that cannot be decoded.
    """
    out = decode_counted_messages(messages)
    if strict:
        out = out.withColumn("error", F.coalesce(fail_on_error(F.col("error")), F.col("error")))
    return out.drop("value")


def accepted_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Decoded messages that passed, one per record identity.

    Messages are decoded and narrowed to ``columns`` before the duplicate
    removal, so the shuffle carries typed fields rather than message text.
    """
    columns = columns or ["SOURCE", "TOPIC", "COUNT"]
    decoded = decode_messages(messages.select(*IDENTITY, *[c for c in ("timestamp", "value")]))
    return drop_copies(decoded.filter(F.col("error").isNull())
                              .select(*IDENTITY, *[c for c in columns if c not in IDENTITY]),
                       IDENTITY)


def topic_json_decode(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Every record of the topic with its decoded fields or rejection reason."""
    messages = read_messages(spark, base_dir).select(*IDENTITY, "value")
    decoded = decode_messages(messages, strict=strict)
    return drop_copies(decoded, IDENTITY).select("partition", "offset", "SOURCE", "TOPIC", "COUNT", "error")


def topic_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per partition and reason, each record once."""
    messages = read_messages(spark, base_dir).select(*IDENTITY, "value")
    rejected = drop_copies(decode_messages(messages).filter(F.col("error").isNotNull())
                           .select(*IDENTITY, "error"), IDENTITY)
    return rejected.groupBy("partition", "error").agg(F.count(F.lit(1)).alias("messages"))


# ---------------------------------------------------------------- totals

def running_totals(accepted: DataFrame) -> DataFrame:
    """64-bit sum of COUNT per (SOURCE, TOPIC); null when all COUNTs are null."""
    return accepted.groupBy("SOURCE", "TOPIC").agg(
        F.sum(F.col("COUNT").cast("bigint")).alias("COUNT"))


def upsert_records(totals: DataFrame, count_type: str = "bigint") -> DataFrame:
    """Keyed upsert records: JSON key ``{SOURCE, TOPIC}``, JSON value of all fields.

    ``count_type`` is the COUNT type the sink declares; a total that does not
    fit it fails the write, whatever the session's ANSI setting.
    """
    count = F.col("COUNT")
    if count_type in ("int", "integer"):
        count = F.when((count > 2**31 - 1) | (count < -(2**31)), F.raise_error(F.concat(
            F.lit("COUNT total does not fit INT: "), count.cast("string")))).otherwise(count)
    count = count.cast(count_type)
    return totals.select(
        "SOURCE", "TOPIC", count.alias("COUNT"),
        to_json_keep_nulls("SOURCE", "TOPIC").alias("key"),
        to_json_keep_nulls("SOURCE", "TOPIC", count.alias("COUNT")).alias("value"))


def stream_upsert_totals(spark: SparkSession, stream: DataFrame, sink_path: str,
                         quarantine_path: str, checkpoint: str,
                         count_type: str = "bigint", may_repeat: bool = True) -> None:
    """Run the keyed running totals over a message stream to the end of its input.

    Two queries share the source: one keeps the totals per (SOURCE, TOPIC)
    in update mode and appends each micro-batch's changed keys to a keyed
    upsert log; the other writes rejected records with their reason to a
    quarantine folder.  Both resume from their checkpoints.

    Repeated deliveries are removed after decoding, so short typed fields are
    shuffled instead of message text, and each query remembers only the
    records that it keeps: every identity is in one state or the other.  With
    ``may_repeat=False``, for a source that delivers each record once, none is.
    """
    decoded = decode_messages(with_topic_name(stream).select(*IDENTITY, "value"))

    def once(records: DataFrame) -> DataFrame:
        return drop_copies(records, IDENTITY) if may_repeat else records

    accepted = decoded.filter(F.col("error").isNull()).select(*IDENTITY, "SOURCE", "TOPIC", "COUNT")
    totals = upsert_records(running_totals(once(accepted)), count_type)
    upsert_log.init_log(spark, sink_path, totals.schema)
    run_available(for_each_batch(totals, upsert_log.batch_writer(sink_path)),
                  f"{checkpoint}/totals")
    rejected = once(decoded.filter(F.col("error").isNotNull()).select(*IDENTITY, "error"))
    run_available(rejected.writeStream.format("parquet").option("path", quarantine_path)
                  .outputMode("append"), f"{checkpoint}/quarantine")


def read_upsert_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    return upsert_log.read_current(spark, sink_path, ["key"],
                                   ["SOURCE", "TOPIC", "COUNT", "value"],
                                   is_delete=F.col("value").isNull()).select(
        "SOURCE", "TOPIC", "COUNT", "key", "value")


def topic_upsert_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic from its first record, keep keyed running totals and
    publish them as upserts; returns the upsert table read back."""
    work = scratch_dir(spark, "topic-totals")
    stream = table_stream(spark, base_dir, TABLE, batches=1)
    stream_upsert_totals(spark, stream, f"{work}/upserts", f"{work}/quarantine",
                         f"{work}/checkpoint")
    return read_upsert_totals(spark, f"{work}/upserts")


TOTALS_STATEMENT = """
INSERT INTO topic_totals
SELECT SOURCE, TOPIC, SUM(COUNT) FROM counted_messages GROUP BY SOURCE, TOPIC
"""


def totals_table(path: str) -> TableSpec:
    """The declared target of the topic totals, keyed by (SOURCE, TOPIC)."""
    columns = [ColumnSpec("SOURCE"), ColumnSpec("TOPIC"), ColumnSpec("COUNT", "bigint")]
    return TableSpec("topic_totals", columns, key=("SOURCE", "TOPIC"), format=catalog.UPSERTS, path=path)


def topic_totals_insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep a keyed table of totals current with one grouped INSERT ... SELECT over the topic's stream."""
    work = scratch_dir(spark, "topic-insert")
    target = totals_table(f"{work}/totals")
    records = drop_copies(with_topic_name(table_stream(spark, base_dir, TABLE)).select(*IDENTITY, "value"), IDENTITY)
    accepted = decode_messages(records).filter(F.col("error").isNull())
    accepted.select("SOURCE", "TOPIC", "COUNT").createOrReplaceTempView("counted_messages")
    query = catalog.run_insert(spark, TOTALS_STATEMENT, [target], f"{work}/checkpoint")
    query.awaitTermination()
    return catalog.read(spark, target)


def write_int_totals(totals: DataFrame, path: str) -> None:
    """Write totals to a table that declares COUNT as INT; one that doesn't fit fails the write."""
    upsert_records(totals, "int").select("SOURCE", "TOPIC", "COUNT").write.parquet(path)


def topic_upsert_totals_int_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the totals to a sink with a 32-bit COUNT and return those that don't fit.

    If there are any, the write fails as a whole and the sink stays empty.
    """
    work = scratch_dir(spark, "int-totals")
    running_totals(accepted_messages(read_messages(spark, base_dir))).write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")
    too_large = totals.filter(~F.col("COUNT").between(-(2**31), 2**31 - 1))
    try:
        write_int_totals(totals, f"{work}/sink")
    except PySparkException:
        if too_large.isEmpty():  # it failed for another reason
            raise
    return too_large


def compact_log(records: DataFrame, path: str) -> None:
    """Write keyed ``records`` to a new compacted log: the last one per topic, partition and key.

    A null value stays, as it tells readers that the key is deleted; records
    without a key are left out.  A compacted log may be compacted again,
    alone or with newer records.
    """
    upsert_log.fold(records.filter(F.col("key").isNotNull()), path, ["topic", "partition", "key"], ["offset"])


def topic_log_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic as a compacted log, which readers use in place of the full one."""
    path = scratch_dir(spark, "compacted-log")
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    compact_log(read_table(spark, base_dir, TABLE).select(columns), path)
    return upsert_log.read_log(spark, path).select(columns)


def topic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the keyed totals with the same output columns."""
    accepted = accepted_messages(read_messages(spark, base_dir))
    return upsert_records(running_totals(accepted))


# ---------------------------------------------------------------- latest

def latest_messages(decoded: DataFrame) -> DataFrame:
    """Last accepted message per (SOURCE, TOPIC) by (timestamp, partition,
    offset); batch or update-mode stream.

    Copies of a record are identical, so taking the maximum needs no
    duplicate removal, and a hot key is pre-aggregated map-side.
    """
    accepted = decoded.filter(F.col("error").isNull())
    return latest_per_key(accepted, ["SOURCE", "TOPIC"], ["timestamp", "partition", "offset"],
                          ["COUNT", "timestamp", "partition", "offset"])


def topic_latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last decoded message per (SOURCE, TOPIC), kept by a stream in update
    mode whose keyed sink holds one row per key; the sink read back."""
    work = scratch_dir(spark, "topic-latest")
    stream = with_topic_name(stored_stream(spark, base_dir, TABLE))
    latest = latest_messages(decode_messages(stream.select(*IDENTITY, "timestamp", "value")))
    sink = f"{work}/latest"
    upsert_log.init_log(spark, sink, latest.schema)
    run_available(for_each_batch(latest, upsert_log.batch_writer(sink)), f"{work}/checkpoint")
    return upsert_log.read_current(spark, sink, ["SOURCE", "TOPIC"],
                                   ["COUNT", "timestamp", "partition", "offset"],
                                   is_delete=F.lit(False))


def topic_latest_per_key_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of ``topic_latest_per_key``."""
    messages = read_messages(spark, base_dir).select(*IDENTITY, "timestamp", "value")
    return latest_messages(decode_messages(messages))


def upsert_topic_read_back(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the topic as an upsert log keyed by the record key.

    Records of one key are ordered by (partition, offset) when the key
    stays in one partition and by (timestamp, partition, offset) when it
    spans several; a null value deletes the key.  Both candidates and the
    partition spread come out of one partially aggregated pass, and copies
    of a record need no removal because taking a maximum ignores them.
    """
    log = (read_messages(spark, base_dir)
           .select("partition", "offset", "timestamp", "key", "value")
           .filter(F.col("key").isNotNull()))
    last = log.groupBy("key").agg(
        (F.min("partition") != F.max("partition")).alias("_spans"),
        F.max(F.struct("partition", "offset", "value")).alias("_by_offset"),
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("_by_time"))
    win = F.when(F.col("_spans"), F.col("_by_time")).otherwise(
        F.struct(F.lit(None).cast("timestamp").alias("timestamp"),
                 *[F.col(f"_by_offset.{c}").alias(c) for c in ("partition", "offset", "value")]))
    return (last.select("key", win.alias("_w"))
                .filter(F.col("_w.value").isNotNull())
                .select("key", F.col("_w.value").alias("value"),
                        F.col("_w.partition").alias("partition"),
                        F.col("_w.offset").alias("offset")))


# ---------------------------------------------------------------- windows

def topic_window_totals(spark: SparkSession, base_dir: str, width: str = "5 seconds") -> DataFrame:
    """Sum and count of messages per SOURCE per tumbling window of record time."""
    accepted = accepted_messages(read_messages(spark, base_dir),
                                 ["SOURCE", "COUNT", "timestamp"])
    return (accepted.groupBy(F.window("timestamp", width).alias("w"), "SOURCE")
                    .agg(F.sum(F.col("COUNT").cast("bigint")).alias("total"),
                         F.count(F.lit(1)).alias("messages"))
                    .select(F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "SOURCE", "total", "messages"))


def topic_hourly_source_top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k sources with the largest summed COUNT in each hour."""
    accepted = accepted_messages(read_messages(spark, base_dir),
                                 ["SOURCE", "COUNT", "timestamp"])
    per_hour = (accepted.filter(F.col("SOURCE").isNotNull())
                .groupBy(F.window("timestamp", "1 hour").start.alias("hour_start"), "SOURCE")
                .agg(F.sum(F.col("COUNT").cast("bigint")).alias("total"))
                .filter(F.col("total").isNotNull()))
    ranked = top_k_per_group(per_hour, ["hour_start"],
                             [F.col("total").desc(), F.col("SOURCE").asc()], k,
                             bucket_by=["SOURCE"])
    return ranked.select("hour_start", "rank", "SOURCE", "total")


def topic_distinct_sources_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct SOURCE values per (hour, TOPIC), in fixed memory.

    Distinct counting ignores repeats, so copies need not be removed first.
    """
    messages = read_messages(spark, base_dir).select(*IDENTITY, "timestamp", "value")
    decoded = decode_messages(messages).filter(F.col("error").isNull())
    return (decoded.groupBy(F.window("timestamp", "1 hour").start.alias("hour_start"), "TOPIC")
                   .agg(approx_distinct("SOURCE").alias("sources")))


def topic_count_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of COUNT per TOPIC."""
    accepted = accepted_messages(read_messages(spark, base_dir), ["TOPIC", "COUNT"])
    q = approx_quantiles("COUNT", [0.5, 0.9, 0.99])
    return (accepted.filter(F.col("COUNT").isNotNull())
                    .groupBy("TOPIC")
                    .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                    .select("TOPIC", "n", *[F.col("_q")[i].cast("int").alias(name)
                                           for i, name in enumerate(["p50", "p90", "p99"])]))


def topic_heavy_hitters_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Sources sending at least ``share`` of all accepted messages."""
    accepted = accepted_messages(read_messages(spark, base_dir), ["SOURCE"])
    return heavy_hitters(accepted, "SOURCE", share, "messages")


# ---------------------------------------------------------------- partitions

def topic_partition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, repeated deliveries, offset range and
    offsets missing from it, to check a dump or a consumer against the topic.

    Copies are counted per record identity first (a hash aggregate with a
    map-side step), then summed per partition.
    """
    per_record = (read_messages(spark, base_dir).groupBy(*IDENTITY)
                  .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_record.groupBy("topic_name", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("_copies") - 1).cast("bigint").alias("repeats"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .select(F.col("topic_name").alias("topic"), "partition", "records", "repeats",
                    "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                    .alias("missing_offsets")))


# ---------------------------------------------------------------- lateness

def with_partition_high_water(messages: DataFrame, inclusive: bool = False,
                              chunk_span: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Add ``high_water``: the highest timestamp of earlier offsets in the partition."""
    kwargs = {"chunk_span": chunk_span} if chunk_span else {}
    return running_aggregates(
        messages, ["topic_name", "partition"], "offset",
        {"high_water": ("max", F.col("timestamp"))}, inclusive=inclusive,
        drop_copies=drop_copies, **kwargs)


def topic_late_message_report(spark: SparkSession, base_dir: str,
                              allowed_disorder_seconds: int = ALLOWED_DISORDER_SECONDS) -> DataFrame:
    """Records whose timestamp lags their partition's running maximum by more
    than the allowed disorder, with the lag in whole milliseconds."""
    records = read_messages(spark, base_dir).select(*IDENTITY, "timestamp")
    marked = with_partition_high_water(records, drop_copies=True)
    lag_us = F.unix_micros("high_water") - F.unix_micros("timestamp")
    return (marked.filter(lag_us > allowed_disorder_seconds * 1_000_000)
                  .select("partition", "offset", "timestamp",
                          F.floor(lag_us / 1000).cast("bigint").alias("lag_ms")))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the stored tables that state what the decoding jobs
# return; the tests compare the jobs with them.

TOPIC_JSON_DECODE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", value,
         CASE WHEN coalesce(json_valid(value), false) THEN value END AS j
  FROM topic_messages
), m AS (
  SELECT partition, "offset", value, j,
         json_type(j) AS t, json_type(j, '$.COUNT') AS ct, json_extract_string(j, '$.COUNT') AS cs
  FROM r
), d AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL OR t <> 'OBJECT' THEN 'not_object'
      WHEN ct IS NULL OR ct = 'NULL' THEN NULL
      WHEN ct IN ('BIGINT', 'UBIGINT') AND TRY_CAST(cs AS INTEGER) IS NOT NULL THEN NULL
      WHEN ct = 'VARCHAR' AND regexp_full_match(cs, '-?[0-9]+')
           AND TRY_CAST(cs AS INTEGER) IS NOT NULL THEN NULL
      ELSE 'bad_count' END AS error
  FROM m
)
SELECT partition, "offset",
       CASE WHEN error IS NULL AND json_type(j, '$.SOURCE') = 'VARCHAR'
            THEN json_extract_string(j, '$.SOURCE') END AS SOURCE,
       CASE WHEN error IS NULL AND json_type(j, '$.TOPIC') = 'VARCHAR'
            THEN json_extract_string(j, '$.TOPIC') END AS TOPIC,
       CASE WHEN error IS NULL AND ct IS NOT NULL AND ct <> 'NULL'
            THEN TRY_CAST(cs AS INTEGER) END AS COUNT,
       error
FROM d
"""

TOPIC_PARTITION_REPORT_SQL = """
SELECT topic, partition, COUNT(*) AS records, CAST(SUM(c - 1) AS BIGINT) AS repeats,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing_offsets
FROM (SELECT topic, partition, "offset", COUNT(*) AS c FROM topic_messages GROUP BY 1, 2, 3)
GROUP BY topic, partition
"""

TOPIC_REJECT_COUNTS_SQL = f"""
SELECT partition, error, COUNT(*) AS messages
FROM ({TOPIC_JSON_DECODE_SQL}) decoded
WHERE error IS NOT NULL
GROUP BY partition, error
"""
