"""Jobs over a change-data-capture feed of JSON envelopes: capture filters,
event counts, changelog rows, a replica kept current by key, version
history, point-in-time tables and a second captured table.

Each feed row is ``line_no, received_at, payload``; the payload is an
envelope with ``before``, ``after``, ``source {db, table, file, pos, row,
snapshot, ts_ms}``, ``op`` (``r`` snapshot, ``c``, ``u``, ``d``) and
``ts_ms``.  Identical payloads are replays of one event.  Log order is
``(file, pos, row)``; ``ts_ms`` ties and is never used for ordering.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.json_codec import to_json_keep_nulls
from rivulet.operators.keyed import apply_upserts, latest_per_key
from rivulet.operators.running import chunk_of, running_aggregates
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import for_each_batch, run_available, run_one_batch, stored_stream, table_stream

TABLE = "article_changes"

SOURCE_SCHEMA = ("struct<db:string,`table`:string,file:string,pos:bigint,row:int,"
                 "snapshot:string,ts_ms:bigint>")
ENVELOPE_SCHEMA = f"before string, after string, source {SOURCE_SCHEMA}, op string, ts_ms bigint"
ARTICLE_SCHEMA = "id bigint, title string, author string, submission_date string"
ARTICLE_COLUMNS = ["id", "title", "author", "submission_date"]
POSITION = ["file", "pos", "row", "ord"]
CHANGELOG_COLUMNS = ["op", *ARTICLE_COLUMNS, *POSITION, "ts_ms"]
# 2026-03-05 00:00 UTC in epoch milliseconds.
DEFAULT_AS_OF_MS = 1772668800000


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def _anchored_any(patterns: Sequence[str]) -> str:
    return r"\A(?:" + "|".join(f"(?:{p})" for p in patterns) + r")\z"


def capture_filter(feed: DataFrame, databases: Sequence[str] = ("blog",),
                   tables: Sequence[str] = ("blog.articles",)) -> DataFrame:
    """Rows whose ``source.db`` matches a database pattern and ``db.table`` a
    table pattern (whole-name, case-sensitive regular expressions).

    Only the two name fields are parsed, once: they come out of a generator,
    so the filter stays above the parse.  Row images stay unparsed text.
    """
    names = F.from_json("payload", "source struct<db:string,`table`:string>").getField("source")
    db, table = F.col("_source.db"), F.col("_source.table")
    keep = (db.rlike(_anchored_any(databases))
            & F.concat(db, F.lit("."), table).rlike(_anchored_any(tables)))
    return feed.select("*", F.explode(F.array(names)).alias("_source")).filter(keep).drop("_source")


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Envelope fields as columns; ``before`` and ``after`` stay JSON text.

    The fields come out of a generator so that filters on them stay above
    the parse instead of repeating it inside a pushed-down condition.
    """
    env = F.from_json("payload", ENVELOPE_SCHEMA)
    fields = F.struct(
        F.col("_e.op").alias("op"), F.col("_e.ts_ms").alias("ts_ms"),
        F.col("_e.before").alias("before"), F.col("_e.after").alias("after"),
        *[F.col(f"_e.source.{f}").alias(n) for f, n in
          (("db", "db"), ("`table`", "table_name"), ("file", "file"), ("pos", "pos"),
           ("row", "row"), ("ts_ms", "source_ts_ms"))])
    return (feed.select("payload", env.alias("_e"))
                .select("payload", F.inline(F.array(fields))))


def distinct_events(feed: DataFrame) -> DataFrame:
    """Parsed envelopes, one per distinct payload text (removed before parsing)."""
    return parse_envelopes(feed.select("payload").distinct())


def cdc_capture_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows of the captured database and table (defaults: blog, blog.articles)."""
    return capture_filter(read_feed(spark, base_dir)).select("line_no", "received_at", "payload")


def cdc_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per (database, table, kind)."""
    events = distinct_events(read_feed(spark, base_dir).select("payload"))
    return events.groupBy(F.col("db"), F.col("table_name"), F.col("op")).agg(
        F.count(F.lit(1)).alias("events"))


def table_events(feed: DataFrame, db: str, table: str) -> DataFrame:
    """Distinct events of one captured table (filtered before images are parsed)."""
    kept = capture_filter(feed.select("payload"), [db], [f"{db}\\.{table}"])
    return distinct_events(kept)


FIND = "find"


def after_snapshot(events: DataFrame, snapshot_position: tuple[str, int] | str | None = FIND) -> DataFrame:
    """Drop non-snapshot events logged before the snapshot position.

    The position is the (file, pos) shared by the snapshot events; it is
    found from the feed unless given; None says that the feed has no snapshot.
    Earlier changes are already part of the snapshot, so applying them again
    would double count.
    """
    if snapshot_position is None:
        return events
    if snapshot_position != FIND:
        snap = F.struct(F.lit(snapshot_position[0]).alias("file"),
                        F.lit(snapshot_position[1]).cast("bigint").alias("pos"))
    else:
        snap = events.filter(F.col("op") == "r").select(
            F.min(F.struct("file", "pos")).alias("p")).scalar()
    here = F.struct("file", "pos")
    keep = (F.col("op") == "r") | snap.isNull() | (here >= snap)
    return events.filter(keep)


def changelog_rows(events: DataFrame, image_schema: str = ARTICLE_SCHEMA,
                   image_columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """Changelog rows of envelopes: ``r``/``c`` give ``+I`` of after, ``u``
    gives ``-U`` of before and ``+U`` of after (``ord`` 1), ``d`` gives
    ``-D`` of before."""
    def part(op: str, img: str, ord_: int) -> Column:
        return F.struct(F.lit(op).alias("cl_op"), F.col(img).alias("img"),
                        F.lit(ord_).alias("ord"))
    parts = (F.when(F.col("op").isin("r", "c"), F.array(part("+I", "after", 0)))
              .when(F.col("op") == "u", F.array(part("-U", "before", 0), part("+U", "after", 1)))
              .when(F.col("op") == "d", F.array(part("-D", "before", 0))))
    exploded = events.select("file", "pos", "row", "ts_ms", "source_ts_ms",
                             F.col("op").alias("kind"), F.explode(parts).alias("_p"))
    img = F.from_json(F.col("_p.img"), image_schema)
    return exploded.select(
        F.col("_p.cl_op").alias("op"), *[img.getField(c).alias(c) for c in image_columns],
        "file", "pos", "row", F.col("_p.ord").alias("ord"), "ts_ms", "source_ts_ms", "kind")


def article_changelog(spark: SparkSession, base_dir: str,
                      snapshot_position: tuple[str, int] | str | None = FIND) -> DataFrame:
    events = table_events(read_feed(spark, base_dir), "blog", "articles")
    return changelog_rows(after_snapshot(events, snapshot_position))


def changelog_records(feed: DataFrame, snapshot: tuple[str, int] | None) -> DataFrame:
    """A feed stream's article changelog as topic records: JSON ``key`` and ``value``.

    The capture filter runs before row images are parsed, and replayed
    envelopes are removed by payload in the streaming state.
    """
    kept = capture_filter(feed.select("payload"), ["blog"], ["blog\\.articles"])
    rows = changelog_rows(after_snapshot(parse_envelopes(kept.dropDuplicates(["payload"])), snapshot))
    return rows.select(to_json_keep_nulls("id").alias("key"), to_json_keep_nulls(*CHANGELOG_COLUMNS).alias("value"))


def cdc_article_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article changelog written to a topic-shaped sink by a stream that stops
    after one micro-batch and then resumes; the sink's records with their fields.

    A micro-batch that runs again replaces its own records in the sink.
    """
    work = scratch_dir(spark, "article-changelog")
    records = changelog_records(table_stream(spark, base_dir, TABLE), feed_snapshot(spark, base_dir))
    upsert_log.init_log(spark, f"{work}/records", records.schema)
    writer = for_each_batch(records, upsert_log.batch_writer(f"{work}/records"), "append")
    run_one_batch(writer, f"{work}/checkpoint")
    run_available(writer, f"{work}/checkpoint")
    fields = F.from_json("value", f"op string, {ARTICLE_SCHEMA}, file string, pos bigint, row int, ord int, ts_ms bigint")
    return upsert_log.read_log(spark, f"{work}/records").select("key", "value", F.inline(F.array(fields)))


def cdc_article_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog rows of the captured articles: snapshot first, then logged changes."""
    return article_changelog(spark, base_dir).select(*CHANGELOG_COLUMNS)


def replica(changelog: DataFrame, key: str = "id",
            columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """Apply changelog rows by key in log order: ``+I``/``+U`` set the row,
    ``-D`` removes it and ``-U`` alone changes nothing.

    Re-applying the same rows, or rows of a snapshot that overlaps the log,
    gives the same table, because the last row per key decides.
    """
    values = [c for c in columns if c != key]
    applied = changelog.filter(F.col("op") != "-U")
    return apply_upserts(applied, [key], POSITION, values, F.col("op") == "-D").select(*columns)


def snapshot_position(events: DataFrame) -> tuple[str, int] | None:
    """The (file, pos) of the snapshot events, or None when there are none."""
    row = events.filter(F.col("op") == "r").select(F.min(F.struct("file", "pos")).alias("p")).first()
    return None if row is None or row["p"] is None else (row["p"]["file"], row["p"]["pos"])


def feed_snapshot(spark: SparkSession, base_dir: str) -> tuple[str, int] | None:
    """Where the stored feed's snapshot of the articles was taken."""
    return snapshot_position(table_events(read_feed(spark, base_dir), "blog", "articles"))


def replica_writer(feed: DataFrame, snapshot: tuple[str, int] | None, replica_path: str) -> DataStreamWriter:
    """Keep a replica current from a CDC feed stream, as a log of changes by id.

    Rows before the snapshot position are dropped; each micro-batch's
    changelog rows are added to the replica's log, and the latest position of
    an id decides on its row.  So replayed envelopes and repeated batches
    change nothing and the stream keeps no state.
    """
    kept = capture_filter(feed.select("payload"), ["blog"], ["blog\\.articles"])
    rows = changelog_rows(after_snapshot(parse_envelopes(kept), snapshot))
    applied = rows.filter(F.col("op") != "-U").select("op", *ARTICLE_COLUMNS, *POSITION)
    upsert_log.init_log(feed.sparkSession, replica_path, applied.schema)
    return for_each_batch(applied, upsert_log.batch_writer(replica_path), "append")


def read_replica(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a replica's log."""
    return replica(upsert_log.read_log(spark, path))


def cdc_article_replica(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The articles replica, kept current by a streaming merge of the feed."""
    work = scratch_dir(spark, "article-replica")
    feed = stored_stream(spark, base_dir, TABLE, files_per_batch=files_per_batch)
    run_available(replica_writer(feed, feed_snapshot(spark, base_dir), f"{work}/replica"), f"{work}/checkpoint")
    return read_replica(spark, f"{work}/replica")


def cdc_article_replica_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles replica merged in several micro-batches, with a stop after the first."""
    work = scratch_dir(spark, "article-replica")
    writer = replica_writer(table_stream(spark, base_dir, TABLE), feed_snapshot(spark, base_dir), f"{work}/replica")
    run_one_batch(writer, f"{work}/checkpoint")
    run_available(writer, f"{work}/checkpoint")
    return read_replica(spark, f"{work}/replica")


# ---------------------------------------------------------------- tables by their latest event

ROW_POSITION = ["file", "pos", "row"]


def table_states(feed: DataFrame, db: str, tables: Sequence[str]) -> DataFrame:
    """Per event of the captured ``tables``: the row's id, position, image text and whether it is gone.

    Only ids are parsed; the event that is last by position decides a row.
    """
    events = parse_envelopes(capture_filter(feed.select("payload"), [re.escape(db)], [re.escape(f"{db}.{t}") for t in tables]))
    gone = F.col("op") == "d"
    row_id = F.from_json(F.when(gone, F.col("before")).otherwise(F.col("after")), "id bigint").getField("id")
    return events.select("table_name", row_id.alias("id"), *ROW_POSITION, F.when(~gone, F.col("after")).alias("image"))


def comment_view(states: DataFrame) -> DataFrame:
    """Each current article with its number of comments and its newest comment."""
    def rows(table: str, schema: str) -> DataFrame:
        current = states.filter((F.col("table_name") == table) & F.col("image").isNotNull())
        return current.select("id", F.from_json("image", schema).alias("_r")).select("id", "_r.*")
    comments = rows("comments", "article_id bigint, body string").groupBy("article_id").agg(
        F.count(F.lit(1)).alias("comments"), F.max(F.struct("id", "body")).alias("_last"))
    return (rows("articles", "title string, author string")
            .join(comments, F.col("id") == F.col("article_id"), "left")
            .select("id", "title", "author", F.coalesce("comments", F.lit(0).cast("bigint")).alias("comments"),
                    F.col("_last.body").alias("last_comment")))


def cdc_article_comment_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with their comments, from one feed that carries both tables.

    A stream adds each micro-batch to a log keyed by table and id; the view
    joins the rows that are current in it, so a change of either side shows.
    """
    path = scratch_dir(spark, "comment-view")
    states = table_states(table_stream(spark, base_dir, TABLE), "blog", ["articles", "comments"])
    upsert_log.init_log(spark, f"{path}/rows", states.schema)
    run_available(for_each_batch(states, upsert_log.batch_writer(f"{path}/rows"), "append"), f"{path}/checkpoint")
    return comment_view(latest_per_key(upsert_log.read_log(spark, f"{path}/rows"), ["table_name", "id"], ROW_POSITION, ["image"]))


MEMBER_SCHEMA = "nick string, born_on int, joined_at bigint, last_seen string, tier string"


def cdc_replica_server_time_zone(spark: SparkSession, base_dir: str, server_zone: str = "Asia/Shanghai") -> DataFrame:
    """The captured club members, with wall-clock times read in the database server's zone.

    ``joined_at`` counts milliseconds on the server's clock.  A clock time
    that came twice is taken as the first; one that was skipped moves forward
    by the gap.
    """
    states = table_states(read_table(spark, base_dir, "member_changes"), "club", ["members"])
    current = latest_per_key(states, ["id"], ROW_POSITION, ["image"]).filter(F.col("image").isNotNull())
    row = current.select("id", F.from_json("image", MEMBER_SCHEMA).alias("_r")).select("id", "_r.*")
    return row.select("id", "nick", F.date_from_unix_date("born_on").alias("born_on"),
                      F.to_utc_timestamp(F.timestamp_millis("joined_at"), server_zone).alias("joined_at"),
                      F.col("last_seen").try_cast("timestamp").alias("last_seen"), "tier")


def cdc_article_as_of(spark: SparkSession, base_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The captured table as it stood at ``as_of_ms`` (source time, epoch ms)."""
    rows = article_changelog(spark, base_dir)
    return replica(rows.filter((F.col("kind") == "r") | (F.col("source_ts_ms") <= as_of_ms)))


def version_history(changelog: DataFrame, key: str = "id",
                    columns: Sequence[str] = ARTICLE_COLUMNS,
                    chunk_span: int | None = None) -> DataFrame:
    """One row per version of each key: its image, where it starts and ends.

    ``+I``/``+U`` rows start versions (numbered from 1 per key); a version
    ends at the key's next ``-U`` or ``-D``; the current one has no end.
    Both the running version number and the next end are chunked running
    aggregates over log position, so a key with a very long history is
    not sorted in a single task.
    """
    starts = F.col("op").isin("+I", "+U")
    ending = F.when(F.col("op").isin("-U", "-D"),
                    F.struct("file", "pos", "row", "ord", (F.col("op") == "-D").alias("deleted")))
    chunk = F.struct(F.col("file"), chunk_of(changelog, "pos", chunk_span).alias("c"))
    ended = running_aggregates(
        changelog, [key], POSITION,
        {"_version": ("sum", F.when(starts, 1).otherwise(0), "preceding", True),
         "_end": ("min", ending, "following", False)},
        chunk=chunk, chunk_span=chunk_span)
    return ended.filter(starts).select(
        key, F.col("_version").cast("int").alias("version"), *[c for c in columns if c != key],
        F.col("file").alias("from_file"), F.col("pos").alias("from_pos"),
        F.col("row").alias("from_row"), F.col("_end.file").alias("to_file"),
        F.col("_end.pos").alias("to_pos"), F.col("_end.row").alias("to_row"),
        F.coalesce(F.col("_end.deleted"), F.lit(False)).alias("deleted"))


def cdc_article_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every captured article with where it starts and ends."""
    return version_history(article_changelog(spark, base_dir))


def cdc_capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between a change's log time and its first arrival, per captured
    table: events, smallest, largest and approximate median lag in ms.

    Snapshot events carry no log time and are left out; a replayed envelope
    counts at its first arrival.
    """
    first = read_feed(spark, base_dir).groupBy("payload").agg(F.min("received_at").alias("_at"))
    src = F.from_json("payload", "op string, source struct<db:string,`table`:string,ts_ms:bigint>")
    lag = first.select(src.alias("_e"), "_at").filter(F.col("_e.op") != "r").select(
        F.col("_e.source.db").alias("db"), F.col("_e.source.table").alias("table_name"),
        (F.unix_millis("_at") - F.col("_e.source.ts_ms")).alias("lag_ms"))
    return lag.groupBy("db", "table_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.percentile_approx("lag_ms", 0.5, 10000).alias("p50_lag_ms"))


def cdc_comment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments per article from the captured comments table (positive counts)."""
    events = table_events(read_feed(spark, base_dir), "blog", "comments")
    ref = "article_id bigint"
    before = F.from_json("before", ref).getField("article_id")
    after = F.from_json("after", ref).getField("article_id")
    moves = (F.when(F.col("op").isin("c", "r"), F.array(F.struct(after.alias("a"), F.lit(1).alias("w"))))
              .when(F.col("op") == "d", F.array(F.struct(before.alias("a"), F.lit(-1).alias("w"))))
              .when(F.col("op") == "u", F.array(F.struct(before.alias("a"), F.lit(-1).alias("w")),
                                                F.struct(after.alias("a"), F.lit(1).alias("w")))))
    deltas = events.select(F.explode(moves).alias("_m")).select("_m.a", "_m.w")
    return (deltas.groupBy(F.col("a").alias("article_id"))
                  .agg(F.sum("w").cast("bigint").alias("comments"))
                  .filter(F.col("comments") > 0))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the stored feed that state what the jobs return;
# the tests compare the jobs with them.

CDC_CHANGE_COUNTS_SQL = """
SELECT json_extract_string(payload, '$.source.db') AS db,
       json_extract_string(payload, '$.source.table') AS table_name,
       json_extract_string(payload, '$.op') AS op, COUNT(DISTINCT payload) AS events
FROM article_changes GROUP BY 1, 2, 3
"""

CDC_COMMENT_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT payload FROM article_changes
  WHERE json_extract_string(payload, '$.source.db') = 'blog'
    AND json_extract_string(payload, '$.source.table') = 'comments'
), d AS (
  SELECT CAST(json_extract(payload, '$.after.article_id') AS BIGINT) AS a, 1 AS w
  FROM e WHERE json_extract_string(payload, '$.op') IN ('c', 'r', 'u')
  UNION ALL
  SELECT CAST(json_extract(payload, '$.before.article_id') AS BIGINT) AS a, -1 AS w
  FROM e WHERE json_extract_string(payload, '$.op') IN ('d', 'u')
)
SELECT a AS article_id, CAST(SUM(w) AS BIGINT) AS comments FROM d GROUP BY a HAVING SUM(w) > 0
"""

_ARTICLE_CHANGELOG_ROWS = """
WITH e AS (
  SELECT DISTINCT payload FROM article_changes
  WHERE json_extract_string(payload, '$.source.db') = 'blog'
    AND json_extract_string(payload, '$.source.table') = 'articles'
), p AS (
  SELECT json_extract_string(payload, '$.op') AS kind,
         json_extract_string(payload, '$.source.file') AS file,
         CAST(json_extract(payload, '$.source.pos') AS BIGINT) AS pos,
         CAST(json_extract(payload, '$.source.row') AS INTEGER) AS "row",
         CAST(json_extract(payload, '$.ts_ms') AS BIGINT) AS ts_ms,
         json_extract(payload, '$.before') AS b, json_extract(payload, '$.after') AS a
  FROM e
), s AS (
  SELECT file AS sfile, pos AS spos FROM p WHERE kind = 'r' ORDER BY file, pos LIMIT 1
), k AS (
  SELECT p.* FROM p LEFT JOIN s ON true
  WHERE p.kind = 'r' OR s.sfile IS NULL OR p.file > s.sfile OR (p.file = s.sfile AND p.pos >= s.spos)
), c AS (
  SELECT '+I' AS op, a AS img, file, pos, "row", 0 AS ord, ts_ms FROM k WHERE kind IN ('r', 'c')
  UNION ALL SELECT '-U', b, file, pos, "row", 0, ts_ms FROM k WHERE kind = 'u'
  UNION ALL SELECT '+U', a, file, pos, "row", 1, ts_ms FROM k WHERE kind = 'u'
  UNION ALL SELECT '-D', b, file, pos, "row", 0, ts_ms FROM k WHERE kind = 'd'
), rows AS (
  SELECT op, CAST(json_extract(img, '$.id') AS BIGINT) AS id,
         json_extract_string(img, '$.title') AS title,
         json_extract_string(img, '$.author') AS author,
         json_extract_string(img, '$.submission_date') AS submission_date,
         file, pos, "row", ord, ts_ms
  FROM c
)
"""

CDC_ARTICLE_CHANGELOG_SQL = _ARTICLE_CHANGELOG_ROWS + """
SELECT op, id, title, author, submission_date, file, pos, "row", ord, ts_ms FROM rows
"""

CDC_ARTICLE_REPLICA_SQL = _ARTICLE_CHANGELOG_ROWS + """
SELECT id, title, author, submission_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY file DESC, pos DESC, "row" DESC, ord DESC) AS rn
  FROM rows WHERE op <> '-U'
) WHERE rn = 1 AND op <> '-D'
"""
