"""Jobs over a (name, score) changelog: totals honouring retractions, the
table it describes with or without a key, a record-by-record change trace,
keyed upsert records, validation and CDC envelopes.

Input rows are ``seq, op, name, score, emitted_at``; ``seq`` orders the
changes and copies of one ``seq`` are repeated deliveries of one change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.envelopes import CREATE, DELETE, UPDATE, envelope_json, image, null_image
from rivulet.functions.json_codec import to_json_keep_nulls
from rivulet.operators import changelog as cl
from rivulet.operators.dedupe import drop_copies
from rivulet.operators.running import next_row
from rivulet.operators.validate import validate_changes
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.sinks.quarantine import write_quarantine
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import for_each_batch, run_available, run_one_batch, stored_stream, table_stream
from rivulet.streaming.replay import replay_in_slices, slices_by
from rivulet.streaming.stateful import LATE, stream_change_trace, stream_ordered_trace

TABLE = "score_changes"


def read_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.valid_changes(read_changes(spark, base_dir))


# ---------------------------------------------------------------- totals

def stream_score_totals(spark: SparkSession, stream: DataFrame, sink_path: str,
                        quarantine_path: str, checkpoint: str,
                        may_repeat: bool = True) -> None:
    """Keep per-name totals of a changelog stream in a keyed upsert log.

    Rows with an invalid change kind go to a quarantine folder.  The
    aggregate runs in update mode; a name whose rows all retract is written
    with ``n = 0``, which the log reads as a delete.  Repeated deliveries
    are removed by ``seq`` in the streaming state, so a restart from the
    checkpoint neither loses nor double counts a change.  That state keeps
    every ``seq``; with ``may_repeat=False``, for a source that delivers each
    change once, it is not needed.
    """
    valid_ops = stream.filter(cl.is_valid_op("op"))
    changes = drop_copies(valid_ops, ["seq"]) if may_repeat else valid_ops
    sums = cl.weighted_sums(changes, ["name"], "score")
    upsert_log.init_log(spark, sink_path, sums.schema)
    run_available(for_each_batch(sums, upsert_log.batch_writer(sink_path)),
                  f"{checkpoint}/totals")
    run_available(cl.rejected_changes(stream).writeStream.format("parquet")
                  .option("path", quarantine_path).outputMode("append"),
                  f"{checkpoint}/quarantine")


def read_score_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    current = upsert_log.read_current(spark, sink_path, ["name"], ["n", "m", "total"],
                                      is_delete=F.col("n") <= 0)
    return current.select("name", cl.total_column().alias("score"))


def changelog_score_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of score per name over the live rows, computed as a stream."""
    work = scratch_dir(spark, "score-totals")
    stream_score_totals(spark, stored_stream(spark, base_dir, TABLE), f"{work}/upserts", f"{work}/quarantine",
                        f"{work}/checkpoint")
    return read_score_totals(spark, f"{work}/upserts")


def changelog_score_totals_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The totals kept by a stream that stops after one micro-batch and then resumes."""
    work = scratch_dir(spark, "score-totals")
    changes = cl.valid_changes(table_stream(spark, base_dir, TABLE))
    sums = cl.weighted_sums(changes, ["name"], "score")
    upsert_log.init_log(spark, f"{work}/upserts", sums.schema)
    writer = for_each_batch(sums, upsert_log.batch_writer(f"{work}/upserts"))
    run_one_batch(writer, f"{work}/checkpoint")
    run_available(writer, f"{work}/checkpoint")
    return read_score_totals(spark, f"{work}/upserts")


def score_daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rows and total score of every name at the end of each UTC day.

    Changes are summed per name and day first, so the running sums and the
    days without a change cost one row per name and day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("emitted_at") / 86400).cast("int"))
    daily = cl.weighted_sums(valid(spark, base_dir).withColumn("day", day), ["name", "day"], "score")
    by_day = Window.partitionBy("name").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = valid(spark, base_dir).agg(F.max(day)).scalar()
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    states = daily.select("name", "day", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "m", "total")])
    return states.filter(F.col("n") > 0).select(
        F.explode(F.sequence("day", "until")).alias("day"), "name", F.col("n").alias("rows"), cl.total_column().alias("score"))


def score_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of ``changelog_score_totals``."""
    return cl.changelog_totals(valid(spark, base_dir), ["name"], "score", "score")


def score_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rows per name, and live rows that carry a score."""
    sums = cl.weighted_sums(valid(spark, base_dir), ["name"], "score")
    return sums.filter(F.col("n") > 0).select(
        "name", F.col("n").alias("rows"), F.col("m").alias("scored_rows"))


def score_table_multiset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (name, score) rows the key-less changelog leaves, with multiplicity."""
    return cl.multiset_rows(valid(spark, base_dir), ["name", "score"])


def score_table_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changelog read as a table keyed by name (latest change decides)."""
    return cl.keyed_rows(valid(spark, base_dir), ["name"], "seq", ["score"])


# ---------------------------------------------------------------- trace

def changelog_score_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-by-record trace of the per-name totals (+I, -U, +U, -D)."""
    changes = read_changes(spark, base_dir).filter(cl.is_valid_op("op"))
    return cl.change_trace(changes.select("seq", "op", "name", "score"), "name", "seq", "score",
                           drop_copies=True)


def stream_score_trace(spark: SparkSession, base_dir: str, slices: int = 3) -> DataFrame:
    """The change trace computed by a streaming query; the emitted rows read back.

    Valid changes are replayed in ``slices`` micro-batches in ``seq`` order,
    so each name's changes arrive in order across micro-batches as the
    stateful step requires.
    """
    work = scratch_dir(spark, "score-trace")
    sliced = slices_by(valid(spark, base_dir), F.col("seq"), slices)
    out = f"{work}/trace"
    upsert_log.init_log(spark, out, stream_change_trace(valid(spark, base_dir)).schema)

    def build(stream: DataFrame):
        return for_each_batch(stream_change_trace(stream), upsert_log.batch_writer(out), "append")
    replay_in_slices(spark, sliced, slices, work, build)
    return upsert_log.read_log(spark, out).drop(upsert_log.BATCH_COL)


def ordered_trace_writer(changes: DataFrame, trace_path: str, late_path: str, delay: str = "20 seconds") -> DataStreamWriter:
    """Write the change trace of a stream that arrives out of order, and the changes that came too late.

    ``changes`` has ``emitted_at``, the time when a change happened.  Both
    outputs are logs of one folder per micro-batch; late changes keep all their columns.
    """
    traced = stream_ordered_trace(changes, "emitted_at", delay)
    spark = changes.sparkSession
    upsert_log.init_log(spark, trace_path, "seq bigint, ord int, name string, op string, score bigint")
    upsert_log.init_log(spark, late_path, "seq bigint, op string, name string, score bigint, emitted_at timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late = F.col("op") == LATE
        upsert_log.write_batch(batch.filter(~late).drop("late_op", "at"), batch_id, trace_path)
        upsert_log.write_batch(batch.filter(late).select("seq", F.col("late_op").alias("op"), "name", "score", F.col("at").alias("emitted_at")), batch_id, late_path)
        batch.unpersist()

    return for_each_batch(traced, write, "append")


def upsert_records_from_trace(trace: DataFrame) -> DataFrame:
    """Keyed JSON upsert records; ``-U`` rows give none, ``-D`` a null value."""
    key = to_json_keep_nulls("name")
    value = F.when(F.col("op") == "-D", F.lit(None).cast("string")).otherwise(
        to_json_keep_nulls("name", "score"))
    return (trace.filter(F.col("op") != "-U")
                 .select("seq", "ord", key.alias("key"), value.alias("value")))


def score_totals_upsert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed JSON upsert records of the per-name totals trace; a delete has a null value."""
    return upsert_records_from_trace(changelog_score_trace(spark, base_dir))


# ---------------------------------------------------------------- checks

def score_changelog_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full input rows that fail a changelog check, with their status."""
    return validate_changes(read_changes(spark, base_dir), ["name"], ["score"])


def quarantine_failed_changes(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the full input rows that fail a changelog check, with their
    status, to the quarantine folder ``path``."""
    write_quarantine(score_changelog_quarantine(spark, base_dir), path)


def score_changelog_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seq and status of every changelog row that fails a check."""
    return score_changelog_quarantine(spark, base_dir).select("seq", "status")


# ---------------------------------------------------------------- envelopes

IMAGE = [("name", "string"), ("score", "int")]


def changelog_envelopes(changes: DataFrame) -> DataFrame:
    """Encode valid changes as CDC envelopes, pairing each ``-U`` with the
    ``+U`` of the same name at the next change into one ``u`` envelope."""
    both = next_row(changes, "seq", ["op", "name", "score"], prefix="_n_", previous="_p_")
    starts_pair = ((F.col("op") == "-U") & (F.col("_n_op") == "+U")
                   & F.col("_n_name").eqNullSafe(F.col("name")))
    ends_pair = ((F.col("op") == "+U") & (F.col("_p_op") == "-U")
                 & F.col("_p_name").eqNullSafe(F.col("name")))
    row_image = image(["name", "score"])
    kind = (F.when(F.coalesce(starts_pair, F.lit(False)), F.lit(UPDATE))
             .when(F.col("op").isin("+I", "+U"), F.lit(CREATE))
             .otherwise(F.lit(DELETE)))
    before = F.when(kind == CREATE, null_image(IMAGE)).otherwise(row_image)
    after = (F.when(kind == UPDATE, image(["name", "score"], prefix="_n_"))
              .when(kind == CREATE, row_image).otherwise(null_image(IMAGE)))
    ts_ms = F.unix_millis(F.col("emitted_at"))
    return (both.filter(~F.coalesce(ends_pair, F.lit(False)))
                .select("seq", kind.alias("op"),
                        envelope_json(before, after, kind, ts_ms).alias("payload")))


def score_changelog_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes as CDC envelopes, each update's two halves paired."""
    return changelog_envelopes(valid(spark, base_dir))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the stored changelog that state what the table jobs
# return; the tests compare the jobs with them.

_VALID_WEIGHTED = """
WITH v AS (
  SELECT DISTINCT ON (seq) seq, op, name, score FROM score_changes
  WHERE op IN ('+I', '-U', '+U', '-D')
), w AS (
  SELECT seq, op, name, score, CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END AS w FROM v
)
"""

CHANGELOG_SCORE_TOTALS_SQL = _VALID_WEIGHTED + """
SELECT name,
       CASE WHEN SUM(CASE WHEN score IS NOT NULL THEN w ELSE 0 END) = 0 THEN NULL
            ELSE CAST(SUM(w * score) AS BIGINT) END AS score
FROM w GROUP BY name HAVING SUM(w) > 0
"""

SCORE_ROW_COUNTS_SQL = _VALID_WEIGHTED + """
SELECT name, CAST(SUM(w) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN score IS NOT NULL THEN w ELSE 0 END) AS BIGINT) AS scored_rows
FROM w GROUP BY name HAVING SUM(w) > 0
"""

SCORE_TABLE_MULTISET_SQL = _VALID_WEIGHTED + """
SELECT name, score, CAST(SUM(w) AS BIGINT) AS copies
FROM w GROUP BY name, score HAVING SUM(w) > 0
"""

SCORE_TABLE_KEYED_SQL = _VALID_WEIGHTED + """
SELECT name, score, seq FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY seq DESC) AS rn FROM w
) WHERE rn = 1 AND op IN ('+I', '+U')
"""
