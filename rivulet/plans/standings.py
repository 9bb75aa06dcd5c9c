"""Tables kept current from score totals that themselves keep changing.

The totals are an updating result: each change of a total takes back what
the old one counted for.  ``score distribution`` passes these retractions on
to a second stream; the leaderboard is drawn anew from the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import changelog as cl
from rivulet.plans.scores import TABLE, read_score_totals
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.streaming.runner import file_stream, for_each_batch, run_available, table_stream
from rivulet.streaming.stateful import stream_total_moves


def keep_distribution(spark: SparkSession, changes: DataFrame, work: str) -> None:
    """Count the names of each total, from a stream of valid changes.

    The first stream keeps each name's total and writes how it moves: the
    name leaves one total's count and joins another's.  The second adds up
    the moves of each total.  Both resume from their checkpoints under
    ``work``; with a live source they run side by side.
    """
    moves = stream_total_moves(changes)
    run_available(moves.writeStream.format("parquet").option("path", f"{work}/moves").outputMode("append"), f"{work}/moves-checkpoint")
    counts = file_stream(spark, f"{work}/moves", moves.schema, 100).groupBy("total").agg(F.sum("names").alias("names"))
    upsert_log.init_log(spark, f"{work}/counts", counts.schema)
    run_available(for_each_batch(counts, upsert_log.batch_writer(f"{work}/counts")), f"{work}/counts-checkpoint")


def read_distribution(spark: SparkSession, work: str) -> DataFrame:
    """(total, names) for each total that some name has."""
    return upsert_log.read_current(spark, f"{work}/counts", ["total"], ["names"], is_delete=F.col("names") <= 0)


def changelog_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many names have each total score, kept current while totals change."""
    work = scratch_dir(spark, "score-distribution")
    keep_distribution(spark, cl.valid_changes(table_stream(spark, base_dir, TABLE)), work)
    return read_distribution(spark, work)


def leaders(totals: DataFrame, places: int = 10) -> DataFrame:
    """(rank, name, score) of the highest scores; equal ones by name, the null name last."""
    order = [F.desc("score"), F.asc_nulls_last("name")]
    top = totals.filter(F.col("score").isNotNull()).orderBy(*order).limit(places)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "name", "score")


def changelog_score_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten names with the highest total score, kept current while totals change.

    Each micro-batch adds the totals that it changed to a stored table and
    draws the leaderboard from that, so a name that has not changed for long
    moves up when a leader falls.
    """
    work = scratch_dir(spark, "leaderboard")
    sums = cl.weighted_sums(cl.valid_changes(table_stream(spark, base_dir, TABLE)), ["name"], "score")
    upsert_log.init_log(spark, f"{work}/totals", sums.schema)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        upsert_log.write_batch(batch, batch_id, f"{work}/totals")
        upsert_log.write_batch(leaders(read_score_totals(session, f"{work}/totals")), batch_id, f"{work}/board")

    upsert_log.init_log(spark, f"{work}/board", "rank int, name string, score bigint")
    run_available(for_each_batch(sums, update), f"{work}/checkpoint")
    board = upsert_log.read_log(spark, f"{work}/board")
    last = board.agg(F.max(upsert_log.BATCH_COL)).scalar()
    return board.filter(F.col(upsert_log.BATCH_COL) == last).select("rank", "name", "score")
