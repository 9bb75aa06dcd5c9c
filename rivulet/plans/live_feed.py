"""A change feed that starts from a live table and carries on with its log.

A large table can't be read at one moment.  It is read in key ranges, side by
side, while changes go on; each range notes the log's time before and after
its read.  What was read between the two is neither the old nor the new
state, so the changes logged in between override it.  From there on the log
alone tells what happens.  Each range changes over at its own time, and no
change is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.keyed import apply_upserts
from rivulet.plans.cdc import ARTICLE_COLUMNS, POSITION

BOUNDS = "range bigint, started bigint, ended bigint"


def read_ranges(ranges: DataFrame, read_rows: Callable[[int, int], Iterable[pd.DataFrame]], log_time: Callable[[], int], schema: str, path: str) -> DataFrame:
    """Read a live table's key ranges in parallel into the new folder ``path``.

    ``ranges`` has ``range``, ``low`` and ``high``; ``read_rows`` yields the
    table's rows (columns of ``schema``) with keys in between, for example in
    portions from a database cursor.  ``log_time`` tells how far the
    table's log is; a change must be in the log by the time it can be read.

    Every row comes with its range; one more for each range, without values,
    has the log's time before and after the read.  A range that is read again
    because its task failed leaves only its last read.
    """
    columns = [part.split()[0] for part in schema.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, low, high in zip(batch["range"], batch["low"], batch["high"]):
                started = log_time()
                for rows in read_rows(low, high):
                    yield rows.assign(range=number, started=None, ended=None)
                yield pd.DataFrame({"range": [number], "started": [started], "ended": [log_time()], **{c: [None] for c in columns}})

    spread = ranges.select("range", "low", "high").repartition(ranges.count() or 1, "range")
    spread.mapInPandas(read, f"{BOUNDS}, {schema}").write.parquet(path)
    return ranges.sparkSession.read.parquet(path)


def range_bounds(reads: DataFrame) -> DataFrame:
    """(range, started, ended): when each range's read started and ended, in the log's time."""
    return reads.groupBy("range").agg(F.max("started").alias("started"), F.max("ended").alias("ended"))


def changes_after(log: DataFrame, bounds: DataFrame, range_of: Column, at: str = "at") -> DataFrame:
    """The log's rows from after the read of their key's range, batch or stream.

    A range that was not read had no rows when the log began: all its changes count.
    """
    placed = log.withColumn("range", range_of).join(bounds, "range", "left")
    return placed.filter(F.col("ended").isNull() | (F.col(at) > F.col("ended"))).select(*log.columns)


def live_feed(reads: DataFrame, log: DataFrame, range_of: Column, at: str = "at", key: str = "id", columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """The feed: ``+I`` for each row that exists when its range's read ends, then the log from there on.

    ``reads`` comes from ``read_ranges``.  ``log`` has changelog rows with
    their position and time ``at``, for each range from the start of its read
    or earlier.  ``range_of`` gives the range of a key.  Applied in log order
    the feed never takes back an absent row, and the table that it leads to
    depends neither on the ranges nor on when they were read.
    """
    bounds = range_bounds(reads)
    placed = log.withColumn("range", range_of).join(bounds, "range")
    during = placed.filter(F.col(at).between(F.col("started"), F.col("ended")) & (F.col("op") != "-U"))
    start = [F.lit("").alias("file"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).alias("row"), F.lit(0).alias("ord")]  # before any place in the log
    seen = reads.filter(F.col(key).isNotNull()).select(F.lit("+I").alias("op"), *columns, *start)
    values = [c for c in columns if c != key]
    current = apply_upserts(seen.unionByName(during.select(seen.columns)), [key], POSITION, values, F.col("op") == "-D")
    first = current.select(F.lit("+I").alias("op"), *columns, *start)
    return first.unionByName(changes_after(log, bounds, range_of, at).select(first.columns))
