"""Generated rows for load tests, reproducible from the row id.

Columns are integer arithmetic on the row id, so a run can be repeated and
checked exactly (``f0`` INT, ``f1`` a time of day ``HH:mm:ss``), either as a
batch range or as a rate-limited stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Multiplier and modulus of the integer column, and seconds in a day.
MULTIPLIER, MODULUS, DAY_SECONDS = 7919, 1000003, 86400


def _columns(row_id: Column) -> list[Column]:
    f0 = ((row_id * MULTIPLIER) % MODULUS).cast("int")
    secs = (row_id * 37) % DAY_SECONDS
    f1 = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                         ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    return [f0.alias("f0"), f1.alias("f1")]


def generated_rows(spark: SparkSession, rows: int, partitions: int | None = None) -> DataFrame:
    """``rows`` generated rows as a batch (``id, f0, f1``)."""
    base = spark.range(0, rows, numPartitions=partitions)
    return base.select("id", *_columns(F.col("id")))


def generated_stream(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """An unbounded stream of generated rows at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("value").alias("id"), *_columns(F.col("value")))
