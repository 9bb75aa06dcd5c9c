"""Parallel scans of database tables over JDBC.

Without partition options Spark reads a JDBC table in a single task.  Given
a numeric key column, the scan is split into ``num_partitions`` key ranges
between the column's bounds, each read by its own task; filters and column
selections on the result are pushed into the database query.  Connection
settings (URL, user, password, driver) are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, num_partitions: int = 8,
              fetch_size: int = 10000) -> DataFrame:
    """Scan ``table``; in parallel key ranges when ``partition_column`` is given."""
    props = {"fetchsize": str(fetch_size), **properties}
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, partition_column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)  # no range to split: empty, or all null
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions,
                           properties=props)
