"""Headerless CSV files read with a declared schema.

Spark's CSV reader parses the files in parallel.  ``strict`` fails on the
first malformed line; otherwise malformed lines are kept aside in a corrupt
record column so that they can be written to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: StructType, strict: bool = False,
             streaming: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the CSV files under ``path``; a folder may grow when streaming."""
    full = schema if strict else StructType([*schema.fields, StructField(CORRUPT, StringType())])
    reader = spark.readStream if streaming else spark.read
    reader = (reader.schema(full).option("header", "false").option("quote", '"')
                    .option("escape", '"').option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    if not strict:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    if streaming and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path).withColumn("file_name", F.input_file_name())


def split_corrupt(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, malformed lines with their file) from a permissive read."""
    good = rows.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # Spark refuses a file scan that reads only the corrupt record column;
    # naming a parsed column as well (it is never taken, the corrupt text
    # is not null here) keeps the scan legal.
    first = rows.columns[0]
    line = F.coalesce(F.col(CORRUPT), F.col(first).cast("string"))
    bad = rows.filter(F.col(CORRUPT).isNotNull()).select("file_name", line.alias("line"))
    return good, bad
