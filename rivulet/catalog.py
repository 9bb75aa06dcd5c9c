"""Declared tables: a name, typed columns with not-null and length rules, an
optional primary key and where the data lives.

A ``TableSpec`` configures a reader or writer; ``register`` exposes it to SQL
as a temporary view, and ``insert_into`` writes a query result into it with
columns matched by position, the declared types applied and not-null rules
enforced, for batch and streaming input alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from rivulet.sinks import upsert_log
from rivulet.streaming.runner import for_each_batch

# Format of a keyed table that streams write to: the last row per key is current.
UPSERTS = "upserts"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str = "string"
    nullable: bool = True
    max_length: int | None = None
    label: str | None = None  # short name used in constraint reasons

    @property
    def tag(self) -> str:
        return self.label or self.name


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: Sequence[ColumnSpec]
    key: Sequence[str] = ()
    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> StructType:
        return StructType([StructField(c.name, _parse_datatype_string(c.type), True)
                           for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    def not_null(self) -> list[str]:
        """Columns that refuse null; in an upsert table null is a key like others."""
        keys = () if self.format == UPSERTS else self.key
        return [c.name for c in self.columns if not c.nullable or c.name in keys]


def read(spark: SparkSession, spec: TableSpec, streaming: bool = False) -> DataFrame:
    """Read the table's data, as a batch or as a stream of new files."""
    if spec.format == UPSERTS:
        if streaming:
            raise ValueError(f"{spec.name}: an upsert table is read as a batch")
        values = [c for c in spec.column_names if c not in spec.key]
        upsert_log.init_log(spark, spec.path, spec.schema())
        return upsert_log.read_current(spark, spec.path, spec.key, values, F.lit(False)).select(*spec.column_names)
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(spec.format).options(**spec.options)
    if spec.format not in ("jdbc",):
        reader = reader.schema(spec.schema())
    return reader.load(spec.path) if spec.path else reader.load()


def register(spark: SparkSession, spec: TableSpec, streaming: bool = False,
             if_not_exists: bool = False) -> DataFrame:
    """Expose the table to SQL under its name and return it."""
    if if_not_exists and spark.catalog.tableExists(spec.name):
        return spark.table(spec.name)
    df = read(spark, spec, streaming)
    df.createOrReplaceTempView(spec.name)
    return df


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match ``df``'s columns to the spec by position, cast, check not-null.

    A null in a not-null or key column fails the job when the row is
    written; lengths are not enforced here (see ``operators.constraints``).
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: query has {len(df.columns)} columns, "
                         f"table has {len(spec.columns)}")
    cols = []
    required = set(spec.not_null())
    for src, c in zip(df.columns, spec.columns):
        value = F.col(f"`{src}`").cast(c.type)
        if c.name in required:
            value = F.when(value.isNull(), F.raise_error(
                F.lit(f"null in NOT NULL column {spec.name}.{c.name}"))).otherwise(value)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def insert_into(spec: TableSpec, df: DataFrame, checkpoint: str | None = None,
                trigger_available_now: bool = True) -> StreamingQuery | None:
    """Append a query result to the table (``INSERT INTO spec SELECT ...``).

    For a streaming ``df`` the same statement runs continuously as a
    streaming query with the given checkpoint and is returned.  Into an
    upsert table it runs in update mode: rows replace earlier ones by key, so
    a grouped query keeps its groups current.
    """
    rows = conform(df, spec)
    if spec.format == UPSERTS:
        if not rows.isStreaming or checkpoint is None:
            raise ValueError(f"{spec.name}: an upsert table takes a stream with a checkpoint folder")
        upsert_log.init_log(df.sparkSession, spec.path, spec.schema())
        writer = for_each_batch(rows, upsert_log.batch_writer(spec.path)).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if trigger_available_now else writer).start()
    if rows.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming insert needs a checkpoint folder")
        writer = (rows.writeStream.format(spec.format).options(**spec.options)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
        if spec.path:
            writer = writer.option("path", spec.path)
        if trigger_available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    writer = rows.write.format(spec.format).options(**spec.options).mode("append")
    if spec.path:
        writer.save(spec.path)
    else:
        writer.save()
    return None


def run_insert(spark: SparkSession, statement: str, targets: Sequence[TableSpec],
               checkpoint: str | None = None, trigger_available_now: bool = True) -> StreamingQuery | None:
    """Run ``INSERT INTO <target> <query>``, where the query may read streams.

    Spark's own INSERT takes no streams.  The query is ordinary Spark SQL over
    registered tables; the target is one of ``targets``.
    """
    parts = re.fullmatch(r"\s*insert\s+into\s+(\w+)\s+(.*)", statement, re.IGNORECASE | re.DOTALL)
    if parts is None:
        raise ValueError("expected INSERT INTO <target> <query>")
    target = {t.name: t for t in targets}[parts[1]]
    return insert_into(target, spark.sql(parts[2]), checkpoint, trigger_available_now)


def to_record_type(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows converted to the declared record type (columns by name, cast)."""
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns])
