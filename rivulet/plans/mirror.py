"""A mirror of whole databases, kept current from their change feeds.

Neither tables nor columns are named beforehand.  Each source table gets a
stored table of its own, a log of its changed rows with typed columns.  When
the feed brings a new column, or values that a column's type cannot hold, the
table goes on in a new version with columns to match; older versions are read
with the newest columns.  So no stored row is ever rewritten.

A column of whole numbers is a BIGINT and one of truth values a BOOLEAN; any
other, also one of changing types, is text, which keeps all digits of numbers
with a fraction.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.cdc import parse_envelopes
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.streaming.runner import for_each_batch, run_available, table_stream

FEEDS = ("article_changes", "member_changes")
COLUMNS_SCHEMA = "db string, table_name string, column_name string, type string"
POSITION, GONE = "_position", "_gone"
LOG_FIELDS = f"{POSITION} struct<file: string, pos: bigint, row: int>, {GONE} boolean"
TYPES = {"BIGINT": "bigint", "BOOLEAN": "boolean", "VOID": "void"}

Table = tuple[str, str]  # database and name
Columns = dict[str, str]  # types by name; void where only nulls have come


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _stored_type(kind: str) -> str:
    return "string" if kind == "void" else kind


def _folder(path: str, table: Table, version: int) -> str:
    return f"{path}/tables/{'.'.join(quote(name, safe='') for name in table)}/version={version}"


def image_columns(events: DataFrame) -> dict[Table, Columns]:
    """The columns found in the row images of ``events``; one small row for each reaches Spark's driver."""
    images = events.select("db", "table_name", F.explode(F.array("before", "after")).alias("image")).where("image is not null")
    fields = images.lateralJoin(events.sparkSession.tvf.variant_explode(F.parse_json(F.col("image").outer())))
    found: dict[Table, Columns] = {}
    for db, table, name, kind in fields.groupBy("db", "table_name", "key").agg(F.schema_of_variant_agg("value")).collect():
        found.setdefault((db, table), {})[name] = TYPES.get(kind, "string")
    return found


def known_columns(spark: SparkSession, path: str, before: int | None = None) -> dict[Table, dict[int, Columns]]:
    """Columns of every version of the mirrored tables, oldest first; only those older than batch ``before``, if given."""
    log = upsert_log.read_log(spark, f"{path}/columns")
    if before is not None:
        log = log.where(F.col(upsert_log.BATCH_COL) < before)
    known: dict[Table, dict[int, Columns]] = {}
    for db, table, name, kind, version in log.orderBy(upsert_log.BATCH_COL, "column_name").collect():
        known.setdefault((db, table), {}).setdefault(version, {})[name] = kind
    return known


def _widened(old: Columns, new: Columns) -> Columns:
    """The columns of both, with types that hold the values of both."""
    both = dict(old)
    for name, kind in new.items():
        had = both.get(name, "void")
        both[name] = kind if had == "void" else had if kind in ("void", had) else "string"
    return both


def mirror_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that applies a micro-batch of envelopes (``payload``) to the mirror at ``path``.

    A batch that is repeated after a failure writes the same rows to the same
    folders.  Events without an id belong to no row and are left out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        events = parse_envelopes(batch).where("db is not null and table_name is not null").persist()
        known, changed = known_columns(batch.sparkSession, path, batch_id), []
        for table, found in image_columns(events).items():
            versions = known.get(table, {})
            version, columns = max(versions.items(), default=(batch_id, {}))
            widened = _widened(columns, found)
            if widened != columns:
                version, columns = batch_id, widened
                changed += [(*table, name, kind) for name, kind in columns.items()]
            own = events.where((F.col("db") == table[0]) & (F.col("table_name") == table[1]))
            upsert_log.write_batch(_last_images(own, columns), batch_id, _folder(path, table, version))
        if changed:  # last, so that a version is known only once it has rows
            upsert_log.write_batch(batch.sparkSession.createDataFrame(changed, COLUMNS_SCHEMA).coalesce(1), batch_id, f"{path}/columns")
        events.unpersist()
    return write


def _last_images(events: DataFrame, columns: Columns) -> DataFrame:
    """The last event of each id as a typed row, with its log position and whether the row is gone."""
    gone = F.col("op") == "d"
    image = F.when(gone, F.col("before")).otherwise(F.col("after"))
    last = F.max(F.struct(F.struct("file", "pos", "row").alias(POSITION), gone.alias(GONE), image.alias("image")))
    rows = (events.withColumn("_id", F.from_json(image, "id bigint").getField("id")).where("_id is not null")
                  .groupBy("_id").agg(last.alias("_last"))
                  .select("_last.*").withColumn("_fields", F.from_json("image", "map<string, string>")))
    return rows.select(POSITION, GONE, *[F.col("_fields")[name].cast(_stored_type(kind)).alias(name) for name, kind in columns.items()])


def read_mirrored(spark: SparkSession, path: str, table: Table, versions: dict[int, Columns]) -> DataFrame:
    """The current rows of a mirrored table, in the columns of its newest version."""
    columns = {name: _stored_type(kind) for name, kind in versions[max(versions)].items()}
    parts = []
    for version, own in versions.items():
        fields = "".join(f", `{name.replace('`', '``')}` {_stored_type(kind)}" for name, kind in own.items())
        rows = spark.read.schema(LOG_FIELDS + fields).option("recursiveFileLookup", True).parquet(_folder(path, table, version))
        parts.append(rows.select(POSITION, GONE, *[(_column(name) if name in own else F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()]))
    log = reduce(DataFrame.unionAll, parts)
    last = F.max(F.struct(POSITION, GONE, F.struct(*map(_column, columns)).alias("_row"))).alias("_last")
    return log.groupBy("id").agg(last).where(f"not _last.{GONE}").select("_last._row.*")


def cdc_database_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tables of the captured databases, mirrored by a stream and read back as one row per row and column.

    Rows are ``db, table_name, id, column_name, value``, with the value as text.
    """
    path = scratch_dir(spark, "database-mirror")
    upsert_log.init_log(spark, f"{path}/columns", COLUMNS_SCHEMA)
    feed = reduce(DataFrame.unionAll, [table_stream(spark, base_dir, name).select("payload") for name in FEEDS])
    run_available(for_each_batch(feed, mirror_writer(path), "append"), f"{path}/checkpoint")
    return mirrored_values(spark, path)


def mirrored_values(spark: SparkSession, path: str) -> DataFrame:
    """Every value of the mirror at ``path`` as text, with its table, row id and column."""
    out = [spark.createDataFrame([], "db string, table_name string, id bigint, column_name string, value string")]
    for table, versions in known_columns(spark, path).items():
        values = [F.struct(F.lit(name).alias("column_name"), _column(name).cast("string").alias("value")) for name in versions[max(versions)]]
        out.append(read_mirrored(spark, path, table, versions)
                   .select(F.lit(table[0]).alias("db"), F.lit(table[1]).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.inline(F.array(*values))))
    return reduce(DataFrame.unionAll, out)
