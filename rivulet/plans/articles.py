"""Jobs over an articles table: declared schema and constraints, column
edits, positional insert-select, CDC snapshot envelopes, table copies,
keyed upserts and copy reconciliation.

Rows are ``id, title, author, submission_date``; ``submission_date`` is a
date kept as text and is never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import catalog
from rivulet.catalog import ColumnSpec, TableSpec
from rivulet.functions.envelopes import SNAPSHOT, envelope_json, image, null_image
from rivulet.functions.text import append_text
from rivulet.operators.columns import add_columns, drop_columns, replace_columns
from rivulet.operators.constraints import check_rows, split_violations
from rivulet.operators.reconcile import reconcile
from rivulet.session import scratch_dir
from rivulet.sinks import upsert_log
from rivulet.sources.tables import read_table, table_path

TABLE = "articles"
COLUMNS = ["id", "title", "author", "submission_date"]

# The declared articles table: id key, title and author not null, lengths.
ARTICLES = TableSpec(
    name="articles",
    columns=[ColumnSpec("id", "bigint", nullable=False),
             ColumnSpec("title", "string", nullable=False, max_length=100),
             ColumnSpec("author", "string", nullable=False, max_length=40),
             ColumnSpec("submission_date", "string", max_length=40, label="date")],
    key=["id"])


def read_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def author_dated_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per author, and those that carry a submission date."""
    return read_articles(spark, base_dir).groupBy("author").agg(
        F.count(F.lit(1)).alias("articles"), F.count("submission_date").alias("dated"))


def article_column_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add ``d``, replace ``author`` in place, drop ``d`` (each checked)."""
    df = read_articles(spark, base_dir)
    df = add_columns(df, {"d": append_text(F.col("author"), "sunny")})
    df = replace_columns(df, {"author": append_text(F.col("author"), "sunny")})
    return drop_columns(df, "d").select(*COLUMNS)


def article_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each article with ``ok`` and the declared rules it breaks."""
    return check_rows(read_articles(spark, base_dir), ARTICLES).select("id", "ok", "reasons")


def article_constraint_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles a write in quarantine mode sets aside: every column of
    each violating row, with the rules it breaks."""
    return split_violations(read_articles(spark, base_dir), ARTICLES)[1]


# The sink of the positional insert: columns matched by position.
POSITIONAL_SINK = TableSpec(
    name="article_sink",
    columns=[ColumnSpec("article_id", "bigint", nullable=False),
             ColumnSpec("writer", "string"), ColumnSpec("headline", "string")])


def insert_select_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """``INSERT INTO sink SELECT id, author, title FROM articles``; the sink read back."""
    catalog.register(spark, TableSpec("articles", COPY_COLUMNS, path=table_path(base_dir, TABLE)))
    sink = TableSpec(POSITIONAL_SINK.name, POSITIONAL_SINK.columns,
                     path=f"{scratch_dir(spark, 'positional-sink')}/data")
    catalog.insert_into(sink, spark.sql("SELECT id, author, title FROM articles"))
    return catalog.read(spark, sink)


ARTICLE_IMAGE = [("id", "bigint"), ("title", "string"), ("author", "string"),
                 ("submission_date", "string")]


def snapshot_envelopes(rows: DataFrame, db: str = "blog", table: str = "articles",
                       ts_ms: int = 0, file: str = "snapshot", pos: int = 0) -> DataFrame:
    """Encode current rows as snapshot (``op`` r) change envelopes in JSON."""
    source = F.struct(F.lit(db).alias("db"), F.lit(table).alias("table"),
                      F.lit(file).alias("file"), F.lit(pos).cast("bigint").alias("pos"),
                      F.lit(0).alias("row"), F.lit("true").alias("snapshot"))
    payload = envelope_json(null_image(ARTICLE_IMAGE), image(COLUMNS), F.lit(SNAPSHOT),
                            F.lit(ts_ms).cast("bigint"), source)
    return rows.select("id", payload.alias("payload"))


def article_snapshot_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article as a snapshot envelope (``op`` r) in JSON."""
    return snapshot_envelopes(read_articles(spark, base_dir))


# ---------------------------------------------------------------- copies

def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows of a table to standard output."""
    df.show(rows, truncate=False)


# The copy target: the same four columns, with no rules checked on insert.
COPY_COLUMNS = [ColumnSpec("id", "bigint"), ColumnSpec("title"), ColumnSpec("author"),
                ColumnSpec("submission_date")]


def copy_rows(source: DataFrame, target: TableSpec) -> None:
    """Append every source row to the target, converted to its record type.

    A plain append: running it twice leaves every row twice.
    """
    catalog.insert_into(target, catalog.to_record_type(source, target))


def jdbc_article_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the articles table into an empty target with the same columns.

    The target here is a Parquet table; ``rivulet.sinks.jdbc.append_rows``
    writes the same rows to a database table in batches of 1000.
    """
    source = read_articles(spark, base_dir)
    preview(source)
    target = TableSpec("articles_copy", COPY_COLUMNS,
                       path=f"{scratch_dir(spark, 'article-copy')}/data")
    copy_rows(source, target)
    return catalog.read(spark, target)


def upsert_articles(spark: SparkSession, target_path: str, source: DataFrame, batch_id: int) -> DataFrame:
    """Write articles into a table keyed by id, as batch ``batch_id``; the table read back."""
    return upsert_log.upsert(spark, target_path, catalog.to_record_type(source, ARTICLES), batch_id, ["id"])


def reconcile_articles(source: DataFrame, target: DataFrame) -> DataFrame:
    """Ids missing from, extra in, or changed in the target."""
    return reconcile(source, target, ["id"], ["title", "author", "submission_date"])


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the stored articles that state what the jobs
# return; the tests compare the jobs with them.

AUTHOR_DATED_COUNT_SQL = """
SELECT author, COUNT(*) AS articles, COUNT(submission_date) AS dated FROM articles GROUP BY author
"""

ARTICLE_COLUMN_EDITS_SQL = """
SELECT id, title, author || 'sunny' AS author, submission_date FROM articles
"""

ARTICLE_CONSTRAINT_CHECK_SQL = """
WITH c AS (SELECT id, COUNT(*) AS n FROM articles WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT a.id, concat_ws(',',
      CASE WHEN a.id IS NULL THEN 'id_null' END,
      CASE WHEN c.n > 1 THEN 'id_repeated' END,
      CASE WHEN a.title IS NULL THEN 'title_null' END,
      CASE WHEN length(a.title) > 100 THEN 'title_length' END,
      CASE WHEN a.author IS NULL THEN 'author_null' END,
      CASE WHEN length(a.author) > 40 THEN 'author_length' END,
      CASE WHEN length(a.submission_date) > 40 THEN 'date_length' END) AS reasons
  FROM articles a LEFT JOIN c ON a.id = c.id
)
SELECT id, reasons = '' AS ok, reasons FROM r
"""

ARTICLE_CONSTRAINT_QUARANTINE_SQL = """
WITH c AS (SELECT id, COUNT(*) AS n FROM articles WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT a.*, concat_ws(',',
      CASE WHEN a.id IS NULL THEN 'id_null' END,
      CASE WHEN c.n > 1 THEN 'id_repeated' END,
      CASE WHEN a.title IS NULL THEN 'title_null' END,
      CASE WHEN length(a.title) > 100 THEN 'title_length' END,
      CASE WHEN a.author IS NULL THEN 'author_null' END,
      CASE WHEN length(a.author) > 40 THEN 'author_length' END,
      CASE WHEN length(a.submission_date) > 40 THEN 'date_length' END) AS reasons
  FROM articles a LEFT JOIN c ON a.id = c.id
)
SELECT id, title, author, submission_date, reasons FROM r WHERE reasons <> ''
"""

INSERT_SELECT_POSITIONAL_SQL = """
SELECT id AS article_id, author AS writer, title AS headline FROM articles
"""

JDBC_ARTICLE_COPY_SQL = """
SELECT id, title, author, submission_date FROM articles
"""
