"""Jobs compared with the DuckDB statements that state their results."""

import math
import os

import duckdb
import pytest

from rivulet.plans import articles, cdc, lookups, scores, shared, topics, words

CASES = [
    (topics.topic_json_decode, topics.TOPIC_JSON_DECODE_SQL),
    (topics.topic_reject_counts, topics.TOPIC_REJECT_COUNTS_SQL),
    (topics.topic_partition_report, topics.TOPIC_PARTITION_REPORT_SQL),
    (articles.article_constraint_quarantine, articles.ARTICLE_CONSTRAINT_QUARANTINE_SQL),
    (scores.changelog_score_totals, scores.CHANGELOG_SCORE_TOTALS_SQL),
    (scores.score_row_counts, scores.SCORE_ROW_COUNTS_SQL),
    (scores.score_table_multiset, scores.SCORE_TABLE_MULTISET_SQL),
    (scores.score_table_keyed, scores.SCORE_TABLE_KEYED_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.word_totals, words.WORD_TOTALS_SQL),
    (articles.author_dated_count, articles.AUTHOR_DATED_COUNT_SQL),
    (articles.article_column_edits, articles.ARTICLE_COLUMN_EDITS_SQL),
    (articles.article_constraint_check, articles.ARTICLE_CONSTRAINT_CHECK_SQL),
    (articles.insert_select_positional, articles.INSERT_SELECT_POSITIONAL_SQL),
    (articles.jdbc_article_copy, articles.JDBC_ARTICLE_COPY_SQL),
    (cdc.cdc_change_counts, cdc.CDC_CHANGE_COUNTS_SQL),
    (cdc.cdc_comment_counts, cdc.CDC_COMMENT_COUNTS_SQL),
    (cdc.cdc_article_changelog, cdc.CDC_ARTICLE_CHANGELOG_SQL),
    (cdc.cdc_article_replica, cdc.CDC_ARTICLE_REPLICA_SQL),
    (lookups.person_ages_latest, lookups.PERSON_AGES_LATEST_SQL),
    (shared.events_latest_per_key, shared.EVENTS_LATEST_PER_KEY_SQL),
]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _sorted(rows):
    return sorted([tuple(_norm(x) for x in r) for r in rows],
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(base):
    c = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            c.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return c


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, base, con, job, sql):
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, base).collect()]
    assert _sorted(got) == _sorted(expected)
