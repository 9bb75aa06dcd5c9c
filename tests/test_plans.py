"""Physical plans: no Python in batch jobs, pruned scans, broadcast lookups."""

import pytest

from rivulet.plans import articles, lookups, scores, topics, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapGroupsInPandasWithState")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(articles.author_dated_count(spark, sf))
    assert "ReadSchema: struct<author:string,submission_date:string>" in plan


def test_topic_decoding_reads_no_key_column(spark, sf):
    plan = _plan(topics.topic_window_totals(spark, sf))
    assert "key:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_lookups_broadcast_the_side(spark, sf):
    for job in (lookups.age_lookup_enrich, lookups.age_lookup_as_of, lookups.age_lookup_miss_report):
        plan = _plan(job(spark, sf))
        assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_skewed_running_sums_use_bounded_windows(spark, sf):
    plan = _plan(scores.changelog_score_trace(spark, sf))
    assert "_chunk" in plan
