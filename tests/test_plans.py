"""Plan shapes the jobs rely on at scale."""

import re

import pytest
from folders import tables

from feedline.plans import articles, changes, profiles, runs, sync


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(p: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet[^\n]*{table}\.parquet", p)) or p.count(f"{table}.parquet]")


@pytest.mark.parametrize("query", [changes.current_aspects, sync.current_sync_records, runs.run_instances, runs.run_records])
def test_newest_wins_rules_are_partial_aggregates_not_window_sorts(spark, query):
    p = plan(query(spark, tables("sf0.001")))
    assert "partial_max" in p
    assert "Window" not in p


def test_article_tests_read_the_raw_table_once(spark):
    p = plan(articles.article_test_results(spark, tables("sf0.001")))
    assert p.count("feed_items.parquet") == 1


def test_lineage_diff_and_report_read_the_log_once(spark):
    assert plan(changes.lineage_changes(spark, tables("sf0.001"))).count("change_log.parquet") == 1
    assert plan(changes.emit_report(spark, tables("sf0.001"))).count("change_log.parquet") == 1


def test_scans_read_only_needed_columns(spark):
    p = plan(articles.dim_articles(spark, tables("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "description" not in schema and "categories" not in schema and "record_id" not in schema


def test_profile_estimate_needs_no_exact_distinct(spark):
    p = plan(profiles.feed_profile_estimate(spark, tables("sf0.001")))
    assert "approx_count_distinct" in p or "HyperLogLogPlusPlus" in p
