"""Profiles of the raw feed table and run-time summaries of model runs."""

from __future__ import annotations

from feedline.operators import profiling as P
from feedline.sources.tables import read_table


def feed_profile(spark, tables_dir):
    """Exact profile of the raw feed table's text columns."""
    return P.profile(read_table(spark, tables_dir, "feed_items"), P.FEED_TEXT_COLUMNS, exact=True)


def feed_profile_estimate(spark, tables_dir):
    """Profile of the raw feed table's text columns with estimated distinct counts."""
    return P.profile(read_table(spark, tables_dir, "feed_items"), P.FEED_TEXT_COLUMNS, exact=False)


def run_summary(spark, tables_dir):
    """Runs, errors, skips and time spent per node."""
    return P.model_performance(read_table(spark, tables_dir, "run_results"))


def run_time_quantiles(spark, tables_dir):
    """Estimated median and 95th-percentile run time per node."""
    return P.duration_quantiles(read_table(spark, tables_dir, "run_results"))


# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.

FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(DISTINCT {c}) AS distinct_count, min({c}) AS min_value, max({c}) AS max_value FROM feed_items"""
    for c in P.FEED_TEXT_COLUMNS
)

RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (invocation_id, node_id) * FROM run_results)
SELECT node_id, count(*) AS runs, count(*) FILTER (WHERE status IN ('error', 'fail')) AS errors,
       count(*) FILTER (WHERE status = 'skipped') AS skipped, sum(execution_time) AS total_seconds,
       max(execution_time) AS max_seconds, max(completed_at) AS last_completed_at
FROM r GROUP BY node_id
"""

RUN_TIMES_SQL = """
SELECT node_id, list_sort(list(execution_time)) AS times FROM (
  SELECT DISTINCT ON (invocation_id, node_id) * FROM run_results) WHERE status <> 'skipped' GROUP BY node_id
"""


def freshness(spark, tables_dir):
    """Per raw table: records, newest load, records with a readable date, records loaded a day late."""
    return P.feed_freshness(read_table(spark, tables_dir, "feed_items"))


def failing_nodes(spark, tables_dir):
    """Nodes whose latest runs failed, with the streak length and its start."""
    return P.failure_streaks(read_table(spark, tables_dir, "run_results"))


FRESHNESS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (record_id) record_id, string_split(feed_name, '-')[-1] || '_items' AS raw_table, extracted_at,
         coalesce(
           try_strptime(regexp_replace(regexp_replace(trim(published), '^[A-Za-z]{3},\s*', ''), '\s(GMT|UTC|Z)$', ' +0000'),
                        '%d %b %Y %H:%M:%S %z'),
           try_strptime(trim(published), '%Y-%m-%dT%H:%M:%S%z'),
           try_strptime(trim(published), '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ) AS published_at
  FROM feed_items
)
SELECT raw_table, count(*) AS records, max(extracted_at) AS newest_extracted_at, count(published_at) AS dated_records,
       count(*) FILTER (WHERE extracted_at > published_at + INTERVAL 24 HOURS) AS late_records
FROM recs GROUP BY raw_table
"""

FAILING_NODES_SQL = """
WITH r AS (SELECT DISTINCT ON (invocation_id, node_id) * FROM run_results WHERE started_at IS NOT NULL),
ok AS (SELECT node_id, max(started_at) FILTER (WHERE status IN ('success', 'pass')) AS last_success_at FROM r GROUP BY node_id)
SELECT r.node_id, count(*) AS streak, min(r.started_at) AS failing_since, ok.last_success_at
FROM r JOIN ok USING (node_id)
WHERE r.status IN ('error', 'fail') AND (ok.last_success_at IS NULL OR r.started_at > ok.last_success_at)
GROUP BY r.node_id, ok.last_success_at
"""
