"""Scheduler run events as batch queries (the streaming job is in ``streaming``)."""

from __future__ import annotations

from feedline.operators import runs as R
from feedline.sources.tables import read_table


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "dag_run_events")


def processed_events(spark, tables_dir, capture: bool = True, dag_pattern: str = ".*"):
    """Events the run listener processes."""
    return R.filter_run_events(_events(spark, tables_dir), capture, dag_pattern)


def run_starts(spark, tables_dir):
    """Start record per DAG run."""
    return R.run_started(_events(spark, tables_dir))


def run_completions(spark, tables_dir):
    """Completion record per DAG run."""
    return R.run_completed(_events(spark, tables_dir))


def run_instances(spark, tables_dir):
    """One instance per run and task."""
    return R.run_instances(_events(spark, tables_dir))


def run_records(spark, tables_dir, dag_pattern: str = ".*"):
    """One current record per DAG run, as the listener stream keeps it."""
    ev = R.dag_level(R.filter_run_events(_events(spark, tables_dir), True, dag_pattern))
    return R.run_records(R.run_partials(ev))


# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.

PROCESSED_EVENTS_SQL = """
SELECT * FROM dag_run_events WHERE dag_id IS NOT NULL AND dag_id <> '' AND regexp_full_match(dag_id, '.*')
"""

_DAG_LEVEL = "(SELECT * FROM dag_run_events WHERE dag_id IS NOT NULL AND dag_id <> '' AND task_id IS NULL)"

RUN_STARTS_SQL = f"""
SELECT dag_id, run_id, 'urn:li:dataFlow:(airflow,' || dag_id || ',prod)' AS flow_urn, min(event_ts) AS started_at
FROM {_DAG_LEVEL} WHERE state = 'running' GROUP BY dag_id, run_id
"""

RUN_COMPLETIONS_SQL = f"""
SELECT dag_id, run_id, 'urn:li:dataFlow:(airflow,' || dag_id || ',prod)' AS flow_urn,
       max(event_ts) AS completed_at,
       CASE WHEN arg_max(state = 'failed', (event_ts, state = 'failed')) THEN 'FAILURE' ELSE 'SUCCESS' END AS result
FROM {_DAG_LEVEL} WHERE state IN ('success', 'failed') GROUP BY dag_id, run_id
"""

RUN_INSTANCES_SQL = """
SELECT dag_id, run_id, task_id, count(DISTINCT event_id) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       arg_max(state, (event_ts, try_number, received_at, state)) AS final_state, max(try_number) AS tries
FROM dag_run_events WHERE dag_id IS NOT NULL AND dag_id <> ''
GROUP BY dag_id, run_id, task_id
"""

RUN_RECORDS_SQL = f"""
SELECT dag_id, run_id, min(event_ts) FILTER (WHERE state = 'running') AS started_at,
       max(event_ts) FILTER (WHERE state IN ('success', 'failed')) AS completed_at,
       CASE arg_max(state = 'failed', (event_ts, state = 'failed')) FILTER (WHERE state IN ('success', 'failed'))
            WHEN true THEN 'FAILURE' WHEN false THEN 'SUCCESS' END AS result
FROM {_DAG_LEVEL} GROUP BY dag_id, run_id
"""
