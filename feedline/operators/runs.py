"""Scheduler run events: the listener's filter, start and completion records,
and run instances.

Every fold here is a minimum, a maximum or a maximum of a struct, so it is
order-independent (late or redelivered events change nothing) and partial
aggregates merge: the same functions serve batch jobs, streaming
micro-batches and the merge of a new micro-batch into a stored snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.urns import flow_urn

TERMINAL_STATES = ["success", "failed"]


def filter_run_events(events: DataFrame, capture: bool = True, dag_pattern: str = ".*") -> DataFrame:
    """Events the listener processes: capture on, DAG id present, allowed by the pattern.

    The pattern must match the whole ``dag_id``.  Works on batch and
    streaming DataFrames alike.
    """
    if not capture:
        return events.filter(F.lit(False))
    d = F.col("dag_id")
    present = events.filter(d.isNotNull() & (d != ""))
    return present if dag_pattern == ".*" else present.filter(d.rlike(rf"\A(?:{dag_pattern})\z"))


def rejected_run_events(events: DataFrame) -> DataFrame:
    """Events that cannot be processed, with a reason, instead of failing the job."""
    d = F.col("dag_id")
    reason = (
        F.when(d.isNull() | (d == ""), F.lit("dag_id missing"))
        .when(F.col("run_id").isNull(), F.lit("run_id missing"))
        .when(F.col("event_ts").isNull(), F.lit("event_ts missing"))
    )
    return events.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def dag_level(events: DataFrame) -> DataFrame:
    """DAG-level events (no task id)."""
    return events.filter(F.col("task_id").isNull())


def run_partials(events: DataFrame) -> DataFrame:
    """Per ``(dag_id, run_id)``: earliest running event, latest terminal event.

    The terminal maximum is over ``(event_ts, state = 'failed')``, so a tie
    goes to ``failed``.  The result is itself mergeable with ``merge_run_partials``.
    """
    s = F.col("state")
    return events.groupBy("dag_id", "run_id").agg(
        F.min(F.when(s == "running", F.col("event_ts"))).alias("started_at"),
        F.max(F.when(s.isin(TERMINAL_STATES), F.struct(F.col("event_ts").alias("ts"), (s == "failed").alias("failed")))).alias("terminal"),
    )


def merge_run_partials(partials: DataFrame) -> DataFrame:
    """Fold partial run records of the same run into one (minimum start, latest terminal event)."""
    return partials.groupBy("dag_id", "run_id").agg(F.min("started_at").alias("started_at"), F.max("terminal").alias("terminal"))


def run_records(partials: DataFrame) -> DataFrame:
    """One record per run: start, completion and result."""
    return partials.select(
        "dag_id", "run_id", "started_at", F.col("terminal.ts").alias("completed_at"),
        F.when(F.col("terminal.failed"), "FAILURE").when(F.col("terminal").isNotNull(), "SUCCESS").alias("result"),
    )


def run_started(events: DataFrame, env: str = "prod") -> DataFrame:
    """Start record per DAG run with a passing DAG-level ``running`` event."""
    ev = dag_level(filter_run_events(events)).filter(F.col("state") == "running")
    return ev.groupBy("dag_id", "run_id").agg(F.min("event_ts").alias("started_at")).select(
        "dag_id", "run_id", flow_urn("airflow", F.col("dag_id"), env).alias("flow_urn"), "started_at"
    )


def run_completed(events: DataFrame, env: str = "prod") -> DataFrame:
    """Completion record per DAG run; the latest terminal event decides, ``failed`` wins a tie."""
    ev = dag_level(filter_run_events(events)).filter(F.col("state").isin(TERMINAL_STATES))
    s = F.col("state")
    t = ev.groupBy("dag_id", "run_id").agg(F.max(F.struct(F.col("event_ts").alias("ts"), (s == "failed").alias("failed"))).alias("t"))
    return t.select(
        "dag_id", "run_id", flow_urn("airflow", F.col("dag_id"), env).alias("flow_urn"),
        F.col("t.ts").alias("completed_at"), F.when(F.col("t.failed"), "FAILURE").otherwise("SUCCESS").alias("result"),
    )


def run_instances(events: DataFrame) -> DataFrame:
    """One instance per ``(dag_id, run_id, task_id)``: events, first and last time, final state, tries.

    Final state is the state of the event with the greatest
    ``(event_ts, try_number, received_at, state)``.  Redelivered copies share
    an ``event_id`` and are counted once.
    """
    ev = filter_run_events(events)
    g = ev.groupBy("dag_id", "run_id", "task_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max(F.struct("event_ts", "try_number", "received_at", "state")).alias("last"),
        F.max("try_number").alias("tries"),
    )
    return g.select("dag_id", "run_id", "task_id", "events", "first_ts", "last_ts", F.col("last.state").alias("final_state"), "tries")
