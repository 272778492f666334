"""Streaming task runs: one catalog run instance per run of an orchestrator task.

Every micro-batch adds, per task run, its earliest start, latest event and
greatest attempt to a versioned state.  These are minima and maxima, so late,
repeated and unordered events end in the batch result.  Instances that a
batch changed go to a change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.urns import flow_urn, job_urn
from feedline.session import new_work_dir
from feedline.sources.tables import read_table_stream
from feedline.streaming import snapshots as S
from feedline.streaming.run_listener import write_changes

KEYS = ["dag_id", "run_id", "task_id"]
SCHEMA = ("dag_id string, run_id string, task_id string, started_at timestamp, "
          "last struct<at:timestamp,attempt:int,outcome:int>, attempts int")
#: Of events at one time and attempt, the one of the greatest outcome decides.
FAILED, SUCCEEDED, OPEN = 2, 1, 0


def task_run_partials(events: DataFrame) -> DataFrame:
    """Start, latest event and attempts of every task run in ``events``; events without DAG or task don't count."""
    state = F.col("state")
    outcome = F.when(state == "failed", FAILED).when(state == "success", SUCCEEDED).otherwise(OPEN)
    return events.where("task_id is not null and dag_id <> ''").groupBy(*KEYS).agg(
        F.min(F.when(state == "running", F.col("event_ts"))).alias("started_at"),
        F.max(F.struct(F.col("event_ts").alias("at"), F.col("try_number").alias("attempt"), outcome.alias("outcome"))).alias("last"),
        F.max("try_number").alias("attempts"))


def merge_task_runs(partials: DataFrame) -> DataFrame:
    """Fold the partial rows of each task run into one."""
    return partials.groupBy(*KEYS).agg(
        F.min("started_at").alias("started_at"), F.max("last").alias("last"), F.max("attempts").alias("attempts"))


def task_run_instances(partials: DataFrame, env: str = "prod") -> DataFrame:
    """One catalog row per task run: its job, start, end, result and attempts."""
    outcome = F.col("last.outcome")
    return partials.select(
        *KEYS, job_urn(flow_urn("airflow", F.col("dag_id"), env), F.col("task_id")).alias("job_urn"), "started_at",
        F.when(outcome != OPEN, F.col("last.at")).alias("ended_at"),
        F.when(outcome == SUCCEEDED, "SUCCESS").when(outcome == FAILED, "FAILURE").alias("result"), "attempts")


def instance_records(now: DataFrame, before: DataFrame) -> DataFrame:
    """A change record for every task run that is new or differs from before."""
    changed = now.exceptAll(before)
    payload = F.struct("job_urn", "run_id", "started_at", "ended_at", "result", "attempts")
    return changed.select(
        F.concat(F.lit("urn:li:dataProcessInstance:"), F.md5(F.to_json(F.array("job_urn", "run_id")))).alias("entity_urn"),
        F.lit("dataProcessInstance").alias("entity_type"), F.lit("dataProcessInstanceRunEvent").alias("aspect"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))


def _state(out_dir: str) -> S.State:
    return S.State(f"{out_dir}/task_runs", SCHEMA, merge_task_runs)


def start_task_runs(stream: DataFrame, checkpoint: str, out_dir: str, env: str = "prod", available_now: bool = True):
    """Start following task runs; returns the query.  ``out_dir`` gets the state and the change log."""
    state = _state(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        writer = S.batch_writer(batch.sparkSession, checkpoint, batch_id)
        write_changes(state, task_run_partials(batch), KEYS,
                      lambda now, before: instance_records(task_run_instances(now, env), task_run_instances(before, env)),
                      f"{out_dir}/change_log", "task runs", writer)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def follow_task_runs(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every event that is available in the source and return the current task runs."""
    stream = read_table_stream(spark, source_dir, "dag_run_events", max_files_per_trigger)
    start_task_runs(stream, checkpoint, out_dir).awaitTermination()
    return task_run_instances(_state(out_dir).read(spark))


def task_run_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the task runs of the run events into a fresh folder and return them."""
    work = new_work_dir(spark, "task_run_stream")
    return follow_task_runs(spark, tables_dir, f"{work}/checkpoint", f"{work}/out")


# ------------------------------------------------------------ as SQL (DuckDB)
TASK_RUNS_SQL = """
WITH e AS (
  SELECT *, CASE state WHEN 'failed' THEN 2 WHEN 'success' THEN 1 ELSE 0 END AS outcome
  FROM dag_run_events WHERE task_id IS NOT NULL AND dag_id <> ''
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id
    ORDER BY event_ts DESC NULLS LAST, try_number DESC NULLS LAST, outcome DESC) AS n FROM e) WHERE n = 1
)
SELECT l.dag_id, l.run_id, l.task_id,
  'urn:li:dataJob:(urn:li:dataFlow:(airflow,' || l.dag_id || ',prod),' || l.task_id || ')' AS job_urn,
  s.started_at, CASE WHEN l.outcome > 0 THEN l.event_ts END AS ended_at,
  CASE l.outcome WHEN 1 THEN 'SUCCESS' WHEN 2 THEN 'FAILURE' END AS result, s.attempts
FROM latest l JOIN (
  SELECT dag_id, run_id, task_id, min(event_ts) FILTER (state = 'running') AS started_at, max(try_number) AS attempts
  FROM e GROUP BY ALL) s
ON l.dag_id = s.dag_id AND l.task_id = s.task_id AND l.run_id IS NOT DISTINCT FROM s.run_id
"""
