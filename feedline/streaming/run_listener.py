"""Streaming run listener: one current record per DAG run.

Events are filtered as the listener does (DAG level, DAG id present and
allowed), events that cannot be processed go to a reject folder instead of
failing the query, and every micro-batch adds its per-run partials (earliest
start, latest terminal event) to a versioned state, which a min/max fold
merges.  The fold ignores order and duplicates, so the final state equals the
batch result; it has one row per run.
Start and completion records of the runs that a batch changed go to a change log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.urns import flow_urn
from feedline.operators import changes as CH
from feedline.operators import runs as R
from feedline.session import new_work_dir
from feedline.sources.tables import read_table_stream
from feedline.streaming import snapshots as S

#: Change-log offsets set aside for each version of the state.
OFFSETS_PER_BATCH = 1 << 32
PARTIAL_SCHEMA = "dag_id string, run_id string, started_at timestamp, terminal struct<ts:timestamp,failed:boolean>"


RUN_RECORD = ["dag_id", "run_id", "started_at", "completed_at", "result"]


def run_notices(now: DataFrame, before: DataFrame, env: str = "prod") -> DataFrame:
    """Start and completion records of the runs whose record differs between two states.

    Every run is an entity of its own, and its start and completion are two
    aspects, so a reader that keeps the newest record of each has both.
    """
    changed = now.select(*RUN_RECORD).subtract(before.select(*RUN_RECORD))
    flow = flow_urn("airflow", F.col("dag_id"), env)
    start = F.struct(F.lit("dataProcessInstanceProperties").alias("aspect"), F.to_json(F.struct(
        flow.alias("flow"), "run_id", F.lit("STARTED").alias("status"), F.col("started_at").alias("timestamp"))).alias("payload"))
    end = F.struct(F.lit("dataProcessInstanceRunEvent").alias("aspect"), F.to_json(F.struct(
        flow.alias("flow"), "run_id", F.lit("COMPLETE").alias("status"), "result", F.col("completed_at").alias("timestamp"))).alias("payload"))
    notices = F.array_compact(F.array(F.when(F.col("started_at").isNotNull(), start), F.when(F.col("result").isNotNull(), end)))
    return changed.select(
        F.concat(F.lit("urn:li:dataProcessInstance:"), F.md5(F.to_json(F.array(flow, F.col("run_id"))))).alias("entity_urn"),
        F.lit("dataProcessInstance").alias("entity_type"), F.inline(notices))


def write_changes(state: S.State, partial: DataFrame, keys: list[str], notices: Callable[[DataFrame, DataFrame], DataFrame],
                  change_log: str, emitter: str, writer: str) -> None:
    """Add a batch to the state, and what it changed to the change log.

    ``notices`` makes change records from the batch's keys after and before it.  Only these keys are read back from the
    state.  Offsets follow from the number of the version, so the log isn't read, and a batch replayed after a failure
    rewrites its own folder instead of adding copies.
    """
    partial = partial.persist()
    before = state.read(partial.sparkSession, writer, partial.select(*keys))
    number = state.write(partial, writer)
    changed = notices(state.fold(before.unionByName(partial)), before)
    CH.numbered_records(changed, emitter, writer, number * OFFSETS_PER_BATCH).write.mode("overwrite").parquet(
        f"{change_log}/batch_id={writer}")
    partial.unpersist()


def _runs(root: str) -> S.State:
    return S.State(root, PARTIAL_SCHEMA, R.merge_run_partials)


def _process(root: str, rejects: str, change_log: str, checkpoint: str, dag_pattern: str, env: str):
    state = _runs(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        writer = S.batch_writer(batch.sparkSession, checkpoint, batch_id)
        # The batch feeds two writes; read its files once.
        batch = batch.persist()
        R.rejected_run_events(batch).write.mode("overwrite").parquet(f"{rejects}/batch_id={writer}")
        partial = R.run_partials(R.dag_level(R.filter_run_events(batch, True, dag_pattern)))
        # From the merged state: a late event that changes nothing is not reported.
        write_changes(state, partial, ["dag_id", "run_id"],
                      lambda now, before: run_notices(R.run_records(now), R.run_records(before), env), change_log, "runs", writer)
        batch.unpersist()

    return process


def start_run_listener(stream: DataFrame, checkpoint: str, out_dir: str, dag_pattern: str = ".*", env: str = "prod",
                       available_now: bool = True):
    """Start the run listener stream; returns the query."""
    writer = stream.writeStream.foreachBatch(
        _process(f"{out_dir}/runs", f"{out_dir}/rejected", f"{out_dir}/change_log", checkpoint, dag_pattern, env)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current run records from the newest snapshot."""
    return R.run_records(_runs(f"{out_dir}/runs").read(spark))


def listen_runs(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, dag_pattern: str = ".*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in the source and return the current run records."""
    stream = read_table_stream(spark, source_dir, "dag_run_events", max_files_per_trigger)
    q = start_run_listener(stream, checkpoint, out_dir, dag_pattern)
    q.awaitTermination()
    return current_runs(spark, out_dir)


INSTANCE_SCHEMA = (
    "dag_id string, run_id string, task_id string, event_ids array<bigint>, first_ts timestamp, last_ts timestamp, "
    "last struct<event_ts:timestamp,try_number:int,received_at:timestamp,state:string>, tries int"
)


def _instance_partials(events: DataFrame) -> DataFrame:
    """Per run and task: its distinct event ids, first and last time, latest event, tries."""
    return events.groupBy("dag_id", "run_id", "task_id").agg(
        F.array_sort(F.collect_set("event_id")).alias("event_ids"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max(F.struct("event_ts", "try_number", "received_at", "state")).alias("last"),
        F.max("try_number").alias("tries"),
    )


def _merge_instances(partials: DataFrame) -> DataFrame:
    return partials.groupBy("dag_id", "run_id", "task_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("event_ids")))).alias("event_ids"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max("last").alias("last"), F.max("tries").alias("tries"),
    )


def _instances(root: str) -> S.State:
    return S.State(root, INSTANCE_SCHEMA, _merge_instances)


def _process_instances(root: str, checkpoint: str, dag_pattern: str):
    state = _instances(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        partial = _instance_partials(R.filter_run_events(batch, True, dag_pattern))
        state.write(partial, S.batch_writer(batch.sparkSession, checkpoint, batch_id))

    return process


def track_run_instances(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, dag_pattern: str = ".*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run instances kept by a stream.

    State is one snapshot row per run and task holding that instance's own
    distinct event ids (redeliveries count once across batches), so it grows
    with the runs tracked, never with the event history of other runs.
    """
    stream = read_table_stream(spark, source_dir, "dag_run_events", max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(_process_instances(f"{out_dir}/instances", checkpoint, dag_pattern))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    state = _instances(f"{out_dir}/instances").read(spark)
    return state.select("dag_id", "run_id", "task_id", F.size("event_ids").cast("bigint").alias("events"), "first_ts", "last_ts",
                        F.col("last.state").alias("final_state"), "tries")


def run_listener_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the listener stream into a fresh folder and return the current run records."""
    work = new_work_dir(spark, "run_listener_stream")
    return listen_runs(spark, tables_dir, f"{work}/checkpoint", f"{work}/out")
