"""Streaming change-log apply: the current value of every entity aspect.

Each micro-batch is reduced to its newest record per ``(entity_urn,
aspect)`` (deletes included, as tombstones) and written as a version of its
own; readers merge the versions by the same struct maximum.  The merge is
associative and idempotent, so redelivered or out-of-order records and a
replayed batch all give the batch result over the whole log.  A batch writes
as much as it changes, and the state is bounded by the number of aspects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.changes import newest_per_aspect
from feedline.session import new_work_dir
from feedline.sources.tables import read_table_stream
from feedline.streaming import snapshots as S

STATE_SCHEMA = (
    "entity_urn string, aspect string, emitted_at timestamp, log_offset bigint, log_partition int, "
    "change_type string, entity_type string, payload string"
)
CURRENT_COLUMNS = ["entity_urn", "aspect", "entity_type", "payload", "emitted_at", "log_partition", "log_offset"]


def _state(root: str) -> S.State:
    return S.State(root, STATE_SCHEMA, newest_per_aspect)


def _merge_batch(root: str, checkpoint: str):
    state = _state(root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.write(newest_per_aspect(batch), S.batch_writer(batch.sparkSession, checkpoint, batch_id))

    return merge


def start_change_apply(stream: DataFrame, checkpoint: str, snapshot_root: str, available_now: bool = True):
    """Start applying a change-log stream into versioned snapshots; returns the query."""
    writer = stream.writeStream.foreachBatch(_merge_batch(snapshot_root, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_from_snapshot(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """Current aspects from the newest snapshot: upsert winners only."""
    return _state(snapshot_root).read(spark).filter(F.col("change_type") == "UPSERT").select(*CURRENT_COLUMNS)


def apply_change_stream(spark: SparkSession, source_dir: str, checkpoint: str, snapshot_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply everything available in the source and return the current aspects."""
    q = start_change_apply(read_table_stream(spark, source_dir, "change_log", max_files_per_trigger), checkpoint, snapshot_root)
    q.awaitTermination()
    return current_from_snapshot(spark, snapshot_root)


def change_log_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change log as a stream into a fresh folder and return the current aspects."""
    work = new_work_dir(spark, "change_log_apply")
    return apply_change_stream(spark, tables_dir, f"{work}/checkpoint", f"{work}/snapshots")
