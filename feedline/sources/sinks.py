"""Sinks for change records: a keyed log and a batched sender.

The keyed log writes one message per record, keyed by entity URN, hash
partitioned by key so one entity's messages stay in one partition in order.
With a Kafka connector on the classpath the same DataFrame goes to
``format("kafka")``; files are the default.

The batched sender hands records to a caller-supplied callable from the
executors, partition by partition, so nothing is collected to the driver.
Without a callable, batches are written by Spark to a folder that any of its
file systems holds.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors may not have this package installed: the code that runs inside
# tasks is shipped with them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_ORDER = ["entity_urn", "emitted_at", "log_offset", "log_partition"]


def keyed_messages(records: DataFrame, key: str = "entity_urn") -> DataFrame:
    """``key, value`` message pairs: the key column and the whole record as JSON."""
    return records.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("value"))


def write_change_log(records: DataFrame, path: str, fmt: str = "json", partitions: int | None = None,
                     order: list[str] | None = None, **options) -> None:
    """Publish records as keyed messages, each entity's messages in order.

    Files: records are range-partitioned on ``(entity_urn, *order)`` and
    sorted within partitions, so reading the files in name order gives every
    entity's messages in order, and an entity holding a large share of the
    log spans several consecutive files (several tasks) instead of one.
    Kafka (``fmt="kafka"`` with ``topic`` and ``kafka.bootstrap.servers``):
    records are hash-partitioned by key, one writing task per key, since the
    broker orders messages per key only as they arrive.
    """
    order = [c for c in (order or RECORD_ORDER) if c in records.columns]
    if fmt == "kafka":
        part = records.repartition(partitions, "entity_urn") if partitions else records.repartition("entity_urn")
        keyed_messages(part.sortWithinPartitions(*order)).write.format(fmt).options(**options).save()
        return
    cols = ["entity_urn", *[c for c in order if c != "entity_urn"]]
    part = records.repartitionByRange(partitions, *cols) if partitions else records.repartitionByRange(*cols)
    keyed_messages(part.sortWithinPartitions(*cols)).write.format(fmt).options(**options).mode("append").save(path)


PHASES = ["dataFlow", "dataJob"]


def _phase(phases: list[str]) -> Column:
    """The place of a record's entity type in ``phases``; types not listed go last."""
    place = F.array_position(F.array(*[F.lit(kind) for kind in phases]), F.col("entity_type"))
    return F.when(place > 0, place.cast("int") - 1).otherwise(len(phases))


def _send_order(records: DataFrame, order: list[str] | None) -> list[str]:
    return [c for c in (order or ["entity_urn", "seq", *RECORD_ORDER[1:]]) if c in records.columns]


def _counts(per_phase: dict[int, int], phases: list[str]) -> dict[str, int]:
    counts = {kind: per_phase.get(i, 0) for i, kind in enumerate([*phases, "other"])}
    return counts | {"total": sum(counts.values())}


def write_batches(records: DataFrame, folder: str, batch_size: int = 100, phases: list[str] | None = None,
                  order: list[str] | None = None) -> dict[str, int]:
    """Write records as JSON lines in batches, all flow records before all job records, and count them per phase.

    A batch is the records of one ``_phase``, ``_partition`` and ``_batch``; read in the order of these columns and
    ``_position``, every entity's records are in order.  Ranges of that order are written side by side, so an entity
    with most of the records uses many tasks, and Spark commits each task's files once however often it is retried.
    """
    phases = phases or PHASES
    order = ["_phase", *_send_order(records, order)]
    ordered = records.withColumn("_phase", _phase(phases)).repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits count the rows of a partition.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.withColumn("_partition", F.spark_partition_id()).withColumn("_position", position)
    placed.withColumn("_batch", F.floor(F.col("_position") / batch_size)).write.json(folder)
    written = _phase_counts(records.sparkSession.read.schema("_phase int").json(folder))
    return _counts(written, phases)


def _phase_counts(sent: DataFrame) -> dict[int, int]:
    """Records per sending phase."""
    return {row["_phase"]: row["count"] for row in sent.groupBy("_phase").count().collect()}


def _send_partition(send: Callable[[list[dict]], None], batch_size: int, phase: int):
    def run(rows: Iterable) -> None:
        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx is not None else 0
        batch: list[dict] = []
        n = 0
        for row in rows:
            rec = row.asDict()
            rec["_phase"] = phase
            rec["_partition"] = partition
            rec["_position"] = n
            n += 1
            batch.append(rec)
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    return run


def emit_changes(records: DataFrame, send: Callable[[list[dict]], None], batch_size: int = 100,
                 phases: list[str] | None = None, order: list[str] | None = None) -> dict[str, int]:
    """Send records in batches through ``send``: all flow records, then all job records.

    ``phases`` lists entity types in sending order (types not listed go
    last); each phase is a separate Spark job, so every flow record is sent
    before any job record.  Within a phase records are partitioned by entity
    and sorted by ``order``, which preserves each entity's order: one task
    sends all of an entity's records, as one producer per key does for a
    keyed log (records of different entities are sent in parallel).  Returns
    record counts per phase and in total.
    """
    phases = phases or PHASES
    order = _send_order(records, order)
    # Kept for the count and every phase, which would otherwise compute the records anew.
    staged = records.withColumn("_phase", _phase(phases)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = _counts(_phase_counts(staged), phases)
        for i in range(len(phases) + 1):
            part = staged.where(F.col("_phase") == i).drop("_phase")
            part.repartition("entity_urn").sortWithinPartitions(*order).foreachPartition(_send_partition(send, batch_size, i))
    finally:
        staged.unpersist()
    return counts
