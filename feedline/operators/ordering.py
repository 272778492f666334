"""Exact, dense sequence numbers without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted in parallel, checkpointed so the
layout is fixed, and each partition's offset comes from a count per
partition: the driver only sees one number per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import cut_lineage


def with_sequence(df: DataFrame, order_cols: list, name: str = "seq", start: int = 1) -> DataFrame:
    """``df`` with ``name`` = the row's 0-based rank in ``order_cols`` order plus ``start``.

    ``order_cols`` should form a unique key, so the numbering is deterministic.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # The partition id and the row's place in its sorted partition are
    # written into the checkpoint, so they are fixed values from here on and
    # a recomputation cannot renumber rows.
    ordered = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_local", F.monotonically_increasing_id())
    )
    counts = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], start
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.drop("_pid", "_local").withColumn(name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.withColumn(name, offset + local).drop("_pid", "_local")
