"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or versioned
snapshots put them under the folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without it gets a fresh temporary folder, so a cluster job never
writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "feedline", master: str | None = None, shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions; timestamps are kept in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Feed documents can be large: cap Arrow batches handed to Python by
        # bytes, not only by record count.
        .config(BATCH_CONF, str(64 * 1024 * 1024))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without ``spark.checkpoint.dir`` gets a new temporary
    folder, set on the session for the rest of its life; any other session
    must name one.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="feedline-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedline/{job}/{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession, most: int = 4 * 1024 * 1024) -> Iterator[None]:
    """Jobs that run inside hand rows to Python in Arrow batches of about ``most`` bytes.

    Memory of the Python workers then follows this size, not the size of the table.
    """
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(most))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and forget its plan.

    Iterative jobs call this so the plan does not grow with every round and a
    lost executor recomputes from the checkpoint, not from the first round.
    The frame is cached while the checkpoint is written, so its plan runs
    once instead of once for the action and again for the write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
