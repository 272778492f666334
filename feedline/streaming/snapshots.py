"""Versioned state of streams and of tables that are replaced while they are read.

Each batch writes only its own changes, as ``<root>/v=<number>.<writer>``, and
now and then all versions are folded into ``<root>/all=<number>.<writer>``.
The state is the newest of those and the changes after it.  A version counts
once Spark has written its ``_SUCCESS`` marker, so a reader never sees half a
version, and versions it may be reading stay.  The writer names the stream's
checkpoint and the batch: a batch replayed after a failure finds its own
version committed and skips the write, while a stream with a new checkpoint,
whose batches count from 0 again, continues from the newest state.  One
stream or job at a time may write to a root.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHANGES, WHOLE = "v", "all"


def batch_writer(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Name of one batch of the stream that owns ``checkpoint``, the same on every replay."""
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"{stream}.{batch_id}"


class Version(NamedTuple):
    """One committed folder of a root; they sort by number, and a whole state follows the changes it ends with."""

    number: int
    whole: bool
    writer: str
    name: str


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str) -> list[Version]:
    """The versions under ``root`` whose write committed, oldest first."""
    fs, folder = _file_system(spark, root)
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        kind, _, rest = status.getPath().getName().partition("=")
        if kind in (CHANGES, WHOLE) and fs.exists(_file_system(spark, f"{root}/{kind}={rest}/_SUCCESS")[1]):
            number, _, writer = rest.partition(".")
            found.append(Version(int(number), kind == WHOLE, writer, f"{kind}={rest}"))
    return sorted(found)


class State:
    """Rows of ``schema`` under ``root`` that ``fold`` merges, whatever their order and however often they occur."""

    def __init__(self, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], fold_after: int = 20):
        self.root, self.schema, self.fold, self.fold_after = root.rstrip("/"), schema, fold, fold_after
        self.written: list[Version] = []

    def read(self, spark: SparkSession, before: str | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The current state, empty if nothing was written.

        ``before`` leaves out that writer's version and later ones; ``keys`` keeps only rows that match one of its rows.
        """
        versions = committed_versions(spark, self.root)
        own = [i for i, version in enumerate(versions) if version.writer == before]
        versions = versions[:own[0]] if own else versions
        whole = [i for i, version in enumerate(versions) if version.whole]
        paths = [f"{self.root}/{version.name}" for version in versions[whole[-1] if whole else 0:]]
        rows = spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
        if keys is not None:
            match = [rows[c].eqNullSafe(keys[c]) for c in keys.columns]
            rows = rows.join(keys, match, "left_semi")
        return self.fold(rows)

    def write(self, changes: DataFrame, writer: str) -> int:
        """Add one batch's rows unless ``writer`` has committed them; returns the number of its version."""
        spark = changes.sparkSession
        versions = committed_versions(spark, self.root)
        for version in versions:
            if version.writer == writer:
                return version.number
        number = versions[-1].number + 1 if versions else 0
        self._write(changes, Version(number, False, writer, f"{CHANGES}={number:012d}.{writer}"))
        whole = [version.number for version in versions if version.whole]
        if sum(not version.whole and version.number > max(whole, default=-1) for version in versions) + 1 >= self.fold_after:
            self._write(self.read(spark), Version(number, True, writer, f"{WHOLE}={number:012d}.{writer}"))
            self._forget(spark, max(whole, default=-1))
        return number

    def replace(self, rows: DataFrame, writer: str) -> None:
        """Make ``rows``, which may be read from this state, the whole state in one step."""
        versions = committed_versions(rows.sparkSession, self.root)
        number = versions[-1].number + 1 if versions else 0
        self._write(rows, Version(number, True, writer, f"{WHOLE}={number:012d}.{writer}"))

    def _write(self, rows: DataFrame, version: Version) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{version.name}")
        self.written.append(version)

    def _forget(self, spark: SparkSession, number: int) -> None:
        """Delete the versions of this run that the whole state before the newest one already held.

        Who reads that state, or the changes after it, has until the next folding to finish.
        """
        fs, _ = _file_system(spark, self.root)
        for version in [v for v in self.written if v.number < number or v.number == number and not v.whole]:
            fs.delete(_file_system(spark, f"{self.root}/{version.name}")[1], True)
            self.written.remove(version)
