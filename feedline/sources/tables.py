"""Readers for the input tables, batch and streaming.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside a
tables folder.  Reading through an explicit schema keeps column pruning and
filter pushdown to the Parquet scan intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedline.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Batch read of the files at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What jobs have written to the folder ``path`` so far; no rows if it does not exist yet."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one input table.

    A table stored as a folder is watched as a folder: every new file landing
    in it is picked up.  A table stored as a single file is read by watching
    its parent folder for files of that name.
    """
    path = table_path(tables_dir, name)
    # A file counts as new whenever it was last modified; by default a week-old one would be skipped.
    reader = spark.readStream.schema(TABLES[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
