"""Continuous raw load: feed records streamed into per-feed raw tables.

Each record (``record_id``) is loaded exactly once.  Redelivered copies are
dropped by a streaming deduplication on ``record_id`` whose state lives in
the checkpoint (RocksDB-backed when the session selects it), and the Parquet
file sink commits files through its own log, so a restart after a stop
neither repeats nor loses records.  No watermark is used: a record that
arrives weeks late is still loaded, because the deduplication state never
expires a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from feedline.functions.naming import raw_table
from feedline.session import new_work_dir
from feedline.sources.schemas import FEED_ITEMS
from feedline.sources.tables import read_table_stream

RAW_COLUMNS = ["record_id", "raw_table", "feed_name", "extracted_at", "guid", "title", "author", "link",
               "published", "comments", "description", "categories"]


def raw_records(stream: DataFrame) -> DataFrame:
    """Distinct records with the raw table their feed loads into."""
    return stream.dropDuplicates(["record_id"]).withColumn("raw_table", raw_table("feed_name")).select(*RAW_COLUMNS)


def start_raw_load(stream: DataFrame, checkpoint: str, output: str, available_now: bool = True,
                   processing_time: str | None = None):
    """Start the load; returns the running query."""
    writer = (
        raw_records(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("raw_table")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(output)


def load_raw_stream(spark: SparkSession, source_dir: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load everything available in ``source_dir`` and return the raw tables' contents."""
    stream = read_table_stream(spark, source_dir, "feed_items", max_files_per_trigger)
    q = start_raw_load(stream, checkpoint, output)
    q.awaitTermination()
    return spark.read.schema(StructType([*FEED_ITEMS.fields, StructField("raw_table", StringType())])).parquet(output).select(*RAW_COLUMNS)


def raw_items_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw items as a stream into a fresh folder and return the raw tables' contents."""
    work = new_work_dir(spark, "raw_items_stream_load")
    return load_raw_stream(spark, tables_dir, f"{work}/checkpoint", f"{work}/raw")
