"""Feed ingestion: fetched RSS documents to routed raw tables.

``ingest_feeds`` parses every fetched document, quarantines rejected ones,
and writes items as Parquet partitioned by raw table.  Overwrite replaces
only the raw-table partitions being loaded (dynamic partition overwrite),
so loading one feed never drops another feed's table; append adds files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.naming import raw_table, table_prefix
from feedline.session import new_work_dir, small_batches
from feedline.sources import rss
from feedline.sources.schemas import FEED_FETCHES
from feedline.sources.tables import read_table

ITEM_COLUMNS = ["fetch_id", "item_index", "feed_name", "raw_table", "guid", "title", "author", "link", "published"]


def parsed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every accepted document, with all item fields."""
    parsed = rss.parse_fetches(read_table(spark, tables_dir, "feed_fetches"))
    return rss.feed_items(parsed)


def routed_items(parsed: DataFrame) -> DataFrame:
    """Items with their feed and the raw table the feed loads into."""
    items = parsed.filter(F.col("reject_reason").isNull())
    return items.withColumn("raw_table", raw_table("feed_name")).select(*ITEM_COLUMNS)


@contextmanager
def parsed_documents(fetches: DataFrame) -> Iterator[DataFrame]:
    """Items and rejects of every fetched document, persisted for the jobs that run inside, so parsing runs once."""
    with small_batches(fetches.sparkSession):
        parsed = rss.parse_fetches(fetches).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield parsed
        finally:
            parsed.unpersist()


LOAD_MODES = ("overwrite", "append")


def _check_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be overwrite or append, not {mode}")


def load_raw(items: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write items partitioned by ``raw_table``; overwrite touches only the partitions loaded."""
    _check_mode(mode)
    # Files of even size: tasks get whole raw tables or parts of a large one.
    (items.hint("rebalance", F.col("raw_table")).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("raw_table").parquet(path))


def ingest_feeds(spark: SparkSession, fetches_path: str, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Parse, route and load fetched feeds; rejected documents go to ``<out_dir>/rejected``.

    Parsing runs once: the parsed documents are persisted for the two
    writes (items and rejects).  Every load keeps its own rejects, in a
    folder ``load=<id>``.
    """
    _check_mode(mode)
    fetches = spark.read.schema(FEED_FETCHES).parquet(fetches_path)
    with parsed_documents(fetches) as parsed:
        rss.rejected_documents(parsed).write.parquet(f"{out_dir}/rejected/load={uuid.uuid4().hex}")
        items = routed_items(parsed)
        load_raw(items, f"{out_dir}/raw", mode)
    return spark.read.schema(items.schema).parquet(f"{out_dir}/raw").select(*ITEM_COLUMNS)


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed ingestion into a fresh folder and return the loaded items."""
    from feedline.sources.tables import table_path

    return ingest_feeds(spark, table_path(tables_dir, "feed_fetches"), new_work_dir(spark, "feed_ingest"))


def feed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table of every feed and the number of distinct records it delivered."""
    items = read_table(spark, tables_dir, "feed_items")
    return items.groupBy("feed_name").agg(F.count_distinct("record_id").alias("records")).select(
        "feed_name", table_prefix("feed_name").alias("prefix"), raw_table("feed_name").alias("raw_table"), "records"
    )


# ------------------------------------------------------------ as SQL (DuckDB)

FEED_ROUTES_SQL = """
SELECT feed_name, string_split(feed_name, '-')[-1] || '_' AS prefix, string_split(feed_name, '-')[-1] || '_items' AS raw_table,
       count(DISTINCT record_id) AS records
FROM feed_items GROUP BY feed_name
"""

RAW_RECORDS_SQL = """
SELECT DISTINCT record_id, string_split(feed_name, '-')[-1] || '_items' AS raw_table, feed_name, extracted_at, guid, title,
       author, link, published, comments, description, categories
FROM feed_items
"""
