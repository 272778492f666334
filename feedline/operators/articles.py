"""Article models: two staging projections and the deduplicated dimension.

Staging maps one raw row to one article row with no filter, cast or dedup.
The dimension is the distinct union of both staging sets over all six
columns, so an item whose title differs between loads stays as two rows
sharing a ``uid`` (and fails the ``unique`` test on purpose).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.keys import surrogate_key
from feedline.functions.naming import raw_table

ARTICLE_COLUMNS = ["uid", "title", "username", "url", "redirect_url", "published_at"]

# How each article column is computed from the raw item columns; the same table
# drives the staging select and the declared column lineage.
STAGING_COLUMN_SOURCES = [
    ("uid", "guid"),
    ("title", "title"),
    ("username", "author"),
    ("url", "guid"),
    ("redirect_url", "link"),
    ("published_at", "published"),
]

HOT_RAW_TABLE = "frontpage_items"
NEWEST_RAW_TABLE = "newest_items"


def with_raw_table(items: DataFrame) -> DataFrame:
    """Raw items with the raw table each feed loads into."""
    return items.withColumn("raw_table", raw_table("feed_name"))


def raw_source(items: DataFrame, table: str) -> DataFrame:
    """The rows of one raw table.

    On a loaded raw folder (partitioned by ``raw_table``) this filter prunes
    partitions; on unrouted items the table name is computed per row.
    """
    if "raw_table" not in items.columns:
        items = with_raw_table(items)
    return items.filter(F.col("raw_table") == table)


def stage_articles(raw: DataFrame) -> DataFrame:
    """One article row per raw row: ``uid`` is the surrogate key of ``guid``."""
    exprs = []
    for out, src in STAGING_COLUMN_SOURCES:
        exprs.append((surrogate_key(src) if out == "uid" else F.col(src)).alias(out))
    return raw.select(*exprs)


def dim_articles(hot: DataFrame, newest: DataFrame) -> DataFrame:
    """Distinct rows of the union of both staging sets (nulls compare equal).

    ``distinct`` plans as a partial hash aggregate before the exchange, so
    the many identical copies of a hot item collapse on the map side.
    """
    return hot.select(ARTICLE_COLUMNS).unionByName(newest.select(ARTICLE_COLUMNS)).distinct()


def article_models(items: DataFrame) -> dict[str, DataFrame]:
    """The three article models built from raw feed items.

    The dimension is computed from one scan that reads both raw tables
    (``staged_articles``), not from the two staging scans.
    """
    hot = stage_articles(raw_source(items, HOT_RAW_TABLE))
    newest = stage_articles(raw_source(items, NEWEST_RAW_TABLE))
    return {
        "stg_hot_articles": hot,
        "stg_newest_articles": newest,
        "dim_articles": staged_articles(items).select(ARTICLE_COLUMNS).distinct(),
    }


def staged_articles(items: DataFrame) -> DataFrame:
    """Both staging sets from one scan, tagged with the staging model name."""
    if "raw_table" not in items.columns:
        items = with_raw_table(items)
    tagged = items.filter(F.col("raw_table").isin(HOT_RAW_TABLE, NEWEST_RAW_TABLE)).withColumn(
        "model",
        F.when(F.col("raw_table") == HOT_RAW_TABLE, F.lit("stg_hot_articles")).otherwise(F.lit("stg_newest_articles")),
    )
    return tagged.select(
        "model", *[(surrogate_key(src) if out == "uid" else F.col(src)).alias(out) for out, src in STAGING_COLUMN_SOURCES]
    )


def distinct_articles_with_counts(staged: DataFrame, *further: Column) -> DataFrame:
    """The dimension's rows, each with how many rows of each staging set it stands for, and ``further`` aggregates."""
    return staged.groupBy(*ARTICLE_COLUMNS).agg(
        F.count_if(F.col("model") == "stg_hot_articles").alias("hot_rows"),
        F.count_if(F.col("model") == "stg_newest_articles").alias("newest_rows"),
        *further,
    )
