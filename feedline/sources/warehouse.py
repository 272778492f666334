"""Raw tables and published models in the session catalog.

Raw feed tables live in one folder partitioned by ``raw_table``; a declared
raw table is read by its logical name with partition pruning.  Models are
published as views (SQL text over catalog tables) or as tables (replaced
whole at an explicit path), inside a schema (database) of the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedline.sources.schemas import FEED_ITEMS

RAW_ITEMS = StructType([*FEED_ITEMS.fields, StructField("raw_table", StringType())])


def read_raw_table(spark: SparkSession, raw_path: str, table: str) -> DataFrame:
    """One declared raw table (e.g. ``frontpage_items``) of a raw folder partitioned by ``raw_table``.

    The filter is on the partition column, so only that table's files are listed and read.
    """
    return spark.read.schema(RAW_ITEMS).parquet(raw_path).filter(F.col("raw_table") == table)


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the catalog schema (database) at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")


def register_raw_items(spark: SparkSession, schema: str, path: str, partitioned: bool) -> str:
    """Register raw items at ``path`` as an external catalog table; returns its name.

    Dropping an earlier registration only re-points the catalog entry; the
    files are never touched.
    """
    name = f"`{schema}`.feed_items"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if partitioned:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FEED_ITEMS.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}, raw_table STRING) USING parquet PARTITIONED BY (raw_table) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    else:
        spark.catalog.createTable(f"{schema}.feed_items", path=path, source="parquet", schema=FEED_ITEMS)
    return name


def publish_view(spark: SparkSession, schema: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace the view ``schema.name`` defined by ``select_sql``."""
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {select_sql}")
    return read_model(spark, schema, name)


def publish_table(df: DataFrame, schema: str, name: str, path: str) -> DataFrame:
    """Replace the table ``schema.name`` whole with ``df``, stored at ``path``."""
    df.write.mode("overwrite").option("path", path).saveAsTable(f"`{schema}`.`{name}`")
    return read_model(df.sparkSession, schema, name)


def read_model(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """A published model (view or table) by schema and name."""
    return spark.table(f"`{schema}`.`{name}`")
