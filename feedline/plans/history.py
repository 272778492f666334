"""History of articles and of catalog aspects: edits, schema changes, and which versions to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.text import json_fields, json_list, json_text
from feedline.operators.history import with_previous, with_versions
from feedline.plans.articles import RAW_TABLE_EXPR
from feedline.session import new_work_dir
from feedline.sources.tables import read_table

ARTICLE_TEXT = ["title", "author", "link", "published"]
MAX_VERSIONS = 20


def article_versions(items: DataFrame) -> DataFrame:
    """Every version of every article in the raw tables, with the time it was valid and how often it was loaded.

    Versions follow the order of loading, so a text that returns after an edit is a new version.
    """
    rows = items.where("guid is not null").select(
        F.expr(RAW_TABLE_EXPR).alias("raw_table"), "guid", "extracted_at", "record_id", F.struct(*ARTICLE_TEXT).alias("text"))
    rows = with_versions(rows, ["raw_table", "guid"], ["extracted_at", "record_id"], "text")
    versions = rows.groupBy("raw_table", "guid", "version", "text").agg(
        F.min("extracted_at").alias("valid_from"), F.count_if(~F.col("repeated")).alias("loads"))
    ends = versions.select("raw_table", "guid", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["raw_table", "guid", "version"], "left").select(
        "raw_table", "guid", "version", "text.*", "valid_from", "valid_to", "loads")


def snapshot_articles(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the version history of all articles and return it."""
    article_versions(read_table(spark, tables_dir, "feed_items")).write.mode("overwrite").parquet(f"{out_dir}/article_versions")
    return spark.read.parquet(f"{out_dir}/article_versions")


def article_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`snapshot_articles` into a fresh folder."""
    return snapshot_articles(spark, tables_dir, new_work_dir(spark, "article_snapshot"))


def retained_records(log: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """The newest ``max_versions`` records of every entity aspect, deletes included.

    The rank limit applies before the shuffle too, so a hot aspect sends at most that many records from each task.
    Copies of a record share its rank and count once.
    """
    newest = Window.partitionBy("entity_urn", "aspect").orderBy(
        *[F.col(c).desc() for c in ("emitted_at", "log_offset", "log_partition")])
    ranked = log.withColumn("_rank", F.dense_rank().over(newest)).where(F.col("_rank") <= max_versions).drop("_rank")
    return ranked.dropDuplicates(["log_partition", "log_offset"])


def retain_change_log(spark: SparkSession, tables_dir: str, out_dir: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Write the change log without versions beyond the newest ``max_versions`` of each aspect, and return it."""
    retained_records(read_table(spark, tables_dir, "change_log"), max_versions).write.mode("overwrite").parquet(f"{out_dir}/change_log.parquet")
    return read_table(spark, out_dir, "change_log")


def change_log_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`retain_change_log` into a fresh folder."""
    return retain_change_log(spark, tables_dir, new_work_dir(spark, "change_log_retention"))


def schema_changes(log: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between consecutive schema versions of each dataset.

    A delete leaves an empty schema; a payload without a list of fields is passed over.
    """
    fields = F.transform(json_list(json_fields("payload", "fields variant")["fields"]), lambda x: F.struct(
        json_text(x, "$.fieldPath").alias("name"), json_text(x, "$.nativeDataType").alias("type")))
    versions = log.where("aspect = 'schemaMetadata'").select(
        "entity_urn", "log_partition", "log_offset", "emitted_at",
        F.when(F.col("change_type") == "DELETE", F.array().cast("array<struct<name: string, type: string>>")).otherwise(fields).alias("fields"))
    names = F.col("fields.name")
    # The first of repeated names counts.
    held = F.filter("fields", lambda x, i: x["name"].isNotNull() & (F.array_position(names, x["name"]) == i + 1))
    versions = versions.where("fields is not null").withColumn("schema", F.struct(F.map_from_entries(held).alias("types"))).drop("fields")
    compared = with_previous(versions, ["entity_urn"], ["emitted_at", "log_offset", "log_partition"], "schema").where("previous is not null")
    old, new = F.col("previous.types"), F.col("schema.types")
    columns = compared.withColumn("column_name", F.explode(F.array_union(F.map_keys(old), F.map_keys(new))))
    had, has = F.map_contains_key(old, F.col("column_name")), F.map_contains_key(new, F.col("column_name"))
    old_type, new_type = F.try_element_at(old, F.col("column_name")), F.try_element_at(new, F.col("column_name"))
    change = F.when(~had, "added").when(~has, "removed").when(~old_type.eqNullSafe(new_type), "retyped")
    return columns.select("entity_urn", "log_partition", "log_offset", "column_name", "emitted_at", change.alias("change"),
                          old_type.alias("old_type"), new_type.alias("new_type")).where("change is not null")


def dataset_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column change of every dataset in the change log."""
    return schema_changes(read_table(spark, tables_dir, "change_log"))


# ------------------------------------------------------------ as SQL (DuckDB)

ARTICLE_VERSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT record_id, extracted_at, string_split(feed_name, '-')[-1] || '_items' AS raw_table, guid, title, author, link, published
  FROM feed_items WHERE guid IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND {t: title, a: author, l: link, p: published} IS NOT DISTINCT FROM
    lag({t: title, a: author, l: link, p: published}) OVER w THEN 0 ELSE 1 END AS starts
  FROM r WINDOW w AS (PARTITION BY raw_table, guid ORDER BY extracted_at, record_id)
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY raw_table, guid ORDER BY extracted_at, record_id) AS version FROM s),
g AS (
  SELECT raw_table, guid, version, title, author, link, published, min(extracted_at) AS valid_from, count(*) AS loads
  FROM v GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY raw_table, guid ORDER BY version) AS valid_to FROM g
"""

RETAINED_RECORDS_SQL = f"""
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_urn, aspect ORDER BY emitted_at DESC, log_offset DESC, log_partition DESC) AS n
  FROM (SELECT DISTINCT * FROM change_log)
) WHERE n <= {MAX_VERSIONS}
"""

SCHEMA_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM change_log WHERE aspect = 'schemaMetadata'),
v AS (
  SELECT entity_urn, log_partition, log_offset, emitted_at, CASE WHEN change_type = 'DELETE' THEN '[]' ELSE payload->'$.fields' END AS fields
  FROM d WHERE change_type = 'DELETE' OR (json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.fields') = 'ARRAY')
),
o AS (SELECT *, row_number() OVER (PARTITION BY entity_urn ORDER BY emitted_at, log_offset, log_partition) AS n FROM v),
c AS (
  SELECT entity_urn, n, name, arg_min(type, i) AS type FROM (
    SELECT entity_urn, n, i,
      CASE WHEN json_type(fields, '$[' || i || '].fieldPath') = 'VARCHAR' THEN fields->>('$[' || i || '].fieldPath') END AS name,
      {'t': CASE WHEN json_type(fields, '$[' || i || '].nativeDataType') = 'VARCHAR' THEN fields->>('$[' || i || '].nativeDataType') END} AS type
    FROM o, range(0::BIGINT, json_array_length(fields)::BIGINT) r(i))
  WHERE name IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT coalesce(a.entity_urn, b.entity_urn) AS entity_urn, coalesce(a.n, b.n + 1) AS n, coalesce(a.name, b.name) AS column_name,
    CASE WHEN b.name IS NULL THEN 'added' WHEN a.name IS NULL THEN 'removed' WHEN a.type IS DISTINCT FROM b.type THEN 'retyped' END AS change,
    b.type.t AS old_type, a.type.t AS new_type
  FROM c a FULL JOIN c b ON a.entity_urn = b.entity_urn AND a.n = b.n + 1 AND a.name = b.name
)
SELECT entity_urn, log_partition, log_offset, column_name, emitted_at, change, old_type, new_type
FROM p JOIN o USING (entity_urn, n) WHERE n > 1 AND change IS NOT NULL
"""
