"""Warehouse crawl, model manifest ingestion and sibling matching.

``crawl_warehouse`` and ``ingest_model_metadata`` are the two catalog jobs;
they append change records for what they find.  The other functions are
their steps as queries over a tables folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import catalog as K
from feedline.operators import changes as CH
from feedline.operators import models as M
from feedline.operators import profiling as P
from feedline.plans.sync import load_sync_metadata
from feedline.operators.connections import stream_dataset_urns
from feedline.session import new_work_dir
from feedline.sources.tables import read_table

KEEP_NULLS = CH.KEEP_NULLS


def _nodes(spark, tables_dir):
    return read_table(spark, tables_dir, "model_nodes")


# ------------------------------------------------------------ warehouse


def warehouse_tables(spark: SparkSession, tables_dir: str, projects: list[str] | None = None, patterns: list[str] | None = None) -> DataFrame:
    """Warehouse tables passing the project and dataset allow list."""
    return K.dataset_filter(read_table(spark, tables_dir, "catalog_columns"), projects, patterns)


def warehouse_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dataset entity per listed warehouse table, with its ordered schema."""
    return K.catalog_entities(read_table(spark, tables_dir, "catalog_columns"))


def crawl_entities(columns: DataFrame, projects: list[str] | None = None, patterns: list[str] | None = None) -> DataFrame:
    """Dataset entities of allowed tables; the allow list filters rows before any grouping."""
    return K.catalog_entities(columns.filter(K.allowed(projects, patterns))).drop("column_count")


def dataset_change_records(entities: DataFrame) -> DataFrame:
    """``datasetProperties`` and ``schemaMetadata`` records for each dataset entity."""
    props = entities.select(
        F.col("urn").alias("entity_urn"), F.lit("dataset").alias("entity_type"), F.lit("datasetProperties").alias("aspect"),
        F.to_json(F.struct(F.col("table_name").alias("name"), F.col("table_type").alias("tableType"),
                           F.concat_ws(".", "project_id", "dataset_id", "table_name").alias("qualifiedName")), KEEP_NULLS).alias("payload"),
    )
    schema = entities.select(
        F.col("urn").alias("entity_urn"), F.lit("dataset").alias("entity_type"), F.lit("schemaMetadata").alias("aspect"),
        F.to_json(F.struct(F.col("fields")), KEEP_NULLS).alias("payload"),
    )
    return props.unionByName(schema)


def crawl_warehouse(spark: SparkSession, tables_dir: str, out_dir: str, projects=None, patterns=None,
                    profile_columns: bool = False, change_log_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Crawl the warehouse listing into dataset entities and append their change records.

    Column profiling stays off unless ``profile_columns`` is set, as it reads
    whole tables.  The log is ``change_log_dir`` or ``<out_dir>/change_log``; a
    retry should pass the ``run_id`` of the run it repeats.
    """
    entities = crawl_entities(read_table(spark, tables_dir, "catalog_columns"), projects, patterns)
    entities.write.mode("overwrite").parquet(f"{out_dir}/datasets")
    entities = spark.read.parquet(f"{out_dir}/datasets")
    CH.append_change_log(dataset_change_records(entities), change_log_dir or f"{out_dir}/change_log", "warehouse", run_id or uuid.uuid4().hex)
    if profile_columns:
        items = read_table(spark, tables_dir, "feed_items")
        P.profile(items, P.FEED_TEXT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/profiles")
    return entities


def warehouse_catalog_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the warehouse crawl into a fresh folder and return the dataset entities."""
    return crawl_warehouse(spark, tables_dir, new_work_dir(spark, "warehouse_catalog_crawl"))


# --------------------------------------------------------------- models


def target_prefixes(spark, tables_dir):
    """Schema prefix of every build target in the manifest."""
    return M.target_prefixes(_nodes(spark, tables_dir))


def layer_schemas(spark, tables_dir):
    """Layer schema of every model node."""
    return M.layer_schemas(_nodes(spark, tables_dir))


def resolved_schemas(spark, tables_dir):
    """Default and final schema of every model and seed node."""
    return M.resolved_schemas(_nodes(spark, tables_dir))


def relations(spark, tables_dir):
    """Physical relation and dataset URN of every manifest node."""
    return M.model_relations(_nodes(spark, tables_dir))


def source_links(spark, tables_dir):
    """Link from every manifest node to its file in the code repository."""
    return M.source_urls(_nodes(spark, tables_dir))


def documented_columns(spark, tables_dir):
    """Every documented column of every manifest node, in order."""
    return M.node_columns(_nodes(spark, tables_dir))


def enabled_kinds(spark, tables_dir, kinds=None):
    """Manifest nodes of the kinds enabled for cataloguing."""
    return M.enabled_nodes(_nodes(spark, tables_dir), kinds).select("node_id", "resource_type", "package_name")


def tags(spark, tables_dir):
    """Tags attached to dataset entities and orchestrator task jobs."""
    return M.entity_tags(_nodes(spark, tables_dir), read_table(spark, tables_dir, "dag_tasks"))


def model_entities(spark, tables_dir, kinds=None):
    """Catalog entity of every enabled manifest node, with run count and latest status."""
    return M.model_entities(_nodes(spark, tables_dir), read_table(spark, tables_dir, "run_results"), kinds)


def model_change_records(entities: DataFrame, results: DataFrame) -> DataFrame:
    """Entity, test definition, test result and performance records for model nodes.

    Aspects are written whole, so a newer record replaces an older one of the
    same entity and aspect.
    """
    base = entities.filter(F.col("urn").isNotNull())
    props = base.select(
        F.col("urn").alias("entity_urn"), F.lit("dataset").alias("entity_type"), F.lit("modelProperties").alias("aspect"),
        F.to_json(F.struct("node_id", "resource_type", "relation", F.col("source_url").alias("externalUrl"), "tags"), KEEP_NULLS).alias("payload"),
    )
    tests = entities.filter(F.col("resource_type") == "test")
    test_defs = tests.select(
        F.concat(F.lit("urn:li:assertion:"), F.col("node_id")).alias("entity_urn"), F.lit("assertion").alias("entity_type"),
        F.lit("assertionInfo").alias("aspect"), F.to_json(F.struct("node_id", "source_url"), KEEP_NULLS).alias("payload"),
    )
    test_runs = tests.select(
        F.concat(F.lit("urn:li:assertion:"), F.col("node_id")).alias("entity_urn"), F.lit("assertion").alias("entity_type"),
        F.lit("assertionRunEvent").alias("aspect"), F.to_json(F.struct("runs", F.col("last_status").alias("status")), KEEP_NULLS).alias("payload"),
    )
    perf = P.model_performance(results).join(base.select("node_id", "urn"), "node_id").select(
        F.col("urn").alias("entity_urn"), F.lit("dataset").alias("entity_type"), F.lit("datasetProfile").alias("aspect"),
        F.to_json(F.struct("runs", "errors", "skipped", "total_seconds", "max_seconds", "last_completed_at"), KEEP_NULLS).alias("payload"),
    )
    return props.unionByName(test_defs).unionByName(test_runs).unionByName(perf)


def ingest_model_metadata(spark: SparkSession, tables_dir: str, out_dir: str, kinds=None, change_log_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Catalog entities of enabled manifest nodes, with change records appended.

    The log and ``run_id`` are as in :func:`crawl_warehouse`.
    """
    results = read_table(spark, tables_dir, "run_results")
    entities = M.model_entities(_nodes(spark, tables_dir), results, kinds)
    entities.write.mode("overwrite").parquet(f"{out_dir}/entities")
    entities = spark.read.parquet(f"{out_dir}/entities")
    CH.append_change_log(model_change_records(entities, results), change_log_dir or f"{out_dir}/change_log", "models", run_id or uuid.uuid4().hex)
    return entities


def model_metadata_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the manifest ingestion into a fresh folder and return the entities."""
    return ingest_model_metadata(spark, tables_dir, new_work_dir(spark, "model_metadata_ingest"))


# ------------------------------------------------------------- siblings


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting of a dataset URN with the origin that saw it."""
    m = load_sync_metadata(spark, tables_dir)
    sync = stream_dataset_urns(m.connections, m.destinations)
    nodes = M.with_relations(_nodes(spark, tables_dir))
    wh = K.catalog_entities(read_table(spark, tables_dir, "catalog_columns"))
    return K.sibling_observations(sync, nodes, wh)


def siblings(spark, tables_dir):
    """One entity per dataset URN seen by sync, models or the warehouse, with who saw it."""
    return K.match_siblings(observations(spark, tables_dir))


def gaps(spark, tables_dir):
    """Sync outlets no model source declares, and model sources no sync loads."""
    m = load_sync_metadata(spark, tables_dir)
    sync = stream_dataset_urns(m.connections, m.destinations)
    nodes = M.with_relations(_nodes(spark, tables_dir))
    return K.sibling_gaps(K.sibling_observations(sync, nodes))


def columns_compared(spark, tables_dir):
    """Documented model columns against the warehouse's observed columns."""
    nodes = M.with_relations(_nodes(spark, tables_dir)).filter(F.col("relation").isNotNull())
    declared = M.node_columns(nodes).join(nodes.select("node_id", "relation"), "node_id").select(
        "relation", "position", F.col("node_id").alias("tiebreak"), "column_name", "data_type", "description"
    )
    rels = nodes.select("relation").distinct()
    cols = read_table(spark, tables_dir, "catalog_columns").withColumn("relation", F.concat_ws(".", "project_id", "dataset_id", "table_name"))
    observed = cols.join(rels, "relation", "left_semi").select(
        "relation", F.col("ordinal_position").alias("position"), F.col("column_name").alias("tiebreak"), "column_name", "data_type", "description"
    )
    return K.column_catalog(declared, observed)


# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.

MODEL_CTES_SQL = r"""
n AS (
  SELECT *, CASE WHEN target_name = 'prod' THEN '' ELSE 'tmp_' END AS env_prefix,
         CASE WHEN layer = 'core' THEN target_dataset ELSE coalesce(staging_dataset, 'stg_' || target_dataset) END AS layer_schema
  FROM model_nodes
),
s AS (
  SELECT *, env_prefix || layer_schema AS default_schema,
         CASE WHEN custom_schema IS NOT NULL THEN regexp_replace(custom_schema, '^\s+|\s+$', '', 'g')
              ELSE env_prefix || layer_schema END AS final_schema
  FROM n
),
rel AS (
  SELECT *, CASE WHEN resource_type = 'test' OR (resource_type = 'model' AND materialized = 'ephemeral') THEN NULL
                 ELSE database || '.' || (CASE WHEN schema_name IS NOT NULL THEN schema_name
                                               WHEN resource_type IN ('model', 'seed') THEN final_schema END)
                      || '.' || coalesce(alias, name) END AS relation
  FROM s
),
rel2 AS (SELECT *, 'urn:li:dataset:(urn:li:dataPlatform:bigquery,' || relation || ',PROD)' AS urn FROM rel),
wh AS (
  SELECT 'urn:li:dataset:(urn:li:dataPlatform:bigquery,' || project_id || '.' || dataset_id || '.' || table_name || ',PROD)' AS urn,
         project_id, dataset_id, table_name, max(table_type) AS table_type,
         list({'name': column_name, 'data_type': data_type, 'ordinal': ordinal_position}
              ORDER BY ordinal_position, column_name) AS fields,
         count(*) AS column_count
  FROM catalog_columns GROUP BY project_id, dataset_id, table_name
)
"""
MODEL_BASE_SQL = "WITH " + MODEL_CTES_SQL

TARGET_PREFIXES_SQL = MODEL_BASE_SQL + "SELECT DISTINCT target_name, env_prefix FROM n"
LAYER_SCHEMAS_SQL = MODEL_BASE_SQL + "SELECT node_id, layer_schema FROM n WHERE resource_type = 'model'"
RESOLVED_SCHEMAS_SQL = MODEL_BASE_SQL + "SELECT node_id, default_schema, final_schema AS schema FROM s WHERE resource_type IN ('model', 'seed')"
RELATIONS_SQL = MODEL_BASE_SQL + "SELECT node_id, resource_type, relation, urn FROM rel2"
SOURCE_LINKS_SQL = "SELECT node_id, 'https://git.example/analytics/models/blob/master/dbt/' || original_file_path AS source_url FROM model_nodes"
DOCUMENTED_COLUMNS_SQL = """
SELECT node_id, i AS position, columns[i].name AS column_name, columns[i].data_type AS data_type,
       columns[i].description AS description
FROM model_nodes, range(1::BIGINT, (len(columns) + 1)::BIGINT) r(i)
"""
ENABLED_KINDS_SQL = """
SELECT node_id, resource_type, package_name FROM model_nodes
WHERE resource_type IN ('model', 'source', 'seed', 'snapshot', 'test')
"""
TAGS_SQL = MODEL_BASE_SQL + """
SELECT DISTINCT urn AS entity_urn, 'urn:li:tag:' || unnest(tags) AS tag_urn FROM rel2 WHERE urn IS NOT NULL
UNION
SELECT DISTINCT 'urn:li:dataJob:(urn:li:dataFlow:(airflow,' || dag_id || ',prod),' || task_id || ')', 'urn:li:tag:' || unnest(dag_tags)
FROM dag_tasks
"""
MODEL_ENTITIES_SQL = MODEL_BASE_SQL + """
, runs AS (SELECT node_id, count(DISTINCT invocation_id) AS runs FROM run_results GROUP BY node_id),
last AS (
  SELECT node_id, arg_max(status, (started_at, invocation_id)) AS last_status
  FROM run_results WHERE started_at IS NOT NULL GROUP BY node_id
)
SELECT r.node_id, r.resource_type, r.relation, r.urn,
       'https://git.example/analytics/models/blob/master/dbt/' || r.original_file_path AS source_url,
       list_sort(list_distinct(r.tags)) AS tags, coalesce(u.runs, 0) AS runs, l.last_status
FROM rel2 r LEFT JOIN runs u USING (node_id) LEFT JOIN last l USING (node_id)
WHERE r.resource_type IN ('model', 'source', 'seed', 'snapshot', 'test')
"""
WAREHOUSE_ENTITIES_SQL = MODEL_BASE_SQL + "SELECT * FROM wh"
ALLOWED_DATASET_SQL = r"regexp_matches(dataset_id, '(?i)^(?:(?:[a-z0-9]+_[a-z0-9]+_rss)|(?:stg_)|(?:staging_))')"
WAREHOUSE_TABLES_SQL = f"SELECT DISTINCT project_id, dataset_id, table_name FROM catalog_columns WHERE {ALLOWED_DATASET_SQL}"
WAREHOUSE_CRAWL_SQL = MODEL_BASE_SQL + f"""
SELECT urn, project_id, dataset_id, table_name, table_type, fields FROM wh WHERE {ALLOWED_DATASET_SQL}
"""


def _observations_sql() -> str:
    from feedline.plans.sync import SYNC_BASE_SQL

    return SYNC_BASE_SQL + ", " + MODEL_CTES_SQL + """
, obs AS (
  SELECT 'urn:li:dataset:(urn:li:dataPlatform:bigquery,' || table_fqn || ',PROD)' AS urn, 'sync' AS origin
  FROM fqns WHERE table_fqn IS NOT NULL
  UNION ALL SELECT urn, 'model_source' FROM rel2 WHERE resource_type = 'source' AND urn IS NOT NULL
  UNION ALL SELECT urn, 'model' FROM rel2 WHERE resource_type IN ('model', 'seed', 'snapshot') AND urn IS NOT NULL
  UNION ALL SELECT urn, 'warehouse' FROM wh
)
"""


SIBLINGS_SQL = _observations_sql() + "SELECT urn, list_sort(list(DISTINCT origin)) AS origins, count(*) AS observations FROM obs GROUP BY urn"
GAPS_SQL = _observations_sql() + """
SELECT DISTINCT urn, 'unmodelled_outlet' AS gap FROM obs WHERE origin = 'sync'
  AND urn NOT IN (SELECT urn FROM obs WHERE origin = 'model_source')
UNION
SELECT DISTINCT urn, 'unloaded_source' FROM obs WHERE origin = 'model_source'
  AND urn NOT IN (SELECT urn FROM obs WHERE origin = 'sync')
"""
COLUMNS_COMPARED_SQL = MODEL_BASE_SQL + """
, declared AS (
  SELECT relation, lower(columns[i].name) AS column_name,
         arg_min(columns[i].data_type, (i, node_id)) AS declared_type,
         arg_min(columns[i].description, (i, node_id)) AS declared_description
  FROM rel2, range(1::BIGINT, (len(columns) + 1)::BIGINT) r(i)
  WHERE relation IS NOT NULL GROUP BY 1, 2
),
observed AS (
  SELECT project_id || '.' || dataset_id || '.' || table_name AS relation, lower(column_name) AS column_name,
         arg_min(data_type, (ordinal_position, column_name)) AS observed_type,
         arg_min(description, (ordinal_position, column_name)) AS observed_description
  FROM catalog_columns
  WHERE project_id || '.' || dataset_id || '.' || table_name IN (SELECT relation FROM rel2 WHERE relation IS NOT NULL)
  GROUP BY 1, 2
),
canon AS (
  SELECT *, CASE upper(declared_type) WHEN 'INTEGER' THEN 'INT64' WHEN 'FLOAT' THEN 'FLOAT64' WHEN 'BOOLEAN' THEN 'BOOL'
                 ELSE upper(declared_type) END AS dt,
            CASE upper(observed_type) WHEN 'INTEGER' THEN 'INT64' WHEN 'FLOAT' THEN 'FLOAT64' WHEN 'BOOLEAN' THEN 'BOOL'
                 ELSE upper(observed_type) END AS ot,
            d.relation IS NOT NULL AS in_d, o.relation IS NOT NULL AS in_o,
            coalesce(d.relation, o.relation) AS rel, coalesce(d.column_name, o.column_name) AS col
  FROM declared d FULL JOIN observed o USING (relation, column_name)
)
SELECT rel AS relation, col AS column_name, declared_type, observed_type,
       coalesce(declared_description, observed_description) AS description,
       CASE WHEN NOT in_o THEN 'missing' WHEN NOT in_d THEN 'undocumented'
            WHEN dt IS DISTINCT FROM ot THEN 'mistyped' ELSE 'ok' END AS status
FROM canon
"""
