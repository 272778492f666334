"""Sync connections, task bindings and the lineage they register.

``ingest_connection_lineage`` is the connector job: it validates every
binding, resolves its connection, builds flow and job entities and their
edges, appends change records (flows, then jobs) to a change log and reports
counts, for all bindings in one run.  The other functions are its steps as
queries over a tables folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.naming import connection_url, table_prefix, workspace_slug
from feedline.operators import changes as CH
from feedline.operators import connections as C
from feedline.operators.history import with_previous
from feedline.session import new_work_dir
from feedline.sources import bindings as B
from feedline.sources import sync_metadata as SM
from feedline.sources.tables import read_table
from feedline.streaming.snapshots import State


@dataclass
class SyncMetadata:
    current: DataFrame
    connections: DataFrame
    destinations: DataFrame
    sources: DataFrame
    workspaces: DataFrame


def load_sync_metadata(spark: SparkSession, tables_dir: str) -> SyncMetadata:
    """Current sync records as typed connections, destinations and sources, with the workspaces."""
    current = SM.current_records(read_table(spark, tables_dir, "sync_exports"))
    return SyncMetadata(
        current=current,
        connections=SM.connections(current),
        destinations=SM.destinations(current),
        sources=SM.sources(current),
        workspaces=read_table(spark, tables_dir, "workspaces"),
    )


def bound_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bindings joined to their connections (errors kept)."""
    m = load_sync_metadata(spark, tables_dir)
    valid = B.valid_bindings(read_table(spark, tables_dir, "task_bindings"))
    return C.bind_tasks(valid, m.connections, m.destinations, m.workspaces)


def bound_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bindings whose connection, destination and workspace all exist."""
    return bound_tasks(spark, tables_dir).filter(F.col("error").isNull())


STORED_RECORDS = "kind string, object_id string, export_id bigint, exported_at timestamp, body string, change string"


def stored_sync_records(table_dir: str) -> State:
    """The stored current table of sync objects, each marked with what the last merge did to it."""
    return State(table_dir, STORED_RECORDS, lambda rows: rows)


def merge_sync_exports(spark: SparkSession, table_dir: str, exports: DataFrame, quarantine_dir: str,
                       run_id: str | None = None) -> DataFrame:
    """Merge newly arrived exports into the stored current table and return it.

    The table is replaced in one step: readers see the old version or the new one, never a part.  Bodies that are not
    JSON objects go to ``quarantine_dir`` with their export id.  Merging the same exports again changes no record.
    """
    run_id = run_id or uuid.uuid4().hex
    SM.quarantined_exports(exports).write.mode("overwrite").parquet(f"{quarantine_dir}/run_id={run_id}")
    table = stored_sync_records(table_dir)
    table.replace(SM.merged_records(table.read(spark), exports), run_id)
    return table.read(spark)


# ------------------------------------------------------------------ queries


def current_sync_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per (kind, object_id) of the sync exports."""
    return SM.current_records(read_table(spark, tables_dir, "sync_exports"))


def validated_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every binding validated, with defaults applied or a reason."""
    return B.validate_bindings(read_table(spark, tables_dir, "task_bindings"))


def connection_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream of every current connection with its table name."""
    return C.stream_tables(load_sync_metadata(spark, tables_dir).connections)


def stream_destination_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully qualified destination table of every stream."""
    m = load_sync_metadata(spark, tables_dir)
    return C.stream_fqns(m.connections, m.destinations)


def stream_dataset_urns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset URN of every stream with a known destination table."""
    m = load_sync_metadata(spark, tables_dir)
    return C.stream_dataset_urns(m.connections, m.destinations)


def source_table_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination table prefix of every current source."""
    src = load_sync_metadata(spark, tables_dir).sources
    return src.select("source_id", "name", table_prefix("name").alias("prefix"))


def workspace_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug of every workspace name."""
    ws = read_table(spark, tables_dir, "workspaces")
    return ws.select("workspace_id", "name", workspace_slug("name").alias("slug"))


def binding_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UI link of the connection of every valid binding that has a current connection."""
    m = load_sync_metadata(spark, tables_dir)
    valid = B.valid_bindings(read_table(spark, tables_dir, "task_bindings"))
    conns = m.connections.select(F.col("connection_id").alias("_cid"), F.col("workspace_id"))
    j = valid.join(conns, valid["connection_id"] == conns["_cid"], "inner")
    return j.select("binding_id", connection_url(F.col("server_url"), F.col("workspace_id"), F.col("connection_id")).alias("url"))


def details(spark: SparkSession, tables_dir: str, server_url: str = C.DEFAULT_UI_SERVER) -> DataFrame:
    """UI link, workspace slug, destination tables and error of every current connection."""
    m = load_sync_metadata(spark, tables_dir)
    return C.connection_details(m.connections, m.destinations, m.workspaces, server_url)


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream with its connection's settings, types and table name."""
    m = load_sync_metadata(spark, tables_dir)
    return C.connection_inventory(m.connections, m.sources, m.destinations)


def task_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid binding with its connection's link, slug, dataset URNs and error."""
    return bound_tasks(spark, tables_dir).select(
        "binding_id", "dag_id", "task_id", "connection_id", "environment", "job_url", "workspace_slug", "dataset_urns", "error"
    )


def binding_flow_urns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orchestrator and sync flow URNs of every valid binding."""
    b = C.with_entity_urns(bound_tasks(spark, tables_dir))
    return b.select("binding_id", "orchestrator_flow_urn", "sync_flow_urn")


def binding_job_urns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task and sync job URNs of every valid binding."""
    b = C.with_entity_urns(bound_tasks(spark, tables_dir))
    return b.select("binding_id", "task_job_urn", "sync_job_urn")


def sync_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sync flow entity per workspace slug and environment."""
    return C.flow_entities(bound_ok(spark, tables_dir))


def sync_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sync job entity per bound connection."""
    return C.job_entities(bound_ok(spark, tables_dir))


def sync_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records of the sync flows and jobs, flows first."""
    bound = bound_ok(spark, tables_dir)
    return CH.entity_change_records(C.flow_entities(bound), C.job_entities(bound))


def connection_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a connection's status, prefix, destination, namespace setting or streams between exports."""
    return C.connection_history(read_table(spark, tables_dir, "sync_exports"))


def binding_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid resubmission that points a task at a different connection than before.

    Valid bindings of one ``(dag_id, task_id)`` are ordered by
    ``(submitted_at, binding_id)``; the first counts as a change from none.
    """
    raw = read_table(spark, tables_dir, "task_bindings")
    valid = B.valid_bindings(raw).join(raw.select("binding_id", "submitted_at"), "binding_id")
    bound = with_previous(valid.withColumn("binding", F.struct("connection_id")), ["dag_id", "task_id"], ["submitted_at", "binding_id"], "binding")
    with_prev = bound.withColumn("previous_connection_id", F.col("previous.connection_id"))
    return with_prev.filter(F.col("previous").isNull() | ~F.col("previous_connection_id").eqNullSafe(F.col("connection_id"))).select(
        "dag_id", "task_id", "binding_id", "submitted_at", "previous_connection_id", "connection_id"
    )


def connection_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``consumes`` and ``produces`` edges of every bound connection."""
    return C.connection_edges(bound_ok(spark, tables_dir))


# ---------------------------------------------------------------------- job


@dataclass
class ConnectorRun:
    rejects: DataFrame
    edges: DataFrame
    changes: DataFrame
    report: DataFrame


def ingest_connection_lineage(spark: SparkSession, tables_dir: str, out_dir: str, change_log_dir: str | None = None,
                              run_id: str | None = None) -> ConnectorRun:
    """Register every valid binding's sync connection as a job with its edges.

    Rejected bindings are kept with their reason; flow and job entities carry
    the connection link; change records for flows, then jobs, are appended to
    ``change_log_dir`` (default ``<out_dir>/change_log``); the report counts
    flow, job and total records.  A retry should pass the ``run_id`` of the
    run it repeats.
    """
    bindings = read_table(spark, tables_dir, "task_bindings")
    checked = B.validate_bindings(bindings)
    checked.filter(~F.col("valid")).select("binding_id", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejected_bindings")
    m = load_sync_metadata(spark, tables_dir)
    bound = C.bind_tasks(checked.filter("valid").drop("valid", "reason"), m.connections, m.destinations, m.workspaces)
    bound.write.mode("overwrite").parquet(f"{out_dir}/bound_tasks")
    bound = spark.read.parquet(f"{out_dir}/bound_tasks").filter(F.col("error").isNull())
    flows, jobs = C.flow_entities(bound), C.job_entities(bound)
    flows.write.mode("overwrite").parquet(f"{out_dir}/flows")
    jobs.write.mode("overwrite").parquet(f"{out_dir}/jobs")
    C.connection_edges(bound).write.mode("overwrite").parquet(f"{out_dir}/edges")
    records = CH.entity_change_records(spark.read.parquet(f"{out_dir}/flows"), spark.read.parquet(f"{out_dir}/jobs"))
    log_dir = change_log_dir or f"{out_dir}/change_log"
    # Flows are appended before jobs, so a reader of the log never sees a job
    # whose flow is missing.
    run_id, now = run_id or uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    for kind in ("dataFlow", "dataJob"):
        CH.append_change_log(records.filter(F.col("entity_type") == kind), log_dir, "connections", run_id, now)
    report = CH.record_report(records)
    return ConnectorRun(
        rejects=spark.read.parquet(f"{out_dir}/rejected_bindings"),
        edges=spark.read.parquet(f"{out_dir}/edges"),
        changes=records,
        report=report,
    )


def connection_lineage_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the connector job into a fresh folder and return its edges."""
    run = ingest_connection_lineage(spark, tables_dir, new_work_dir(spark, "connection_lineage_ingest"))
    return run.edges



# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.

SYNC_BASE_SQL = """
WITH current AS (
  SELECT kind, object_id, export_id, exported_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, object_id ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM sync_exports WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  ) WHERE rn = 1
),
conns AS (
  SELECT object_id AS connection_id, body->>'$.name' AS name, body->>'$.status' AS status,
         body->>'$.sourceId' AS source_id, body->>'$.destinationId' AS destination_id,
         body->>'$.workspaceId' AS workspace_id, body->>'$.namespaceDefinition' AS namespace_definition,
         body->>'$.namespaceFormat' AS namespace_format, body->>'$.prefix' AS prefix,
         CASE WHEN json_type(body, '$.configurations.streams') = 'ARRAY'
              THEN json_extract(body, '$.configurations.streams') END AS streams
  FROM current WHERE kind = 'connection'
),
dests AS (
  SELECT object_id AS destination_id, body->>'$.destinationType' AS destination_type,
         body->>'$.configuration.project_id' AS project_id, body->>'$.configuration.dataset_id' AS dataset_id,
         body->>'$.configuration.dataset_location' AS dataset_location
  FROM current WHERE kind = 'destination'
),
srcs AS (
  SELECT object_id AS source_id, body->>'$.name' AS name, body->>'$.sourceType' AS source_type
  FROM current WHERE kind = 'source'
),
streams AS (
  SELECT c.*, i AS position,
         json_extract_string(c.streams, '$[' || (i - 1) || '].name') AS stream_name,
         json_extract_string(c.streams, '$[' || (i - 1) || '].syncMode') AS sync_mode,
         json_extract_string(c.streams, '$[' || (i - 1) || '].destinationObjectName') AS destination_object_name
  FROM conns c, range(1::BIGINT, (coalesce(json_array_length(c.streams), 0) + 1)::BIGINT) r(i)
),
fqns AS (
  SELECT s.*, d.destination_id IS NOT NULL AS has_dest, d.destination_type, d.dataset_location,
         d.project_id || '.' || d.dataset_id || '.' || coalesce(s.prefix, '')
           || coalesce(nullif(s.stream_name, ''), nullif(s.destination_object_name, '')) AS table_fqn,
         d.project_id || '.' || d.dataset_id || '.' || coalesce(s.prefix, '')
           || coalesce(nullif(s.destination_object_name, ''), nullif(s.stream_name, '')) AS inventory_table
  FROM streams s LEFT JOIN dests d ON s.destination_id = d.destination_id
),
ws AS (
  SELECT workspace_id, name,
         regexp_replace(regexp_replace(lower(replace(replace(strip_accents(name), 'Ø', 'O'), 'ø', 'o')),
                        '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug
  FROM workspaces
),
bind AS (
  SELECT binding_id, config,
    json_valid(config) AND json_type(config) = 'OBJECT'
    AND json_type(config, '$.airflow_dag') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(config, '$.airflow_task') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(config, '$.airbyte_connection_id') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(config, '$.airbyte_client_id') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(config, '$.airbyte_client_secret') IS NOT DISTINCT FROM 'VARCHAR'
    AND coalesce(json_type(config, '$.airbyte_server_url'), 'VARCHAR') = 'VARCHAR'
    AND coalesce(json_type(config, '$.environment'), 'VARCHAR') = 'VARCHAR'
    AND list_has_all(['airflow_dag', 'airflow_task', 'airbyte_connection_id', 'airbyte_client_id',
                      'airbyte_client_secret', 'airbyte_server_url', 'environment'], json_keys(config)) AS valid
  FROM task_bindings
),
valid_bindings AS (
  SELECT binding_id, config->>'$.airflow_dag' AS dag_id, config->>'$.airflow_task' AS task_id,
         config->>'$.airbyte_connection_id' AS connection_id,
         coalesce(config->>'$.airbyte_server_url', 'https://api.airbyte.com/v1') AS server_url,
         coalesce(config->>'$.environment', 'prod') AS environment
  FROM bind WHERE valid
),
resolution AS (
  SELECT c.connection_id, c.workspace_id, w.slug AS workspace_slug,
         CASE WHEN d.destination_id IS NULL THEN [] ELSE coalesce((
           SELECT list(f.table_fqn ORDER BY f.position) FROM fqns f
           WHERE f.connection_id = c.connection_id AND f.table_fqn IS NOT NULL), []) END AS tables,
         CASE WHEN d.destination_id IS NULL THEN 'missing destination'
              WHEN w.workspace_id IS NULL THEN 'missing workspace' END AS error
  FROM conns c LEFT JOIN dests d ON c.destination_id = d.destination_id
               LEFT JOIN ws w ON c.workspace_id = w.workspace_id
),
bound AS (
  SELECT b.*, r.connection_id IS NOT NULL AS has_conn, r.workspace_slug,
         CASE WHEN r.connection_id IS NOT NULL THEN
           regexp_extract(b.server_url, '^([A-Za-z][A-Za-z0-9+.\\-]*)://', 1) || '://'
           || regexp_extract(b.server_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^@/?#]*@)?([^/?#]*)', 1)
           || '/workspaces/' || r.workspace_id || '/connections/' || b.connection_id END AS job_url,
         CASE WHEN r.connection_id IS NOT NULL THEN
           list_transform(r.tables, lambda t: 'urn:li:dataset:(urn:li:dataPlatform:bigquery,' || t || ',PROD)') END AS dataset_urns,
         CASE WHEN r.connection_id IS NULL THEN 'missing connection' ELSE r.error END AS error,
         'urn:li:dataFlow:(airflow,' || b.dag_id || ',' || b.environment || ')' AS orchestrator_flow_urn,
         'urn:li:dataFlow:(airbyte,' || r.workspace_slug || ',' || b.environment || ')' AS sync_flow_urn
  FROM valid_bindings b LEFT JOIN resolution r ON b.connection_id = r.connection_id
),
bound_urns AS (
  SELECT *, 'urn:li:dataJob:(' || orchestrator_flow_urn || ',' || task_id || ')' AS task_job_urn,
         'urn:li:dataJob:(' || sync_flow_urn || ',' || connection_id || ')' AS sync_job_urn
  FROM bound
)
"""

CURRENT_SYNC_RECORDS_SQL = SYNC_BASE_SQL + "SELECT * FROM current"
VALIDATED_BINDINGS_SQL = SYNC_BASE_SQL + """
SELECT b.binding_id, b.valid, v.dag_id, v.task_id, v.connection_id, v.server_url, v.environment
FROM bind b LEFT JOIN valid_bindings v USING (binding_id)
"""
CONNECTION_STREAMS_SQL = SYNC_BASE_SQL + """
SELECT connection_id, position, stream_name, destination_object_name,
       coalesce(prefix, '') || coalesce(nullif(stream_name, ''), nullif(destination_object_name, '')) AS table_name
FROM streams
"""
STREAM_DESTINATION_TABLES_SQL = SYNC_BASE_SQL + "SELECT connection_id, position, table_fqn FROM fqns"
STREAM_DATASET_URNS_SQL = SYNC_BASE_SQL + """
SELECT connection_id, position, 'urn:li:dataset:(urn:li:dataPlatform:bigquery,' || table_fqn || ',PROD)' AS urn
FROM fqns WHERE table_fqn IS NOT NULL
"""
SOURCE_TABLE_PREFIXES_SQL = SYNC_BASE_SQL + "SELECT source_id, name, string_split(name, '-')[-1] || '_' AS prefix FROM srcs"
WORKSPACE_SLUGS_SQL = SYNC_BASE_SQL + "SELECT workspace_id, name, slug FROM ws"
BINDING_URLS_SQL = SYNC_BASE_SQL + "SELECT binding_id, job_url AS url FROM bound WHERE has_conn"
DETAILS_SQL = SYNC_BASE_SQL + """
SELECT connection_id, workspace_id,
       'http://localhost:8000/workspaces/' || workspace_id || '/connections/' || connection_id AS url,
       workspace_slug, tables, error
FROM resolution
"""
INVENTORY_SQL = SYNC_BASE_SQL + """
SELECT f.connection_id, f.position, f.name AS connection_name, f.status, f.namespace_definition, f.namespace_format,
       f.sync_mode, s.source_type, f.destination_type, f.dataset_location, f.inventory_table AS table_name
FROM fqns f LEFT JOIN srcs s ON f.source_id = s.source_id
"""
TASK_CONNECTIONS_SQL = SYNC_BASE_SQL + """
SELECT binding_id, dag_id, task_id, connection_id, environment, job_url, workspace_slug, dataset_urns, error FROM bound
"""
BINDING_FLOW_URNS_SQL = SYNC_BASE_SQL + "SELECT binding_id, orchestrator_flow_urn, sync_flow_urn FROM bound"
BINDING_JOB_URNS_SQL = SYNC_BASE_SQL + "SELECT binding_id, task_job_urn, sync_job_urn FROM bound_urns"
SYNC_FLOWS_SQL = SYNC_BASE_SQL + """
SELECT DISTINCT sync_flow_urn AS flow_urn, 'airbyte' AS orchestrator, workspace_slug AS flow_id, environment AS env
FROM bound WHERE error IS NULL
"""
SYNC_JOBS_SQL = SYNC_BASE_SQL + """
, ok AS (SELECT * FROM bound_urns WHERE error IS NULL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sync_job_urn ORDER BY task_id, binding_id) AS rn FROM ok) WHERE rn = 1
),
ups AS (SELECT sync_job_urn, list_sort(list(DISTINCT task_job_urn)) AS upstream_urns FROM ok GROUP BY sync_job_urn)
SELECT f.sync_job_urn AS job_urn, f.sync_flow_urn AS flow_urn, f.connection_id, f.task_id AS name, f.job_url AS url,
       u.upstream_urns, list_filter(f.dataset_urns, lambda x, i: list_position(f.dataset_urns, x) = i) AS outlet_urns
FROM firsts f JOIN ups u USING (sync_job_urn)
"""
CONNECTION_LINEAGE_SQL = SYNC_BASE_SQL + """
, ok AS (SELECT * FROM bound_urns WHERE error IS NULL)
SELECT DISTINCT task_job_urn AS src_urn, sync_job_urn AS dst_urn, 'consumes' AS edge_type FROM ok
UNION
SELECT DISTINCT sync_job_urn, unnest(dataset_urns), 'produces' FROM ok
"""

CONNECTION_CHANGES_SQL = """
WITH v AS (
  SELECT object_id, export_id, exported_at, body FROM sync_exports
  WHERE kind = 'connection' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
f AS (
  SELECT v.*, t.field,
         CASE WHEN json_type(body, t.path) IS NULL OR json_type(body, t.path) = 'NULL' THEN NULL
              ELSE json_extract(body, t.path)::VARCHAR END AS value
  FROM v, (VALUES ('status', '$.status'), ('prefix', '$.prefix'), ('destinationId', '$.destinationId'),
                  ('namespaceDefinition', '$.namespaceDefinition'), ('streams', '$.configurations.streams')) AS t(field, path)
),
l AS (
  SELECT *, lag(export_id) OVER w AS previous_export_id, lag(exported_at) OVER w AS previous_exported_at,
         lag(value) OVER w AS previous_value, row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY object_id, field ORDER BY exported_at, export_id)
)
SELECT object_id AS connection_id, export_id, exported_at, previous_export_id, previous_exported_at, field,
       previous_value, value
FROM l WHERE rn > 1 AND previous_value IS DISTINCT FROM value
"""

BINDING_CHANGES_SQL = SYNC_BASE_SQL + """
, v AS (
  SELECT b.*, t.submitted_at,
         lag(b.connection_id) OVER w AS previous_connection_id, row_number() OVER w AS n
  FROM valid_bindings b JOIN task_bindings t USING (binding_id)
  WINDOW w AS (PARTITION BY b.dag_id, b.task_id ORDER BY t.submitted_at, b.binding_id)
)
SELECT dag_id, task_id, binding_id, submitted_at, previous_connection_id, connection_id
FROM v WHERE n = 1 OR previous_connection_id IS DISTINCT FROM connection_id
"""
