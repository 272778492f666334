"""Change-log queries and jobs: current state, reports, diffs, URN parts,
publishing and declared pipeline documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.naming import connection_url
from feedline.functions.urns import flow_urn, job_urn, parse_urn
from feedline.operators import changes as CH
from feedline.session import new_work_dir
from feedline.sources import sinks as SK
from feedline.sources import specs as SP
from feedline.sources.tables import read_table

DIFF_FROM = "2026-02-15 00:00:00"
DIFF_TO = "2026-04-06 00:00:00"


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "change_log")


def current_aspects(spark, tables_dir):
    """Current value of every entity aspect over the whole change log."""
    return CH.current_aspects(_log(spark, tables_dir))


def emit_report(spark, tables_dir):
    """Change records per entity type and in total."""
    return CH.emit_report(_log(spark, tables_dir))


def lineage_changes(spark, tables_dir, t1: str = DIFF_FROM, t2: str = DIFF_TO):
    """Lineage edges added and removed between two points of the change log's history (UTC)."""
    return CH.lineage_diff(_log(spark, tables_dir), t1, t2)


def declared_connections(spark, tables_dir):
    """One row per connection declared in an accepted pipeline document."""
    return SP.spec_connections(read_table(spark, tables_dir, "pipeline_specs"))


def urn_parts(spark, tables_dir):
    """Every URN seen in the change log and in declared pipelines, split into parts."""
    log = _log(spark, tables_dir).select(F.col("entity_urn").alias("urn"))
    specs = declared_connections(spark, tables_dir)
    declared = specs.select(F.col("upstream_datajob").alias("urn")).unionByName(specs.select(F.col("downstream_dataset").alias("urn")))
    urns = log.unionByName(declared).filter(F.col("urn").isNotNull()).distinct()
    return urns.select("urn", parse_urn("urn").alias("p")).select("urn", "p.*")


def declared_jobs(specs: DataFrame) -> DataFrame:
    """One sync job per declared connection; the flow id is the workspace name as given."""
    c = SP.spec_connections(specs)
    up, out = parse_urn("upstream_datajob"), parse_urn("downstream_dataset")
    return c.select(
        "spec_id", "position",
        flow_urn("airbyte", F.col("workspace_name"), F.col("environment")).alias("flow_urn"),
        job_urn(flow_urn("airbyte", F.col("workspace_name"), F.col("environment")), F.col("connection_id")).alias("job_urn"),
        F.col("connection_name").alias("name"),
        connection_url(F.col("base_url"), F.col("workspace_id"), F.col("connection_id"), origin=False).alias("url"),
        F.when(up["entity_type"] == "dataJob", F.col("upstream_datajob")).alias("upstream_urn"),
        F.when(out["entity_type"] == "dataset", F.col("downstream_dataset")).alias("outlet_urn"),
        F.col("workspace_name").alias("flow_id"), "connection_id",
    ).withColumn("valid", F.col("upstream_urn").isNotNull() & F.col("outlet_urn").isNotNull())


def declared_job_records(jobs: DataFrame) -> DataFrame:
    """Change records of declared flows (one per flow) and jobs (info and inputs/outputs).

    Of a job declared more than once, the declaration submitted last counts.
    """
    flows = jobs.select("flow_urn", "flow_id").distinct()
    newest = F.struct("submitted_at", "spec_id", "position")
    j = jobs.groupBy("job_urn").agg(F.max_by(F.struct("name", "url", "upstream_urn", "outlet_urn"), newest).alias("f"))
    j = j.select(
        "job_urn", "f.name", "f.url",
        F.filter(F.array("f.upstream_urn"), lambda x: x.isNotNull()).alias("upstream_urns"),
        F.filter(F.array("f.outlet_urn"), lambda x: x.isNotNull()).alias("outlet_urns"),
    )
    return CH.entity_change_records(flows, j)


def emit_declared_specs(spark: SparkSession, tables_dir: str, out_dir: str, send=None, batch_size: int = 100) -> DataFrame:
    """Register declared sync jobs and send their change records (flows, then jobs) in batches.

    ``send`` takes a list of records; without it, every run writes its batches to a folder under ``<out_dir>/sent``.
    Rejected documents are written with their reason; the send report holds
    flow, job and total record counts.
    """
    specs = read_table(spark, tables_dir, "pipeline_specs")
    SP.rejected_specs(specs).write.mode("overwrite").parquet(f"{out_dir}/rejected_specs")
    jobs = declared_jobs(specs)
    jobs.write.mode("overwrite").parquet(f"{out_dir}/jobs")
    jobs = spark.read.parquet(f"{out_dir}/jobs")
    submitted = specs.groupBy("spec_id").agg(F.max("submitted_at").alias("submitted_at"))
    records = declared_job_records(jobs.filter("valid").join(submitted, "spec_id"))
    if send:
        counts = SK.emit_changes(records, send, batch_size)
    else:
        counts = SK.write_batches(records, f"{out_dir}/sent/load={uuid.uuid4().hex}", batch_size)
    spark.createDataFrame([(k, v) for k, v in counts.items()], "entity_type string, records bigint").write.mode("overwrite").parquet(f"{out_dir}/report")
    return jobs.drop("flow_id", "connection_id")


def declared_spec_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the declared-pipeline job into a fresh folder and return the declared jobs."""
    return emit_declared_specs(spark, tables_dir, new_work_dir(spark, "declared_spec_emit"))


def publish_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every distinct change-log record as a keyed message and read them back."""
    out = new_work_dir(spark, "change_log_sink")
    SK.write_change_log(CH.distinct_records(_log(spark, tables_dir)), f"{out}/messages")
    return spark.read.schema("key string, value string").json(f"{out}/messages")


def send_change_batches(spark: SparkSession, tables_dir: str, batch_size: int = 100) -> DataFrame:
    """Write every distinct change-log record in batches and read back what was written."""
    out = new_work_dir(spark, "change_batch_sink")
    SK.write_batches(CH.distinct_records(_log(spark, tables_dir)), f"{out}/sent", batch_size)
    return spark.read.schema(
        "entity_urn string, entity_type string, aspect string, change_type string, log_partition int, log_offset bigint, _phase int, "
        "_partition int, _batch bigint, _position bigint"
    ).json(f"{out}/sent")


# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.

CURRENT_ASPECTS_SQL = """
SELECT entity_urn, aspect, entity_type, payload, emitted_at, log_partition, log_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_urn, aspect
                               ORDER BY emitted_at DESC, log_offset DESC, log_partition DESC) AS rn
  FROM change_log)
WHERE rn = 1 AND change_type = 'UPSERT'
"""

EMIT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT log_partition, log_offset, entity_type FROM change_log)
SELECT entity_type, count(*) AS records FROM d GROUP BY entity_type
UNION ALL SELECT NULL, count(*) FROM d
"""

_STATE_AT = """
  SELECT entity_urn, aspect, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_urn, aspect
                                 ORDER BY emitted_at DESC, log_offset DESC, log_partition DESC) AS rn
    FROM change_log WHERE emitted_at <= TIMESTAMPTZ '{t}+00')
  WHERE rn = 1 AND change_type = 'UPSERT' AND json_valid(payload)
"""

_EDGES_AT = """
  SELECT DISTINCT unnest(json_extract_string(payload, '$.upstreams[*].dataset')) AS src_urn, entity_urn AS dst_urn
  FROM ({state}) WHERE aspect = 'upstreamLineage'
  UNION
  SELECT DISTINCT entity_urn, unnest(json_extract_string(payload, '$.outputDatasets[*]')) FROM ({state})
  WHERE aspect = 'dataJobInputOutput'
"""


def _diff_sql(t1: str, t2: str) -> str:
    e1 = _EDGES_AT.format(state=_STATE_AT.format(t=t1))
    e2 = _EDGES_AT.format(state=_STATE_AT.format(t=t2))
    return f"""
WITH e1 AS (SELECT * FROM ({e1}) WHERE src_urn IS NOT NULL AND dst_urn IS NOT NULL),
     e2 AS (SELECT * FROM ({e2}) WHERE src_urn IS NOT NULL AND dst_urn IS NOT NULL)
SELECT *, 'added' AS change FROM (SELECT * FROM e2 EXCEPT SELECT * FROM e1)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM e1 EXCEPT SELECT * FROM e2)
"""


LINEAGE_CHANGES_SQL = _diff_sql(DIFF_FROM, DIFF_TO)

_SPEC_CHECKED = """
WITH docs AS (
  SELECT spec_id, doc, json_valid(doc) AND json_type(doc) = 'OBJECT' AS obj FROM pipeline_specs
),
checked AS (
  SELECT *, obj
    AND json_type(doc, '$.workspace.id') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(doc, '$.workspace.name') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(doc, '$.workspace.base_url') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(doc, '$.environment') IS NOT DISTINCT FROM 'VARCHAR'
    AND json_type(doc, '$.datahub.server') IS NOT DISTINCT FROM 'VARCHAR'
    AND (json_type(doc, '$.connections') IS NULL OR (json_type(doc, '$.connections') = 'ARRAY'
         AND NOT EXISTS (
           SELECT 1 FROM range(0::BIGINT, json_array_length(doc, '$.connections')::BIGINT) r(i)
           WHERE json_type(doc, '$.connections[' || i || ']') IS DISTINCT FROM 'OBJECT'
              OR json_type(doc, '$.connections[' || i || '].id') IS DISTINCT FROM 'VARCHAR'
              OR json_type(doc, '$.connections[' || i || '].name') IS DISTINCT FROM 'VARCHAR'
              OR json_type(doc, '$.connections[' || i || '].upstream_datajob') IS DISTINCT FROM 'VARCHAR'
              OR json_type(doc, '$.connections[' || i || '].downstream_dataset') IS DISTINCT FROM 'VARCHAR'))) AS ok
  FROM docs
),
conns AS (
  SELECT spec_id, i + 1 AS position, doc->>'$.workspace.id' AS workspace_id, doc->>'$.workspace.name' AS workspace_name,
         doc->>'$.workspace.base_url' AS base_url, doc->>'$.environment' AS environment,
         doc->>'$.datahub.server' AS datahub_server,
         json_extract_string(doc, '$.connections[' || i || '].id') AS connection_id,
         json_extract_string(doc, '$.connections[' || i || '].name') AS connection_name,
         json_extract_string(doc, '$.connections[' || i || '].upstream_datajob') AS upstream_datajob,
         json_extract_string(doc, '$.connections[' || i || '].downstream_dataset') AS downstream_dataset
  FROM checked, range(0::BIGINT, coalesce(json_array_length(doc, '$.connections'), 0)::BIGINT) r(i)
  WHERE ok
)
"""
DECLARED_CONNECTIONS_SQL = _SPEC_CHECKED + "SELECT * FROM conns"

_PART = "([^,()]+)"
FLOW_RE = rf"^urn:li:dataFlow:\({_PART},{_PART},{_PART}\)$"
JOB_RE = rf"^urn:li:dataJob:\(urn:li:dataFlow:\({_PART},{_PART},{_PART}\),{_PART}\)$"
DATASET_RE = rf"^urn:li:dataset:\(urn:li:dataPlatform:{_PART},{_PART},{_PART}\)$"

URN_PARTS_SQL = _SPEC_CHECKED + f"""
, urns AS (
  SELECT entity_urn AS urn FROM change_log
  UNION SELECT upstream_datajob FROM conns UNION SELECT downstream_dataset FROM conns
)
SELECT urn,
  CASE WHEN regexp_full_match(urn, '{FLOW_RE}') THEN 'dataFlow' WHEN regexp_full_match(urn, '{JOB_RE}') THEN 'dataJob'
       WHEN regexp_full_match(urn, '{DATASET_RE}') THEN 'dataset' END AS entity_type,
  CASE WHEN regexp_full_match(urn, '{FLOW_RE}') THEN regexp_extract(urn, '{FLOW_RE}', 1)
       WHEN regexp_full_match(urn, '{JOB_RE}') THEN regexp_extract(urn, '{JOB_RE}', 1) END AS orchestrator,
  CASE WHEN regexp_full_match(urn, '{FLOW_RE}') THEN regexp_extract(urn, '{FLOW_RE}', 2)
       WHEN regexp_full_match(urn, '{JOB_RE}') THEN regexp_extract(urn, '{JOB_RE}', 2) END AS flow_id,
  CASE WHEN regexp_full_match(urn, '{JOB_RE}') THEN regexp_extract(urn, '{JOB_RE}', 4) END AS job_id,
  CASE WHEN regexp_full_match(urn, '{DATASET_RE}') THEN regexp_extract(urn, '{DATASET_RE}', 1) END AS platform,
  CASE WHEN regexp_full_match(urn, '{DATASET_RE}') THEN regexp_extract(urn, '{DATASET_RE}', 2) END AS name,
  CASE WHEN regexp_full_match(urn, '{FLOW_RE}') THEN regexp_extract(urn, '{FLOW_RE}', 3)
       WHEN regexp_full_match(urn, '{JOB_RE}') THEN regexp_extract(urn, '{JOB_RE}', 3)
       WHEN regexp_full_match(urn, '{DATASET_RE}') THEN regexp_extract(urn, '{DATASET_RE}', 3) END AS env
FROM urns WHERE urn IS NOT NULL
"""

DECLARED_SPEC_EMIT_SQL = _SPEC_CHECKED + f"""
SELECT spec_id, position,
  'urn:li:dataFlow:(airbyte,' || workspace_name || ',' || environment || ')' AS flow_urn,
  'urn:li:dataJob:(urn:li:dataFlow:(airbyte,' || workspace_name || ',' || environment || '),' || connection_id || ')' AS job_urn,
  connection_name AS name,
  base_url || '/workspaces/' || workspace_id || '/connections/' || connection_id AS url,
  CASE WHEN regexp_full_match(upstream_datajob, '{JOB_RE}') THEN upstream_datajob END AS upstream_urn,
  CASE WHEN regexp_full_match(downstream_dataset, '{DATASET_RE}') THEN downstream_dataset END AS outlet_urn,
  regexp_full_match(upstream_datajob, '{JOB_RE}') AND regexp_full_match(downstream_dataset, '{DATASET_RE}') AS valid
FROM conns
"""
