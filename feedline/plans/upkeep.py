"""Upkeep of the metadata catalog: undo an emitter's changes, follow what the tools report, check declared lineage.

The jobs that change the catalog append records to ``<out_dir>/change_log``, which continues the log of the tables folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import changes as CH
from feedline.operators import connections as C
from feedline.plans.catalog import SIBLINGS_SQL, siblings
from feedline.plans.changes import DECLARED_CONNECTIONS_SQL, DECLARED_SPEC_EMIT_SQL, declared_jobs
from feedline.plans.entities import ENTITY_INDEX_SQL, index_documents
from feedline.plans.sync import SYNC_BASE_SQL, bound_ok
from feedline.session import new_work_dir
from feedline.sources.tables import read_table

ROLLED_BACK_EMITTER = "model-artifacts"
ROLLED_BACK_SINCE = "2026-03-01 00:00:00"
WAREHOUSE_URN = ("urn:li:dataset:(urn:li:dataPlatform:bigquery,", ",PROD)")


def _whole_log(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_log").unionByName(CH.read_change_log(spark, f"{out_dir}/change_log"))


def restoring_records(log: DataFrame, emitter: str, since: str | dt.datetime) -> DataFrame:
    """The record that gives each aspect the value it would have without what ``emitter`` wrote since a time (UTC).

    Aspects whose newest record stays are left out.  An aspect that nothing else wrote is deleted.
    """
    record = F.struct("emitted_at", "log_offset", "log_partition", "change_type", "entity_type", "payload")
    undone = (F.col("emitter") == emitter) & (F.col("emitted_at") >= CH.utc_instant(since))
    newest = log.groupBy("entity_urn", "aspect").agg(
        F.max(record).alias("newest"), F.max(F.when(undone, record)).alias("undone"), F.max(F.when(~undone, record)).alias("left"))
    changed = newest.where(F.col("undone").eqNullSafe(F.col("newest")))
    return changed.select(
        "entity_urn", "aspect", F.when(F.col("left").isNull(), F.col("newest.entity_type")).otherwise(F.col("left.entity_type")).alias("entity_type"),
        F.coalesce("left.change_type", F.lit("DELETE")).alias("change_type"), "left.payload",
        F.col("left.log_partition").alias("restored_partition"), F.col("left.log_offset").alias("restored_offset"))


def roll_back(spark: SparkSession, tables_dir: str, out_dir: str, emitter: str = ROLLED_BACK_EMITTER,
              since: str | dt.datetime = ROLLED_BACK_SINCE, run_id: str | None = None) -> DataFrame:
    """Append restoring records to the change log, deleting nothing from it, and return them.  A second run finds nothing to restore."""
    run_id = run_id or uuid.uuid4().hex
    log = _whole_log(spark, tables_dir, out_dir)
    restoring_records(log, emitter, since).write.parquet(f"{out_dir}/restored/{run_id}")
    restored = spark.read.parquet(f"{out_dir}/restored/{run_id}")
    CH.append_newest(restored, log, f"{out_dir}/change_log", "rollback", run_id)
    return restored


def metadata_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`roll_back` into a fresh folder."""
    return roll_back(spark, tables_dir, new_work_dir(spark, "metadata_rollback"))


def catalog_differences(reported: DataFrame, log: DataFrame) -> DataFrame:
    """Warehouse datasets to register, revive or remove so that the catalog holds those that ``reported`` names."""
    start, end = WAREHOUSE_URN
    datasets = log.where(F.col("entity_urn").startswith(start) & F.col("entity_urn").endswith(end))
    known = index_documents(CH.current_aspects(datasets)).select(F.col("entity_urn").alias("urn"), "removed")
    both = reported.select("urn", "origins").join(known, "urn", "full")
    action = F.when(F.col("removed").isNull(), "register").when(F.col("origins").isNull() & ~F.col("removed"), "remove").when(
        F.col("origins").isNotNull() & F.col("removed"), "revive")
    return both.select("urn", action.alias("action"), F.coalesce("origins", F.array().cast("array<string>")).alias("origins")).where("action is not null")


def reconcile_catalog(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Append a status record for every dataset whose entry differs from what the tools report, and return the differences."""
    run_id = run_id or uuid.uuid4().hex
    log = _whole_log(spark, tables_dir, out_dir)
    catalog_differences(siblings(spark, tables_dir), log).write.parquet(f"{out_dir}/differences/{run_id}")
    differences = spark.read.parquet(f"{out_dir}/differences/{run_id}")
    status = differences.select(
        F.col("urn").alias("entity_urn"), F.lit("dataset").alias("entity_type"), F.lit("status").alias("aspect"),
        F.to_json(F.struct((F.col("action") == "remove").alias("removed"))).alias("payload"))
    CH.append_newest(status, log, f"{out_dir}/change_log", "reconcile", run_id)
    return differences


def catalog_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`reconcile_catalog` into a fresh folder."""
    return reconcile_catalog(spark, tables_dir, new_work_dir(spark, "catalog_reconcile"))


def declared_lineage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared sync job beside what task bindings show of its connection.

    Lists hold other jobs of the same connection and tables it writes undeclared; they are as long as the connection has
    environments and streams.
    """
    declared = declared_jobs(read_table(spark, tables_dir, "pipeline_specs"))
    bound = C.with_entity_urns(bound_ok(spark, tables_dir))
    actual = bound.groupBy("connection_id").agg(F.collect_set("sync_job_urn").alias("jobs"), F.max("dataset_urns").alias("outlets"))
    upstreams = bound.select("connection_id", F.col("task_job_urn").alias("upstream_urn")).distinct().withColumn("upstream_confirmed", F.lit(True))
    joined = declared.join(actual, "connection_id", "left").join(upstreams, ["connection_id", "upstream_urn"], "left")
    empty = F.array().cast("array<string>")

    def others(found: str, own: str):
        return F.array_sort(F.array_except(F.array_compact(F.coalesce(found, empty)), F.array(own)))

    return joined.select(
        "spec_id", "position", "job_urn", others("jobs", "job_urn").alias("other_jobs"),
        F.coalesce("upstream_confirmed", F.lit(False)).alias("upstream_confirmed"),
        F.coalesce(F.array_contains("outlets", F.col("outlet_urn")), F.lit(False)).alias("outlet_confirmed"),
        others("outlets", "outlet_urn").alias("undeclared_outlets"))


# ------------------------------------------------------------ as SQL (DuckDB)

METADATA_ROLLBACK_SQL = f"""
WITH l AS (
  SELECT DISTINCT *, emitter = '{ROLLED_BACK_EMITTER}' AND emitted_at >= TIMESTAMPTZ '{ROLLED_BACK_SINCE}+00' AS undone FROM change_log
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_urn, aspect ORDER BY emitted_at DESC, log_offset DESC, log_partition DESC) AS n,
    row_number() OVER (PARTITION BY entity_urn, aspect, undone ORDER BY emitted_at DESC, log_offset DESC, log_partition DESC) AS m
  FROM l
)
SELECT a.entity_urn, a.aspect, CASE WHEN b.n IS NULL THEN a.entity_type ELSE b.entity_type END AS entity_type,
  coalesce(b.change_type, 'DELETE') AS change_type, b.payload, b.log_partition AS restored_partition, b.log_offset AS restored_offset
FROM r a LEFT JOIN r b ON a.entity_urn = b.entity_urn AND a.aspect = b.aspect AND NOT b.undone AND b.m = 1
WHERE a.n = 1 AND a.undone
"""

CATALOG_RECONCILE_SQL = f"""
SELECT coalesce(s.urn, k.entity_urn) AS urn, coalesce(s.origins, []) AS origins,
  CASE WHEN k.entity_urn IS NULL THEN 'register' WHEN k.removed THEN 'revive' ELSE 'remove' END AS action
FROM ({SIBLINGS_SQL}) s FULL JOIN (
  SELECT * FROM ({ENTITY_INDEX_SQL}) WHERE starts_with(entity_urn, '{WAREHOUSE_URN[0]}') AND suffix(entity_urn, '{WAREHOUSE_URN[1]}')
) k ON s.urn = k.entity_urn
WHERE k.entity_urn IS NULL OR k.removed = (s.urn IS NOT NULL)
"""

DECLARED_LINEAGE_SQL = f"""
WITH d AS (SELECT a.*, c.connection_id FROM ({DECLARED_SPEC_EMIT_SQL}) a JOIN ({DECLARED_CONNECTIONS_SQL}) c USING (spec_id, position)),
b AS ({SYNC_BASE_SQL} SELECT connection_id, sync_job_urn, task_job_urn, dataset_urns FROM bound_urns WHERE error IS NULL),
o AS (SELECT DISTINCT connection_id, unnest(dataset_urns) AS urn FROM b)
SELECT spec_id, position, job_urn,
  coalesce(list_sort(list_distinct(list(b.sync_job_urn) FILTER (b.sync_job_urn <> job_urn))), []) AS other_jobs,
  coalesce(bool_or(b.task_job_urn = upstream_urn), false) AS upstream_confirmed,
  coalesce(outlet_urn IN (SELECT urn FROM o WHERE o.connection_id = d.connection_id), false) AS outlet_confirmed,
  coalesce((SELECT list_sort(list(urn)) FROM o WHERE o.connection_id = d.connection_id AND urn IS DISTINCT FROM outlet_urn), []) AS undeclared_outlets
FROM d LEFT JOIN b USING (connection_id)
GROUP BY spec_id, position, job_urn, upstream_urn, outlet_urn, d.connection_id
"""
