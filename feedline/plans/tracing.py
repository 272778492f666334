"""Tracing through time: how items travel between feeds, and which settings each sync run used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.naming import raw_table
from feedline.functions.text import is_json_object
from feedline.operators.history import with_latest
from feedline.operators.ordering import with_sequence
from feedline.sources.tables import read_table
from feedline.streaming.task_runs import TASK_RUNS_SQL, task_run_instances, task_run_partials


def item_moves(items: DataFrame) -> DataFrame:
    """Each item's moves between raw tables: from every table that had it first to every table that had it later."""
    seen = items.where("guid is not null").groupBy("guid", raw_table("feed_name").alias("table")).agg(
        F.min(F.unix_micros("extracted_at")).alias("at"))
    # A guid has no more sightings than there are raw tables.
    tables = seen.groupBy("guid").agg(F.collect_list(F.struct("at", "table")).alias("tables")).where(F.size("tables") > 1)
    pairs = tables.select("guid", "tables", F.explode("tables").alias("a")).select("guid", "a", F.explode("tables").alias("b"))
    return pairs.where("a.at < b.at").select(
        F.col("a.table").alias("from_table"), F.col("b.table").alias("to_table"), "guid", (F.col("b.at") - F.col("a.at")).alias("micros"))


def feed_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many items went from one raw table to another, and the median time between their first sightings.

    The median is exact: moves are numbered in one sorted sequence, where the middle ones of each pair have known numbers.
    """
    moves = with_sequence(item_moves(read_table(spark, tables_dir, "feed_items")), ["from_table", "to_table", "micros", "guid"])
    pair = ["from_table", "to_table"]
    sizes = moves.groupBy(*pair).agg(F.count(F.lit(1)).alias("items"), F.min("seq").alias("first"))
    middle = F.col("seq").between(F.col("first") + F.expr("(items - 1) div 2"), F.col("first") + F.expr("items div 2"))
    return moves.join(sizes, pair).where(middle).groupBy(*pair, "items").agg((F.avg("micros") / 1e6).alias("median_seconds"))


def sync_run_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every started task run that triggers a sync, with the connection's export in force at its start.

    Exports and runs of a connection stand in one order of time, exports first where times are equal.
    """
    tasks = read_table(spark, tables_dir, "dag_tasks").where("connection_id is not null").select("dag_id", "task_id", "connection_id").distinct()
    runs = task_run_instances(task_run_partials(read_table(spark, tables_dir, "dag_run_events")))
    columns = ["dag_id", "run_id", "task_id", "started_at", "result", "attempts"]
    runs = runs.where("started_at is not null").join(tasks, ["dag_id", "task_id"]).select(
        "connection_id", F.col("started_at").alias("at"), F.struct(*columns).alias("run"))
    exports = read_table(spark, tables_dir, "sync_exports").where((F.col("kind") == "connection") & is_json_object("body")).select(
        F.col("object_id").alias("connection_id"), F.col("exported_at").alias("at"), F.struct("export_id", "exported_at").alias("export"))
    # Exports of connections that no run used would only be sorted in vain.
    exports = exports.join(tasks.select("connection_id").distinct(), "connection_id", "left_semi")
    events = exports.unionByName(runs, allowMissingColumns=True).withColumns(
        {"is_run": F.col("run").isNotNull(), "export_id": F.col("export.export_id")})
    return with_latest(events, ["connection_id"], ["at", "is_run", "export_id"], "export").where("is_run").select(
        *[f"run.{c}" for c in columns[:3]], "connection_id", *[f"run.{c}" for c in columns[3:]], "latest.export_id", "latest.exported_at")


# ------------------------------------------------------------ as SQL (DuckDB)

FEED_FLOW_SQL = """
WITH s AS (
  SELECT guid, string_split(feed_name, '-')[-1] || '_items' AS t, min(epoch_us(extracted_at)) AS at
  FROM feed_items WHERE guid IS NOT NULL GROUP BY ALL
)
SELECT a.t AS from_table, b.t AS to_table, count(*) AS items, median(b.at - a.at) / 1e6 AS median_seconds
FROM s a JOIN s b ON a.guid = b.guid AND a.at < b.at GROUP BY ALL
"""

SYNC_RUN_VERSIONS_SQL = f"""
WITH r AS (
  SELECT t.*, d.connection_id FROM ({TASK_RUNS_SQL}) t
  JOIN (SELECT DISTINCT dag_id, task_id, connection_id FROM dag_tasks WHERE connection_id IS NOT NULL) d USING (dag_id, task_id)
  WHERE started_at IS NOT NULL
),
e AS (
  SELECT DISTINCT object_id, export_id, exported_at FROM sync_exports
  WHERE kind = 'connection' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
v AS (
  SELECT r.dag_id, r.run_id, r.task_id, max({{'at': e.exported_at, 'id': e.export_id}}) AS export
  FROM r JOIN e ON e.object_id = r.connection_id AND e.exported_at <= r.started_at GROUP BY ALL
)
SELECT r.dag_id, r.run_id, r.task_id, r.connection_id, r.started_at, r.result, r.attempts, v.export.id AS export_id, v.export.at AS exported_at
FROM r LEFT JOIN v USING (dag_id, run_id, task_id)
"""
