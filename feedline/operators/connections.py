"""Sync connections resolved against destinations, workspaces and task bindings.

Lookups the connector made one HTTP call at a time are equi-joins here, one
job for every connection.  Dimension sides (destinations, sources,
workspaces) are joined by key and left to adaptive execution, which
broadcasts a side only after measuring it below the broadcast threshold.
Stream lists stay arrays and are mapped with higher-order functions, so no
explode-and-regroup shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.naming import connection_url, stream_table_name, table_fqn, workspace_slug
from feedline.functions.urns import dataset_urn, flow_urn, job_urn
from feedline.operators.history import with_previous

SYNC_ORCHESTRATOR = "airbyte"
TASK_ORCHESTRATOR = "airflow"
DEFAULT_UI_SERVER = "http://localhost:8000/api/public/v1/"


def stream_tables(conns: DataFrame) -> DataFrame:
    """One row per stream of every connection, position from 1, repeats kept."""
    return conns.select("connection_id", "prefix", F.posexplode("streams").alias("pos", "s")).select(
        "connection_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("s.name").alias("stream_name"),
        F.col("s.destinationObjectName").alias("destination_object_name"),
        stream_table_name("prefix", F.col("s.name"), F.col("s.destinationObjectName")).alias("table_name"),
    )


def with_destination(conns: DataFrame, dests: DataFrame) -> DataFrame:
    """Connections with their current destination's project and dataset (left join)."""
    d = dests.select(
        F.col("destination_id").alias("_dest_id"), "project_id", "dataset_id",
        F.col("destination_type"), F.col("dataset_location"), F.lit(True).alias("_has_dest"),
    )
    return conns.join(d, conns["destination_id"] == d["_dest_id"], "left").drop("_dest_id")


def _fqns(prefer: str = "name"):
    return F.transform(
        F.coalesce(F.col("streams"), F.array().cast("array<struct<name:string,syncMode:string,destinationObjectName:string,namespace:string>>")),
        lambda s: table_fqn(F.col("project_id"), F.col("dataset_id"), F.col("prefix"), s["name"], s["destinationObjectName"], prefer),
    )


def stream_fqns(conns: DataFrame, dests: DataFrame) -> DataFrame:
    """Fully qualified destination table of every stream (null when unresolvable)."""
    joined = with_destination(conns, dests).select("connection_id", F.posexplode(_fqns()).alias("pos", "table_fqn"))
    return joined.select("connection_id", (F.col("pos") + 1).cast("int").alias("position"), "table_fqn")


def stream_dataset_urns(conns: DataFrame, dests: DataFrame) -> DataFrame:
    """Dataset URN of every stream whose destination table is known."""
    return stream_fqns(conns, dests).filter(F.col("table_fqn").isNotNull()).select(
        "connection_id", "position", dataset_urn("table_fqn").alias("urn")
    )


def connection_resolution(conns: DataFrame, dests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per connection: workspace slug, destination tables in stream order, and an error.

    ``error`` is ``missing destination``, else ``missing workspace``, else null.
    """
    ws = workspaces.select(F.col("workspace_id").alias("_ws_id"), workspace_slug("name").alias("workspace_slug"), F.lit(True).alias("_has_ws"))
    joined = with_destination(conns, dests)
    joined = joined.join(ws, joined["workspace_id"] == ws["_ws_id"], "left")
    has_dest, has_ws = F.coalesce("_has_dest", F.lit(False)), F.coalesce("_has_ws", F.lit(False))
    return joined.select(
        "connection_id",
        "workspace_id",
        "workspace_slug",
        F.when(has_dest, F.filter(_fqns(), lambda t: t.isNotNull())).otherwise(F.array().cast("array<string>")).alias("tables"),
        F.when(~has_dest, F.lit("missing destination")).when(~has_ws, F.lit("missing workspace")).alias("error"),
    )


def connection_details(conns: DataFrame, dests: DataFrame, workspaces: DataFrame, server_url: str = DEFAULT_UI_SERVER) -> DataFrame:
    """UI link, workspace slug and destination tables of every connection."""
    r = connection_resolution(conns, dests, workspaces)
    return r.select(
        "connection_id", "workspace_id",
        connection_url(F.lit(server_url), F.col("workspace_id"), F.col("connection_id")).alias("url"),
        "workspace_slug", "tables", "error",
    )


def connection_inventory(conns: DataFrame, sources: DataFrame, dests: DataFrame) -> DataFrame:
    """Every stream with status, namespace settings, sync mode, types and table name.

    The table name prefers the destination object name; namespace settings
    are reported but never change it.
    """
    src = sources.select(F.col("source_id").alias("_src_id"), "source_type")
    joined = with_destination(conns, dests)
    joined = joined.join(src, joined["source_id"] == src["_src_id"], "left")
    exploded = joined.withColumn("_fqns", _fqns("object")).select(
        "connection_id", F.col("name").alias("connection_name"), "status", "namespace_definition",
        "namespace_format", "source_type", "destination_type", "dataset_location", "_fqns", "_has_dest",
        F.posexplode("streams").alias("pos", "s"),
    )
    return exploded.select(
        "connection_id", (F.col("pos") + 1).cast("int").alias("position"), "connection_name", "status",
        "namespace_definition", "namespace_format", F.col("s.syncMode").alias("sync_mode"),
        "source_type", "destination_type", "dataset_location",
        F.when(F.col("_has_dest"), F.element_at("_fqns", F.col("pos") + 1)).alias("table_name"),
    )


def bind_tasks(bindings: DataFrame, conns: DataFrame, dests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each valid binding with its connection's link, slug, dataset URNs and an error.

    The link uses the binding's own server origin.  ``error`` is ``missing
    connection`` when the binding names no current connection (then the
    derived columns are null), else the connection's resolution error.
    """
    r = connection_resolution(conns, dests, workspaces).withColumnRenamed("connection_id", "_conn_id").withColumn("_has_conn", F.lit(True))
    j = bindings.join(r, bindings["connection_id"] == r["_conn_id"], "left")
    has_conn = F.coalesce("_has_conn", F.lit(False))
    return j.select(
        "binding_id", "dag_id", "task_id", "connection_id", "environment", "server_url",
        F.col("workspace_id").alias("workspace_id"),
        F.when(has_conn, connection_url(F.col("server_url"), F.col("workspace_id"), F.col("connection_id"))).alias("job_url"),
        "workspace_slug",
        F.when(has_conn, F.transform("tables", lambda t: dataset_urn(t))).alias("dataset_urns"),
        F.when(~has_conn, F.lit("missing connection")).otherwise(F.col("error")).alias("error"),
        has_conn.alias("has_connection"),
    )


def with_entity_urns(bound: DataFrame) -> DataFrame:
    """Flow and job URNs of the triggering task and of the sync, per binding."""
    task_flow = flow_urn(TASK_ORCHESTRATOR, F.col("dag_id"), F.col("environment"))
    sync_flow = flow_urn(SYNC_ORCHESTRATOR, F.col("workspace_slug"), F.col("environment"))
    return (
        bound.withColumn("orchestrator_flow_urn", task_flow)
        .withColumn("sync_flow_urn", sync_flow)
        .withColumn("task_job_urn", job_urn(F.col("orchestrator_flow_urn"), F.col("task_id")))
        .withColumn("sync_job_urn", job_urn(F.col("sync_flow_urn"), F.col("connection_id")))
    )


def flow_entities(bound: DataFrame) -> DataFrame:
    """One sync flow per workspace slug and environment among bound bindings."""
    return with_entity_urns(bound).select(
        F.col("sync_flow_urn").alias("flow_urn"), F.lit(SYNC_ORCHESTRATOR).alias("orchestrator"),
        F.col("workspace_slug").alias("flow_id"), F.col("environment").alias("env"),
    ).distinct()


def job_entities(bound: DataFrame) -> DataFrame:
    """One sync job per bound connection, named after its first binding's task.

    The first binding is the least ``(task_id, binding_id)``; its link and
    dataset URNs (first occurrence kept) describe the job, and the distinct
    task jobs of all its bindings, sorted, are its upstreams.
    """
    b = with_entity_urns(bound)
    agg = b.groupBy("sync_job_urn").agg(
        F.min(F.struct("task_id", "binding_id", "job_url", "dataset_urns", "sync_flow_urn", "connection_id")).alias("first"),
        F.array_sort(F.collect_set("task_job_urn")).alias("upstream_urns"),
    )
    return agg.select(
        F.col("sync_job_urn").alias("job_urn"), F.col("first.sync_flow_urn").alias("flow_urn"),
        F.col("first.connection_id").alias("connection_id"), F.col("first.task_id").alias("name"),
        F.col("first.job_url").alias("url"), "upstream_urns",
        F.array_distinct("first.dataset_urns").alias("outlet_urns"),
    )


def connection_edges(bound: DataFrame) -> DataFrame:
    """``consumes`` edges (task job to sync job) and ``produces`` edges (sync job to dataset)."""
    b = with_entity_urns(bound)
    consumes = b.select(F.col("task_job_urn").alias("src_urn"), F.col("sync_job_urn").alias("dst_urn"), F.lit("consumes").alias("edge_type"))
    produces = b.select(F.col("sync_job_urn").alias("src_urn"), F.explode("dataset_urns").alias("dst_urn"), F.lit("produces").alias("edge_type"))
    return consumes.unionByName(produces).distinct()


# Connection settings whose changes are reported, with the JSON path of each.
TRACKED_CONNECTION_FIELDS = [
    ("status", "status"),
    ("prefix", "prefix"),
    ("destinationId", "destinationId"),
    ("namespaceDefinition", "namespaceDefinition"),
    ("streams", "configurations.streams"),
]


def connection_history(exports: DataFrame) -> DataFrame:
    """Every change of a tracked setting between consecutive valid exports of a connection.

    Versions are ordered by ``(exported_at, export_id)`` per connection.  Values are JSON text
    (``streams`` as a whole array); an absent key and a JSON null both read
    as null.
    """
    from feedline.sources.sync_metadata import parse_exports

    v = parse_exports(exports).filter((F.col("kind") == "connection") & F.col("doc").isNotNull())
    def as_json(path):
        v = F.col(f"doc.{path}")
        return F.when(F.schema_of_variant(v) != "VOID", F.to_json(v))

    values = F.struct(*[as_json(path).alias(name) for name, path in TRACKED_CONNECTION_FIELDS])
    versions = v.select("object_id", "export_id", "exported_at", values.alias("cur")).withColumn(
        "version", F.struct("export_id", "exported_at", "cur"))
    versions = with_previous(versions, ["object_id"], ["exported_at", "export_id"], "version").withColumnRenamed(
        "previous", "prev").filter(F.col("prev").isNotNull())
    changes = versions.select(
        F.col("object_id").alias("connection_id"), "export_id", "exported_at",
        F.col("prev.export_id").alias("previous_export_id"), F.col("prev.exported_at").alias("previous_exported_at"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("field"), F.col(f"prev.cur.{name}").alias("previous_value"), F.col(f"cur.{name}").alias("value"))
            for name, _ in TRACKED_CONNECTION_FIELDS
        ])),
    )
    return changes.filter(~F.col("previous_value").eqNullSafe(F.col("value")))
