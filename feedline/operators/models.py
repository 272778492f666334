"""Model manifest nodes: physical relations, schemas, columns, kinds and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.naming import env_prefix, layer_schema, resolved_schema, schema_override, source_url
from feedline.functions.urns import dataset_urn, flow_urn, job_urn, tag_urn

ALL_KINDS = ["model", "source", "seed", "snapshot", "test"]
DEFAULT_REPO = "https://git.example/analytics/models"


def target_prefixes(nodes: DataFrame) -> DataFrame:
    """Schema prefix of every build target: none for ``prod`` exactly, ``tmp_`` otherwise."""
    return nodes.select("target_name").distinct().select("target_name", env_prefix("target_name").alias("env_prefix"))


def layer_schemas(nodes: DataFrame) -> DataFrame:
    """Layer schema of every model node, before any prefix."""
    return nodes.filter(F.col("resource_type") == "model").select(
        "node_id", layer_schema("layer", "target_dataset", "staging_dataset").alias("layer_schema")
    )


def resolved_schemas(nodes: DataFrame) -> DataFrame:
    """Default and final schema of every model and seed node."""
    default = resolved_schema("target_name", "layer", "target_dataset", "staging_dataset")
    return nodes.filter(F.col("resource_type").isin("model", "seed")).select(
        "node_id", default.alias("default_schema"), schema_override("custom_schema", default).alias("schema")
    )


def relation_column():
    """Physical relation ``database.schema.(alias or name)`` of a node, null when it has none.

    Sources and snapshots carry their schema; models and seeds resolve it from
    target, layer and custom schema; tests and ephemeral models materialise
    nothing.
    """
    default = resolved_schema("target_name", "layer", "target_dataset", "staging_dataset")
    kind = F.col("resource_type")
    schema = F.when(F.col("schema_name").isNotNull(), F.col("schema_name")).when(
        kind.isin("model", "seed"), schema_override("custom_schema", default)
    )
    materialises = ~(kind == "test") & ~((kind == "model") & F.col("materialized").eqNullSafe("ephemeral"))
    return F.when(materialises, F.concat(F.col("database"), F.lit("."), schema, F.lit("."), F.coalesce("alias", "name")))


def with_relations(nodes: DataFrame) -> DataFrame:
    """Nodes with their physical ``relation`` and dataset ``urn`` (null when they materialise nothing)."""
    return nodes.withColumn("relation", relation_column()).withColumn("urn", dataset_urn("relation"))


def model_relations(nodes: DataFrame) -> DataFrame:
    """``node_id, resource_type, relation, urn`` of every node."""
    return with_relations(nodes).select("node_id", "resource_type", "relation", "urn")


def node_columns(nodes: DataFrame) -> DataFrame:
    """One row per documented column of every node, position from 1."""
    return nodes.select("node_id", F.posexplode("columns").alias("pos", "c")).select(
        "node_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"), F.col("c.data_type").alias("data_type"), F.col("c.description").alias("description"),
    )


def enabled_nodes(nodes: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Nodes whose kind is enabled for cataloguing (all five kinds by default)."""
    return nodes.filter(F.col("resource_type").isin(ALL_KINDS if kinds is None else kinds))


def source_urls(nodes: DataFrame, repo: str = DEFAULT_REPO, branch: str = "master", subdir: str = "dbt/") -> DataFrame:
    """Link from every node to its file in the code repository."""
    return nodes.select("node_id", source_url("original_file_path", repo, branch, subdir).alias("source_url"))


def task_job_urn(dag_id, task_id, env: str = "prod"):
    """Job URN of an orchestrator task in the production environment by default."""
    return job_urn(flow_urn("airflow", dag_id, env), task_id)


def entity_tags(nodes: DataFrame, dag_tasks: DataFrame) -> DataFrame:
    """Manifest tags on dataset entities and DAG tags on orchestrator task jobs."""
    model_tags = with_relations(nodes).filter(F.col("urn").isNotNull()).select(
        F.col("urn").alias("entity_urn"), F.explode("tags").alias("tag")
    )
    dag_tags = dag_tasks.select(task_job_urn(F.col("dag_id"), F.col("task_id")).alias("entity_urn"), F.explode("dag_tags").alias("tag"))
    return model_tags.unionByName(dag_tags).select("entity_urn", tag_urn("tag").alias("tag_urn")).distinct()


def latest_runs(results: DataFrame) -> DataFrame:
    """Each node's latest run: greatest non-null ``started_at``, then greatest ``invocation_id``."""
    return (
        results.filter(F.col("started_at").isNotNull())
        .groupBy("node_id")
        .agg(F.max(F.struct("started_at", "invocation_id", "status")).alias("last"))
        .select("node_id", F.col("last.status").alias("last_status"))
    )


def model_entities(nodes: DataFrame, results: DataFrame, kinds: list[str] | None = None, repo: str = DEFAULT_REPO) -> DataFrame:
    """Catalog entity per enabled node: relation, link, sorted tags, run count and latest status.

    Run results are reduced to one row per node before the join, so the join
    is node-to-node sized whatever the run history holds.
    """
    n = with_relations(enabled_nodes(nodes, kinds))
    runs = results.groupBy("node_id").agg(F.count_distinct("invocation_id").alias("runs"))
    last = latest_runs(results)
    return (
        n.select("node_id", "resource_type", "relation", "urn",
                 source_url("original_file_path", repo).alias("source_url"),
                 F.array_sort(F.array_distinct("tags")).alias("tags"))
        .join(runs, "node_id", "left")
        .join(last, "node_id", "left")
        .select("node_id", "resource_type", "relation", "urn", "source_url", "tags",
                F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "last_status")
    )
